"""Exact similarity join of documents as sets of word shingles, for high Jaccard similarities.

Shingles of each set are ordered from rare to frequent. Two similar sets share a shingle among the first few of this
order, so an index of those alone finds every candidate. Each index list is used in two passes that exploit how its
sets relate to each other:

* Every set of a list is compared with the list's leader, the set with the fewest rarer shingles. Sets that prove
  similar to it share its answer: they are in one group and need no comparison among themselves.
* The lists are cut into blocks by position. A set left over skips every block whose positions rule out enough common
  shingles, and every block that is already in its own group. What remains is compared exactly.

Sets that cannot have a partner never reach the index: too many of their shingles occur in no other set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.components import components
from furrow.llm.frames import add_columns, stored
from furrow.llm.words import NON_BLANK, mix, shingles_of, text_pieces, words_of

#: Share of all shingles, chosen by hash, that is counted to find sets without partners. Any share is exact.
COUNTED_SHARE = 0.3
#: The counting tells shingles apart by these bits, which compress better. Two that it takes for one seem shared: a set
#: may be kept needlessly, but none is lost.
SCREENED_BITS = np.uint64(0xFFFFFFFFFFFF0000)
#: Size of the bit map of documents that may have a partner: 2 MB at any size of the data.
FILTER_BITS = 24


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of each row, in pieces of bounded size.

    Each piece has its first row, the shingles sorted within their rows, and the number of them in each row.
    """
    for texts in text_pieces(column):
        code, row = shingles_of(words_of(texts, NON_BLANK), size)
        order = np.lexsort((code, row))
        code, row = code[order], row[order]
        new = np.ones(len(code), dtype=bool)
        new[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
        yield texts.first, code[new], np.bincount(row[new], minlength=len(texts.bounds) - 1)


def _keys(code: np.ndarray, n: np.ndarray) -> np.ndarray:
    """One 64-bit key per set: equal sets have equal keys, and others practically never."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(code ^ np.uint64(0x5851F42D4C957F2D)))])
    ends = np.cumsum(n)
    return mix(sums[ends] - sums[ends - n] + n.astype(np.uint64)).view(np.int64)


def _summaries(documents: DataFrame, text: str, size: int) -> DataFrame:
    """Adds ``key`` and ``n_shingles``."""

    def summarise(column: pa.Array) -> list[pa.Array]:
        found = [(_keys(code, n), n) for _, code, n in _sets(column, size)]
        return [pa.array(np.concatenate([np.zeros(0, np.int64), *part])) for part in ([k for k, _ in found], [n for _, n in found])]

    return add_columns(documents, [text], summarise, [T.StructField("key", T.LongType()), T.StructField("n_shingles", T.LongType())])


def _some_shingles(documents: DataFrame, text: str, size: int, share: float) -> DataFrame:
    """A row (``key``, ``shingle``) for each shingle of the share of all that is counted."""
    limit = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, code, n in _sets(batch.column(0), size):
                own = code <= limit
                key = np.repeat(_keys(code, n), n)[own]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array((code[own] & SCREENED_BITS).view(np.int64))], names=["key", "shingle"])

    return documents.select(text).mapInArrow(choose, "key long, shingle long")


def _place(id: str) -> Column:
    return F.pmod(F.xxhash64(id), F.lit(1 << FILTER_BITS))


def _shingles_of(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``key`` and ``shingles`` of the documents (``id``, ``text``) that ``wanted`` has, with its ``id`` and ``key``.

    A bit map of the wanted ids, of fixed size, spares most other texts the way through the shuffle. Its bits are
    combined by 64 before they are gathered.
    """
    places = wanted.select(_place("id").alias("place"))
    bit = F.expr("shiftleft(1L, cast(place % 64 AS int))")
    taken = places.groupBy(F.expr("place div 64").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(max(1 << FILTER_BITS >> 6, 1), dtype=np.int64)
    bits[taken.column("at").to_numpy()] = taken.column("bits").to_numpy()
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).to_numpy()
            own = np.flatnonzero(shared.value[place >> 6] >> (place & 63) & 1)
            some = batch.take(pa.array(own))
            for first, code, n in _sets(some.column(1), size):
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), pa.array(code.view(np.int64)))
                columns = [some.column(0).slice(first, len(n)), pa.array(_keys(code, n)), lists]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "key", "shingles"])

    kind = documents.schema["id"].dataType.simpleString()
    placed = documents.select("id", "text", _place("id").alias("place"))
    found = placed.mapInArrow(collect, f"id {kind}, key long, shingles array<long>")
    same = found["id"].eqNullSafe(wanted["id"]) & (found["key"] == wanted["key"])
    return found.join(wanted, same, "left_semi").select("key", "shingles")


def _frequencies(shingles: DataFrame) -> DataFrame:
    """How often each shingle occurs, and the lowest and highest key of its sets."""
    return shingles.groupBy("shingle").agg(F.count("*").alias("frequency"), F.min("key").alias("low"), F.max("key").alias("high"))


def _with_partners(sets: DataFrame, frequencies: DataFrame, percent: int) -> DataFrame:
    """Those of ``sets`` that may be similar to another: not too many of their shingles occur in no other set."""
    lone = frequencies.filter("low = high").groupBy(F.col("low").alias("key")).agg(F.sum(F.least("frequency", F.lit(1))).alias("lone"))
    return sets.join(lone, "key", "left").filter(f"coalesce(lone, 0) <= n * {100 - percent} div 100").drop("lone")


def _enough(common: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether so many common shingles make sets of ``n`` and ``m`` similar: 100 * common >= percent * union."""
    return common * (100 + percent) >= (n + m) * percent


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose sets are similar, by their true intersection."""
    left = sets.select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("shared").alias("shared_a"))
    right = sets.select(F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("shared").alias("shared_b"))
    common = F.size(F.array_intersect("shared_a", "shared_b")).cast("long")
    both = pairs.distinct().join(left, "a").join(right, "b")
    return both.filter(_enough(common, F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """Index lists: for each set the shared shingles among its first few, with how many shingles are left from there."""
    first = F.expr(f"n - (n * {percent} + 99) div 100 + 1 - (n - size(shared))").cast("int")
    listed = F.slice("shared", 1, F.greatest(first, F.lit(0)))
    rows = sets.select("key", "n", F.size("shared").alias("n_shared"), F.posexplode(listed).alias("at", "shingle"))
    return rows.select("key", "n", (F.col("n_shared") - F.col("at")).cast("long").alias("rest"), "shingle")


def _leader_pairs(index: DataFrame, percent: int) -> DataFrame:
    leader = F.min(F.struct((F.col("n") - F.col("rest")).alias("position"), "key", "n", "rest"))
    pairs = index.join(index.groupBy("shingle").agg(leader.alias("leader"), F.count("*").alias("size")), "shingle")
    bound = F.least("rest", "leader.rest")
    pairs = pairs.filter("size > 1 AND key != leader.key").filter(_enough(bound, F.col("n"), F.col("leader.n"), percent))
    return pairs.select(F.least("key", "leader.key").alias("a"), F.greatest("key", "leader.key").alias("b"))


def _remaining_pairs(index: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share an index list, may be similar and are not yet in one group."""
    known = index.join(groups, index["key"] == groups["node"], "left").drop("node")
    known = known.withColumn("component", F.coalesce("component", "key"))
    known = known.withColumn("block", F.floor(F.log("rest") * 20))
    mixed = known.groupBy("shingle").agg(F.min("component").alias("lowest"), F.max("component").alias("highest"))
    known = known.join(mixed.filter("lowest != highest").select("shingle"), "shingle")
    blocks = known.groupBy("shingle", "block").agg(
        F.max("rest").alias("most"), F.min("n").alias("smallest"), F.min("component").alias("lowest"), F.max("component").alias("highest")
    )
    probe = known.join(blocks.withColumnRenamed("block", "other_block"), "shingle").filter(
        _enough(F.least("rest", "most"), F.col("n"), F.col("smallest"), percent)
        & ~((F.col("lowest") == F.col("component")) & (F.col("highest") == F.col("component")))
    )
    other = known.select(
        "shingle",
        F.col("block").alias("other_block"),
        F.col("key").alias("other"),
        F.col("n").alias("m"),
        F.col("rest").alias("other_rest"),
        F.col("component").alias("other_component"),
    )
    pairs = probe.join(other, ["shingle", "other_block"]).filter(
        (F.col("component") < F.col("other_component")) & _enough(F.least("rest", "other_rest"), F.col("n"), F.col("m"), percent)
    )
    return pairs.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b"))


def similar_documents(
    documents: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 90, words: int = 3, share: float = COUNTED_SHARE
) -> DataFrame:
    """Groups of documents whose sets of distinct ``words``-word shingles are similar, directly or through others.

    Two documents are linked when ``100 * intersection >= percent * union``. Returns one row per document: the id,
    ``n_shingles`` and ``component_id``, the smallest id in its group. Words are separated by white space and
    compared without regard to the case of A-Z. A text with fewer words is one shingle; a null, empty or blank text
    has none and is linked with nothing. Rows that repeat an id stay separate rows. A null id is returned as it is
    and names a group only when all its members have none.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    rows = stored(_summaries(texts, "text", words).drop("text"))
    filled = rows.filter("n_shingles > 0")
    sets = filled.groupBy("key").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"))
    # For this first screening it is enough to know the lowest and highest set of each shingle.
    counted = _some_shingles(texts, "text", words, share).groupBy("shingle").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    able = _with_partners(sets, counted.withColumn("frequency", F.lit(1)), percent).select("key", "id")
    chosen = stored(_shingles_of(texts, stored(able), words))
    chosen = chosen.withColumn("n", F.size("shingles").cast("long"))
    frequencies = _frequencies(chosen.select("key", F.explode("shingles").alias("shingle")))
    members = _with_partners(chosen, frequencies, percent).select("key", "n", F.explode("shingles").alias("shingle"))
    # Rows that repeat an id can bring a set twice; collect_set counts its shingles once.
    ordered = F.sort_array(F.collect_set(F.struct("frequency", "shingle")))
    shared = members.join(frequencies.filter("low != high"), "shingle").groupBy("key", "n").agg(ordered.alias("ordered"))
    shared = stored(shared.select("key", "n", F.col("ordered.shingle").alias("shared")))
    index = stored(_index(shared, percent))

    links = stored(_similar(_leader_pairs(index, percent), shared, percent))
    more = stored(_similar(_remaining_pairs(index, components(links), percent), shared, percent))
    groups = components(links.unionByName(more))
    named = sets.join(groups, sets["key"] == groups["node"]).groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.join(named, "component").select(F.col("node").alias("key"), "component_id")
    named = sets.select("key", "id").join(named, "key", "left").select("key", F.coalesce("component_id", "id").alias("component_id"))
    out = filled.join(named, "key").select("id", "n_shingles", "component_id")
    blank = rows.filter("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return out.unionByName(blank).withColumnRenamed("id", id)
