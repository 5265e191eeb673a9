"""Stupid-backoff language-model scores of documents, from counts of words and word pairs.

:func:`count_ngrams` makes a count table and :func:`score_documents` joins it to the n-grams of any documents.
:func:`score_corpus` scores the documents that are counted themselves. There one shuffle by n-gram serves both the
counts and the join, and the most frequent n-grams stay out of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.words import NON_BLANK, Words, mix, text_pieces, words_of

#: What a word's share of the corpus is multiplied by where its pair with the word before was never seen.
BACKOFF = 0.4
#: N-grams that a task holds before it counts them.
HELD = 1 << 21
#: N-grams whose counts every task gets: 16 bytes each, whatever the size of the corpus.
FREQUENT = 1 << 18


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words]]:
    """The ids and words of some texts at a time."""
    for batch in batches:
        for t in text_pieces(batch.column(1)):
            yield batch.column(0).slice(t.first, len(t.bounds) - 1), words_of(t, NON_BLANK)


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row of each word, where the second words of pairs are, and the hashes of those pairs."""
    row = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    second = np.flatnonzero(row[1:] == row[:-1]) + 1
    return row, second, mix(mix(words.hashes[second - 1]) + words.hashes[second])


def _ngrams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and power of each word and word pair: 1 if its count is a factor of the row's chance, -1 if a divisor.

    The chance is ``n(word) / n(all)`` of the first word, times ``n(pair) / n(first)`` of every pair. So the count of
    the first word cancels out, and that of the last divides nothing.
    """
    row, second, pairs = _pairs(words)
    power = np.zeros(len(row), np.int32)
    power[second - 1] -= 1
    power[words.rows[:-1][np.diff(words.rows) > 0]] += 1
    grams = np.concatenate([words.hashes, pairs])
    return grams, np.concatenate([row, row[second]]), np.concatenate([power, np.ones(len(pairs), np.int32)])


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    arrays = [c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c for c in columns.values()]
    return pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a) for a in arrays], names=list(columns))


def _tallies(batches: Iterator[pa.RecordBatch], grams_of: Callable[[Words], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct n-grams of a run of texts, and how often each occurs there, run by run."""
    held, size = [], 0
    for _, words in _words(batches):
        held.append(grams_of(words))
        size += len(held[-1])
        if size >= HELD:
            yield np.unique(np.concatenate(held), return_counts=True)
            held, size = [], 0
    if size:
        yield np.unique(np.concatenate(held), return_counts=True)


def _columns(documents: DataFrame, id: str, text: str) -> DataFrame:
    return documents.select(F.col(id).alias("id"), F.col(text).alias("text"))


def count_ngrams(documents: DataFrame, text: str = "text") -> DataFrame:
    """How often each word and word pair occurs: ``words`` (1 or 2), ``gram`` (a 64-bit hash) and ``n``.

    Words are separated by white space and compared without regard to the case of A-Z. Null and blank texts have none.
    """

    def tally(words: int, grams_of: Callable[[Words], np.ndarray]) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for grams, n in _tallies(batches, grams_of):
                yield _batch(gram=grams, n=n)

        texts = documents.select(F.lit(0).alias("id"), F.col(text).alias("text"))
        counts = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        return counts.select(F.lit(words).alias("words"), "gram", "n")

    return tally(1, lambda w: w.hashes).unionByName(tally(2, lambda w: _pairs(w)[2]))


def score_documents(documents: DataFrame, counts: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """How probable each document is under the model that a table of :func:`count_ngrams` makes.

    A word after another has the score ``n(pair) / n(first)``. Where the pair was never counted, and for the first word
    of a text, it is ``n(word) / n(all)``, times ``BACKOFF`` in the former case. A word that was never counted is taken
    as seen once. Returns the id, ``n_words`` and ``score``, the mean logarithm per word; null for a text without
    words. Documents that share an id, or have none, are scored as one.
    """
    texts = _columns(documents, id, text)
    kind = texts.schema["id"].dataType.simpleString()

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in _words(batches):
            row, second, pairs = _pairs(words)
            before, pair = np.zeros((2, len(row)), np.uint64)
            before[second], pair[second] = words.hashes[second - 1], pairs
            alone = np.ones(len(row), bool)
            alone[second] = False
            before, pair = (pa.array(c.view(np.int64), mask=alone) for c in (before, pair))
            yield _batch(id=ids.take(pa.array(row)), word=words.hashes, before=before, pair=pair)

    grams = texts.mapInArrow(explode, f"id {kind}, word long, before long, pair long")
    grams = grams.groupBy("id", "word", "before", "pair").agg(F.count("*").alias("times"))
    for name, words_in in (("pair", 2), ("before", 1), ("word", 1)):
        table = counts.filter(F.col("words") == words_in).select(F.col("gram").alias(name), F.col("n").alias(f"n_{name}"))
        grams = grams.join(table, name, "left")
    total = counts.filter("words = 1").agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]
    alone = F.coalesce("n_word", F.lit(1)) / F.lit(total) * F.when(F.col("pair").isNull(), 1.0).otherwise(BACKOFF)
    gain = F.col("times") * F.log(F.coalesce(F.col("n_pair") / F.col("n_before"), alone))
    scores = grams.select("id", F.col("times").alias("n_words"), gain.alias("log"))
    without = texts.select("id", F.lit(0).cast("long").alias("n_words"), F.lit(0.0).alias("log"))
    return _means(scores.unionByName(without), id)


def _means(parts: DataFrame, id: str) -> DataFrame:
    out = parts.groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum("log").alias("log"))
    return out.select(F.col("id").alias(id), "n_words", F.when(F.col("n_words") > 0, F.col("log") / F.col("n_words")).alias("score"))


def _places(grams: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``grams`` are ``among`` some sorted ones, and the places of those."""
    if not len(among):
        return np.zeros(len(grams), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(among, grams), len(among) - 1)
    found = among[at] == grams
    return found, at[found]


def _frequent(texts: DataFrame, most: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of all words, and up to ``most`` of the most frequent n-grams in order, with their exact counts.

    An n-gram that makes up one in ``most`` of the corpus does so in some run of texts, where it is found.
    """

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, n in _tallies(batches, lambda w: _ngrams(w)[0]):
            often = n * most >= n.sum()
            yield _batch(gram=grams[often], n=n[often])

    found = texts.mapInArrow(candidates, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    chosen = found.orderBy(F.desc("n"), "gram").limit(most).select("gram").toArrow()["gram"]
    grams = np.sort(chosen.to_numpy().astype(np.int64).view(np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, n_words = np.zeros(len(grams), np.int64), 0
        for _, words in _words(batches):
            n += np.bincount(_places(_ngrams(words)[0], grams)[1], minlength=len(grams))
            n_words += len(words.hashes)
        here = np.flatnonzero(n)
        yield _batch(place=np.append(here, -1), n=np.append(n[here], n_words))

    counted = texts.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(grams) + 1, np.int64)
    n[counted["place"].to_numpy()] = counted["n"].to_numpy()
    return int(n[-1]), grams, n[:-1]


def score_corpus(documents: DataFrame, id: str = "doc_id", text: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """How probable each document is under the model of all ``documents``: :func:`score_documents` with their own counts.

    Every pair of a document has been counted, so none backs off. The counts of the most frequent n-grams, ``frequent``
    at most, are looked up where the texts are read. All others are sent by their hash to where they are counted and
    scored at once, so no n-gram that makes up a large part of the corpus meets in one task.
    """
    texts = _columns(documents, id, text)
    kind = texts.schema["id"].dataType.simpleString()
    total, known, n = _frequent(texts, frequent)
    logs = np.log(n)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in _words(batches):
            grams, row, power = _ngrams(words)
            found, at = _places(grams, known)
            log = np.bincount(row[found], power[found] * logs[at], minlength=len(ids))
            yield _batch(id=ids, n_words=np.diff(words.rows), log=log.astype(float))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in _words(batches):
            grams, row, power = _ngrams(words)
            rare = ~_places(grams, known)[0]
            yield _batch(gram=grams[rare], id=ids.take(pa.array(row[rare])), power=power[rare])

    first = F.when(F.col("n_words") > 0, F.lit(-float(np.log(max(total, 1))))).otherwise(0.0)
    looked_up = texts.mapInArrow(look_up, f"id {kind}, n_words long, log double").select("id", "n_words", (F.col("log") + first).alias("log"))
    grams = texts.mapInArrow(explode, f"gram long, id {kind}, power int")
    counted = grams.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("gram")))
    joined = counted.select("id", F.lit(0).cast("long").alias("n_words"), (F.col("power") * F.log("n")).alias("log"))
    return _means(looked_up.unionByName(joined), id)
