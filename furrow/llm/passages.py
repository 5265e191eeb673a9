"""Passages that repeat across documents, found by windows of words that double in length.

Windows of half the wanted length are looked up first, and only those that several documents have are extended to the
full length. Two economies keep the tables small without losing a window:

* Of the half windows inside each full window, the one with the smallest hash stands for it. Equal windows choose equal
  ones, so comparing these few is enough, and neighbouring windows mostly share theirs.
* Neighbouring windows that share their half window form a block. Documents with equal blocks are settled at once;
  only the first document of each different block is looked at window by window.

Longer windows than the wanted ones would cover no further word, so the doubling ends there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import stored
from furrow.llm.id_filter import may_be_in
from furrow.llm.words import NON_BLANK, Texts, Words, phrase_hashes, text_pieces, words_of

#: Identifies a row: its id, and a code of its text that tells rows with a repeated id apart.
ROW = ["doc", "code"]
_RANGES = "array<struct<first: int, last: int>>"


def _smallest(hashes: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each run of ``size`` hashes."""
    width = 1
    while 2 * width <= size:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    return np.minimum(hashes[: len(hashes) - (size - width)], hashes[size - width :])


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each window of ``size`` words, and the hash of the half window that stands for it."""
    half = (size + 1) // 2
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    at = np.arange(n - half + 1)
    parts = _smallest(phrase_hashes(words)(at, at + half), size - half + 1)
    row_end = np.repeat(words.rows[1:], np.diff(words.rows))[: len(parts)]
    start = np.flatnonzero(np.arange(len(parts)) + size <= row_end)
    return start, parts[start]


def _row_of(words: Words, start: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.rows, start, side="right") - 1


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _blocks(texts: DataFrame, size: int) -> DataFrame:
    """Runs of windows that share their half window: ``part``, ``block``, the row, and its ``first`` and ``last`` window."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch.column("text")):
                words = words_of(piece, NON_BLANK, cased=True)
                start, part = _windows(words, size)
                row = _row_of(words, start)
                new = np.ones(len(start), dtype=bool)
                new[1:] = (part[1:] != part[:-1]) | (row[1:] != row[:-1])
                first = start[new]
                last = start[np.append(np.flatnonzero(new)[1:], len(start)) - 1] if len(start) else first
                row, begin = row[new], words.rows[row[new]]
                ids = [batch.column(c).take(pa.array(piece.first + row)) for c in ROW]
                places = [pa.array((x - begin).astype(np.int32)) for x in (first, last)]
                blocks = [_signed(part[new]), _signed(phrase_hashes(words)(first, last + size))]
                yield pa.RecordBatch.from_arrays([*blocks, *ids, *places], names=["part", "block", *ROW, "first", "last"])

    return texts.mapInArrow(find, "part long, block long, doc long, code long, first int, last int")


def _ranges_by_row(found: DataFrame, name: str) -> DataFrame:
    return found.groupBy(*ROW).agg(F.collect_set(F.struct("first", "last")).cast(_RANGES).alias(name))


def _joined(texts: DataFrame, ranges: DataFrame, others: bool) -> DataFrame:
    """``texts`` with their ``ranges``; only those rows are shuffled that may have some. ``others``: keep the rest too."""
    wanted = may_be_in(ranges.select("doc"))
    some = texts.filter(wanted(F.col("doc"))).join(ranges, ROW, "left" if others else "inner")
    if not others:
        return some
    rest = texts.filter(~wanted(F.col("doc"))).withColumn(ranges.columns[-1], F.lit(None).cast(_RANGES))
    return some.select(rest.columns).unionByName(rest)


def _marks(piece: Texts, words: Words, ranges: pa.Array, more: int = 0) -> np.ndarray:
    """Whether each word lies in a range of its row; ``more``: words that a range goes on after its last."""
    ranges = ranges.slice(piece.first, len(piece.bounds) - 1)
    row = np.repeat(np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy())
    flat = ranges.flatten()
    changes = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(changes, words.rows[row] + flat.field("first").to_numpy(), 1)
    np.add.at(changes, words.rows[row] + flat.field("last").to_numpy() + more + 1, -1)
    return np.cumsum(changes)[:-1] > 0


def _open_windows(texts: DataFrame, size: int) -> DataFrame:
    """Each window in the ranges ``open`` of its row."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch.column("text")):
                words = words_of(piece, NON_BLANK, cased=True)
                start, part = _windows(words, size)
                wanted = _marks(piece, words, batch.column("open"))[start]
                start, part = start[wanted], part[wanted]
                row = _row_of(words, start)
                ids = [batch.column(c).take(pa.array(piece.first + row)) for c in ROW]
                place = pa.array((start - words.rows[row]).astype(np.int32))
                window = _signed(phrase_hashes(words)(start, start + size))
                yield pa.RecordBatch.from_arrays([_signed(part), window, *ids, place], names=["part", "window", *ROW, "first"])

    return texts.mapInArrow(find, "part long, window long, doc long, code long, first int")


def _without(piece: Texts, words: Words, removed: np.ndarray) -> pa.Array:
    """The words of each row that are not removed, joined by single spaces."""
    kept = np.flatnonzero(~removed)
    row = _row_of(words, kept)
    last = np.ones(len(kept), dtype=bool)
    last[:-1] = row[1:] != row[:-1]
    changes = np.zeros(len(piece.data) + 1, dtype=np.int8)
    changes[words.start[kept]] += 1
    changes[words.end[kept]] -= 1
    stays = np.cumsum(changes, dtype=np.int8)[:-1] > 0
    data, blanks = piece.data.copy(), words.end[kept[~last]]
    data[blanks] = ord(" ")
    stays[blanks] = True
    bounds = np.append(0, np.cumsum(stays))[piece.bounds]
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[stays])]
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, buffers[1], buffers[2]).cast(pa.string())


def _cut(texts: DataFrame, size: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch.column("text")):
                words = words_of(piece, NON_BLANK, cased=True)
                removed = _marks(piece, words, batch.column("covered"), more=size - 1)
                counts = [np.diff(words.rows), np.diff(np.append(0, np.cumsum(removed))[words.rows])]
                ids = batch.column("id").slice(piece.first, len(piece.bounds) - 1)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, counts), _without(piece, words, removed)], names=["id", "n_words", "n_removed", "kept"])

    return texts.select("id", "text", "covered").mapInArrow(cut, "id long, n_words long, n_removed long, kept string")


def drop_repeated_passages(documents: DataFrame, words: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each passage of at least ``words`` words that a document with a smaller id has too.

    A word goes when it lies in a window of ``words`` consecutive words that also occurs in a document with a smaller
    id; windows are judged on the texts as given, so the first document keeps its passage. Words are separated by white
    space and compared unchanged. Returns one row per document: the id, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by single spaces. A null text has no words. Ids are whole numbers; a null id counts as the
    largest. Rows with one id don't remove passages from each other.
    """
    last = F.lit(2**63 - 1)
    texts = documents.select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    texts = texts.select("id", "text", F.coalesce("id", last).alias("doc"), F.crc32("text").alias("code"))
    blocks = _blocks(texts.select("text", *ROW), words)
    shared = blocks.groupBy("part").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), (F.min("block") != F.max("block")).alias("mixed"))
    blocks = stored(blocks.join(shared.filter("low != high").select("part", "mixed"), "part"))
    owned = blocks.join(blocks.groupBy("part", "block").agg(F.min("doc").alias("owner")), ["part", "block"])

    open = stored(_ranges_by_row(owned.filter("doc = owner AND mixed"), "open"))
    windows = stored(_open_windows(_joined(texts.select("text", *ROW), open, others=False), words))
    firsts = windows.groupBy("part", "window").agg(F.min("doc").alias("owner"))
    late = windows.join(firsts, ["part", "window"]).filter("owner < doc").select(*ROW, "first", F.col("first").alias("last"))
    covered = stored(_ranges_by_row(owned.filter("owner < doc").select(*ROW, "first", "last").unionByName(late), "covered"))
    return _cut(_joined(texts, covered, others=True), words).withColumnRenamed("id", id)
