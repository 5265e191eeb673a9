"""Find and cut passages of evaluation benchmarks from training documents.

Every task turns its documents into sequences of word numbers and builds an FM-index over them. The windows of
all benchmark items are searched in that index at once, and the occurrences are merged into spans. Words that no
item contains split the sequences: no window can reach across them, so they are not indexed. No documents move.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.fm_index import FMIndex
from furrow.llm.frames import add_columns
from furrow.llm.words import ALPHANUMERIC, Texts, text_pieces, words_of

#: Consecutive words of an item that count as a leak.
WINDOW_WORDS = 10
#: Benchmark text sent to the tasks at once; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 32 << 20
#: Indexed words that one index holds at most, unless a single piece of text has more.
INDEX_WORDS = 1 << 19
#: Text bytes that wait for one index at most.
INDEX_BYTES = 8 << 20


class Phrases(NamedTuple):
    """Windows of a block of items: word numbers by window length, and the items that contain each window."""

    vocabulary: np.ndarray
    windows: dict[int, np.ndarray]
    items: dict[int, list[np.ndarray]]
    names: np.ndarray


def phrases_of(names: list[str | None], texts: list[str | None], size: int = WINDOW_WORDS) -> Phrases:
    """Number the words of the items and list their distinct windows; an item of fewer words is one window."""
    words = [words_of(p, ALPHANUMERIC) for p in text_pieces(pa.array(texts, pa.string()))]
    rows = [w.hashes[w.rows[i] : w.rows[i + 1]] for w in words for i in range(len(w.rows) - 1)]
    vocabulary = np.unique(np.concatenate(rows)) if rows else np.zeros(0, np.uint64)
    owners: dict[int, dict[tuple[int, ...], set[int]]] = {}
    for item, row in enumerate(rows):
        numbers = (np.searchsorted(vocabulary, row) + 2).tolist()
        length = min(size, len(numbers))
        for k in range(len(numbers) - length + 1 if length else 0):
            owners.setdefault(length, {}).setdefault(tuple(numbers[k : k + length]), set()).add(item)
    windows = {n: np.array(list(found), dtype=np.int64) for n, found in owners.items()}
    items = {n: [np.array(sorted(x)) for x in found.values()] for n, found in owners.items()}
    return Phrases(vocabulary, windows, items, np.array(names, dtype=object))


#: Words of a document, spans of benchmark passages in it, ids of the items found.
Found = tuple[int, list[dict[str, int]], list[str]]


class _Shard:
    """Documents that wait for a common index, and what was found in them."""

    def __init__(self, phrases: Phrases):
        self.phrases = phrases
        self.shortest = min(phrases.windows, default=1)
        self.clear()

    def clear(self) -> None:
        self.symbols: list[np.ndarray] = []
        self.words: list[tuple[Texts, np.ndarray, np.ndarray, np.ndarray]] = []
        self.at: list[np.ndarray] = []
        self.bytes = self.indexed = 0

    def add(self, texts: Texts) -> None:
        words = words_of(texts, ALPHANUMERIC)
        vocabulary = self.phrases.vocabulary
        number = np.zeros(len(words.hashes), dtype=np.int64)
        if len(vocabulary):
            spot = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            number = np.where(vocabulary[spot] == words.hashes, spot + 2, 0)
        # Runs of known words within a document that are long enough for a window.
        known = number > 0
        breaks = np.zeros(len(number) + 1, dtype=bool)
        breaks[words.rows] = True
        begin = known.copy()
        begin[1:] &= ~known[:-1] | breaks[1:-1]
        end = known.copy()
        end[:-1] &= ~known[1:] | breaks[1:-1]
        first, last = np.flatnonzero(begin), np.flatnonzero(end) + 1
        long = last - first >= self.shortest
        first, last = first[long], last[long]
        lengths = last - first + 1
        where = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(first, lengths)
        tail = np.cumsum(lengths) - 1
        symbols = number[np.minimum(where, len(number) - 1)] if len(number) else where
        symbols[tail] = 1
        self.at.append(where)
        self.symbols.append(symbols)
        self.words.append((texts, words.start, words.end, words.rows))
        self.bytes += len(texts.data)
        self.indexed += len(symbols)

    def full(self) -> bool:
        return self.indexed >= INDEX_WORDS or self.bytes >= INDEX_BYTES

    def results(self) -> list[Found]:
        """What each document holds, in order."""
        hits: dict[int, list[tuple[np.ndarray, int, np.ndarray]]] = {}
        if self.indexed:
            index = FMIndex(np.concatenate(self.symbols))
            starts = np.cumsum([0] + [len(s) for s in self.symbols])
            for length, windows in self.phrases.windows.items():
                position, phrase = index.locate(*index.search(windows))
                piece = np.searchsorted(starts, position, side="right") - 1
                for p in np.unique(piece).tolist():
                    here = np.flatnonzero(piece == p)
                    hits.setdefault(p, []).append((self.at[p][position[here] - starts[p]], length, phrase[here]))
        out = []
        for p, (texts, start, end, rows) in enumerate(self.words):
            found: list[Found] = [(int(n), [], []) for n in np.diff(rows)]
            if p in hits:
                change = np.zeros(len(start) + 1, dtype=np.int64)
                items: dict[int, set[int]] = {}
                for word, length, phrase in hits[p]:
                    np.add.at(change, word, 1)
                    np.add.at(change, word + length, -1)
                    document = np.searchsorted(rows, word, side="right") - 1
                    for d, f in set(zip(document.tolist(), phrase.tolist(), strict=True)):
                        items.setdefault(d, set()).update(self.phrases.items[length][f].tolist())
                hit = np.cumsum(change[:-1]) > 0
                for d, which in items.items():
                    names = {self.phrases.names[i] for i in which} - {None}
                    low, high = int(rows[d]), int(rows[d + 1])
                    text = texts.data[texts.bounds[d] : texts.bounds[d + 1]]
                    spans = _spans(text, start[low:high] - texts.bounds[d], end[low:high] - texts.bounds[d], hit[low:high])
                    found[d] = (high - low, spans, sorted(names))
            out += found
        self.clear()
        return out


def _spans(text: np.ndarray, start: np.ndarray, end: np.ndarray, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words, as word numbers and as code point offsets."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
    points = np.cumsum(text & 0xC0 != 0x80)
    return [
        {"start": int(points[start[a]]) - 1, "end": int(points[end[b - 1] - 1]), "first_word": int(a), "end_word": int(b)}
        for a, b in zip(edges[::2], edges[1::2], strict=True)
    ]


def _merged(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Join spans that overlap or follow each other without a word between."""
    out: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda s: s["first_word"]):
        if out and span["first_word"] <= out[-1]["end_word"]:
            if span["end_word"] > out[-1]["end_word"]:
                out[-1] = out[-1] | {"end": span["end"], "end_word": span["end_word"]}
        else:
            out.append(span)
    return out


def _search(column: pa.Array, phrases: Phrases) -> list[Found]:
    shard, rows = _Shard(phrases), []
    for texts in text_pieces(column):
        shard.add(texts)
        if shard.full():
            rows += shard.results()
    return rows + shard.results()


_PARTS = ["start", "end", "first_word", "end_word"]
_FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField(p, T.IntegerType()) for p in _PARTS]))),
    T.StructField("items", T.ArrayType(T.StringType())),
]
_ARROW_SPANS = pa.list_(pa.struct([(p, pa.int32()) for p in _PARTS]))


def mark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``documents`` with the benchmark passages that each contains.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``spans`` (merged occurrences, as code
    point offsets and word numbers with the end left out) and ``items`` (ids of the items found, as text, sorted). Words are runs of
    letters, digits and characters beyond ASCII, compared without regard to the case of A-Z. A null or empty text
    has no words and no hits. An item without words is never found; one without an id is found but not listed.
    Repeated items count once. Of a benchmark larger than ``block_bytes`` each block is searched in turn.
    """
    items = benchmark.select(F.col(item).cast("string").alias("name"), F.coalesce(item_text, F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    found = documents
    for k in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == k).collect()
        phrases = phrases_of([r.name for r in part], [r.text for r in part], window)
        shared = documents.sparkSession.sparkContext.broadcast(tuple(phrases))

        def search(column: pa.Array, *earlier: pa.Array, shared=shared) -> list[pa.Array]:
            rows = _search(column, Phrases(*shared.value))
            if earlier:
                spans, names = (x.to_pylist() for x in earlier)
                rows = [
                    (n, _merged([*old, *new]), sorted({*before, *now}))
                    for (n, new, now), old, before in zip(rows, spans, names, strict=True)
                ]
            return [
                pa.array([n for n, _, _ in rows], pa.int64()),
                pa.array([sum(s["end_word"] - s["first_word"] for s in spans) for _, spans, _ in rows], pa.int64()),
                pa.array([spans for _, spans, _ in rows], _ARROW_SPANS),
                pa.array([names for _, _, names in rows], pa.list_(pa.string())),
            ]

        found = add_columns(found, [text, *(["spans", "items"] if k else [])], search, _FIELDS)
    return found


def cut_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``documents`` with every benchmark passage cut from ``text``; the other columns stay.

    What stood before and after a passage is joined by one space. Options are those of :func:`mark_leaks`.
    """
    names = documents.columns
    plain = documents.toDF(*(f"c{i}" for i in range(len(names))))
    column = f"c{[n.lower() for n in names].index(text.lower())}"
    cut = F.expr(
        f"""CASE WHEN size(spans) = 0 THEN {column} ELSE array_join(
            transform(sequence(0, size(spans)), i -> trim(substring({column},
                CASE WHEN i = 0 THEN 1 ELSE spans[i - 1].end + 1 END,
                CASE WHEN i = size(spans) THEN length({column}) ELSE spans[i].start END
                    - CASE WHEN i = 0 THEN 0 ELSE spans[i - 1].end END))), ' ') END"""
    )
    marked = mark_leaks(plain, benchmark, column, **options)
    return marked.withColumn(column, cut).select(*plain.columns).toDF(*names)
