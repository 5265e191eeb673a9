"""Text quality by a linear support vector machine over naive Bayes features.

Each text is the set of its byte n-grams. An n-gram's weight starts as the log ratio of its frequencies in good and
bad texts; a hinge-loss model over indicators scaled that way is fitted by dual coordinate descent on a bounded
sample of labelled documents. Every document is then scored where it lies.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.frames import add_columns
from furrow.llm.words import Texts, text_pieces

#: Labelled documents that the model is fitted on, at most; chosen by a hash of their id.
SAMPLE_ROWS = 6000
#: N-gram lengths in bytes, and the bits of their hashed numbers.
LENGTHS = (2, 4)
BITS = 17
#: Features that tell a text's length and how much of it repeats earlier parts.
SHAPES = 64


class Model(NamedTuple):
    """Weight of each hashed n-gram, and the slope and offset that turn a margin into a probability."""

    weights: np.ndarray
    slope: float
    offset: float


def _numbers(texts: Texts) -> list[np.ndarray]:
    """Hashed n-gram number at each byte, for each length."""
    out = []
    for length in LENGTHS:
        code = np.zeros(max(len(texts.data) - length + 1, 0), dtype=np.uint32)
        for k in range(length):
            code = code * np.uint32(0x01000193) + texts.data[k : k + len(code)]
        out.append(((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int32))
    return out


class _Reader:
    """Yields the distinct features of each row of a column."""

    def __init__(self):
        self.seen = np.zeros(1 << BITS, dtype=np.int32)

    def features(self, column: pa.Array):
        for texts in text_pieces(column):
            numbers = _numbers(texts)
            for low, high in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(), strict=True):
                found = []
                for family, (length, code) in enumerate(zip(LENGTHS, numbers, strict=True)):
                    own = code[low : max(high - length + 1, low)]
                    # The last place of each number, found without sorting.
                    at = np.arange(len(own), dtype=np.int32)
                    self.seen[own] = at
                    found.append(own[self.seen[own] == at] + (family << BITS))
                size, fresh = high - low, len(found[-1]) / max(high - low, 1)
                shape = [min(size.bit_length(), 31), 32 + min(int(fresh * 32), 31)]
                found.append(np.array(shape, dtype=np.int32) + (len(LENGTHS) << BITS))
                yield np.concatenate(found)


def _margins(rows: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Weighted sums over each text's features, scaled to texts of unit norm."""
    return np.array([weights[r].sum() / np.sqrt(len(r)) for r in rows], dtype=np.float64)


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12) -> Model:
    """Fit the model to texts given as feature numbers, with labels 0 and 1.

    With one class only, or no texts, every score is that class's share after one text of each class is added.
    """
    size = (len(LENGTHS) << BITS) + SHAPES
    prior = (labels.sum() + 1) / (len(labels) + 2)
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(size, np.float32), 0.0, float(np.log(prior / (1 - prior))))
    counts = [np.ones(size), np.ones(size)]
    for row, label in zip(rows, labels, strict=True):
        counts[int(label)][row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    # Dual coordinate descent; classes weigh the same in total.
    sign = np.where(labels == 1, 1.0, -1.0)
    bound = cost * len(labels) / 2 / np.where(labels == 1, labels.sum(), (1 - labels).sum())
    scaled = [ratio[r] / np.sqrt(len(r)) for r in rows]
    square = np.array([(x * x).sum() + 1 for x in scaled])
    dual, weights, bias = np.zeros(len(rows)), np.zeros(size), 0.0
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slope = sign[i] * (weights[rows[i]] @ scaled[i] + bias) - 1
            new = min(max(dual[i] - slope / square[i], 0.0), bound[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[rows[i]] += step * scaled[i]
                bias += step
                dual[i] = new
    weights = (weights * ratio).astype(np.float32)
    margin = _margins(rows, weights) + bias

    # A logistic curve through the margins, by Newton's method.
    x, theta = np.column_stack([margin, np.ones(len(rows))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        theta = theta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2, x.T @ (labels - p) - theta * 1e-2)
    return Model(weights, float(theta[0]), float(theta[0] * bias + theta[1]))


def train(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE_ROWS) -> Model:
    """Fit a model to labelled documents.

    Labels other than 0 and 1 and null ids are left out; of several labels for an id, the smallest counts. At most
    ``sample`` rows are used, the first by a hash of their id, and only their features reach the driver.
    """
    known = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).filter("id IS NOT NULL AND label IN (0, 1)")
    known = known.groupBy("id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(known), "id")

    def read(column: pa.Array) -> list[pa.Array]:
        return [pa.array([r.astype("<i4").tobytes() for r in _Reader().features(column)], pa.binary())]

    found = add_columns(texts, ["text"], read, [T.StructField("features", T.BinaryType())])
    rows = found.select("id", "label", "features").collect()
    rows.sort(key=lambda r: (r.id, bytes(r.features)))
    return fit([np.frombuffer(r.features, "<i4") for r in rows], np.array([r.label for r in rows], dtype=np.float64))


def with_quality(documents: DataFrame, model: Model, text: str = "text", to: str = "score") -> DataFrame:
    """``documents`` with the probability that each text is good in the column ``to``; a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def score(column: pa.Array) -> list[pa.Array]:
        weights, slope, offset = shared.value
        margin = np.array([weights[r].sum() / np.sqrt(len(r)) for r in _Reader().features(column)], dtype=np.float64)
        return [pa.array(1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30))))]

    return add_columns(documents, [text], score, [T.StructField(to, T.DoubleType())])


def held_out(id: str = "doc_id") -> Column:
    """Whether a document is kept from training: every fifth, by the checksum of its id."""
    return F.crc32(F.col(id).cast("string")) % 5 == 0
