"""SHA-256 digests of texts that are spread over many rows, read in order and never held whole."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Digest of the empty text.
NOTHING = hashlib.sha256().hexdigest()


def ordered_digests(pieces: DataFrame, key: str, order: list[str], piece: str, separator: str) -> DataFrame:
    """One row per ``key`` with ``sha256``, the digest of its pieces in order with ``separator`` between them.

    Spark sorts the pieces, on disk where they don't fit in memory. A key's digest is one chain, so one task reads it.
    """
    kind = pieces.schema[key].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest, names = None, None, None
        for batch in batches:
            found, names = [], batch.schema.field(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is not None and name == own:
                    digest.update(f"{separator}{text}".encode())
                    continue
                if digest is not None:
                    found.append((own, digest.hexdigest()))
                own, digest = name, hashlib.sha256(text.encode())
            yield _rows(found, names)
        if digest is not None:
            yield _rows([(own, digest.hexdigest())], names)

    ordered = pieces.repartition(key).sortWithinPartitions(key, *order).select(key, piece)
    return ordered.mapInArrow(read, f"`{key}` {kind}, sha256 string")


def _rows(found: list[tuple[object, str]], names: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], names), pa.array([d for _, d in found], pa.string())], names=["key", "sha256"])
