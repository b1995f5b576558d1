"""Two-way exchanges between documents and the hashes of their words or passages.

Documents are grouped into *shelves*: ranges of ``doc_id`` that fit in one task's memory. Hashes are
dealt to *parts*. A shelf sends each distinct hash once, whatever number of its documents hold it, so
a passage found in a third of all documents gives a part one entry for each shelf, not one for each
document. A part answers the shelves, which find the places of a hash again in their own documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text on one shelf, and so one or two million words.
SHELF_CHARS = 10_000_000
#: A null ``doc_id`` is handled as this number and sorts before all others.
NO_ID = -(2**63)


def first_row_per_id(docs: DataFrame) -> DataFrame:
    """The table with every ``doc_id``, null too, in one row.

    A ``doc_id`` names one document. Where a table repeats one, the row with the smallest text stands for all of
    them (a null text only if all are null). The table is regrouped only if a repeat exists.
    """
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    rows = F.min_by(F.struct(*docs.columns), F.struct(F.col("text").isNull(), "text"))
    return docs.groupBy(F.col("doc_id").alias("_id")).agg(rows.alias("_row")).select("_row.*")


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of each document, as ``first_row_per_id`` has it; a null id becomes ``NO_ID``."""
    docs = first_row_per_id(docs.select("doc_id", "text"))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")


def real_id(column: str = "doc_id") -> Column:
    """The id as the input had it."""
    return F.when(F.col(column) != F.lit(NO_ID), F.col(column)).alias(column)


def full_shelves(docs: DataFrame) -> int:
    """How many shelves the texts fill. This follows from the texts alone, not from the session's settings."""
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(chars // SHELF_CHARS) + 1


def shelve(docs: DataFrame, full: int | None = None) -> tuple[DataFrame, int]:
    """Add ``shelf``, which grows with ``doc_id``, and say how many shelves there are.

    There are as many as the texts fill (``full``, counted if not given), or one for each shuffle partition if that is more.
    """
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), full or full_shelves(docs))
    shares = F.array(*[F.lit(i / n) for i in range(1, n)]) if n > 1 else F.array(F.lit(1.0))
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 10 * n + 1000).alias("cuts")).first().cuts or []
    cuts = F.lit(sorted(cuts) or [0])
    jumps = F.lit([2**k for k in range(n.bit_length(), -1, -1)])

    def jump(at: Column, step: Column) -> Column:
        """Binary search for the number of cuts below the id."""
        return F.when(F.get(cuts, at + step - 1) < F.col("doc_id"), at + step).otherwise(at)

    return docs.withColumn("shelf", F.aggregate(jumps, F.lit(0), jump)), n


def deal(keys: np.ndarray, parts: int, bits: int = 64) -> Iterator[tuple[int, slice]]:
    """The run of sorted hashes of ``bits`` bits that belongs to each part, parts without any left out."""
    part = ((keys >> np.uint64(bits - 32)) * np.uint64(parts)) >> np.uint64(32)
    edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    for k in np.flatnonzero(np.diff(edges)):
        yield int(k), slice(int(edges[k]), int(edges[k + 1]))


def pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit numbers as their differences, byte plane by byte plane.

    The high planes hold little but zeros, which the compression of shuffle files takes out.
    """
    return to_planes(np.diff(keys, prepend=np.uint64(0)))


def unpack(blob: bytes) -> np.ndarray:
    return np.cumsum(from_planes(blob, np.uint64), dtype=np.uint64)


def to_planes(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(blob: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(blob, dtype=np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def unpack_all(blobs: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of several packed rows, and where each row's begin (and the end)."""
    arrays = [unpack(b) for b in blobs]
    edges = np.zeros(len(arrays) + 1, dtype=np.int64)
    np.cumsum([len(a) for a in arrays], out=edges[1:])
    return np.concatenate([np.zeros(0, np.uint64), *arrays]), edges
