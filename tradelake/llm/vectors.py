"""Embedding columns as binary rows, for searches that score blocks of vectors in numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    usable = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, usable), F.lit(False))


def matrix(column: pa.ListArray) -> np.ndarray:
    """An Arrow list column of equally long vectors as rows of doubles."""
    lengths = np.diff(column.offsets.to_numpy())
    if len(set(lengths.tolist())) > 1:
        raise ValueError("vectors differ in length")
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def packed(rows: np.ndarray) -> pa.Array:
    """Rows of a matrix as binary values."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary())


def unpacked(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """The matrix whose rows ``packed`` made."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def per_batch(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """``df`` with every Arrow batch that has rows put through ``work``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield work(batch)

    return df.mapInArrow(run, schema)


def best(queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ``k`` highest scores of each query, ties to smaller ids, and their ranks from 1."""
    order = np.lexsort((ids, -scores, queries))
    sorted_queries = queries[order]
    first = np.searchsorted(sorted_queries, sorted_queries)
    rank = np.arange(len(order)) - first + 1
    return order[rank <= k], rank[rank <= k]
