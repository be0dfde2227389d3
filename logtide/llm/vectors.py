"""Vectors as whole numbers, so that sums and distances are exact and do not depend on the order of rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Larger components count as this, which keeps every squared distance within 64 bits.
MAX_COMPONENT = 1 << 27


def whole_vectors(df: DataFrame, dims: int, vector: str = "embedding") -> DataFrame:
    """The rows whose vector has ``dims`` components, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where((F.size(vector) == dims) & finite)


def scaled(vectors: pa.Array, factor: int) -> np.ndarray:
    """One row for each vector: its components times ``factor``, rounded down."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(factor * values), -MAX_COMPONENT, MAX_COMPONENT).astype(np.int64).reshape(len(vectors), -1)


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two tables of whole numbers."""
    largest = max(int(np.abs(x).max(initial=0)), int(np.abs(centres).max(initial=0)))
    if x.shape[1] * (2 * largest) ** 2 < 1 << 53:  # exact in floating point, which is faster
        p, q = x.astype(np.float64), centres.astype(np.float64)
        return ((p * p).sum(1)[:, None] - 2 * (p @ q.T) + (q * q).sum(1)).astype(np.int64)
    return np.stack([((x - centre) ** 2).sum(1) for centre in centres], axis=1)


def summed(df: DataFrame, column: str) -> np.ndarray:
    """The sum of equally long arrays, place by place; empty for a table without rows."""
    places = df.select(F.posexplode(column).alias("at", "value")).groupBy("at").agg(F.sum("value").alias("sum"))
    return np.array([r["sum"] for r in places.orderBy("at").collect()])


def summed_by_task(df: DataFrame, total: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of what ``total`` gives for a batch: each task adds up its own and returns one row."""
    def run(batches):
        parts = [None]
        for batch in batches:
            if batch.num_rows:
                found = total(batch).ravel()
                parts[0] = found if parts[0] is None else parts[0] + found
        if parts[0] is not None:
            yield pa.RecordBatch.from_arrays([pa.array([parts[0]])], names=["sums"])

    return summed(df.mapInArrow(run, f"sums array<{kind}>"), "sums")
