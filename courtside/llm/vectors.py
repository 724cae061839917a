"""Embedding vectors on an integer grid, and sums over them that tasks prepare."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 256
"""Grid steps per unit: entry c becomes floor(STEPS * c)."""


def grid_vectors(table: DataFrame, vector_col: str, name: str = "x", steps: int = STEPS) -> tuple[DataFrame, int]:
    """``table`` with its vectors as whole numbers in column ``name``, and their length.

    Rows without a vector go, and so do vectors that are empty, hold null, NaN
    or infinite entries, or have another length than most. Entries beyond 64 bits
    become the nearest number that fits.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    sound = table.where(vector.isNotNull() & finite & (F.size(vector) > 0))
    lengths = sound.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    grid = F.transform(vector, lambda c: F.floor(c.cast("double") * steps))
    return sound.where(F.size(vector) == length).withColumn(name, grid), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A column of whole vectors as one array, a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, length)


def summed(vectors: DataFrame, column: str, length: int, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...],
           kind: str = "long") -> np.ndarray:
    """The sum over all rows of what ``part`` returns for a block of vectors.

    Every task adds up its own blocks; Spark adds up the tasks, place by place,
    so the driver gets as many numbers as ``shape`` holds, however many rows there are.
    """
    dtype = np.int64 if kind == "long" else np.float64

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            if batch.num_rows:
                total += part(matrix(batch.column(0), length))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["place", "value"])

    rows = vectors.select(column).mapInArrow(totals, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(shape, dtype)
    for place, value in rows.collect():  # one row per place at most
        out.flat[place] = value
    return out
