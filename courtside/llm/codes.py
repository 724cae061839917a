"""Vectors as short codes: each part of a vector is named by the nearest entry of its codebook.

The nearest entry is found by equal-average search. Entries are sorted by the
sum of their components. From a part's own sum the search goes outward, as a
squared gap between sums, over the number of components, is never more than the
squared distance: once it strictly exceeds the best distance, no entry further
out can be nearer or tie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.vectors import grid_vectors, matrix, summed

PARTS = 16
ENTRIES = 64
ROUNDS = 2
FAR = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Codebooks:
    """``entries[p, e]`` is entry e of part p, in grid steps."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all entries' components, in order, as comma-joined decimals."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel())).encode()).hexdigest()

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector and part, the nearest entry (of equally near ones the first) and its squared distance."""
        parts, size, width = self.entries.shape
        x = x.reshape(-1, width)
        part = np.tile(np.arange(parts), len(x) // parts)
        own = x.sum(1)
        order = np.argsort(self.entries.sum(2), axis=1, kind="stable")
        sums = np.take_along_axis(self.entries.sum(2), order, 1)
        right = np.empty(len(x), np.int64)
        for p in range(parts):
            right[p::parts] = np.searchsorted(sums[p], own[p::parts])
        left = right - 1
        best, name = np.full(len(x), FAR), np.full(len(x), size)
        rows = np.arange(len(x))
        while len(rows):
            p, down, up = part[rows], left[rows], right[rows]
            below = np.where(down >= 0, own[rows] - sums[p, down], FAR)
            above = np.where(up < size, sums[p, np.minimum(up, size - 1)] - own[rows], FAR)
            gap = np.minimum(below, above)
            open_ = gap < FAR
            open_[open_] = gap[open_] ** 2 <= width * best[rows[open_]].astype(float)
            rows, p, lower = rows[open_], p[open_], (below <= above)[open_]
            entry = order[p, np.where(lower, left[rows], right[rows])]
            apart = ((x[rows] - self.entries[p, entry]) ** 2).sum(1)
            nearer = (apart < best[rows]) | ((apart == best[rows]) & (entry < name[rows]))
            best[rows[nearer]], name[rows[nearer]] = apart[nearer], entry[nearer]
            left[rows[lower]] -= 1
            right[rows[~lower]] += 1
        return name.reshape(-1, parts), best.reshape(-1, parts)


def fit_codebooks(vectors: DataFrame, length: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                  id_col: str = "id", column: str = "x") -> Codebooks:
    """Codebooks that start as the vectors with the smallest ids and follow the mean of what they attract.

    Each round assigns all vectors and replaces every entry that attracted any by
    the floor of their mean. Rows that share an id start in the order of their
    vectors, rows without one last. With fewer vectors there are fewer entries.
    """
    if length % parts:
        raise ValueError(f"vectors of {length} entries can't be cut into {parts} equal parts")
    first = vectors.orderBy(F.col(id_col).asc_nulls_last(), column).select(column).limit(entries).collect()
    width = length // parts
    books = np.array([r[0] for r in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    place = np.arange(parts)
    for _ in range(rounds if len(first) else 0):
        fitted = Codebooks(books)

        def attracted(x: np.ndarray, fitted: Codebooks = fitted) -> np.ndarray:
            """Sums and number of the parts that each entry attracts."""
            names, _ = fitted.nearest(x)
            total = np.zeros((*fitted.entries.shape[:2], width + 1), np.int64)
            np.add.at(total, (place, names), np.concatenate([x.reshape(-1, parts, width), np.ones((len(x), parts, 1), np.int64)], 2))
            return total

        total = summed(vectors, column, length, attracted, (*books.shape[:2], width + 1))
        count = total[:, :, width:]
        books = np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)
    return Codebooks(books)


def vector_codes(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (),
                 parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Every vector's code and its squared error, and the codebooks to read codes with.

    Columns: the id, those named in ``keep``, ``codes`` (an entry's number for each
    part) and ``error``, in squared grid steps. Rows without a sound vector are
    left out (see ``grid_vectors``); repeated and null ids are answered row by row.
    """
    columns = [F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), *(F.col(c).alias(f"kept_{k}") for k, c in enumerate(keep))]
    vectors, length = grid_vectors(table.select(*columns), "vector")
    books = fit_codebooks(vectors, length or parts, parts, entries, rounds)
    passed = ["id", *(f"kept_{k}" for k in range(len(keep)))]
    kinds = [table.schema[c].dataType.simpleString() for c in (id_col, *keep)]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                names, apart = books.nearest(matrix(batch.column("x"), length))
                cuts = pa.array(np.arange(len(names) + 1, dtype=np.int32) * parts)
                new = [pa.ListArray.from_arrays(cuts, pa.array(names.ravel().astype(np.int32))), pa.array(apart.sum(1))]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in passed), *new], [*passed, "codes", "error"])

    schema = ", ".join(f"{c} {k}" for c, k in zip(passed, kinds, strict=True))
    coded = vectors.select(*passed, "x").mapInArrow(code, f"{schema}, codes array<int>, error long")
    return coded.toDF(id_col, *keep, "codes", "error"), books


def decoded_vectors(coded: DataFrame, books: Codebooks, steps: int) -> DataFrame:
    """``coded`` with column ``vector``: the entries that its codes name, back in the unit of the first vectors."""
    table = F.array(*[F.array(*[F.array(*[F.lit(float(v) / steps) for v in entry]) for entry in part]) for part in books.entries])
    return coded.withColumn("vector", F.flatten(F.transform("codes", lambda c, p: F.get(F.get(table, p), c))))
