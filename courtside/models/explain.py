"""What each feature contributed to a tree ensemble's score, as Shapley values.

A feature that isn't known yet sends a row down both sides of its splits, each
weighted by the training rows that went there. Under that rule a leaf's share
of the score is a product with one factor for each feature on its path: 1 or 0
for a known feature, the share of training rows for an unknown one. A feature's
Shapley value is then the integral of that product without it, over the chance
that the others are known. The integrand is a polynomial, which a few
quadrature points integrate exactly, so no subsets are enumerated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import scratch_path

BLOCK = 500_000
"""Rows are worked on in blocks of about this many leaf and feature pairs."""
ROWS_PER_TASK = 2_000
"""A row meets every leaf of the ensemble, which takes milliseconds, so even a table of few bytes is dealt over many tasks."""


@dataclass(frozen=True)
class Leaves:
    """All leaves of an ensemble; row l, column k is the k-th feature on the path to leaf l.

    The leaf is reached by values above ``low`` and up to ``high``. ``share`` is the
    part of the training rows that the feature's splits let through. Short paths are
    filled up with feature 0, a full share and no bounds, which changes nothing.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    value: np.ndarray

    @property
    def base(self) -> float:
        """The score with no feature known."""
        return float((self.value * self.share.prod(1)).sum())

    def explain(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the rows of ``x``, and each feature's contribution to them."""
        leaves, depth = self.feature.shape
        at, weight = np.polynomial.legendre.leggauss(depth // 2 + 1)
        # The steps of the paths come first, so that whole layers of leaves and rows are multiplied at once.
        feature, low, high, share = self.feature.T, self.low.T[..., None], self.high.T[..., None], self.share.T[..., None]
        owned = [np.flatnonzero(feature.ravel() == f) for f in range(x.shape[1])]
        scores, parts = np.empty(len(x)), np.empty(x.shape)
        step = max(2, BLOCK // (leaves * depth))
        for k in range(0, len(x), step):
            # Equal rows get equal results wherever they stand: sums run leaf by leaf, which numpy does for two rows or more.
            block = x[k : k + step]
            size = len(block)
            seen = (block if size > 1 else np.repeat(block, 2, 0)).T[feature]
            # As in the trees, a value that isn't a number goes to the right.
            met = (~(seen <= low) & ((seen <= high) | np.isinf(high))).astype(float)
            gain, others = met - share, np.zeros_like(met)
            for q, w in zip((at + 1) / 2, weight / 2, strict=True):
                factor = share + gain * q
                after = np.ones_like(factor)
                for d in range(depth - 1, 0, -1):
                    np.multiply(after[d], factor[d], out=after[d - 1])
                before = np.full_like(factor[0], w)
                for d in range(depth):
                    others[d] += before * after[d]
                    before *= factor[d]
            scores[k : k + step] = (self.value[:, None] * met.prod(0)).sum(0)[:size]
            shares = (gain * others * self.value[:, None]).reshape(leaves * depth, -1)
            parts[k : k + step] = np.stack([shares[own].sum(0)[:size] for own in owned], 1)
        return scores, parts


def paths(nodes: dict[int, tuple], scale: float) -> list[tuple[dict[int, list[float]], float]]:
    """For each leaf of a tree, (low, high, share) by feature, and its value times ``scale``.

    ``nodes`` maps a node's id to (prediction, training rows, left child, right child, feature, threshold).
    """
    found, open_ = [], [(0, {})]
    while open_:
        node, path = open_.pop()
        prediction, rows, left, right, feature, threshold = nodes[node]
        if left < 0:
            found.append((path, prediction * scale))
            continue
        low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
        for child, bounds in ((left, (low, min(high, threshold))), (right, (max(low, threshold), high))):
            open_.append((child, path | {feature: [*bounds, share * nodes[child][1] / rows]}))
    return found


def boosted_leaves(model: GBTClassificationModel) -> Leaves:
    """The leaves of boosted trees, scaled so that their sum is a row's log-odds.

    The trees are read from the saved model, which lists their nodes; their number
    is bounded by the model's rounds and depth. Splits on categories are refused.
    """
    spark = SparkSession.getActiveSession()
    place = scratch_path(spark, "trees")
    model.write().save(place)
    node = F.col("nodeData")
    split = node["split"]
    saved = spark.read.parquet(f"{place}/data").select(
        "treeID", node["id"], node["prediction"], node["rawCount"], node["leftChild"], node["rightChild"],
        split["featureIndex"], F.get(split["leftCategoriesOrThreshold"], F.lit(0)), split["numCategories"])
    trees: dict[int, dict[int, tuple]] = {}
    for tree, name, *values, categories in saved.collect():
        if categories >= 0:
            raise ValueError("splits on categories can't be explained")
        trees.setdefault(tree, {})[name] = tuple(values)
    # A boosted classifier's probability is that of twice its trees' sum.
    found = [leaf for tree, nodes in trees.items() for leaf in paths(nodes, 2 * model.treeWeights[tree])]
    depth = max(1, *(len(path) for path, _ in found))
    feature = np.zeros((len(found), depth), np.int64)
    bounds = np.tile(np.array([-np.inf, np.inf, 1.0]), (len(found), depth, 1))
    for row, (path, _) in enumerate(found):
        feature[row, : len(path)] = list(path)
        bounds[row, : len(path)] = np.reshape(list(path.values()), (-1, 3))
    return Leaves(feature, bounds[..., 0], bounds[..., 1], bounds[..., 2], np.array([value for _, value in found]))


def contributions(rows: DataFrame, keep: list[str], features: list[str], leaves: Leaves) -> DataFrame:
    """``keep``, ``score`` and ``contributions`` (one for each of ``features``) of every row."""
    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in features], 1).astype(float)
                scores, parts = leaves.explain(x)
                cuts = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(features))
                new = [pa.array(scores), pa.ListArray.from_arrays(cuts, pa.array(parts.ravel()))]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *new], [*keep, "score", "contributions"])

    dealt = rows.select(*keep, *features).repartition(1 + rows.count() // ROWS_PER_TASK)
    return dealt.mapInArrow(explain, f"{kinds}, score double, contributions array<double>")


def by_feature(explained: DataFrame, keep: list[str], features: list[str], base: float) -> DataFrame:
    """A row for each feature, ranked by absolute contribution, then name."""
    named = F.arrays_zip(F.array(*[F.lit(f) for f in features]).alias("feature"), F.col("contributions").alias("contribution"))
    ordered = F.array_sort(F.transform(named, lambda c: F.struct(
        (-F.abs(c["contribution"])).alias("size"), c["feature"].alias("feature"), c["contribution"].alias("contribution"))))
    return explained.select(*keep, "score", F.posexplode(ordered).alias("place", "part")).select(
        *keep, "part.feature", "score", F.lit(base).alias("base_value"), "part.contribution", (F.col("place") + 1).alias("importance_rank"))
