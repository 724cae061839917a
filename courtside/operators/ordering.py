"""Running totals, ranks and forward fill over a global order, without funnelling
the table through one task.

A window with no partition key (or a key with a few huge groups, such as a
class label) sends every row to a single task. Here rows are range-partitioned
on (group keys, order keys) into buckets; each bucket's totals form a small
table (one row per bucket and group) whose prefix sums give every bucket its
carry-in; the final window runs inside each bucket. Equal sort keys always land
in the same bucket, so ties are never split. The bucketed table is
checkpointed to the shared checkpoint folder so the bucket of a row cannot
change between the two passes, also after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import cut_lineage


def _bucketed(df: DataFrame, part: list[str], order: list[str | Column], buckets: int | None) -> DataFrame:
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(p) for p in part] + [F.col(o) if isinstance(o, str) else o for o in order]
    return cut_lineage(df.repartitionByRange(n, *keys).withColumn("_bucket", F.spark_partition_id()))


def _with_carry(ranged: DataFrame, carry: DataFrame, part: list[str]) -> DataFrame:
    """Attach each bucket's carry-in; null group keys match each other."""
    keys = ["_bucket", *part]
    named = carry.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & ranged[k].eqNullSafe(named[f"_k_{k}"])
    return ranged.join(named, same).drop(*[f"_k_{k}" for k in keys])


def running_sums(
    df: DataFrame,
    part: list[str],
    order: list[str | Column],
    values: list[str],
    buckets: int | None = None,
) -> DataFrame:
    """Add ``<v>_cum``: the inclusive running sum of each value column within
    ``part``, in ``order`` (which should be total, or ties share a bucket but
    take an arbitrary order among themselves).
    """
    ranged = _bucketed(df, part, order, buckets)
    totals = ranged.groupBy("_bucket", *part).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        "_bucket", *part,
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_c_{v}") for v in values],
    )
    inside = (
        Window.partitionBy("_bucket", *part)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = _with_carry(ranged, carry, part)
    out = out.withColumns({f"{v}_cum": F.sum(v).over(inside) + F.col(f"_c_{v}") for v in values})
    return out.drop("_bucket", *[f"_c_{v}" for v in values])


def global_row_number(
    df: DataFrame, order: list[str | Column], part: list[str] | None = None, name: str = "row_number",
    buckets: int | None = None,
) -> DataFrame:
    """1-based row number in ``order`` (within ``part``), computed bucket by bucket."""
    out = running_sums(df.withColumn("_one", F.lit(1)), part or [], order, ["_one"], buckets)
    return out.withColumnRenamed("_one_cum", name).drop("_one")


def forward_fill(
    df: DataFrame, order: list[str | Column], values: list[str], part: list[str] | None = None,
    default: float | None = 0.0, buckets: int | None = None,
) -> DataFrame:
    """Replace nulls in ``values`` with the nearest earlier non-null value in
    ``order``, then with ``default`` before any value."""
    part = part or []
    ranged = _bucketed(df, part, order, buckets)
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    lasts = ranged.groupBy("_bucket", *part).agg(
        *[F.max_by(F.col(v), F.when(F.col(v).isNotNull(), order_struct)).alias(f"_l_{v}") for v in values]
    )
    before = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.select(
        "_bucket", *part, *[F.last(f"_l_{v}", ignorenulls=True).over(before).alias(f"_c_{v}") for v in values]
    )
    inside = (
        Window.partitionBy("_bucket", *part)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = _with_carry(ranged, carry, part)
    fill = {
        v: F.coalesce(F.last(v, ignorenulls=True).over(inside), F.col(f"_c_{v}"), F.lit(default))
        for v in values
    }
    return out.withColumns(fill).drop("_bucket", *[f"_c_{v}" for v in values])


def exact_quantiles(df: DataFrame, values: dict[str, Column], probs: list[float]) -> dict[str, list[float] | None]:
    """Quantiles of the non-null values, interpolated between neighbours in order; None for a column without any.

    Rows are counted per column and value, and running totals of the counts
    give every value its ranks, so no task holds a whole column.
    """
    if not values:
        return {}
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), v.cast("double").alias("value")) for c, v in values.items()])))
    counts = long.where("value is not null").groupBy("name", "value").agg(F.count(F.lit(1)).alias("rows"))
    ranked = running_sums(counts, ["name"], ["value"], ["rows"])
    totals = ranked.groupBy("name").agg(F.max("rows_cum").alias("n"))
    places = [F.lit(p) * (F.col("n") - 1) for p in probs]
    near = [f(place) for place in places for f in (F.floor, F.ceil)]
    found = ranked.join(totals, "name").groupBy("name", "n").agg(
        F.array(*[F.min(F.when(F.col("rows_cum") > k, F.col("value"))) for k in near]).alias("near"))
    out: dict[str, list[float] | None] = dict.fromkeys(values)
    for name, n, near_values in found.collect():  # one row per column
        out[name] = []
        for p, low, high in zip(probs, near_values[::2], near_values[1::2], strict=True):
            part = p * (n - 1) % 1
            out[name].append(low if low == high else (1 - part) * low + part * high)
    return out
