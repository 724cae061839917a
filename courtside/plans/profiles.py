"""A table's profile kept current from small summaries, one for each season.

A season's summary holds counts, extremes, moments and a quantile sketch of every
column. The whole table's profile is made of the summaries alone, so a new or
corrected season costs one pass over its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators.quality import is_missing, numeric_columns, present
from courtside.session import scratch_path
from courtside.sources.sinks import write_partitioned
from courtside.sources.tables import read_table

SKETCH_SIZE = 1000
"""Keeps a quantile's share of lower values within half a per cent."""


def summarize(rows: DataFrame, by: str = "SEASON_ID") -> DataFrame:
    """One row for each value of ``by`` and column; a single aggregate over ``rows``."""
    numeric = set(numeric_columns(rows))
    aggs, parts = [F.count(F.lit(1)).alias("dataset_rows")], []
    for k, c in enumerate(rows.columns):
        # A column without numbers has none of the figures, as one without values.
        x = present(rows, c) if c in numeric else F.lit(None).cast("double")
        named = {
            "missing": F.count_if(is_missing(rows, c)), "values": F.count(x), "min": F.min(x), "max": F.max(x), "mean": F.avg(x),
            "squares": F.var_pop(x) * F.count(x), "sketch": F.when(F.count(x) > 0, F.kll_sketch_agg_double(x, SKETCH_SIZE)),
        }
        aggs += [value.alias(f"{name}_{k}") for name, value in named.items()]
        parts.append(F.struct(F.lit(c).alias("column_name"), *[F.col(f"{name}_{k}").alias(name) for name in named]))
    return rows.groupBy(F.col(by).alias("season")).agg(*aggs).select("season", "dataset_rows", F.inline(F.array(*parts)))


def update_profile(rows: DataFrame, store: str, by: str = "SEASON_ID") -> None:
    """Save the summaries of the seasons in ``rows``; whole seasons replace what was stored of them."""
    write_partitioned(summarize(rows, by), store, ["season"])


def stored_profile(spark: SparkSession, store: str) -> DataFrame:
    """The profile of every stored season, and under 'all' that of the whole table."""
    stored = spark.read.parquet(store).withColumn("season", F.col("season").cast("string"))
    # One row a season and column.
    column = Window.partitionBy("column_name")
    mean = F.sum(F.col("mean") * F.col("values")).over(column) / F.nullif(F.sum("values").over(column), F.lit(0))
    whole = stored.withColumn("centre", mean).groupBy("column_name").agg(
        F.lit("all").alias("season"), *[F.sum(c).alias(c) for c in ("dataset_rows", "missing", "values")],
        F.min("min").alias("min"), F.max("max").alias("max"), F.first("centre").alias("mean"),
        F.sum(F.col("squares") + F.col("values") * (F.col("mean") - F.col("centre")) ** 2).alias("squares"),
        F.kll_merge_agg_double("sketch").alias("sketch"), F.count("sketch").alias("sketches"))
    whole = whole.withColumn("sketch", F.when(F.col("sketches") > 0, F.col("sketch"))).drop("sketches")
    quartiles = F.when(F.col("sketch").isNotNull(), F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, (0.25, 0.5, 0.75)))))
    return stored.unionByName(whole).withColumn("quartiles", quartiles).select(
        F.col("season").alias("SEASON_ID"), "column_name", "dataset_rows", "missing", "min", "max", "mean",
        F.when(F.col("values") > 1, F.sqrt(F.col("squares") / (F.col("values") - 1))).alias("std"),
        *[F.col("quartiles")[k].alias(q) for k, q in enumerate(("q25", "q50", "q75"))])


def season_profile_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The league list's profile per season and in whole, from saved season summaries."""
    store = store or scratch_path(spark, "profiles")
    update_profile(read_table(spark, root, "game_logs"), store)
    return stored_profile(spark, store)
