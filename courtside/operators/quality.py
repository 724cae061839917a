"""Table profiling: missing values, duplicates, ranges and interquartile outliers.

Every statistic of every column comes out of one wide aggregate (a single
scan with map-side partial aggregation). Outlier counts need the fences
first, so they take a second scan with the fences inlined as literals: the
fences are one row per column, the only thing that reaches the driver.
Quartiles are exact by default (linear interpolation between order
statistics, from counts per value); ``exact=False`` takes cheaper approximate ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.ordering import exact_quantiles


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns (not boolean, not timestamp)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.FloatType | T.DoubleType)


def is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return c.isNull() | F.isnan(c) if floating(df, name) else c.isNull()


def present(df: DataFrame, name: str) -> Column:
    """The value when it is neither null nor NaN, else null."""
    return F.when(~is_missing(df, name), F.col(name).cast("double"))


def fences(df: DataFrame, cols: list[str], exact: bool = True, accuracy: int = 10000,
           values: dict[str, Column] | None = None) -> dict[str, tuple[float, float, float, float] | None]:
    """Per column (q1, q3, lower, upper) over non-missing values; None if empty."""
    values = values or {c: present(df, c) for c in cols}
    if not cols:
        return {}
    quartiles = [0.25, 0.75]
    if exact:
        row = exact_quantiles(df, {c: values[c] for c in cols}, quartiles)
    else:
        row = df.agg(*[F.percentile_approx(values[c], quartiles, accuracy).alias(c) for c in cols]).first()
    out = {}
    for c in cols:
        q = row[c]
        if q is None or q[0] is None:
            out[c] = None
            continue
        q1, q3 = float(q[0]), float(q[1])
        iqr = q3 - q1
        out[c] = (q1, q3, q1 - 1.5 * iqr, q3 + 1.5 * iqr)
    return out


def outside(x: Column, lo: float, hi: float) -> Column:
    return (x < F.lit(lo)) | (x > F.lit(hi))


def _long(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*structs)))


def column_profile(df: DataFrame, exact: bool = True, columns: list[str] | None = None) -> DataFrame:
    """One row per column: type, missing count and share, and for numeric
    columns min, max, mean, sample std, IQR fences and outliers."""
    columns = columns or df.columns
    num = [c for c in numeric_columns(df) if c in columns]
    bounds = fences(df, num, exact)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(is_missing(df, c)).alias(f"m{i}"))
        if c in num:
            x = present(df, c)
            aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.avg(x).alias(f"mu{i}"),
                     F.stddev_samp(x).alias(f"sd{i}")]
            b = bounds[c]
            count = F.count_if(outside(x, b[2], b[3])) if b else F.lit(0).cast("long")
            aggs.append(count.alias(f"o{i}"))
    wide = df.agg(*aggs)
    rows = F.col("_rows")
    structs = []
    null_d = F.lit(None).cast("double")
    for i, c in enumerate(columns):
        numeric = c in num
        b = bounds.get(c)
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            rows.alias("dataset_rows"),
            F.lit(len(df.columns)).alias("dataset_columns"),
            F.col(f"m{i}").alias("missing"),
            F.try_divide(100 * F.col(f"m{i}"), rows).alias("missing_pct"),
            (F.col(f"lo{i}") if numeric else null_d).alias("min"),
            (F.col(f"hi{i}") if numeric else null_d).alias("max"),
            (F.col(f"mu{i}") if numeric else null_d).alias("mean"),
            (F.col(f"sd{i}") if numeric else null_d).alias("std"),
            (F.lit(b[2]) if numeric and b else null_d).alias("lower"),
            (F.lit(b[3]) if numeric and b else null_d).alias("upper"),
            (F.col(f"o{i}") if numeric else F.lit(None).cast("long")).alias("outliers"),
            (F.try_divide(100 * F.col(f"o{i}"), rows) if numeric else null_d).alias("outlier_pct"),
        ))
    return _long(wide, structs)


def missing_values(df: DataFrame) -> DataFrame:
    """Columns with any missing value (null, or NaN in floating columns)."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(df.columns)]
    long = wide.select("_rows", F.inline(F.array(*structs))).where(F.col("missing") > 0)
    total = F.sum("missing").over(_whole())
    affected = F.count(F.lit(1)).over(_whole())
    return long.select(
        "column_name", "missing", F.try_divide(100 * F.col("missing"), F.col("_rows")).alias("missing_pct"),
        total.alias("total_missing"), affected.cast("int").alias("columns_affected"),
    )


def _whole() -> Window:
    # Applied to a table of one row per profiled column: a bounded window.
    return Window.partitionBy(F.lit(0))


GROUPED_ROWS = 250_000
"""Whole rows are grouped in parts of about this many, so that a task's memory doesn't grow with the table."""


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, and rows that repeat an earlier row exactly (nulls equal)."""
    out = None
    for name, df in tables.items():
        parts = 1 + df.count() // GROUPED_ROWS
        counted = df.repartition(parts, *df.columns).groupBy(*df.columns).count().agg(
            F.sum("count").alias("rows"), F.count(F.lit(1)).alias("_distinct")
        )
        part = counted.select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            (F.coalesce(F.col("rows"), F.lit(0)) - F.col("_distinct")).cast("long").alias("duplicates"),
        ).withColumn(
            "duplicate_pct",
            F.when(F.col("rows") > 0, 100 * F.col("duplicates") / F.col("rows")).otherwise(F.lit(0.0)),
        )
        out = part if out is None else out.unionByName(part)
    return out


def iqr_outliers(df: DataFrame, exact: bool = True, only_with_outliers: bool = True) -> DataFrame:
    """Per numeric column: fences from quartiles of non-null values, outlier
    count and share of all rows."""
    num = numeric_columns(df)
    bounds = fences(df, num, exact)
    live = [c for c in num if bounds[c]]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.count_if(outside(present(df, c), bounds[c][2], bounds[c][3])).alias(f"o{i}") for i, c in enumerate(live)
    ])
    structs = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"o{i}").alias("outliers"),
            F.lit(bounds[c][0]).alias("q1"), F.lit(bounds[c][1]).alias("q3"),
            F.lit(bounds[c][2]).alias("lower"), F.lit(bounds[c][3]).alias("upper"),
        )
        for i, c in enumerate(live)
    ]
    long = wide.select("_rows", F.inline(F.array(*structs)))
    if only_with_outliers:
        long = long.where(F.col("outliers") > 0)
    return long.withColumn("outlier_pct", F.try_divide(100 * F.col("outliers"), F.col("_rows"))).drop("_rows")


def value_ranges(df: DataFrame) -> DataFrame:
    num = numeric_columns(df)
    aggs = []
    for i, c in enumerate(num):
        x = present(df, c)
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.avg(x).alias(f"mu{i}"), F.stddev_samp(x).alias(f"sd{i}")]
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
                 F.col(f"mu{i}").alias("mean"), F.col(f"sd{i}").alias("std"))
        for i, c in enumerate(num)
    ]
    return _long(wide, structs)
