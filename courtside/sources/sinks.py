"""Writers: partitioned Parquet tables, CSV exports and JSON records.

Partitioned writes use dynamic partition overwrite, so rewriting one season
or one date replaces only that partition and a rerun gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row, one folder of part files."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").json(path)
