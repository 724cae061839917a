"""Readers for the landed feeds.

Tables live under one root folder as ``<root>/<name>.parquet`` (a file or a
folder of part files). CSV landings, as the collectors wrote them, are read
with the same schemas; Spark binds CSV columns by position, so the header is
checked against the schema instead of being trusted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def landed_version(spark: SparkSession, root: str, names: tuple[str, ...]) -> int:
    """A number that changes when a file of these tables is added, removed or rewritten. No data column is read."""
    of_file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
    files = reduce(DataFrame.unionByName, [read_table(spark, root, n).select(of_file) for n in names])
    return files.distinct().agg(F.coalesce(F.bit_xor("file"), F.lit(0))).first()[0]


def read_csv_landing(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV files of one feed, e.g. per-game play-by-play files.

    ``enforceSchema=false`` makes Spark compare each file's header with the
    schema, so a file whose columns moved fails instead of shifting values.
    Unparsable rows go to ``_corrupt_record`` for a reject table.
    """
    schema = T.StructType(SCHEMAS[name].fields + [T.StructField("_corrupt_record", T.StringType())])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .csv(path)
    )


class Tables:
    """Lazy accessors for every feed under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_game_files(spark: SparkSession, path: str, name: str = "plays") -> DataFrame:
    """Per-game CSV files (one file per game, named ``<game id>.csv`` or
    ``<game id>_<kind>.csv``): a missing game id is taken from the file name."""
    df = read_csv_landing(spark, path, name)
    from_name = F.regexp_extract(F.col("_metadata.file_name"), r"^([0-9]+)", 1)
    return df.withColumn("GAME_ID", F.coalesce(F.col("GAME_ID"), F.when(from_name != "", from_name)))
