"""From raw documents to token ids, in stages that each write what they keep.

Quality rules drop poor documents, lines that many documents share are cut,
one document of each group of near copies stays, documents with benchmark
passages go, and the rest is encoded. Every stage but the last returns the
columns of ``documents``. Decisions name rows by a digest of their id and text,
so rows without an id, or with another row's, are judged by their own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import bpe, contamination, jobs, lines, quality, similarity
from courtside.session import scratch_path


def _keyed(docs: DataFrame) -> DataFrame:
    """With ``__row``, which only rows equal in id and text share."""
    return docs.withColumn("__row", F.xxhash64("doc_id", "text"))


def _only(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return _keyed(docs).join(rows.select("__row"), "__row", "left_semi")


def _same_columns(docs: DataFrame, new: DataFrame) -> DataFrame:
    """``new`` with the columns of ``docs``; the number of characters follows the text."""
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return new.select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    model = quality.train_line_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return _only(docs, quality.judge_documents(_keyed(docs), model, "__row").where("kept")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    # Rows without an id get one below all others, since a line stays in the largest.
    named = _keyed(docs).withColumn("__row", F.coalesce(F.col("doc_id").cast("long"), F.col("__row").bitwiseOR(F.lit(-(1 << 63)))))
    return _same_columns(docs, lines.without_repeated_lines(named, "__row"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The row with the smallest id of each group stays; one without an id only if no other has one."""
    keyed = _keyed(docs)
    groups = similarity.similar_documents(keyed, "__row").select("__row", "component_id")
    first = F.min_by("__row", F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("__row")
    stay = keyed.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(first)
    return _only(docs, stay).dropDuplicates(["__row"]).select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    hits = contamination.benchmark_hits(_keyed(docs), spark.read.parquet(f"{root}/benchmark.parquet"), "__row")
    return _only(docs, hits.where(F.size("hits") == 0)).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids, with the digests by which a reader can check them."""
    return jobs.token_digests(bpe.encode_texts(docs), "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_documents),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; each stage's output is a table in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
