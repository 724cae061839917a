"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, limit: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(label, text) of at most ``limit`` rows labelled 0 or 1, those with the smallest hashes of their ids."""
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("__id"), "__id", "label").limit(limit))
    return (
        docs.select(F.col(id_col).alias("__id"), F.col(text_col).cast("string").alias("text"))
        .join(F.broadcast(chosen), "__id").select("label", "text"))
