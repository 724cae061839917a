"""Corpus jobs over a folder of landed tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (
    bpe,
    chat,
    codes,
    contamination,
    lines,
    personal,
    quality,
    secrets,
    sharding,
    similarity,
    toxicity,
    whitening,
)
from courtside.session import cut_lineage


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of 5-word shingles and the group of near copies it belongs to."""
    return similarity.similar_documents(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words inside benchmark passages, and a digest of the items they come from."""
    hits = contamination.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return hits.select(
        "doc_id", "n_words", contamination.hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "spans")


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document's line counts and a digest of the text left once widely shared lines are dropped."""
    kept = lines.without_repeated_lines(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    return found.select(
        "doc_id", *(F.size(_of_kinds(k)).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(_listed(_of_kinds(*kinds)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every document's credentials: assigned values, access keys, long hexadecimal strings and other tokens."""
    return _span_report(secrets.find_secrets(_table(spark, root, "documents")), ("assign", "access", "hex"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: addresses, card and phone numbers, and what the classifier adds."""
    return _span_report(personal.find_personal_data(_table(spark, root, "documents")), ("email", "ip", "card", "phone"))


def token_digests(tokens: DataFrame, *more: str) -> DataFrame:
    """Number of ids, and digests of the ids as text and of the bytes that they decode to; ``more`` names other columns to keep."""
    decoded = bpe.decode_ids(tokens)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *more)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    return token_digests(bpe.encode_texts(_table(spark, root, "documents")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word statistics and whether the quality rules keep it."""
    docs = _table(spark, root, "documents")
    model = quality.train_line_model(docs, _table(spark, root, "labels"))
    return quality.judge_documents(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Conversations formatted as training windows, and what can be read back from them."""
    return chat.read_back(chat.chat_windows(turns))


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot, with equal texts together and row counts even."""
    placed = sharding.balanced_shards(_table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out of training to measure it."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scorer = toxicity.train_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, scorer).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the four strongest principal components, in standard deviations."""
    return whitening.whitened_components(_table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's code of 16 bytes and its error, also summed over the embeddings with its label."""
    coded, books = codes.vector_codes(_table(spark, root, "embeddings"), keep=("label",))
    coded = cut_lineage(coded)
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
