"""Lines that many documents share, dropped from all but one of them, as keep bitmaps."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_CHARS = 40
MIN_DOCS = 5
PARTS = 32
"""Parts that a line's documents are dealt over first, so a line found everywhere is many tasks' work."""

_BLANK = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at both ends, A-Z lower-cased."""
    bare = F.btrim(line, F.lit(_BLANK))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def text_digest(text: Column) -> Column:
    """Tells texts of rows that share an id apart."""
    return F.xxhash64(text)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(id, digest, gone): for each text that loses lines, a sparse bitmap of the lost ones.

    ``gone`` maps a word number to 64 bits; bit i of word w stands for line
    64 * w + i, and words without a lost line are left out. Keys of at least
    ``min_chars`` code points in at least ``min_docs`` documents stay only in
    the largest id that holds them. Null texts have no such lines, null ids
    lose none, and rows that share an id count as one document; ``digest`` names
    the text among them that the bitmap belongs to, see ``text_digest``.

    Line hashes are range-partitioned and sorted by document and position.
    A first pass runs over parts of a key, where a document that follows a
    larger one and has enough company is settled; the few that remain of each
    key meet in a second pass.
    """
    found = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), text_digest(F.col(text_col)).alias("digest"), F.col(text_col).alias("text"))
        .select("id", "digest", F.posexplode(text_lines(F.col("text"))).alias("line", "text"))
        .select("id", "digest", "line", line_key(F.col("text")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "digest", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
        .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    )
    spread = found.repartitionByRange("h1", "part").sortWithinPartitions("h1", "h2", "part", F.desc("id"), "line")

    def pass_over(rows: DataFrame, keys: list[str], weight: Column) -> DataFrame:
        """Documents per key, and the largest; each document counts at its first line."""
        group = Window.partitionBy(*keys)
        stream = group.orderBy(F.desc("id"), "line")
        return (
            rows.withColumn("new", F.when(F.lag("id").over(stream) == F.col("id"), 0).otherwise(weight))
            .withColumn("docs", F.sum("new").over(group)).withColumn("top", F.first("id").over(stream)))

    first = pass_over(spread, ["h1", "h2", "part"], F.lit(1)).withColumn(
        "lost", (F.col("docs") >= min_docs) & (F.col("id") < F.col("top")))
    # Settled lines need no company any more: each goes on under its own document.
    first = first.select("id", "digest", "line", "h1", "h2", "lost", F.when(F.col("lost"), F.col("id")).alias("own"),
                         F.least("docs", F.lit(min_docs)).alias("many"))
    # A part with enough documents has sent on only its largest, which stands for them all.
    whole = F.when(F.col("many") >= min_docs, F.col("many")).otherwise(1)
    second = pass_over(first, ["h1", "h2", "own"], whole)
    lost = second.where(F.col("lost") | ((F.col("docs") >= min_docs) & (F.col("id") < F.col("top"))))
    return (
        lost.groupBy("id", "digest", F.floor(F.col("line") / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits"))
        .groupBy("id", "digest").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("gone"))
        .withColumnRenamed("id", id_col)
    )


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """The documents with their repeated lines cut from the text, plus ``n_lines`` and ``n_dropped``.

    Other columns stay as they are; a null text becomes an empty one.
    """
    gone = repeated_lines(docs, id_col, text_col, min_chars, min_docs)
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    lines = text_lines(F.col(text_col))

    def stays(_line: Column, i: Column) -> Column:
        bits = F.coalesce(F.element_at("__gone", F.floor(i / 64).cast("int")), F.lit(0).cast("long"))
        return F.getbit(bits, (i % 64).cast("int")) == 0

    kept = F.when(F.col("__gone").isNull(), lines).otherwise(F.filter(lines, stays))
    marked = (
        docs.withColumn("__text", text_digest(F.col(text_col)))
        .join(gone.select(F.col(id_col).alias("__id"), F.col("digest").alias("__digest"), F.col("gone").alias("__gone")),
              (F.col(id_col).cast("long") == F.col("__id")) & (F.col("__text") == F.col("__digest")), "left")
        .withColumn("__kept", kept))
    return marked.select(
        *(F.array_join("__kept", "\n").alias(c) if c == text_col else F.col(c) for c in columns),
        F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size("__kept")).cast("long").alias("n_dropped"))
