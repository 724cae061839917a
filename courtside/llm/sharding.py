"""Documents dealt into shards by balanced label propagation.

Documents that share a link (by default, an equal text) should share a shard.
Every round moves them to the shards where most of their neighbours are, or to
others with room when those are full. At the end the shards are made exactly
even by moving documents without links first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.session import cut_lineage

SHARDS = 40
ROUNDS = 4
ROW_BYTES = 16
"""What a document takes in a shard besides its text."""
SPREAD = 1.25
"""Room that the shards of a link too large for one have for each of its documents, so that other links' documents fit in too."""
PARTS = 1 << 10
"""Parts that the links wishing for a shard are placed in; a large link has one nearly to itself."""


def text_link(text: Column) -> Column:
    """Equal texts have equal links; a null text has none."""
    return F.when(text.isNotNull(), F.unhex(F.md5(text.cast("binary"))))


def _redirected(parts: list[tuple[int, int, int, int]], shards: int, capacity: int) -> list[tuple[int, int, int]]:
    """(wish, part, other shard) of the parts that don't fit where they wish to be.

    ``parts`` are (wish, part, documents, how many of them are elsewhere).
    Those at home come first, then the largest. One that fits nowhere whole
    keeps its wish.
    """
    room, away = [capacity] * shards, []
    for wish, part, n, _ in sorted(parts, key=lambda p: (p[3] > 0, -p[2], p[0], p[1])):
        shard = wish
        if room[wish] < n:
            _, shard = min(((r, s) for s, r in enumerate(room) if r >= n), default=(0, wish))
        if shard != wish:
            away.append((wish, part, shard))
        room[shard] -= n
    return away


def _moved(state: DataFrame, turn: int, shards: int, capacity: int) -> DataFrame | None:
    """One round: ``state`` with the shard that each document goes to; None when all stay."""
    votes = state.where("link is not null").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    # The shards with most of a link's documents; more than one only where they would fill one.
    ballot = F.reverse(F.array_sort(F.collect_list(F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard"))))
    many = F.when(F.col("size") <= capacity, 1).otherwise(F.ceil(F.col("size") * SPREAD / capacity)).cast("int")
    wanted = votes.groupBy("link").agg(F.sum("n").alias("size"), ballot.alias("ballot")).where("size > 1").select(
        "link", F.array_sort(F.transform(F.slice("ballot", 1, many), lambda v: v["shard"])).alias("wanted"))
    wishes = state.join(wanted, "link", "left").select(
        *state.columns,
        F.when(F.array_contains("wanted", F.col("shard")), F.col("shard")).otherwise(
            F.element_at("wanted", (F.pmod(F.xxhash64("id", "size"), F.size("wanted")) + 1).cast("int"))).alias("wish"),
        F.pmod(F.xxhash64(F.lit(turn), "link"), F.lit(PARTS)).cast("int").alias("part"))
    parts = [tuple(r) for r in wishes.where("wish is not null").groupBy("wish", "part").agg(
        F.count(F.lit(1)), F.count_if(F.col("wish") != F.col("shard"))).collect()]
    away = _redirected(parts, shards, capacity)
    if not away and not any(coming for *_, coming in parts):
        return None
    others = state.sparkSession.createDataFrame(away, "wish int, part int, other int")
    return wishes.join(F.broadcast(others), ["wish", "part"], "left").select(
        *(F.coalesce("other", "wish", "shard").alias(c) if c == "shard" else F.col(c) for c in state.columns))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with ``place``, their number from 0 in the given order, without a task that holds them all."""
    dealt = cut_lineage(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("task", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    before, offsets = 0, []
    for task, n in sorted(tuple(r) for r in dealt.groupBy("task").count().collect()):
        offsets.append((task, before))
        before += n
    if not offsets:
        return dealt.drop("task")
    starts = rows.sparkSession.createDataFrame(offsets, "task int, before long")
    return dealt.join(F.broadcast(starts), "task").withColumn("place", F.col("place") + F.col("before")).drop("task", "before")


def balanced_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", link: Column | None = None,
                    shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every document; row counts of shards differ by one at most.

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``. ``link`` names what
    neighbours share; a document whose link is null has none. Links with more
    documents than a shard holds are spread over as few shards as needed.
    ``slot`` numbers a shard's documents from 0. Null texts have no bytes;
    every row gets a place of its own, with a repeated or null id too.
    """
    text = F.col(text_col).cast("string")
    state = cut_lineage(docs.select(
        F.col(id_col).cast("long").alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        (text_link(text) if link is None else link).alias("link"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(shards)).cast("int").alias("shard")))
    total = state.count()
    for turn in range(rounds):
        moved = _moved(state, turn, shards, max(1, total // shards))
        if moved is None:
            break
        state = cut_lineage(moved)

    # Shared links first, so that what doesn't fit are documents that no other needs near it.
    company = state.where("link is not null").groupBy("link").count().where("count > 1").select("link", F.lit(True).alias("shared"))
    state = state.join(company, "link", "left").withColumn("free", F.col("shared").isNull())
    placed = _numbered(state.select("id", "size", "text_crc32", "link", "shard", "free"), "shard", "free", "link", "id")
    held = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    before = [sum(held.get(t, 0) for t in range(s)) for s in range(shards)]
    gaps = [max(0, quota[s] - held.get(s, 0)) for s in range(shards)]
    ends = [sum(gaps[: s + 1]) for s in range(shards)]

    def of(values: list[int], shard: Column) -> Column:
        return F.element_at(F.array(*(F.lit(v).cast("long") for v in values)), shard + 1)

    placed = placed.withColumn("slot", F.col("place") - of(before, F.col("shard"))).drop("place")
    fits = F.col("slot") < of(quota, F.col("shard"))
    columns = ["id", "size", "text_crc32", "shard", "slot"]
    moved = _numbered(placed.where(~fits), "free", "link", "id").withColumn(
        "shard", F.size(F.filter(F.array(*(F.lit(e).cast("long") for e in ends)), lambda e: e <= F.col("place"))))
    moved = moved.withColumn("slot", F.col("place") - of([e - g for e, g in zip(ends, gaps, strict=True)], F.col("shard"))
                             + of([held.get(s, 0) for s in range(shards)], F.col("shard")))
    return placed.where(fits).select(columns).unionByName(moved.select(columns)).withColumnRenamed("id", id_col)
