"""Dimension lookups and box-score cleanup.

The team and player dimensions are fixed-size reference tables (30 teams, a
few thousand players) that do not grow with the fact tables, so they are
broadcast to the fact-side scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normalized_name(c: str | Column) -> Column:
    """Trim, collapse inner white space to one space and lower-case; accents kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))


def team_lookup(abbreviations: DataFrame, teams: DataFrame) -> DataFrame:
    """Abbreviation (exact text) to team id and full name; null when unknown."""
    dim = teams.groupBy(F.col("abbreviation").alias("TEAM_ABBREVIATION")).agg(
        F.min(F.struct("id", "full_name")).alias("t")
    )
    return abbreviations.join(F.broadcast(dim), "TEAM_ABBREVIATION", "left").select(
        "TEAM_ABBREVIATION", F.col("t.id").alias("team_id"), F.col("t.full_name").alias("full_name")
    )


def player_lookup(names: DataFrame, players: DataFrame, name_col: str = "PLAYER1_NAME") -> DataFrame:
    """Name to the smallest matching player id (trimmed, spacing and case
    ignored), with the number of matching player rows."""
    dim = players.groupBy(normalized_name("full_name").alias("_key")).agg(
        F.min("id").alias("player_id"), F.count(F.lit(1)).alias("matches")
    )
    return (
        names.withColumn("_key", normalized_name(name_col))
        .join(F.broadcast(dim), "_key", "left")
        .select(name_col, "player_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"))
    )


def name_candidates(names: DataFrame, players: DataFrame, most: int = 2) -> DataFrame:
    """Players whose names are at most ``most`` edits from each of ``names`` (column ``name``) that no player has exactly.

    Compared trimmed, with single spaces and in lower case. Of a player's name cut
    into ``most + 1`` pieces, that many edits leave one piece whole and move it by at
    most as many places. Only names that share such a piece are compared in full, so
    no pairs of all names are built. A name without candidates has one row of nulls.
    """
    known = players.select(F.col("id").alias("player_id"), "full_name", normalized_name("full_name").alias("key"))
    unknown = names.where("name is not null").select(normalized_name("name").alias("name")).distinct().join(
        known.select(F.col("key").alias("name")), "name", "left_anti")

    def cut(length: Column, piece: int) -> Column:
        return F.floor(length * piece / (most + 1)).cast("int")

    def pieces(text: str, length: Column, moves: range) -> Column:
        found = [(k, cut(length, k) + move, cut(length, k + 1) - cut(length, k)) for k in range(most + 1) for move in moves]
        return F.filter(
            F.array(*[F.struct(F.lit(k).alias("piece"), F.when(start >= 0, F.substr(F.col(text), start + 1, width)).alias("text")) for k, start, width in found]),
            lambda p: p["text"].isNotNull())

    blocks = known.withColumn("length", F.char_length("key")).select("*", F.inline(pieces("key", F.col("length"), range(1))))
    asked = unknown.select("name", F.explode(F.sequence(F.char_length("name") - most, F.char_length("name") + most)).alias("length")).where("length >= 0")
    asked = asked.select("name", "length", F.inline(pieces("name", F.col("length"), range(-most, most + 1)))).distinct()
    near = asked.join(blocks, ["length", "piece", "text"]).select("name", "player_id", "full_name", "key").distinct().withColumn(
        "distance", F.levenshtein("name", "key", most)).where("distance >= 0")
    # A name has few candidates.
    rank = F.row_number().over(Window.partitionBy("name").orderBy("distance", "player_id", "full_name"))
    return unknown.join(near.withColumn("candidate_rank", rank).drop("key"), "name", "left")


def minutes_played(c: str | Column) -> Column:
    """'m:ss' text to minutes as a double; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    parts = F.split(F.trim(c), ":")
    mins = F.try_element_at(parts, F.lit(1)).try_cast("double")
    secs = F.coalesce(F.try_element_at(parts, F.lit(2)).try_cast("double"), F.lit(0.0))
    return F.when(c.isNotNull(), mins + secs / 60)


def clean_box_players(box: DataFrame) -> DataFrame:
    """One row per (GAME_ID, PLAYER_ID) with minutes, played and starter flags."""
    latest = box.groupBy("GAME_ID", "PLAYER_ID").agg(
        F.max(F.struct(*[F.col(c) for c in box.columns if c not in ("GAME_ID", "PLAYER_ID")])).alias("r")
    )
    return latest.select(
        "GAME_ID",
        F.col("r.TEAM_ID").alias("TEAM_ID"),
        "PLAYER_ID",
        F.regexp_replace(F.col("r.PLAYER_NAME"), r"^\s+|\s+$", "").alias("PLAYER_NAME"),
        (F.coalesce(F.trim(F.col("r.START_POSITION")), F.lit("")) != "").alias("starter"),
        F.col("r.MIN").isNotNull().alias("played"),
        minutes_played("r.MIN").alias("minutes"),
        F.col("r.PTS").alias("PTS"),
        F.col("r.REB").alias("REB"),
        F.col("r.AST").alias("AST"),
        F.col("r.PLUS_MINUS").alias("PLUS_MINUS"),
        F.col("r.TEAM_ABBREVIATION").alias("TEAM_ABBREVIATION"),
    )
