"""Continuous per-game results from landing play-by-play files.

Plays land as files, a game possibly late, twice, or spread over several
files. A Structured Streaming file source picks up new files, and Spark's state
store keeps every game's plays by its id. A micro-batch

1. adds its plays to the state of the games they belong to and passes on all
   plays of just those games (``plays_of_touched_games``);
2. recomputes these games' results and upserts them by game into a result store
   bucketed by a hash of the game id, rewriting only the touched buckets.

So a batch reads what it touches, however many games came before. The checkpoint
records the consumed files and the state of every batch: a stopped query resumes
where it left off, and a batch replayed after a crash gives the same results.
State larger than the executors' memory needs the RocksDB provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.utils import AnalysisException

from courtside.session import cut_lineage
from courtside.sources.schemas import PLAYS

BUCKETS = 64
PLAY = ["EVENTNUM", "SCORE", "VISITORSCORE"]
NEVER = (1 << 63) - 1


def bucket_of(game: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(game)), F.lit(BUCKETS)).cast("int")


def read_plays_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed play-by-play files as a stream, read with the explicit schema."""
    reader = spark.readStream.schema(PLAYS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _remember(game: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    columns = [*PLAY, "landed"]
    known = [pd.DataFrame(dict(zip(columns, state.get)))] if state.exists else []
    plays = pd.concat([*known, *(batch[columns] for batch in batches)])
    plays = plays.sort_values("landed").drop_duplicates(PLAY)
    state.update(tuple(plays[c].tolist() for c in columns))
    plays.insert(0, "GAME_ID", game[0])
    yield plays


def plays_of_touched_games(stream: DataFrame) -> DataFrame:
    """All plays so far of the games that a micro-batch has plays of.

    A play that lands again unchanged counts once, with its first landing time.
    Only what results are computed from is kept: event number, scores and
    landing time. A play without a game or an event number is left out.
    """
    plays = stream.where(F.col("GAME_ID").isNotNull() & F.col("EVENTNUM").isNotNull()).select(
        "GAME_ID", *PLAY, F.coalesce(F.unix_micros("ingested_at"), F.lit(NEVER)).alias("landed"))
    known = plays.groupBy("GAME_ID").applyInPandasWithState(
        _remember, "GAME_ID string, EVENTNUM long, SCORE string, VISITORSCORE string, landed long",
        "events array<long>, home array<string>, away array<string>, landed array<long>", "update", GroupStateTimeout.NoTimeout)
    return known.select("GAME_ID", *PLAY, F.when(F.col("landed") < NEVER, F.timestamp_micros("landed")).alias("ingested_at"))


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None while nothing has been written; any other fault is raised, so no store is taken for missing."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def upsert_by_key(spark: SparkSession, store: str, rows: DataFrame, key: str | list[str], partition: str,
                  staging: str) -> None:
    """Replace the rows of ``store`` whose ``key`` appears in ``rows`` and add
    the new ones, rewriting only the partitions that hold old or new rows.
    A key whose partition value changed leaves its old partition.

    Plain Parquet has no MERGE: the merged partitions are staged first (Spark
    refuses to overwrite a path it is reading), then swapped in with dynamic
    partition overwrite. Replaying the same ``rows`` gives the same store.
    """
    existing = read_stored(spark, store)
    if existing is None:
        # Nothing stored yet, so nothing is read back: write the rows in place.
        rows.repartition(partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            partition
        ).parquet(store)
        return
    keys = [key] if isinstance(key, str) else list(key)
    rows = cut_lineage(rows)
    before = existing.select(partition, *[k for k in keys if k != partition]).join(rows.select(*keys).distinct(), keys, "left_semi")
    touched = cut_lineage(before.select(partition).unionByName(rows.select(partition)).distinct())
    keep = existing.join(touched, partition, "left_semi").join(rows.select(*keys).distinct(), keys, "left_anti")
    merged = keep.unionByName(rows.select(*existing.columns))
    # One task per partition value: a date or bucket holds a bounded slice of
    # keyed rows, and this writes one file per partition instead of one per task.
    merged.repartition(partition).write.mode("overwrite").partitionBy(partition).parquet(staging)
    staged = spark.read.schema(existing.schema).parquet(staging)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(store)
    # Dynamic overwrite leaves a partition alone when no row is written to it: one that lost all its rows gets none.
    nothing = spark.createDataFrame([], T.StructType([f for f in existing.schema if f.name != partition]))
    for row in touched.join(staged.select(partition).distinct(), partition, "left_anti").collect():
        nothing.write.mode("overwrite").parquet(f"{store}/{partition}={row[0]}")


class GameResultStream:
    """Maintain ``summarize(plays of touched games)`` per game from a play stream.

    ``summarize`` maps plays (all plays so far of the touched games, with the
    columns of ``plays_of_touched_games``) to one row per game with a ``game_id`` column.
    """

    def __init__(self, spark: SparkSession, store: str, summarize: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.store = store.rstrip("/")
        self.summarize = summarize

    @property
    def results_store(self) -> str:
        return f"{self.store}/results"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        plays = cut_lineage(batch)
        if plays.isEmpty():
            return
        results = self.summarize(plays).withColumn("bucket", bucket_of("game_id"))
        upsert_by_key(self.spark, self.results_store, results, "game_id", "bucket", f"{self.store}/staging/batch={batch_id}")

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        known = plays_of_touched_games(stream)
        writer = known.writeStream.outputMode("update").foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def results(self) -> DataFrame:
        return self.spark.read.parquet(self.results_store).drop("bucket")
