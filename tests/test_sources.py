"""Landed CSV files read with the explicit schema: ids stay text, and a file
whose header does not match the schema is not silently re-bound."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql.utils import AnalysisException

from courtside.sources.schemas import SCHEMAS
from courtside.sources.tables import read_csv_landing, read_game_files


def _write(folder: str, name: str, header: list[str], rows: list[list[str]]) -> None:
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")


def test_csv_landing_keeps_ids_as_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    cols = SCHEMAS["teams"].names
    # Made-up team row for the test.
    _write(folder, "teams.csv", cols, [["1610612737", "ATL", "Atlanta Hawks", "Atlanta", "Hawks", "1949"]])
    df = read_csv_landing(spark, folder, "teams")
    row = df.collect()[0]
    assert (row.id, row.abbreviation, row.year_founded, row._corrupt_record) == (1610612737, "ATL", 1949, None)

    games = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    gcols = SCHEMAS["schedule"].names
    _write(games, "schedule.csv", gcols, [["0022300001", "2023-10-24T00:00:00", "1", "3", "Final", "1", "2", "2023", "", "2023-10-25T06:00:00Z"]])
    assert read_csv_landing(spark, games, "schedule").collect()[0].GAME_ID == "0022300001"


def test_csv_header_mismatch_is_caught(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    cols = SCHEMAS["teams"].names
    swapped = [cols[1], cols[0]] + cols[2:]
    _write(folder, "teams.csv", swapped, [["ATL", "1610612737", "Atlanta Hawks", "Atlanta", "Hawks", "1949"]])
    with pytest.raises((AnalysisException, Exception)):
        read_csv_landing(spark, folder, "teams").collect()


def test_game_id_from_file_name(spark):
    folder = tempfile.mkdtemp(prefix="pbp-", dir="/tmp")
    cols = SCHEMAS["plays"].names
    row = ["" for _ in cols]
    row[cols.index("EVENTNUM")] = "2"
    row[cols.index("SCORE")] = "2"
    _write(folder, "0022300001.csv", cols, [row])
    got = read_game_files(spark, folder).collect()[0]
    assert (got.GAME_ID, got.EVENTNUM, got.SCORE) == ("0022300001", 2, "2")
