"""Explicit schemas of the landed league feeds.

Every source is read with one of these schemas, never by inference: game ids
stay zero-padded text and a drifting file fails loudly instead of silently
changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
}


def _fields(spec: str) -> T.StructType:
    """Build a nullable StructType from 'name type, name type, ...' text."""
    fields = []
    for item in spec.split(","):
        name, typ = item.split()
        fields.append(T.StructField(name, _TYPES[typ.upper()], True))
    return T.StructType(fields)


GAME_LOG_STATS = (
    "PTS FGM FGA FG3M FG3A FTM FTA OREB DREB AST STL BLK TOV PF REB "
    "FG_PCT FG3_PCT FT_PCT PLUS_MINUS"
).split()

TEAMS = _fields(
    "id BIGINT, abbreviation STRING, full_name STRING, city STRING, "
    "nickname STRING, year_founded INT"
)

PLAYERS = _fields(
    "id BIGINT, full_name STRING, first_name STRING, last_name STRING, "
    "is_active BOOLEAN, from_year INT, to_year INT"
)

GAME_LOGS = _fields(
    "SEASON_ID STRING, TEAM_ID BIGINT, TEAM_ABBREVIATION STRING, TEAM_NAME STRING, "
    "GAME_ID STRING, GAME_DATE STRING, MATCHUP STRING, WL STRING, MIN DOUBLE, "
    + ", ".join(f"{c} DOUBLE" for c in GAME_LOG_STATS)
    + ", fetched_at TIMESTAMP"
)

PLAYS = _fields(
    "GAME_ID STRING, EVENTNUM BIGINT, EVENTMSGTYPE INT, EVENTMSGACTIONTYPE INT, "
    "PERIOD INT, WCTIMESTRING STRING, PCTIMESTRING STRING, HOMEDESCRIPTION STRING, "
    "NEUTRALDESCRIPTION STRING, VISITORDESCRIPTION STRING, SCORE STRING, "
    "VISITORSCORE STRING, SCOREMARGIN STRING, PLAYER1_ID BIGINT, PLAYER1_NAME STRING, "
    "PLAYER1_TEAM_ID BIGINT, PLAYER2_ID BIGINT, PLAYER2_NAME STRING, "
    "PLAYER2_TEAM_ID BIGINT, PERSON1TYPE INT, VIDEO_AVAILABLE_FLAG INT, "
    "ingested_at TIMESTAMP"
)

BOX_PLAYERS = _fields(
    "GAME_ID STRING, TEAM_ID BIGINT, TEAM_ABBREVIATION STRING, PLAYER_ID BIGINT, "
    "PLAYER_NAME STRING, START_POSITION STRING, COMMENT STRING, MIN STRING, "
    "FGM DOUBLE, FGA DOUBLE, FG3M DOUBLE, FG3A DOUBLE, FTM DOUBLE, FTA DOUBLE, "
    "REB DOUBLE, AST DOUBLE, PTS DOUBLE, PLUS_MINUS DOUBLE"
)

SCHEDULE = _fields(
    "GAME_ID STRING, GAME_DATE_EST STRING, GAME_SEQUENCE INT, GAME_STATUS_ID INT, "
    "GAME_STATUS_TEXT STRING, HOME_TEAM_ID BIGINT, VISITOR_TEAM_ID BIGINT, "
    "SEASON STRING, NATL_TV_BROADCASTER_ABBREVIATION STRING, updated_at TIMESTAMP"
)

FETCH_ATTEMPTS = _fields(
    "attempt_id BIGINT, run_id STRING, GAME_ID STRING, SEASON_ID STRING, "
    "resource STRING, attempt INT, requested_at TIMESTAMP, status STRING, "
    "http_status INT, elapsed_ms DOUBLE, error_message STRING"
)

PREDICTION_LOG = _fields(
    "prediction_id BIGINT, model_name STRING, model_version STRING, GAME_ID STRING, "
    "predicted_at TIMESTAMP, y_prob DOUBLE, y_pred INT, threshold DOUBLE"
)

ODDS = _fields(
    "quote_id BIGINT, GAME_ID STRING, quoted_at TIMESTAMP, in_play BOOLEAN, "
    "yes_odds INT, no_odds INT"
)

SCHEMAS: dict[str, T.StructType] = {
    "teams": TEAMS,
    "players": PLAYERS,
    "game_logs": GAME_LOGS,
    "plays": PLAYS,
    "box_players": BOX_PLAYERS,
    "schedule": SCHEDULE,
    "fetch_attempts": FETCH_ATTEMPTS,
    "prediction_log": PREDICTION_LOG,
    "odds": ODDS,
}
