"""The typed move log: one row per logged move of the column-drop game."""

from __future__ import annotations

from pyspark.sql import types as T

MOVE_COLUMNS = ("game_id", "player_id", "move_number", "move_column", "result")

MOVE_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("player_id", T.IntegerType()),
        T.StructField("move_number", T.IntegerType()),
        T.StructField("move_column", T.IntegerType()),
        T.StructField("result", T.StringType()),
    ]
)

MOVE_LOG_SCHEMA = T.StructType(
    MOVE_SCHEMA.fields + [T.StructField("logged_at", T.TimestampType())]
)
