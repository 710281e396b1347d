"""The fact table kept current day by day, while moves arrive and earlier ones are taken back.

The table keeps, beside the facts of each player in a game, the distinct moves they were made from. A
batch rebuilds only the games that it names, from the moves they had and those that arrived. Days that
wait are taken in together, and each still leaves its own state of the games it changed: the table can
be read as it was after any day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropstat.operators.outcomes import DEFAULT_MAX_MOVES, RESULT_COLUMNS, game_seats, move_column_names
from dropstat.plans.activity import utc_day
from dropstat.sources.keyed import SINCE, KeyedTable

FACT_COLUMNS = [*RESULT_COLUMNS, *move_column_names(DEFAULT_MAX_MOVES)]
_MOVE = ["move_number", "move_column", "result"]
_CELL = ["game_id", "player_id", "move_number"]
_SCHEMA = (
    "game_id string, player_id int, winning_move_number int, player_order int, result string, "
    + ", ".join(f"{name} int" for name in move_column_names(DEFAULT_MAX_MOVES))
    + ", moves array<struct<move_number: int, move_column: int, result: string>>"
)


def fact_history(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, "game_id", _SCHEMA)


def facts(table: KeyedTable, until: str | None = None) -> DataFrame:
    """The fact table now, or as it was after the day ``until`` (written 2026-01-31)."""
    return table.read(until).where("player_id is not null").select(FACT_COLUMNS)


def apply_days(table: KeyedTable, first: date, last: date, moves: DataFrame, retractions: DataFrame | None = None) -> None:
    """Takes in the moves logged and the retractions given from ``first`` to ``last``, both UTC days.

    A retraction removes the moves of the same game, player and move number that were logged up to its
    time; moves logged later stay. One that holds a null removes nothing. Applying the same days again
    changes nothing.
    """
    within = lambda column: utc_day(column).between(F.lit(first), F.lit(last))
    moves = moves.where(within("logged_at") & F.col("game_id").isNotNull()).select("game_id", "player_id", *_MOVE, "logged_at", utc_day("logged_at").alias("day"))
    touched = moves.select("game_id", "day")
    if retractions is not None:
        taken = retractions.where(within("retracted_at")).dropna(subset=_CELL)
        touched = touched.union(taken.select("game_id", utc_day("retracted_at")))
        taken = taken.groupBy(*_CELL).agg(F.collect_set("retracted_at").alias("taken"))
    touched = touched.distinct()
    stored = table.rows_of(touched.select("game_id").distinct(), first).select("game_id", "player_id", F.explode("moves").alias("move"))
    before = F.lit(first - timedelta(1))
    rows = stored.select("game_id", "player_id", "move.*", before.cast("timestamp").alias("logged_at"), before.alias("day")).union(moves)
    held = F.col("day") <= F.col(SINCE)
    if retractions is not None:
        # the day on which a move is taken back is the first one without it
        gone = F.array_min(F.filter("taken", lambda at: at >= F.col("logged_at")))
        rows = rows.join(taken, _CELL, "left").withColumn("gone", gone)
        held &= F.coalesce(utc_day("gone") > F.col(SINCE), F.lit(True))
    # A state without any move keeps one row without a player. Its game comes from the left side, whose rows
    # lie together by game, so that neither the seats nor their order need another shuffle.
    states = touched.withColumnRenamed("day", SINCE).join(
        rows.withColumnRenamed("game_id", "game"), (F.col("game_id") == F.col("game")) & held, "left"
    )
    seats = game_seats(
        states.select("game_id", SINCE, "player_id", *_MOVE), DEFAULT_MAX_MOVES, F.collect_set(F.struct(*_MOVE)).alias("moves"), game=("game_id", SINCE)
    )
    table.update(seats.select(*FACT_COLUMNS, "moves", SINCE), last)


def catch_up(table: KeyedTable, moves: DataFrame, retractions: DataFrame | None = None, days: int | None = None) -> DataFrame:
    """Takes in all days after the table's last one and returns the fact table.

    They are taken in together, so that the log is read once however long it is, or at most ``days`` at a time."""
    times = moves.select("logged_at")
    if retractions is not None:
        times = times.union(retractions.select("retracted_at"))
    first, end = times.select(F.min(utc_day("logged_at")), F.max(utc_day("logged_at"))).first()
    done = table.last_day()
    if done is not None:
        first = done + timedelta(1)
    while first is not None and first <= end:
        last = end if days is None else min(end, first + timedelta(days - 1))
        apply_days(table, first, last, moves, retractions)
        first = last + timedelta(1)
    return facts(table)
