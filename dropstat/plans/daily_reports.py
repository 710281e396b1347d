"""The three standing reports as they stood at the close of every day.

The stored fact table keeps each state of a game with the days on which it held. A state adds to the
counts on its first day and takes off again when the next one replaces it, so the counts of all days
come from running sums over these changes: one pass, however many days are to be published. A day's
reports are stored once and never change afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropstat.functions.columns import DRAW, LOSE, WIN
from dropstat.plans.activity import utc_day
from dropstat.sources.keyed import SINCE, UNTIL, KeyedTable

COLUMNS = ["day", "report", "item", "measure", "value"]


def report_days(spark: SparkSession, root: str) -> KeyedTable:
    """The stored reports, keyed by day."""
    return KeyedTable(spark, root, "day", "day date, report int, item string, measure string, value bigint")


def _changes(states: DataFrame, first: str, end: str) -> DataFrame:
    """One row for the day on which a state begins (``sign`` 1) and one for the day it no longer holds (-1)."""
    sides = F.array(*(F.struct(F.col(day).alias("day"), F.lit(sign).alias("sign")) for day, sign in ((first, 1), (end, -1))))
    return states.withColumn("side", F.explode(sides)).select("*", "side.*").drop("side").where("day is not null")


def _standing(changes: DataFrame, item: Column, days: DataFrame, **values: Column) -> DataFrame:
    """For each of ``days`` and each item, the sums of ``values`` over all changes up to that day."""
    per_day = changes.groupBy(item.alias("item"), "day").agg(*(F.sum(value).alias(name) for name, value in values.items()))
    so_far = Window.partitionBy("item").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), days.select(F.max("day")).scalar())
    sums = per_day.select("item", *(F.sum(name).over(so_far).alias(name) for name in values), F.col("day").alias("first"), until.alias("last"))
    held = sums.where(F.col("first") <= F.col("last"))
    return held.select("item", *values, F.explode(F.sequence("first", "last")).alias("day")).join(days, "day")


def _opening_counts(facts: DataFrame, days: DataFrame) -> DataFrame:
    games = _changes(facts.select("game_id", SINCE, UNTIL).distinct(), SINCE, UNTIL)
    total = _standing(games, F.lit("all"), days, games_total=F.col("sign")).select("day", "games_total")
    counts = {f"games_first_player_{name}_count": F.when(F.col("result") == name, F.col("sign")).otherwise(0) for name in (WIN, LOSE, DRAW)}
    openings = _standing(
        _changes(facts.where("player_order = 1"), SINCE, UNTIL), F.col("move_01").cast("string"), days, games_count=F.col("sign"), **counts
    )
    return openings.where("games_count > 0").join(total, "day").unpivot(["day", "item"], ["games_count", *counts, "games_total"], "measure", "value")


def _nation_counts(facts: DataFrame, users: DataFrame, days: DataFrame) -> DataFrame:
    per_player = _changes(facts, SINCE, UNTIL).groupBy("player_id", "day").agg(F.sum("sign").alias("games"))
    profiles = users.groupBy(F.col("id").alias("player_id"), "nat").agg(F.count("*").alias("copies"))
    return _standing(per_player.join(profiles, "player_id"), F.col("nat"), days, value=F.col("games") * F.col("copies"))


def _single_game_counts(facts: DataFrame, users: DataFrame, days: DataFrame) -> DataFrame:
    per_player = _changes(facts, SINCE, UNTIL).groupBy("player_id", "day").agg(F.sum("sign").alias("games"))
    so_far = Window.partitionBy("player_id").orderBy("day")
    single = per_player.select(
        "player_id", F.sum("games").over(so_far).alias("games"), F.col("day").alias("first"), F.lead("day").over(so_far).alias("end")
    ).where("games = 1")
    # The one fact that the player has then. A day on which it changes begins a new stretch.
    held = facts.select("player_id", "result", SINCE, UNTIL)
    results = single.join(held, "player_id").where((F.col(SINCE) <= F.col("first")) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > F.col("first"))))
    profiles = users.groupBy(F.col("id").alias("player_id")).agg(F.count("*").alias("copies"))
    changes = _changes(results.select("player_id", "result", "first", "end").join(profiles, "player_id"), "first", "end")
    return _standing(changes, F.col("result"), days, value=F.col("sign") * F.col("copies"))


def publish(table: KeyedTable, history: KeyedTable, users: DataFrame, moves: DataFrame, retractions: DataFrame) -> DataFrame:
    """Stores the reports of all days not published yet and returns those of every day.

    ``history`` is the fact table that has taken in these moves and retractions. Days on which none was
    logged or given have no reports. Counts are over all games so far; ``users`` holds for every day.
    """
    days = moves.select(utc_day("logged_at").alias("day")).union(retractions.select(utc_day("retracted_at"))).distinct()
    published = table.last_day()
    if published is not None:
        days = days.where(F.col("day") > F.lit(published))
    days = days.checkpoint()
    last = days.agg(F.max("day")).first()[0]
    if last is not None:
        facts = history.states().where("player_id is not null").select("game_id", "player_id", "player_order", "result", "move_01", SINCE, UNTIL).checkpoint()
        played = lambda df: df.where("value > 0").select("day", "item", F.lit("games_played").alias("measure"), "value")
        reports = _opening_counts(facts, days), played(_nation_counts(facts, users, days)), played(_single_game_counts(facts, users, days))
        parts = [df.select("day", F.lit(i).alias("report"), "item", "measure", "value") for i, df in enumerate(reports, 1)]
        table.update(parts[0].union(parts[1]).union(parts[2]).withColumn(SINCE, F.col("day")), last)
    return table.read().select(COLUMNS)
