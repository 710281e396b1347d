"""Player ratings by an Elo-style rule, updated once a day from all of that day's games.

Within a day all games use the ratings from before it, so a day is one parallel job. Each day's
ratings are written as a table of their own, which the next day reads: plans don't grow with the days,
and a lost executor costs one day's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstat.config import new_run_id, shared_root
from dropstat.functions.columns import DRAW, LOSE, WIN
from dropstat.plans.activity import utc_day

START_RATING, SCALE = 1500.0, 400
#: Points at stake in a game, and at most in all of a player's games of a day.
GAME_STAKE, DAY_STAKE = 32, 640


def rated_games(moves: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per day, player and opponent of games with two players and a clear result: ``games`` and ``points``."""
    seats = facts.groupBy("game_id").agg(F.count("*").alias("seats"), F.min(F.struct("result", "player_id")).alias("a"), F.max(F.struct("result", "player_id")).alias("b"))
    # in the order of results, lose comes before win
    decided = (F.col("a.result") == LOSE) & (F.col("b.result") == WIN)
    drawn = (F.col("a.result") == DRAW) & (F.col("b.result") == DRAW)
    days = moves.where("game_id is not null").groupBy("game_id").agg(utc_day(F.min("logged_at")).alias("day"))
    games = seats.where((F.col("seats") == 2) & (decided | drawn)).join(days, "game_id")
    side = lambda own, other, points: F.struct(F.col(f"{own}.player_id").alias("player_id"), F.col(f"{other}.player_id").alias("opponent"), points.alias("points"))
    sides = F.array(side("a", "b", F.when(drawn, 0.5).otherwise(0.0)), side("b", "a", F.when(drawn, 0.5).otherwise(1.0)))
    return games.select("day", F.explode(sides).alias("side")).groupBy("day", "side.player_id", "side.opponent").agg(
        F.count("*").alias("games"), F.sum("side.points").alias("points")
    )


def ratings_after(day, games: DataFrame, rating: DataFrame) -> DataFrame:
    """All players after ``day``, from their ``rating`` before it and the rated ``games``."""
    # Merged, as a broadcast would send all ratings through the driver, twice a day.
    met = games.where(F.col("day") == F.lit(day)).join(rating.toDF("opponent", "other").hint("merge"), "opponent", "left").join(
        rating.withColumnRenamed("rating", "own").hint("merge"), "player_id", "left"
    )
    own, other = (F.coalesce(name, F.lit(START_RATING)) for name in ("own", "other"))
    expected = 1 / (1 + F.pow(F.lit(10.0), (other - own) / SCALE))
    gains = met.groupBy("player_id").agg(F.sum("games").alias("played"), F.sum(F.col("points") - F.col("games") * expected).alias("gain"))
    stake = F.least(F.lit(float(GAME_STAKE)), DAY_STAKE / F.col("played"))
    return rating.join(gains, "player_id", "full").select(
        "player_id", F.lit(day).alias("day"), F.coalesce("played", F.lit(0)).alias("rated_games"),
        (F.coalesce("rating", F.lit(START_RATING)) + F.coalesce(stake * F.col("gain"), F.lit(0.0))).alias("rating"),
    )


def rating_periods(moves: DataFrame, facts: DataFrame) -> DataFrame:
    """``rated_games`` and ``rating`` of every player after each day on which they had a rated game."""
    spark = moves.sparkSession
    root = f"{shared_root(spark)}/dropstat/ratings/{new_run_id()}"
    rated_games(moves, facts).repartitionByRange("day", "player_id").sortWithinPartitions("day").write.parquet(f"{root}/games")
    games = spark.read.parquet(f"{root}/games")
    schema = "player_id int, day date, rated_games bigint, rating double"
    ratings = spark.createDataFrame([], schema)
    days = [row.day for row in games.select("day").distinct().orderBy("day").collect()]
    for day in days:
        after = ratings_after(day, games, ratings.select("player_id", "rating"))
        after.write.parquet(f"{root}/days/{day}")
        ratings = spark.read.schema(schema).parquet(f"{root}/days/{day}")
    if not days:
        return ratings
    return spark.read.schema(schema).parquet(f"{root}/days/*").where("rated_games > 0")
