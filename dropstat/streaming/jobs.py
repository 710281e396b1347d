"""Streaming jobs over the move log, the profile pages and landed CSV files.

Every job reads its input with Structured Streaming's file source, which records the files it
has read in the stream's checkpoint, and maintains its result with an
:class:`~dropstat.streaming.incremental.IncrementalView`. Running a job processes what has
arrived and stops; running it again later continues from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropstat.operators.outcomes import player_results
from dropstat.plans import activity
from dropstat.sources.csv_lines import parse_move_lines, quarantined_lines
from dropstat.sources.moves import MOVE_LOG_SCHEMA
from dropstat.streaming.incremental import PART, IncrementalView, hash_bucket, utc_day_number

GAME_BUCKETS = 64
FILE_BUCKETS = 64

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream. ``path`` may be a folder or one file in a folder."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A streamed path must be a folder or a pattern. This pattern matches the one name, be it a file or a folder of files.
    folder, name = os.path.split(path.rstrip("/"))
    return reader.parquet(os.path.join(folder, f"{{{name}}}"))


def _day(df: DataFrame) -> Column:
    """The UTC week (7-day block of epoch days) of logged_at: every hour and day, and every
    exact repeat of a row, falls inside one block, and weeks keep partitions few."""
    return F.floor(utc_day_number("logged_at") / F.lit(7)).cast("int")


def _game_bucket(df: DataFrame) -> Column:
    return hash_bucket("game_id", GAME_BUCKETS)


def _with_part(df: DataFrame, part: Column) -> DataFrame:
    return df.withColumn(PART, part)


def hourly_volume_view(spark, root) -> IncrementalView:
    def compute(raw: DataFrame) -> DataFrame:
        return (
            raw.groupBy(PART, F.window("logged_at", "1 hour").alias("w"))
            .agg(
                F.count(F.lit(1)).alias("moves"),
                F.count_distinct("game_id").alias("games"),
                F.count_distinct("player_id").alias("players"),
            )
            .select(
                F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "moves", "games", "players", PART,
            )
        )

    return IncrementalView(spark, root, MOVE_LOG_SCHEMA, part_of=_day, compute=compute)


def daily_active_view(spark, root) -> IncrementalView:
    def compute(raw: DataFrame) -> DataFrame:
        return raw.groupBy(PART, activity.utc_day("logged_at").alias("day")).agg(
            F.count_distinct("player_id").alias("players"),
            F.count_distinct("game_id").alias("games"),
            F.count(F.lit(1)).alias("moves"),
        ).select("day", "players", "games", "moves", PART)

    return IncrementalView(spark, root, MOVE_LOG_SCHEMA, part_of=_day, compute=compute)


def completed_games_view(spark, root) -> IncrementalView:
    def compute(raw: DataFrame) -> DataFrame:
        games = raw.where(F.col("game_id").isNotNull()).groupBy(PART, "game_id").agg(
            F.min("logged_at").alias("started_at"),
            F.min(F.when(F.col("result").isNotNull(), F.col("logged_at"))).alias("finished_at"),
            F.count_distinct("move_number").alias("moves"),
        )
        return games.where(F.col("finished_at").isNotNull()).select(
            "game_id", "started_at", "finished_at", "moves", PART
        )

    return IncrementalView(spark, root, MOVE_LOG_SCHEMA, part_of=_game_bucket, compute=compute)


def player_results_view(spark, root) -> IncrementalView:
    return IncrementalView(
        spark, root, MOVE_LOG_SCHEMA, part_of=_game_bucket,
        compute=lambda raw: _with_part(player_results(raw), hash_bucket("game_id", GAME_BUCKETS)),
    )


def csv_landing_view(spark, root) -> IncrementalView:
    """Typed move rows of landed CSV files, plus the quarantined lines as a side output named
    ``quarantine``. A landed file is never split across input files, so the file bucket of a
    batch holds whole files. Each line of a file counts once, however often the file lands."""
    def bucket(df: DataFrame) -> Column:
        return hash_bucket("file_name", FILE_BUCKETS)

    def once(raw: DataFrame) -> DataFrame:
        return raw.groupBy("file_name", "line_number").agg(F.max("line").alias("line"))

    def parsed(raw: DataFrame) -> DataFrame:
        return _with_part(parse_move_lines(once(raw)), hash_bucket("file_name", FILE_BUCKETS))

    def quarantine(raw: DataFrame) -> DataFrame:
        return _with_part(quarantined_lines(once(raw)), hash_bucket("file_name", FILE_BUCKETS))

    return IncrementalView(
        spark, root, LINES_SCHEMA, part_of=bucket, compute=parsed,
        side_outputs={"quarantine": quarantine},
    )


def run_view(
    view: IncrementalView,
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Feeds every file that has arrived at ``path`` through ``view``; returns its result."""
    view.run(file_stream(spark, path, schema, files_per_trigger))
    return view.result()
