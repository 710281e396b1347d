"""Every version of each player's profile, merged into a stored table as pages are fetched.

The table keeps all records of a player, numbered by the version they belong to, so that pages may be
merged in any order: a record that arrives late can split a version in two. A merge rewrites only the
players on its pages.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropstat.plans.profiles import records_with_data
from dropstat.sources.keyed import SINCE, KeyedTable

PLACE = ["fetched_at", "shard", "page", "slot"]
VALUES = ["email", "nat", "name_first", "name_last"]
_SCHEMA = (
    "id long, fetched_at timestamp, shard long, page int, slot int, email string, nat string, name_first string, name_last string, version int, opens boolean"
)


def profile_versions(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, "id", _SCHEMA)


def merge_profiles(table: KeyedTable, pages: DataFrame) -> None:
    """Takes in the listed records of ``pages``. Pages that were taken in before change nothing."""
    records = records_with_data(pages).select(
        "record.id", *PLACE, "record.data.email", "record.data.nat",
        F.col("record.data.name.first").alias("name_first"), F.col("record.data.name.last").alias("name_last"),
    )
    today = datetime.now(timezone.utc).date()
    stored = table.rows_of(records.select("id").distinct(), today + timedelta(1))
    known = stored.select("id", *PLACE, *VALUES).union(records).distinct()
    order = Window.partitionBy("id").orderBy(*PLACE)
    before = F.lag(F.struct(*VALUES)).over(order)
    known = known.withColumn("opens", ~F.struct(*VALUES).eqNullSafe(before))
    known = known.withColumn("version", F.sum(F.col("opens").cast("int")).over(order).cast("int")).withColumn(SINCE, F.lit(today))
    table.update(known.select("id", *PLACE, *VALUES, "version", "opens", SINCE), today)


def users_history(table: KeyedTable) -> DataFrame:
    """One row per player and version, from when it was first fetched until the next one was; the last has no end."""
    opened = table.read().where("opens").withColumnRenamed("fetched_at", "valid_from")
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return opened.select("id", "version", *VALUES, "valid_from", following.alias("valid_to"))


def users_latest(table: KeyedTable) -> DataFrame:
    """One row per player: the record fetched last, and how many records there are as ``versions``."""
    newest = table.read().groupBy("id").agg(F.max(F.struct(*PLACE, *VALUES)).alias("v"), F.count("*").alias("versions"))
    return newest.select("id", *(f"v.{name}" for name in VALUES), "v.fetched_at", "versions")
