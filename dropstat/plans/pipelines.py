"""End-to-end loads and exports.

- ``load_users``: profile pages -> flat profile dimension, stored as the table ``users``.
- ``load_games``: a move log -> the wide fact table, stored as ``user_game_info``.
- ``load_landed_games``: a folder of CSV move files -> the same table, with a report on each file.
- ``load_listing``: a remote profile listing -> ``users``, with a report on each shard.
- ``export_reports``: both stored tables -> the three reports and the users dump as CSV.
- ``refresh_all``: all of the above in one run.

Loads publish a new table version and repoint the public name only after the write has
completed, so a stopped or failed load leaves the previous version readable, and rerunning
a load is always safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropstat.config import new_run_id, shared_root
from dropstat.functions.columns import count_where
from dropstat.operators.outcomes import user_game_info
from dropstat.plans.profiles import users_table
from dropstat.plans.reports import games_by_nationality, opening_outcomes, single_game_players
from dropstat.sources.csv_lines import landed_files, quarantine_reason, read_landed_records, typed_fields
from dropstat.sources.paged_api import fetch_listing
from dropstat.sources.profiles import is_end_marker, listed_pages, parse_records
from dropstat.sources.store import TableStore, export_csv, read_csv_export

USERS = "users"
FACTS = "user_game_info"


def load_users(store: TableStore, pages: DataFrame) -> DataFrame:
    """Builds and publishes the profile dimension; returns the stored table."""
    store.publish(users_table(pages), USERS)
    return store.read(USERS)


def load_games(store: TableStore, moves: DataFrame, name: str = FACTS) -> DataFrame:
    """Builds and publishes the fact table from typed move rows; returns the stored table."""
    store.publish(user_game_info(moves), name)
    return store.read(name)


def load_landed_games(store: TableStore, folder: str, name: str = FACTS) -> DataFrame:
    """Loads all CSV move files below ``folder`` as the fact table ``name``.

    Returns one row per file, also for files without a record: its ``records``, how many of them
    are ``quarantined`` (malformed; they are loaded with those fields NULL), and the distinct
    ``games`` and ``player_games`` in it. Table and report come from one reading of the files, and
    a load that fails leaves the table as it was.
    """
    shared_root(store.spark)
    records = read_landed_records(store.spark, folder).select(
        "file_name", *typed_fields(), quarantine_reason().isNotNull().alias("quarantined")
    ).checkpoint()
    store.publish(user_game_info(records), name)
    # counted in steps, so that no task holds the keys of a whole file
    seats = records.groupBy("file_name", "game_id", "player_id").agg(
        F.count("*").alias("records"), count_where(F.col("quarantined")).alias("quarantined")
    )
    games = seats.groupBy("file_name", "game_id").agg(
        F.sum("records").alias("records"), F.sum("quarantined").alias("quarantined"), F.count("player_id").alias("players")
    )
    counts = games.groupBy("file_name").agg(
        F.sum("records").alias("records"), F.sum("quarantined").alias("quarantined"), F.count("game_id").alias("games"),
        F.sum(F.when(F.col("game_id").isNotNull(), F.col("players"))).alias("player_games"),
    )
    return landed_files(store.spark, folder).join(counts, "file_name", "left").na.fill(0)


def load_listing(store: TableStore, url_template: str, shards: list[int]) -> DataFrame:
    """Fetches the profile listing of every shard page by page and loads it as the table ``users``.

    Returns one row per shard, empty ones included: its listed ``pages``, the ``records`` on them,
    their distinct ids as ``profiles``, and the rows they give in the table, ``users_rows``. A page
    that is missing or unreadable before a shard's end fails the load, which names both and leaves
    the table as it was.
    """
    fetched = f"{shared_root(store.spark)}/dropstat/fetched/{new_run_id()}"
    pages = fetch_listing(store.spark, url_template, shards, fetched)
    load_users(store, pages)
    size = lambda field: F.greatest(F.coalesce(F.size(f"record.data.{field}"), F.lit(1)), F.lit(1))
    per_id = parse_records(listed_pages(pages)).groupBy("shard", "record.id").agg(
        F.count("*").alias("records"), F.sum(size("languages") * size("devices")).alias("users_rows")
    )
    per_shard = per_id.groupBy("shard").agg(
        F.sum("records").alias("records"), F.count("id").alias("profiles"), F.sum("users_rows").alias("users_rows")
    )
    ends = pages.where(is_end_marker("body")).groupBy("shard").agg(F.min("page").cast("bigint").alias("pages"))
    return ends.join(per_shard, "shard", "left").na.fill(0)


def report_frames(users: DataFrame, facts: DataFrame) -> dict[str, tuple[DataFrame, list]]:
    """The three reports with the sort order each is written in (None when unordered)."""
    return {
        "opening_outcomes": (opening_outcomes(facts), [F.col("first_game_move").asc_nulls_first()]),
        "games_by_nationality": (games_by_nationality(users, facts), None),
        "single_game_players": (single_game_players(users, facts), None),
    }


def export_reports(
    spark: SparkSession, users: DataFrame, facts: DataFrame, out_root: str, with_users: bool = True
) -> DataFrame:
    """Writes each report (and, with ``with_users``, the users dump) to its own folder under
    ``out_root`` as one UTF-8 CSV file with a header, overwriting earlier exports. Returns one
    row per export: its name, the number of data rows and the header line, read back from the
    written files."""
    frames = report_frames(users, facts)
    if with_users:
        frames["users_export"] = (users, None)
    return export_frames(spark, frames, out_root)


def export_users(spark: SparkSession, users: DataFrame, out_root: str) -> DataFrame:
    """Dumps the profile dimension to ``out_root``/users_export as one UTF-8 CSV file."""
    return export_frames(spark, {"users_export": (users, None)}, out_root)


def export_frames(spark: SparkSession, frames: dict, out_root: str) -> DataFrame:
    """Writes each named DataFrame to its own folder as one CSV file and lists the exports."""
    listing = []
    for name, (df, order) in frames.items():
        path = f"{out_root.rstrip('/')}/{name}"
        export_csv(df, path, order)
        header = ",".join(df.columns)
        # Rows are counted by the CSV reader, so quoted line breaks inside values count once.
        rows = read_csv_export(spark, path, df.schema).select(F.count(F.lit(1))).scalar()
        found = (
            spark.read.option("encoding", "UTF-8").text(path)
            .where(F.col("value") == F.lit(header))
            .select(F.min("value"))
            .scalar()
        )
        listing.append(
            spark.range(1).select(
                F.lit(name).alias("report"),
                rows.cast("bigint").alias("data_rows"),
                found.alias("header_fields"),
            )
        )
    out = listing[0]
    for more in listing[1:]:
        out = out.unionByName(more)
    return out


def stored_reports(store: TableStore, out_root: str) -> DataFrame:
    """The counts of the three reports, from the stored tables ``users`` and ``user_game_info`` alone.

    Writes each report as one CSV file and returns one row per ``report`` (1 to 3), ``item`` (the
    opening column, the nationality or the result) and ``measure``, with the count as ``value``."""
    frames = report_frames(store.read(USERS), store.read(FACTS))
    written = {name: read_csv_export(store.spark, export_csv(df, f"{out_root}/{name}", order), df.schema) for name, (df, order) in frames.items()}
    counts = [name for name, kind in written["opening_outcomes"].dtypes if kind == "bigint"]
    openings = written["opening_outcomes"].withColumn("item", F.col("first_game_move").cast("string")).unpivot("item", counts, "measure", "value")
    played = lambda df, item, value: df.select(F.col(item).alias("item"), F.lit("games_played").alias("measure"), value.alias("value"))
    nations = played(written["games_by_nationality"], "nat", F.col("games_played"))
    single = played(written["single_game_players"].groupBy("result").agg(F.sum("games_played").alias("games")), "result", F.col("games"))
    parts = [df.select(F.lit(i).alias("report"), "item", "measure", "value") for i, df in enumerate((openings, nations, single), 1)]
    return parts[0].union(parts[1]).union(parts[2])


def read_export(spark: SparkSession, out_root: str, name: str, like: DataFrame) -> DataFrame:
    """Reads one export back with the schema of the DataFrame that produced it."""
    return read_csv_export(spark, f"{out_root.rstrip('/')}/{name}", like.schema)


def refresh_all(
    spark: SparkSession, store: TableStore, pages: DataFrame, moves: DataFrame, out_root: str
) -> DataFrame:
    """Loads profiles and games, then writes the three reports and the users export."""
    users = load_users(store, pages)
    facts = load_games(store, moves)
    return export_reports(spark, users, facts, out_root)
