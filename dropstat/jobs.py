"""Runnable jobs: each takes a SparkSession and the folder holding the input tables as
``<name>.parquet`` (move_log, move_csv_lines, profile_pages, events, conversations) and
returns a DataFrame. Jobs that store tables or exports put them under the shared folder named
by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropstat.config import shared_root
from dropstat.operators import outcomes
from dropstat.operators.reshape import flatten_nested, pivot_sequence
from dropstat.plans import activity, daily_facts, daily_reports, games, pipelines, players, positions, profile_history, profiles, quality, ratings, reports
from dropstat.sources import csv_lines, profiles as profile_source
from dropstat.sources.store import TableStore, export_csv, read_csv_export


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def moves_of(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "move_log")


def pages_of(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "profile_pages")


def facts_of(spark, data_dir) -> DataFrame:
    return outcomes.user_game_info(moves_of(spark, data_dir))


def users_of(spark, data_dir) -> DataFrame:
    return profiles.users_table(pages_of(spark, data_dir))


def store_of(spark: SparkSession) -> TableStore:
    return TableStore(spark, f"{shared_root(spark)}/dropstat/tables")


def _digest(path: str) -> str:
    return hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:16]


def export_root(spark: SparkSession, data_dir: str) -> str:
    """Where the CSV exports of an input folder lie; each run overwrites those of the last."""
    return f"{shared_root(spark)}/dropstat/exports/{_digest(data_dir)}"


def _exported(spark: SparkSession, data_dir: str, name: str, report: DataFrame, order: list | None = None) -> DataFrame:
    path = export_csv(report, f"{export_root(spark, data_dir)}/{name}", order)
    return read_csv_export(spark, path, report.schema)


# Fact table and outcomes

def player_results(spark, data_dir):
    return outcomes.player_results(moves_of(spark, data_dir))


def user_game_info(spark, data_dir):
    """Builds the fact table, stores it as the ORC table user_game_info, reads it back."""
    return pipelines.load_games(store_of(spark), moves_of(spark, data_dir))


def _load_after_stop(store: TableStore, rows: DataFrame, name: str, column: str, stop: Column) -> DataFrame:
    """Publishes ``rows`` as table ``name``, then again with a run that fails while it writes the
    rows where ``stop`` holds, and once more to the end. Readers of the name never see the failed run."""
    store.publish(rows, name)
    try:
        store.publish(rows.withColumn(column, F.when(stop, F.raise_error(F.lit("load stopped"))).otherwise(F.col(column))), name)
    except PySparkException as error:
        if "load stopped" not in str(error):
            raise
    store.publish(rows, name)
    return store.read(name)


def user_game_info_restart(spark, data_dir):
    """The fact table after a load that stopped mid-write was started again."""
    return _load_after_stop(store_of(spark), facts_of(spark, data_dir), pipelines.FACTS, "result", F.col("player_order") == 2)


# Reports

def opening_outcomes(spark, data_dir):
    """Writes the report as a CSV file and reads it back, as the next two do."""
    report = reports.opening_outcomes(facts_of(spark, data_dir))
    return _exported(spark, data_dir, "opening_outcomes", report, [F.col("first_game_move").asc_nulls_first()])


def games_by_nationality(spark, data_dir):
    report = reports.games_by_nationality(users_of(spark, data_dir), facts_of(spark, data_dir))
    return _exported(spark, data_dir, "games_by_nationality", report)


def single_game_players(spark, data_dir):
    report = reports.single_game_players(users_of(spark, data_dir), facts_of(spark, data_dir))
    return _exported(spark, data_dir, "single_game_players", report)


def nationality_outcomes(spark, data_dir):
    return reports.nationality_outcomes(users_of(spark, data_dir), facts_of(spark, data_dir))


def reports_to_csv(spark, data_dir):
    return pipelines.export_reports(
        spark, users_of(spark, data_dir), facts_of(spark, data_dir), export_root(spark, data_dir), with_users=False
    )


def users_export(spark, data_dir):
    """Writes the stored users table as one CSV file and reads it back."""
    users = pipelines.load_users(store_of(spark), pages_of(spark, data_dir))
    root = export_root(spark, data_dir)
    pipelines.export_users(spark, users, root)
    return pipelines.read_export(spark, root, "users_export", users)


def refresh_all(spark, data_dir):
    return pipelines.refresh_all(
        spark, store_of(spark), pages_of(spark, data_dir), moves_of(spark, data_dir), export_root(spark, data_dir)
    )


def reports_from_tables(spark, data_dir):
    """Stores both tables, then answers the reports from them alone, found by name."""
    pipelines.load_users(store_of(spark), pages_of(spark, data_dir))
    pipelines.load_games(store_of(spark), moves_of(spark, data_dir))
    return pipelines.stored_reports(store_of(spark), f"{export_root(spark, data_dir)}/stored")


# Profiles

def profile_records(spark, data_dir):
    return profile_source.profile_records(pages_of(spark, data_dir))


def profile_field_inventory(spark, data_dir):
    return profile_source.profile_fields(pages_of(spark, data_dir))


def users_table(spark, data_dir):
    """Builds the profile dimension, stores it as the ORC table users, reads it back."""
    return pipelines.load_users(store_of(spark), pages_of(spark, data_dir))


def users_table_restart(spark, data_dir):
    """The profile table after a load that stopped mid-write was started again."""
    users = _load_after_stop(store_of(spark), users_of(spark, data_dir), pipelines.USERS, "email", F.col("id") % 2 == 1)
    return users.select("id", "email", "nat", "name_first", "name_last")


def profile_languages(spark, data_dir):
    return profiles.profile_languages(pages_of(spark, data_dir))


def device_mix(spark, data_dir):
    return profiles.device_mix(pages_of(spark, data_dir))


def changed_profiles(spark, data_dir):
    return profiles.changed_profiles(pages_of(spark, data_dir))


def players_per_nationality(spark, data_dir):
    return profiles.players_per_nationality(pages_of(spark, data_dir))


def shared_emails(spark, data_dir):
    return profiles.shared_emails(pages_of(spark, data_dir))


def profile_pages_audit(spark, data_dir):
    return profile_source.page_audit(pages_of(spark, data_dir))


def players_without_profile(spark, data_dir):
    return profiles.players_without_profile(moves_of(spark, data_dir), pages_of(spark, data_dir))


def profiles_without_games(spark, data_dir):
    return profiles.profiles_without_games(moves_of(spark, data_dir), pages_of(spark, data_dir))


# Landed CSV files

def move_csv_parse(spark, data_dir):
    return csv_lines.parse_move_lines(table(spark, data_dir, "move_csv_lines"))


def move_csv_quarantine(spark, data_dir):
    """Quarantined lines, stored as their own table and read back."""
    store = store_of(spark)
    store.publish(csv_lines.quarantined_lines(table(spark, data_dir, "move_csv_lines")), "move_csv_quarantine")
    return store.read("move_csv_quarantine")


def user_game_info_from_csv(spark, data_dir):
    parsed = csv_lines.parse_move_lines(table(spark, data_dir, "move_csv_lines"))
    return pipelines.load_games(store_of(spark), parsed, "user_game_info_from_csv")


# Players and games

def player_leaderboard(spark, data_dir):
    return players.player_leaderboard(facts_of(spark, data_dir))


def top_players(spark, data_dir):
    return players.top_players(facts_of(spark, data_dir))


def opening_win_rate(spark, data_dir):
    return players.opening_win_rate(facts_of(spark, data_dir))


def player_opening_preference(spark, data_dir):
    return players.player_opening_preference(facts_of(spark, data_dir))


def player_win_streaks(spark, data_dir):
    return players.player_win_streaks(moves_of(spark, data_dir), facts_of(spark, data_dir))


def nationality_matchups(spark, data_dir):
    latest = profiles.latest_profiles(pages_of(spark, data_dir))
    return players.nationality_matchups(facts_of(spark, data_dir), latest)


def column_usage_by_move(spark, data_dir):
    return games.column_usage_by_move(facts_of(spark, data_dir))


def game_length_outcomes(spark, data_dir):
    return games.game_length_outcomes(moves_of(spark, data_dir))


def head_to_head(spark, data_dir):
    return games.head_to_head(facts_of(spark, data_dir))


def house_bot_record(spark, data_dir):
    return games.house_bot_record(facts_of(spark, data_dir))


def game_summary(spark, data_dir):
    return games.game_summary(moves_of(spark, data_dir))


def game_board_sequence(spark, data_dir):
    return games.game_board_sequence(moves_of(spark, data_dir))


def position_book(spark, data_dir):
    return positions.position_book(moves_of(spark, data_dir), facts_of(spark, data_dir))


def opening_sequences(spark, data_dir):
    return games.opening_sequences(moves_of(spark, data_dir), facts_of(spark, data_dir))


# Activity

def daily_active_players(spark, data_dir):
    return activity.daily_active_players(moves_of(spark, data_dir))


def approx_daily_active_players(spark, data_dir):
    return activity.approx_daily_active_players(moves_of(spark, data_dir))


def hourly_move_volume(spark, data_dir):
    return activity.hourly_move_volume(moves_of(spark, data_dir))


def player_sessions(spark, data_dir):
    return activity.player_sessions(moves_of(spark, data_dir))


def peak_players_online(spark, data_dir):
    return activity.peak_players_online(moves_of(spark, data_dir))


def weekly_cohort_retention(spark, data_dir):
    return activity.weekly_cohort_retention(moves_of(spark, data_dir))


def think_time_stats(spark, data_dir):
    return activity.think_time_stats(moves_of(spark, data_dir))


def approx_think_time_quantiles(spark, data_dir):
    return activity.approx_think_time_quantiles(moves_of(spark, data_dir))


def approx_heavy_players(spark, data_dir):
    return activity.heavy_players(moves_of(spark, data_dir))


# Quality

def move_log_quality(spark, data_dir):
    return quality.move_log_quality(moves_of(spark, data_dir))


def conflicting_moves(spark, data_dir):
    return quality.conflicting_moves(moves_of(spark, data_dir))


def contradictory_results(spark, data_dir):
    return quality.contradictory_results(moves_of(spark, data_dir))


def out_of_order_moves(spark, data_dir):
    return quality.out_of_order_moves(moves_of(spark, data_dir))


# Generic reshaping

def infer_json_schema(spark: SparkSession, df: DataFrame, column: str):
    """Infers the schema of a JSON text column with Spark's distributed JSON inference."""
    texts = df.where(F.col(column).isNotNull()).select(column).rdd.map(lambda r: r[0])
    return spark.read.json(texts).schema


def flatten_nested_generic(spark, data_dir):
    """The events table with its JSON ``props`` parsed and flattened into columns."""
    events = table(spark, data_dir, "events")
    schema = infer_json_schema(spark, events, "props")
    return flatten_nested(events.withColumn("props", F.from_json("props", schema)))


def conversation_turn_pivot(spark, data_dir):
    """One row per conversation, one column of text per turn number found in the data."""
    conversations = table(spark, data_dir, "conversations")
    return pivot_sequence(
        conversations, keys=["conv_id"], step="turn", value="text", steps=None, prefix="turn_"
    )


# Streams: a run over the same input continues from the last one's checkpoint under the shared folder.

def stream_root(spark: SparkSession, name: str, source: str) -> str:
    """Where a job keeps what it has made of ``source`` so far. New files continue it; a replaced source, whose oldest file is another, starts anew."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    return f"{shared_root(spark)}/dropstat/streams/{name}/{_digest(f'{source} {files.agg(F.min("modificationTime")).first()[0]}')}"


def _stream_moves(spark, data_dir, make_view, name):
    from dropstat.sources.moves import MOVE_LOG_SCHEMA
    from dropstat.streaming import jobs as streams

    view = make_view(spark, stream_root(spark, name, f"{data_dir}/move_log.parquet"))
    return streams.run_view(view, spark, f"{data_dir.rstrip('/')}/move_log.parquet", MOVE_LOG_SCHEMA)


def move_stream_dedup(spark, data_dir):
    from dropstat.streaming.appended import distinct_moves

    source = f"{data_dir.rstrip('/')}/move_log.parquet"
    return distinct_moves(spark, source, stream_root(spark, "distinct_moves", source))


def move_stream_hourly_volume(spark, data_dir):
    from dropstat.streaming.jobs import hourly_volume_view

    return _stream_moves(spark, data_dir, hourly_volume_view, "hourly_move_volume")


def move_stream_daily_active(spark, data_dir):
    from dropstat.streaming.jobs import daily_active_view

    return _stream_moves(spark, data_dir, daily_active_view, "daily_active_players")


def completed_games_stream(spark, data_dir):
    from dropstat.streaming.jobs import completed_games_view

    return _stream_moves(spark, data_dir, completed_games_view, "completed_games_stream")


def move_stream_player_results(spark, data_dir):
    from dropstat.streaming.jobs import player_results_view

    return _stream_moves(spark, data_dir, player_results_view, "move_stream_player_results")


def profile_pages_stream(spark, data_dir):
    from dropstat.streaming.appended import ProfileStream

    source = f"{data_dir.rstrip('/')}/profile_pages.parquet"
    stream = ProfileStream(spark, stream_root(spark, "profile_stream", source))
    stream.run(source)
    return stream.profiles()


# Graphs

def player_components(spark, data_dir):
    return players.player_components(moves_of(spark, data_dir))


def player_pagerank(spark, data_dir):
    return players.player_pagerank(facts_of(spark, data_dir))


# Models

def first_player_win_model(spark, data_dir):
    from dropstat.plans.models import first_player_win_model as fit

    return fit(moves_of(spark, data_dir), facts_of(spark, data_dir))


def first_game_return_model(spark, data_dir):
    from dropstat.plans.models import first_game_return_model as fit

    return fit(moves_of(spark, data_dir))


def player_style_clusters(spark, data_dir):
    from dropstat.plans.models import player_style_clusters as fit

    return fit(moves_of(spark, data_dir), facts_of(spark, data_dir))


def next_move_model(spark, data_dir):
    from dropstat.plans.models import next_move_model as fit

    return fit(moves_of(spark, data_dir))


def player_rating_periods(spark, data_dir):
    return ratings.rating_periods(moves_of(spark, data_dir), facts_of(spark, data_dir))


# Tables kept current: a run over the same input continues from what the last one stored.

def user_game_info_incremental(spark, data_dir):
    """The fact table after the days of the move log that it has not taken in yet."""
    history = daily_facts.fact_history(spark, stream_root(spark, "user_game_info_incremental", f"{data_dir}/move_log.parquet"))
    return daily_facts.catch_up(history, moves_of(spark, data_dir))


def _facts_with_deletes(spark, data_dir):
    return daily_facts.fact_history(spark, stream_root(spark, "user_game_info_incremental_deletes", f"{data_dir}/move_log.parquet"))


def user_game_info_incremental_deletes(spark, data_dir):
    """The same, with the moves removed that were taken back."""
    return daily_facts.catch_up(_facts_with_deletes(spark, data_dir), moves_of(spark, data_dir), table(spark, data_dir, "move_retractions"))


def reports_by_day(spark, data_dir):
    """The three reports as they stood after every day; days that were published before stay as they are."""
    history, moves, retractions = _facts_with_deletes(spark, data_dir), moves_of(spark, data_dir), table(spark, data_dir, "move_retractions")
    daily_facts.catch_up(history, moves, retractions)
    published = daily_reports.report_days(spark, stream_root(spark, "reports_by_day", f"{data_dir}/move_log.parquet"))
    return daily_reports.publish(published, history, users_of(spark, data_dir), moves, retractions)


def _profile_versions(spark, data_dir):
    versions = profile_history.profile_versions(spark, stream_root(spark, "profile_versions", f"{data_dir}/profile_pages.parquet"))
    profile_history.merge_profiles(versions, pages_of(spark, data_dir))
    return versions


def users_history(spark, data_dir):
    """Merges the listing into the stored profile versions and returns them all."""
    return profile_history.users_history(_profile_versions(spark, data_dir))


def users_latest(spark, data_dir):
    """Merges the listing into the stored profile versions and returns each player's last."""
    return profile_history.users_latest(_profile_versions(spark, data_dir))
