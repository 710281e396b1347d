"""Streams over files that arrive in several batches, including a replayed batch after a
restart, compared with the batch jobs over all rows. The games are made up."""

import json
import os
from datetime import datetime, timedelta

import pytest

from dropstat import jobs
from dropstat.operators.outcomes import player_results
from dropstat.plans.activity import daily_active_players, hourly_move_volume
from dropstat.plans.games import game_summary
from dropstat.plans.profiles import users_table
from dropstat.sources.moves import MOVE_LOG_SCHEMA
from dropstat.streaming import jobs as streams
from dropstat.streaming.appended import PROFILE_COLUMNS, ProfileStream, distinct_moves

T0 = datetime(2026, 1, 1, 10, 0)


def day_rows(day):
    rows = []
    for g in range(3):
        gid = f"d{day}g{g}"
        for m in range(1, 8):
            rows.append((gid, 100 + g if m % 2 else 200 + day, m, (m + g) % 4 + 1,
                         "win" if m == 7 else None, T0 + timedelta(days=day, minutes=m)))
    # A late row of an earlier day's game arrives with this day.
    if day > 0:
        rows.append((f"d{day - 1}g0", 300, 9, 1, "win", T0 + timedelta(days=day, hours=2)))
        rows.append(rows[0])
    return rows


def land(spark, folder, day):
    spark.createDataFrame(day_rows(day), MOVE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_player_results_stream_over_several_batches(spark, scratch):
    folder = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "view")
    for day in range(3):
        land(spark, folder, day)
        view = streams.player_results_view(spark, root)
        view.run(streams.file_stream(spark, folder, MOVE_LOG_SCHEMA, files_per_trigger=1))
    everything = spark.read.schema(MOVE_LOG_SCHEMA).parquet(folder)
    assert sorted_rows(view.result()) == sorted_rows(player_results(everything))
    # A replay of an already processed batch changes nothing.
    raw = view.spark.read.parquet(view.raw_path)
    last = raw.agg({"_batch": "max"}).collect()[0][0]
    replay = raw.where(f"_batch = {last}").drop("part", "_batch")
    view.apply_batch(replay, last)
    assert sorted_rows(view.result()) == sorted_rows(player_results(everything))


def test_hourly_volume_stream_counts_late_rows(spark, scratch):
    folder = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "view")
    for day in range(2):
        land(spark, folder, day)
    view = streams.hourly_volume_view(spark, root)
    view.run(streams.file_stream(spark, folder, MOVE_LOG_SCHEMA, files_per_trigger=1))
    everything = spark.read.schema(MOVE_LOG_SCHEMA).parquet(folder)
    assert sorted_rows(view.result()) == sorted_rows(hourly_move_volume(everything))


def test_distinct_moves_are_appended_once(spark, scratch):
    folder, root = os.path.join(scratch, "landing"), os.path.join(scratch, "stream")
    for day in range(3):
        land(spark, folder, day)
        got = distinct_moves(spark, folder, root, files_per_trigger=1)
    files = sorted(name for name in os.listdir(f"{root}/moves") if name.endswith(".parquet"))
    everything = spark.read.schema(MOVE_LOG_SCHEMA).parquet(folder)
    assert sorted_rows(got) == sorted_rows(everything.distinct())
    # a restart finds nothing new; repeats that arrive now add nothing
    distinct_moves(spark, folder, root)
    land(spark, folder, 1)
    assert sorted_rows(distinct_moves(spark, folder, root)) == sorted_rows(everything.distinct())
    assert set(files) <= set(os.listdir(f"{root}/moves"))


def profile_page(shard, number, records):
    """A page of made-up profiles, or one with the given text."""
    body = records if isinstance(records, str) else json.dumps(
        [{"id": i, "data": {"email": f"p{i}@example.com", "nat": "FI", "languages": ["fi", "en"]}} for i in records]
    )
    return (shard, number, body, T0 + timedelta(seconds=number))


def test_profile_stream_closes_shards_at_their_end(spark, scratch):
    arrivals = [
        ([profile_page(0, 0, [1, 2]), profile_page(1, 1, [6]), profile_page(2, 0, "[]")], {(0, None), (1, None)}),
        ([profile_page(0, 3, "[]"), profile_page(1, 2, "[]"), profile_page(0, 2, [3])], {(0, 3), (1, 2)}),
        ([profile_page(0, 1, "[ ]"), profile_page(1, 0, [5, 5]), profile_page(2, 1, "no JSON")], set()),  # shard 0 ends earlier than known
        ([profile_page(3, 0, [7])], {(3, None)}),
    ]
    folder = os.path.join(scratch, "pages")
    pages = []
    for rows, pending in arrivals:
        spark.createDataFrame(rows, streams.PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        pages += rows
        stream = ProfileStream(spark, os.path.join(scratch, "stream"))
        stream.run(folder, files_per_trigger=1)
        assert set(map(tuple, stream.pending().collect())) == pending
    stream.run(folder)
    expected = users_table(spark.createDataFrame([row for row in pages if row[0] < 3], streams.PAGES_SCHEMA)).select(*PROFILE_COLUMNS)
    assert sorted_rows(stream.profiles()) == sorted_rows(expected)
    assert sorted(row.id for row in stream.profiles().collect()) == sorted([1, 2, 5, 5, 6] * 2)


def test_profile_stream_names_an_unreadable_page(spark, scratch):
    folder = os.path.join(scratch, "pages")
    rows = [profile_page(4, 0, [1]), profile_page(4, 1, "no JSON"), profile_page(4, 2, "[]")]
    spark.createDataFrame(rows, streams.PAGES_SCHEMA).write.parquet(folder)
    stream = ProfileStream(spark, os.path.join(scratch, "stream"))
    stream.run(folder)
    with pytest.raises(Exception, match="shard 4 is unusable: page 1"):
        stream.profiles().collect()


def test_csv_landing_stream_reads_each_file_once_and_quarantines(spark, scratch):
    from dropstat.sources.csv_lines import parse_move_lines, quarantined_lines

    header = "game_id,player_id,move_number,column,result"
    files = {
        "landing/a.csv": [header, "c1,1,1,2,", "c1,2,2,x,"],
        "landing/b.csv": [header, "c2,3,1,1,", "c2,4,2"],
    }
    folder = os.path.join(scratch, "lines")
    view = streams.csv_landing_view(spark, os.path.join(scratch, "view"))
    for name, lines in files.items():
        rows = [(name, i + 1, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, streams.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        view.run(streams.file_stream(spark, folder, streams.LINES_SCHEMA, files_per_trigger=1))
    view.run(streams.file_stream(spark, folder, streams.LINES_SCHEMA, files_per_trigger=1))
    everything = spark.read.schema(streams.LINES_SCHEMA).parquet(folder)
    expected = sorted_rows(parse_move_lines(everything))
    assert sorted_rows(view.result()) == expected
    # The first file lands again, under another Parquet file.
    again = [("landing/a.csv", i + 1, line) for i, line in enumerate(files["landing/a.csv"])]
    spark.createDataFrame(again, streams.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    view.run(streams.file_stream(spark, folder, streams.LINES_SCHEMA, files_per_trigger=1))
    everything = everything.distinct()
    assert sorted_rows(view.result()) == expected
    assert sorted_rows(view.result(output="quarantine")) == sorted_rows(quarantined_lines(everything))


def folder_of_moves(spark, scratch):
    """The move log as a folder of several files."""
    folder = os.path.join(scratch, "move_log.parquet")
    for day in range(2):
        land(spark, folder, day)
    return spark.read.schema(MOVE_LOG_SCHEMA).parquet(folder)


def test_completed_games_of_a_folder(spark, scratch):
    expected = game_summary(folder_of_moves(spark, scratch)).select("game_id", "started_at", "moves")
    assert sorted_rows(jobs.completed_games_stream(spark, scratch).select("game_id", "started_at", "moves")) == sorted_rows(expected)


def test_daily_active_players_of_a_folder(spark, scratch):
    expected = daily_active_players(folder_of_moves(spark, scratch))
    assert sorted_rows(jobs.move_stream_daily_active(spark, scratch).select(expected.columns)) == sorted_rows(expected)


def test_hourly_move_volume_of_a_folder(spark, scratch):
    expected = hourly_move_volume(folder_of_moves(spark, scratch))
    assert sorted_rows(jobs.move_stream_hourly_volume(spark, scratch).select(expected.columns)) == sorted_rows(expected)


def test_player_results_and_distinct_moves_of_a_folder(spark, scratch):
    moves = folder_of_moves(spark, scratch)
    assert sorted_rows(jobs.move_stream_player_results(spark, scratch)) == sorted_rows(player_results(moves))
    assert sorted_rows(jobs.move_stream_dedup(spark, scratch)) == sorted_rows(moves.distinct())


def test_profiles_of_a_folder(spark, scratch):
    rows = [profile_page(0, 0, [1, 2]), profile_page(0, 1, "[]")]
    pages = spark.createDataFrame(rows, streams.PAGES_SCHEMA)
    pages.repartition(2).write.parquet(os.path.join(scratch, "profile_pages.parquet"))
    assert sorted_rows(jobs.profile_pages_stream(spark, scratch)) == sorted_rows(users_table(pages).select(*PROFILE_COLUMNS))
