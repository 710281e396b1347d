"""The fact table after each day's moves and retractions, against the batch job over what is left.
All games are made up."""

import random
from datetime import date, datetime, timedelta

import pytest
from helpers import assert_same_rows, spark_rows

from dropstat.operators.outcomes import user_game_info
from dropstat.plans.daily_facts import apply_days, catch_up, fact_history, facts
from dropstat.sources.moves import MOVE_LOG_SCHEMA

RETRACTIONS = "retraction_id long, game_id string, player_id long, move_number int, retracted_at timestamp"
START = date(2026, 3, 1)


def made_up(days=5):
    rng = random.Random(2)
    time = lambda: datetime(2026, 3, 1) + timedelta(days=rng.randrange(days), minutes=rng.randrange(1440))
    pick = lambda *values: rng.choice(values)
    moves = [
        (pick("a", "b", "c", "d", None), pick(1, 2, 2, None), pick(1, 2, 3, 17, None), pick(1, 2, 3, None), pick(None, None, "win", "win ", "draw"), time())
        for _ in range(120)
    ]
    moves += moves[:10]
    taken = [(i, pick("a", "b", "c", "e", None), pick(1, 2, None), pick(1, 2, 3, 18, None), time()) for i in range(40)]
    # a game that loses all its moves, one of which is logged again after the retraction
    at = datetime(2026, 3, 2, 12)
    moves += [("gone", 7, 1, 1, "win", at), ("gone", 8, 2, 1, None, at), ("back", 7, 1, 1, "win", at), ("back", 7, 1, 2, None, at + timedelta(days=2))]
    taken += [(100, "gone", 7, 1, at), (101, "gone", 8, 2, at + timedelta(days=1)), (102, "back", 7, 1, at + timedelta(hours=1))]
    return moves, taken


def left(moves, taken, day):
    """The moves received by the end of ``day`` and not taken back by then."""
    received = [move for move in moves if move[5].date() <= day]
    notices = [notice for notice in taken if notice[4].date() <= day]
    return [m for m in received if not any(None not in n and n[1:4] == m[:3] and m[5] <= n[4] for n in notices)]


@pytest.mark.parametrize("together", [1, 2, 9])
@pytest.mark.parametrize("with_retractions", [True, False])
def test_table_after_every_day(spark, scratch, together, with_retractions):
    moves, taken = made_up()
    taken = taken if with_retractions else []
    log = spark.createDataFrame(moves, MOVE_LOG_SCHEMA)
    notices = spark.createDataFrame(taken, RETRACTIONS) if with_retractions else None
    table = fact_history(spark, f"{scratch}/facts")
    got = catch_up(table, log, notices, days=together)
    for day in (START + timedelta(i) for i in range(5)):
        expected = spark_rows(user_game_info(spark.createDataFrame(left(moves, taken, day), MOVE_LOG_SCHEMA)))
        assert_same_rows(spark_rows(facts(table, day.isoformat())), expected)
    assert_same_rows(spark_rows(got), expected)
    # the last two days again, by a new session's table
    again = fact_history(spark, f"{scratch}/facts")
    apply_days(again, START + timedelta(3), START + timedelta(4), log, notices)
    assert_same_rows(spark_rows(facts(again)), expected)
    assert_same_rows(spark_rows(catch_up(again, log, notices)), expected)


def test_only_games_of_the_batch_are_written(spark, scratch):
    at = datetime(2026, 3, 1, 9)
    moves = [("a", 1, 1, 1, None, at), ("b", 1, 1, 1, None, at), ("b", 2, 2, 1, "win", at + timedelta(days=1))]
    table = fact_history(spark, f"{scratch}/facts")
    catch_up(table, spark.createDataFrame(moves, MOVE_LOG_SCHEMA), days=1)
    written = spark.read.parquet(f"{scratch}/facts/runs/*").groupBy("since").agg({"game_id": "collect_set"}).orderBy("since")
    assert [sorted(row[1]) for row in written.collect()] == [["a", "b"], ["b"]]


def test_nothing_arrived(spark, scratch):
    table = fact_history(spark, f"{scratch}/facts")
    assert catch_up(table, spark.createDataFrame([], MOVE_LOG_SCHEMA)).isEmpty()


def test_days_that_wait_are_taken_in_together(spark, scratch):
    at = datetime(2026, 3, 1)
    table = fact_history(spark, scratch)
    moves = [(f"game {day}", 1, 1, 1, None, at + timedelta(days=day)) for day in (0, 40, 90)]
    assert catch_up(table, spark.createDataFrame(moves, MOVE_LOG_SCHEMA)).count() == 3
    assert spark.read.parquet(f"{scratch}/commits").count() == 1


def test_states_are_dealt_out_by_game_once(spark, scratch, monkeypatch, capsys):
    at = datetime(2026, 3, 1)
    log = spark.createDataFrame([("a", 1, 1, 1, None, at)], MOVE_LOG_SCHEMA)
    notices = spark.createDataFrame([(1, "a", 1, 1, at)], RETRACTIONS)
    table = fact_history(spark, scratch)
    monkeypatch.setattr(table, "update", lambda rows, last: rows.explain())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        apply_days(table, START, START, log, notices)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    above_the_join = capsys.readouterr().out.split("Join")[0]
    assert "Window" in above_the_join and "Exchange" not in above_the_join
