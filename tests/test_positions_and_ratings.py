"""Position book and daily ratings against a replay in plain Python. All games are made up."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from helpers import assert_same_rows, spark_rows

from dropstat.operators.outcomes import user_game_info
from dropstat.plans.positions import position_book
from dropstat.plans.ratings import rating_periods, ratings_after
from dropstat.sources.moves import MOVE_LOG_SCHEMA

T0 = datetime(2026, 5, 1, 23, 30)


@pytest.fixture(scope="module")
def moves():
    rng = random.Random(4)
    rows = []
    for game in range(150):
        players = rng.choice([(7, rng.randint(1, 6)), (rng.randint(1, 6), 7), (rng.randint(1, 6), rng.randint(1, 6)), (3, None)])
        length, start = rng.randint(1, 17), T0 + timedelta(minutes=rng.randrange(5000))
        narrow = rng.random() < 0.3  # soon a fifth piece in one column
        for number in range(1, length + 1):
            column = rng.choice([2, 2, 1]) if narrow else rng.choice([1, 2, 3, 4] * 8 + [0, 5, None])
            result = rng.choice(["win", "draw", "win ", None]) if number == length else None
            rows.append((f"g{game}", players[1 - number % 2], number, column, result, start + timedelta(seconds=number)))
    rows += [row for row in rows if rng.random() < 0.05]
    rows += [(row[0], row[1], row[2], 4, row[4], row[5] + timedelta(1)) for row in rows[:50]]
    return rows + [(None, 1, 1, 1, "win", T0)]


def test_position_book(spark, moves):
    log = spark.createDataFrame(moves, MOVE_LOG_SCHEMA)
    facts = user_game_info(log)
    ended = defaultdict(set)
    for row in facts.where("player_order = 1").collect():
        ended[row.game_id].add(row.result)
    games = defaultdict(dict)
    for game, _, number, column, *_ in moves:
        if game and column is not None:
            games[game][number] = max(column, games[game].get(number, column))
    book = defaultdict(Counter)
    for game, played in games.items():
        board = ["", "", "", ""]
        for number in range(1, 17):
            column = played.get(number)
            if column not in (1, 2, 3, 4) or len(board[column - 1]) == 4:
                break
            book["/".join(board), column].update(["games", *ended[game]])
            board[column - 1] += "12"[1 - number % 2]
    expected = [(*place, n["games"], n["win"], n["lose"], n["draw"]) for place, n in book.items()]
    assert_same_rows(spark_rows(position_book(log, facts)), expected)
    assert any(len(position) == 19 for position, _ in book) or max(len(position) for position, _ in book) > 12


def test_rating_periods(spark, moves, monkeypatch):
    monkeypatch.setattr("dropstat.plans.ratings.DAY_STAKE", 200)  # so that the limit is met by few games
    log = spark.createDataFrame(moves, MOVE_LOG_SCHEMA)
    facts = user_game_info(log)
    seats, started = defaultdict(list), {}
    for row in facts.collect():
        seats[row.game_id].append((row.result, row.player_id))
    for game, *_, at in moves:
        started[game] = min(at, started.get(game, at))
    days = defaultdict(list)
    for game, players in seats.items():
        results = sorted(result for result, _ in players)
        if results in (["lose", "win"], ["draw", "draw"]):
            days[started[game].date()].append(players)
    ratings, expected = defaultdict(lambda: 1500.0), []
    for day in sorted(days):
        gain, games = Counter(), Counter()
        for pair in days[day]:
            for (result, own), (_, other) in (pair, pair[::-1]):
                games[own] += 1
                gain[own] += {"win": 1, "draw": 0.5, "lose": 0}[result] - 1 / (1 + 10 ** ((ratings[other] - ratings[own]) / 400))
        for player, n in games.items():
            ratings[player] += min(32, 200 / n) * gain[player]
        expected += [(player, day, n, ratings[player]) for player, n in games.items()]
    assert len(days) > 2 and max(row[2] for row in expected) > 6
    assert_same_rows(spark_rows(rating_periods(log, facts)), expected)
    assert rating_periods(log.limit(0), facts.limit(0)).isEmpty()


def test_ratings_are_not_broadcast(spark, capsys):
    games = spark.range(2).selectExpr("date'2026-01-01' day", "int(id) player_id", "int(1 - id) opponent", "1L games", "double(id) points")
    rating = spark.range(2).selectExpr("int(id) player_id", "1500D rating")
    after = ratings_after(date(2026, 1, 1), games, rating)
    after.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(row.rating for row in after.collect()) == [1484.0, 1516.0]
