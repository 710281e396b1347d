"""Models learned from the sf0.01 move log: held-out behaviour and internal consistency."""

import math
import random
import uuid
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from dropstat import jobs
from dropstat.operators.outcomes import user_game_info
from dropstat.plans.models import first_game_return_model, first_player_win_model
from dropstat.sources.moves import MOVE_LOG_SCHEMA


def _held_out_accuracy(spark, winner):
    """How often the model names the winner of held-out games, and how often the more common side wins.
    The games are made up."""
    rng = random.Random(5)
    rows = []
    for game in range(900):
        first, second = rng.sample(range(20), 2)
        wins_first = winner(rng, first, second)
        players = [first, second] * 2 + ([first] if wins_first else [first, second])
        for number, player in enumerate(players, 1):
            at = datetime(2026, 1, 1) + timedelta(days=game // 15, minutes=number)
            rows.append((f"g{game}", player, number, rng.randint(1, 4), "win" if number == len(players) else None, at))
    moves = spark.createDataFrame(rows, MOVE_LOG_SCHEMA)
    held = first_player_win_model(moves, user_game_info(moves)).where("split = 'held_out'").collect()
    assert len(held) > 100
    right = sum((r.p_first_player_wins >= 0.5) == (r.label == 1) for r in held) / len(held)
    base = sum(r.label for r in held) / len(held)
    return right, max(base, 1 - base)


def test_win_model_learns_who_is_stronger(spark):
    right, base = _held_out_accuracy(
        spark, lambda rng, first, second: first % 2 > second % 2 or (first % 2 == second % 2 and rng.random() < 0.5)
    )
    assert right > base + 0.1


def test_win_model_finds_nothing_in_random_results(spark):
    right, base = _held_out_accuracy(spark, lambda rng, first, second: rng.random() < 0.5)
    assert right < base + 0.08


def test_win_model_computes_the_facts_once(spark, tmp_path):
    def traced(batches):
        (tmp_path / uuid.uuid4().hex).touch()
        yield from batches

    at = datetime(2026, 1, 1)  # made-up games
    rows = [(f"g{g}", g % 3 + 3 * (m % 2), m, g % 4 + 1, "win" if m == 3 + g % 2 else None, at + timedelta(days=g)) for g in range(40) for m in range(1, 4 + g % 2)]
    moves = spark.createDataFrame(rows, MOVE_LOG_SCHEMA)
    facts = user_game_info(moves).coalesce(1)
    assert first_player_win_model(moves, facts.mapInPandas(traced, facts.schema)).count() == 40
    assert len(list(tmp_path.iterdir())) <= 2  # Spark may compute what it checkpoints twice


def test_style_clusters_cover_every_player(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    clusters = jobs.player_style_clusters(spark, folder)
    players = jobs.moves_of(spark, folder).where("player_id IS NOT NULL").select("player_id").distinct()
    assert clusters.count() == players.count()
    assert clusters.select("style").distinct().count() <= 4


def test_next_move_probabilities_sum_to_one_per_context(spark, data_dir):
    scored = jobs.next_move_model(spark, f"{data_dir}/sf0.01")
    per_context = scored.select("prev2", "prev1", "move_column", "p_played").distinct().groupBy(
        "prev2", "prev1"
    ).agg(F.sum("p_played").alias("total"))
    assert per_context.where(F.abs(F.col("total") - 1.0) > 1e-9).count() == 0


def test_return_model_labels_and_held_out_loss(spark, data_dir):
    log = [tuple(row) for row in jobs.moves_of(spark, f"{data_dir}/sf0.1").select("game_id", "player_id", "logged_at").collect()]
    start, played = {}, defaultdict(set)
    for game, player, at in log:
        if game is not None:
            start[game] = min(at, start.get(game, at))
            played[player].add(game)
    played.pop(None, None)
    end, month = max(at for *_, at in log), timedelta(days=28)
    got = first_game_return_model(jobs.moves_of(spark, f"{data_dir}/sf0.1")).collect()
    assert sorted(row.player_id for row in got) == sorted(played)
    for row in got:
        first, *later = sorted(start[game] for game in played[row.player_id])
        returned = None if first + month > end else bool(later) and later[0] <= first + month
        assert (row.first_game_at, row.returned, row.held_out) == (first, returned, row.player_id % 5 == 0)
    loss = lambda rows, p: -sum(math.log(p(r) if r.returned else 1 - p(r)) for r in rows) / len(rows)
    known = [row for row in got if row.returned is not None]
    held, rest = [r for r in known if r.held_out], [r for r in known if not r.held_out]
    share = sum(r.returned for r in rest) / len(rest)
    assert loss(held, lambda r: r.return_probability) < 0.98 * loss(held, lambda r: share)


def test_return_model_with_little_to_learn_from(spark):
    at = datetime(2026, 1, 1)  # made-up games
    rows = [("a", 1, 1, 1, None, at), ("b", 1, 1, 1, None, at), ("a", 5, 2, 1, "win", at), (None, 3, 1, 1, None, at + timedelta(days=28))]
    got = first_game_return_model(spark.createDataFrame(rows, MOVE_LOG_SCHEMA)).orderBy("player_id").collect()
    assert [(r.player_id, r.returned, round(r.return_probability, 3)) for r in got] == [(1, True, 0.667), (5, False, 0.667)]
    assert first_game_return_model(spark.createDataFrame([], MOVE_LOG_SCHEMA)).isEmpty()
