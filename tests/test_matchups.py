"""Nationality matchups against a plain-Python count over small fact and profile rows built
by the test, including games that do not have exactly one first and one second player,
players without a profile and profiles without a nationality."""

import random
from collections import Counter

from pyspark.sql import types as T

from dropstat.plans.players import nationality_matchups

FACT_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("player_id", T.IntegerType()),
        T.StructField("player_order", T.IntegerType()),
        T.StructField("result", T.StringType()),
    ]
)
PROFILE_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType()), T.StructField("nat", T.StringType())]
)


def brute_force(facts, profiles):
    nat = dict(profiles)
    by_game = {}
    for game, player, order, result in facts:
        by_game.setdefault(game, []).append((player, order, result))
    games, wins = Counter(), Counter()
    for rows in by_game.values():
        firsts = [r for r in rows if r[1] == 1]
        seconds = [r for r in rows if r[1] == 2]
        if len(firsts) != 1 or len(seconds) != 1:
            continue
        key = (nat.get(firsts[0][0]), nat.get(seconds[0][0]))
        games[key] += 1
        wins[key] += firsts[0][2] == "win"
    return sorted(
        ((a, b, games[(a, b)], wins[(a, b)]) for a, b in games),
        key=lambda r: (str(r[0]), str(r[1])),
    )


def test_matchups_match_brute_force(spark):
    rng = random.Random(11)
    players = list(range(1, 30))
    facts = []
    for g in range(300):
        a, b = rng.sample(players, 2)
        result = rng.choice(["win", "lose", "draw", None])
        other = {"win": "lose", "lose": "win"}.get(result, result)
        facts.append((f"g{g}", a, 1, result))
        facts.append((f"g{g}", b, 2, other))
    # Odd games: two first players, no second player, and a third player moving second.
    facts += [("x1", 1, 1, "win"), ("x1", 2, 1, "lose"), ("x1", 3, 2, None)]
    facts += [("x2", 4, 1, "win")]
    facts += [("x3", 5, 1, "win"), ("x3", 6, 2, "lose"), ("x3", 7, 2, "lose")]
    # Player 1 is house-bot-like: many extra games against everyone.
    for g, opp in enumerate(players[1:] * 5):
        facts.append((f"h{g}", 1, 1 + g % 2, rng.choice(["win", "lose"])))
        facts.append((f"h{g}", opp, 2 - g % 2, None))
    # Players 25-29 have no profile; player 3 has one without a nationality.
    profiles = [(p, rng.choice(["DE", "FR", "NO"])) for p in range(1, 25) if p != 3] + [(3, None)]
    got = nationality_matchups(
        spark.createDataFrame(facts, FACT_SCHEMA), spark.createDataFrame(profiles, PROFILE_SCHEMA)
    ).collect()
    got = sorted(
        ((r["first_nat"], r["second_nat"], r["games"], r["first_wins"]) for r in got),
        key=lambda r: (str(r[0]), str(r[1])),
    )
    assert got == brute_force(facts, profiles)
