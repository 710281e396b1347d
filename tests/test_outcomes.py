"""Outcome inference, the fact table and the three reports on small hand-made games.

The games: g1 first player wins, g2 second player wins, g3 draw, g4 unfinished, g5 one id on
both sides, g6 an unparseable winner id, g7 no move 1 and a player without a profile, g8 a
repeated move and a result in the wrong case. Ids, emails and nationalities are made up.
"""

from dropstat.operators.outcomes import player_results, user_game_info
from dropstat.sources.moves import MOVE_SCHEMA

MOVES = [
    ("g1", 1, 1, 1, None), ("g1", 2, 2, 2, None), ("g1", 1, 3, 1, "win"),
    ("g2", 1, 1, 2, None), ("g2", 3, 2, 3, "win"),
    ("g3", 2, 1, 1, None), ("g3", 4, 2, 4, "draw"),
    ("g4", 5, 1, 3, None), ("g4", 6, 2, 3, None),
    ("g5", 7, 1, 4, None), ("g5", 7, 2, 4, "win"),
    ("g6", 8, 1, 2, None), ("g6", None, 2, 1, "win"),
    ("g7", 1, 2, 1, None), ("g7", 99, 3, 2, "win"),
    ("g8", 2, 1, 1, None), ("g8", 2, 1, 3, None), ("g8", 3, 2, 2, "WIN"),
]

USERS = [
    (1, "u1@example.com", "FI"), (2, "u2@example.com", "FI"), (3, "çağ3@example.com", "TR"),
    (4, "کاربر4@example.com", "IR"), (5, "u5@example.com", "US"), (6, "u6@example.com", "US"),
    (7, "größe7@example.com", "DE"), (8, "u8@example.com", None), (9, "u9@example.com", "NZ"),
]

EXPECTED_FACTS = {
    ("g1", 1, 3, 1, "win", 1), ("g1", 2, None, 2, "lose", None),
    ("g2", 1, None, 1, "lose", 2), ("g2", 3, 2, 2, "win", None),
    ("g3", 2, None, 1, "draw", 1), ("g3", 4, None, 2, "draw", None),
    ("g4", 5, None, 1, "draw", 3), ("g4", 6, None, 2, "draw", None),
    ("g5", 7, 2, 1, "win", 4),
    ("g6", 8, None, 1, "lose", 2),
    ("g7", 1, None, 2, "lose", None), ("g7", 99, 3, 2, "win", None),
    ("g8", 2, None, 1, "draw", 3), ("g8", 3, None, 2, "WIN", None),
}


def moves_df(spark, rows=MOVES):
    return spark.createDataFrame(rows, MOVE_SCHEMA)


def users_df(spark):
    return spark.createDataFrame(USERS, "id bigint, email string, nat string")


def test_fact_table_first_columns(spark):
    facts = user_game_info(moves_df(spark))
    got = {tuple(r) for r in facts.select(*facts.columns[:6]).collect()}
    assert got == EXPECTED_FACTS
    assert facts.columns[5:] == [f"move_{i:02d}" for i in range(1, 17)]


def test_player_results_matches_fact_table(spark):
    got = {tuple(r) for r in player_results(moves_df(spark)).collect()}
    assert got == {r[:5] for r in EXPECTED_FACTS}


def test_outcome_table_cases(spark):
    cases = {
        "a": [(1, None), (2, "win")],
        "b": [(1, None), (2, "draw")],
        "c": [(1, None), (2, None)],
        "d": [(1, None)],
        "e": [(1, None), (2, "lose")],
        "f": [(1, "win"), (2, "win")],
        "g": [(1, None), (2, "WIN")],
        "h": [(1, None), (2, None), (3, "win")],
    }
    rows = [(g, p, i + 1, 1, r) for g, seats in cases.items() for i, (p, r) in enumerate(seats)]
    got = {(r.game_id, r.player_id): r.result for r in player_results(moves_df(spark, rows)).collect()}
    assert got == {
        ("a", 1): "lose", ("a", 2): "win", ("b", 1): "draw", ("b", 2): "draw",
        ("c", 1): "draw", ("c", 2): "draw", ("d", 1): "draw", ("e", 1): "draw",
        ("e", 2): "lose", ("f", 1): "win", ("f", 2): "win", ("g", 1): "draw",
        ("g", 2): "WIN", ("h", 1): "draw", ("h", 2): "lose", ("h", 3): "win",
    }


def test_exact_repeats_change_nothing(spark):
    once = {tuple(r) for r in user_game_info(moves_df(spark)).collect()}
    twice = {tuple(r) for r in user_game_info(moves_df(spark, MOVES + MOVES)).collect()}
    assert once == twice


def test_result_does_not_depend_on_partitioning(spark):
    base = moves_df(spark)
    a = sorted(tuple(r) for r in user_game_info(base.repartition(1)).collect())
    b = sorted(tuple(r) for r in user_game_info(base.repartition(7, "move_number")).collect())
    assert a == b


def test_move_beyond_sixteen_counts_for_outcome_only(spark):
    rows = [("x", 1, 1, 1, None), ("x", 2, 17, 2, "win")]
    facts = user_game_info(moves_df(spark, rows))
    got = {r.player_id: r for r in facts.collect()}
    assert got[1].result == "lose" and got[2].winning_move_number == 17
    assert all(getattr(got[2], f"move_{i:02d}") is None for i in range(1, 17))
