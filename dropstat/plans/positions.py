"""Board positions: what was played from each, and how those games ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropstat.functions.columns import DRAW, LOSE, WIN
from dropstat.operators.outcomes import DEFAULT_MAX_MOVES, move_column_names
from dropstat.plans.games import game_board_sequence

COLUMNS = HEIGHT = 4


def _replay(moves: list[str]) -> Column:
    """The (position, move_column) pairs of a game, from its moves in order up to the first impossible one.

    A position lists the pieces of each column from the bottom: 1 for the first player's, 2 for the other's."""
    step = "struct<position: string, move_column: int>"
    start = F.struct(F.lit(True).alias("on"), F.array_repeat(F.lit(""), COLUMNS).alias("board"), F.array().cast(f"array<{step}>").alias("steps"))

    def play(state: Column, move: Column) -> Column:
        column, board = move["column"], state["board"]
        possible = state["on"] & column.between(1, COLUMNS) & (F.length(F.get(board, column - 1)) < HEIGHT)
        dropped = F.transform(board, lambda pieces, i: F.when(i == column - 1, F.concat(pieces, move["piece"])).otherwise(pieces))
        made = F.struct(F.array_join(board, "/").alias("position"), column.alias("move_column"))
        after = F.struct(F.lit(True).alias("on"), dropped.alias("board"), F.concat(state["steps"], F.array(made)).alias("steps"))
        return F.when(possible, after).otherwise(F.struct(F.lit(False).alias("on"), board.alias("board"), state["steps"].alias("steps")))

    pieces = [F.struct(F.col(name).alias("column"), F.lit("12"[i % 2]).alias("piece")) for i, name in enumerate(moves)]
    return F.aggregate(F.array(*pieces), start, play, lambda state: state["steps"])


def position_book(moves: DataFrame, facts: DataFrame) -> DataFrame:
    """For every position reached and column played from it: the games, and how many of them the first
    player won, lost and drew. Games are replayed up to the first missing or impossible move."""
    names = move_column_names(DEFAULT_MAX_MOVES)
    ended = {"first_wins": WIN, "first_losses": LOSE, "first_draws": DRAW}
    first = facts.where("player_order = 1").groupBy("game_id").agg(
        *(F.max((F.col("result") == result).cast("int")).alias(name) for name, result in ended.items())
    )
    # games that took the same course are replayed once
    courses = game_board_sequence(moves).where("move_01 is not null").join(first, "game_id", "left").groupBy(*names).agg(
        F.count("*").alias("games"), *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ended)
    )
    steps = courses.select(F.explode(_replay(names)).alias("step"), "games", *ended)
    return steps.groupBy("step.position", "step.move_column").agg(F.sum("games").alias("games"), *(F.sum(name).alias(name) for name in ended))
