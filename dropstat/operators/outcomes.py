"""Per-player outcomes of each game, inferred from the move log.

A player's recorded result in a game is the largest result string over their moves (binary
order, NULLs ignored). A player without one is given 'lose' when the next player of the game,
in the order (recorded NULLs first, player_id NULLs first), recorded exactly 'win', and 'draw'
otherwise. Recorded results are trusted as written: contradictions are not resolved and
'WIN' is not 'win'.

Plan shape: rows with a NULL game_id can give no output, so they are filtered at the scan.
One hash aggregate on (game_id, player_id) computes every per-seat value at once, with a
map-side partial aggregate, so exact repeats and move spreading cost nothing extra. The
inference is a ``lead`` over a window partitioned by game_id, which holds only the seats of
one game. Rows with a NULL player_id are seats of the window and are dropped only after it,
because their 'win' still decides the other player's loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropstat.functions.columns import DRAW, LOSE, WIN

RESULT_COLUMNS = ("game_id", "player_id", "winning_move_number", "player_order", "result")
DEFAULT_MAX_MOVES = 16


def move_column_names(max_moves: int = DEFAULT_MAX_MOVES) -> list[str]:
    return [f"move_{i:02d}" for i in range(1, max_moves + 1)]


def _seat_aggregates(max_moves: int) -> list[Column]:
    result = F.col("result")
    move_number = F.col("move_number")
    aggs = [
        F.max(result).alias("recorded"),
        F.max(F.when(result == WIN, move_number)).alias("winning_move_number"),
        F.min(F.when(move_number == 1, F.lit(1)).otherwise(F.lit(2))).alias("player_order"),
    ]
    aggs += [
        F.max(F.when(move_number == i, F.col("move_column"))).alias(name)
        for i, name in enumerate(move_column_names(max_moves), start=1)
    ]
    return aggs


def _infer_result(game: tuple[str, ...]) -> Column:
    seats_in_game = Window.partitionBy(*game).orderBy(
        F.col("recorded").asc_nulls_first(), F.col("player_id").asc_nulls_first()
    )
    next_recorded = F.lead("recorded", 1).over(seats_in_game)
    inferred = F.when(next_recorded == WIN, F.lit(LOSE)).otherwise(F.lit(DRAW))
    return F.coalesce(F.col("recorded"), inferred)


def game_seats(moves: DataFrame, max_moves: int = 0, *more: Column, game: tuple[str, ...] = ("game_id",)) -> DataFrame:
    """``seat_outcomes`` with the seats of unknown players and what the aggregates ``more`` give.
    ``game`` names the columns that tell games apart."""
    seats = moves.where(F.col("game_id").isNotNull()).groupBy(*game, "player_id").agg(*_seat_aggregates(max_moves), *more)
    return seats.withColumn("result", _infer_result(game))


def seat_outcomes(moves: DataFrame, max_moves: int = 0) -> DataFrame:
    """One row per (game_id, player_id) with both keys non-NULL: outcome, turn order, winning
    move and, for ``max_moves`` > 0, the column played on each move number up to it.

    ``moves`` needs game_id, player_id, move_number, move_column and result. Move numbers
    outside 1 to ``max_moves`` count towards outcomes but get no column.
    """
    return game_seats(moves, max_moves).where(F.col("player_id").isNotNull()).select(*RESULT_COLUMNS, *move_column_names(max_moves))


def player_results(moves: DataFrame) -> DataFrame:
    """Each player's outcome, turn order and winning move in every game of a move log."""
    return seat_outcomes(moves, max_moves=0)


def user_game_info(moves: DataFrame, max_moves: int = DEFAULT_MAX_MOVES) -> DataFrame:
    """The wide fact table: ``player_results`` plus ``move_01`` to ``move_NN``, the largest
    column the player played on each move number."""
    return seat_outcomes(moves, max_moves=max_moves)


def _seat_sql(max_moves: int) -> str:
    moves = ",\n         ".join(
        f"max(CASE WHEN move_number = {i} THEN move_column END) AS move_{i:02d}"
        for i in range(1, max_moves + 1)
    )
    return moves


def facts_sql(source: str = "move_log", max_moves: int = DEFAULT_MAX_MOVES) -> str:
    """DuckDB or Spark SQL that states the fact table over a move-log view, as a test oracle."""
    move_cols = "".join(f", move_{i:02d}" for i in range(1, max_moves + 1))
    move_aggs = (",\n         " + _seat_sql(max_moves)) if max_moves else ""
    return f"""
SELECT * FROM (
  SELECT game_id, player_id, winning_move_number, player_order,
         coalesce(recorded, CASE WHEN lead(recorded) OVER (
             PARTITION BY game_id ORDER BY recorded NULLS FIRST, player_id NULLS FIRST) = 'win'
           THEN 'lose' ELSE 'draw' END) AS result{move_cols}
  FROM (
    SELECT game_id, player_id, max(result) AS recorded,
           max(CASE WHEN result = 'win' THEN move_number END) AS winning_move_number,
           min(CASE WHEN move_number = 1 THEN 1 ELSE 2 END) AS player_order{move_aggs}
    FROM {source} WHERE game_id IS NOT NULL
    GROUP BY game_id, player_id
  ) AS seats
) AS resolved
WHERE player_id IS NOT NULL
"""


# Test oracles: the two fact queries stated in SQL over a view named move_log.
USER_GAME_INFO_SQL = facts_sql("move_log", DEFAULT_MAX_MOVES)
PLAYER_RESULTS_SQL = facts_sql("move_log", 0)
