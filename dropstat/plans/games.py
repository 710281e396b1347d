"""Per-game jobs over the move log and the fact table.

Every aggregate here is keyed by game_id, which holds a handful of rows, so none of them can
skew; those keyed by a player aggregate first (with map-side partial aggregation), so even the
house bot reaches the final reducer as a few partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstat.functions.columns import DRAW, LOSE, WIN, count_where, ratio
from dropstat.operators.outcomes import DEFAULT_MAX_MOVES, move_column_names
from dropstat.operators.reshape import pivot_sequence


def _games(moves: DataFrame) -> DataFrame:
    return moves.where(F.col("game_id").isNotNull())


def game_summary(moves: DataFrame) -> DataFrame:
    """One row per game: players, distinct moves, rows, first and last log time, the single
    winner (NULL when none or several) and whether it is a draw.

    Move numbers from 0 to 63 are counted as the bits of one number, others as distinct values: a task
    then holds a few rows per game, not one for every move."""
    result, number = F.col("result"), F.col("move_number")
    small = number.between(0, 63)
    winner = F.when(result == WIN, F.col("player_id"))
    per_game = _games(moves).groupBy("game_id").agg(
        F.count_distinct("player_id").alias("players"),
        F.bit_or(F.when(small, F.expr("shiftleft(1L, move_number)"))).alias("small_moves"),
        F.count_distinct(F.when(~small, number)).alias("other_moves"),
        F.count(F.lit(1)).alias("rows"),
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("last_logged_at"),
        F.min(winner).alias("first_winner"),
        F.max(winner).alias("last_winner"),
        F.max((result == WIN).cast("int")).alias("has_win"),
        F.max((result == DRAW).cast("int")).alias("has_draw"),
    )
    return per_game.select(
        "game_id",
        "players",
        (F.coalesce(F.bit_count("small_moves"), F.lit(0)) + F.col("other_moves")).alias("moves"),
        "rows",
        "started_at",
        "last_logged_at",
        F.when(F.col("first_winner") == F.col("last_winner"), F.col("first_winner")).alias("winner_id"),
        ((F.coalesce(F.col("has_win"), F.lit(0)) == 0)
         & (F.coalesce(F.col("has_draw"), F.lit(0)) == 1)).alias("is_draw"),
    )


def game_board_sequence(moves: DataFrame, max_moves: int = DEFAULT_MAX_MOVES) -> DataFrame:
    """One row per game with the largest column played at every move number 1 to max_moves,
    whoever played it."""
    return pivot_sequence(
        _games(moves),
        keys=["game_id"],
        step="move_number",
        value="move_column",
        steps=range(1, max_moves + 1),
        prefix="move_",
    )


def game_length_outcomes(moves: DataFrame) -> DataFrame:
    """Distinct games per length (highest move number), split into decided, drawn and
    unresolved games."""
    result = F.col("result")
    per_game = _games(moves).groupBy("game_id").agg(
        F.max("move_number").alias("game_length"),
        F.max((result == WIN).cast("int")).alias("w"),
        F.max((result == DRAW).cast("int")).alias("d"),
    )
    decided = F.coalesce(F.col("w"), F.lit(0)) == 1
    drawn = ~decided & (F.coalesce(F.col("d"), F.lit(0)) == 1)
    return per_game.groupBy("game_length").agg(
        F.count(F.lit(1)).alias("games"),
        count_where(decided).alias("decided"),
        count_where(drawn).alias("drawn"),
        count_where(~decided & ~drawn).alias("unresolved"),
    )


def opening_sequences(moves: DataFrame, facts: DataFrame) -> DataFrame:
    """Frequency of three-move openings and how often the first player then wins."""
    board = game_board_sequence(moves).where(
        F.col("move_01").isNotNull() & F.col("move_02").isNotNull() & F.col("move_03").isNotNull()
    ).select("game_id", "move_01", "move_02", "move_03")
    first_won = facts.groupBy("game_id").agg(
        F.max(((F.col("player_order") == 1) & (F.col("result") == WIN)).cast("int")).alias("fw")
    )
    joined = board.join(first_won, "game_id", "left")
    out = joined.groupBy("move_01", "move_02", "move_03").agg(
        F.count(F.lit(1)).alias("games"),
        count_where(F.col("fw") == 1).alias("first_player_wins"),
    )
    return out.withColumn("win_share", ratio(F.col("first_player_wins"), F.col("games")))


def column_usage_by_move(facts: DataFrame, max_moves: int = DEFAULT_MAX_MOVES) -> DataFrame:
    """Plays of each column at each move number over the fact table, and the share of all
    plays at that move number."""
    names = move_column_names(max_moves)
    pairs = ", ".join(f"{i}, {n}" for i, n in enumerate(names, start=1))
    long = facts.select(F.expr(f"stack({len(names)}, {pairs}) AS (move_number, move_column)"))
    counts = (
        long.where(F.col("move_column").isNotNull())
        .groupBy("move_number", "move_column")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    totals = counts.groupBy("move_number").agg(F.sum("plays").alias("all_plays"))
    return counts.join(totals, "move_number").select(
        F.col("move_number").cast("int").alias("move_number"),
        "move_column",
        "plays",
        ratio(F.col("plays"), F.col("all_plays")).alias("share"),
    )


def head_to_head(facts: DataFrame) -> DataFrame:
    """Record between every pair of players who met: meetings, wins of each and draws.

    The self-join is on game_id, so its fan-out is the square of the players in one game."""
    a = facts.select(
        "game_id", F.col("player_id").alias("player_a"), F.col("result").alias("ra")
    )
    b = facts.select(
        "game_id", F.col("player_id").alias("player_b"), F.col("result").alias("rb")
    )
    met = a.join(b, "game_id").where(F.col("player_a") < F.col("player_b"))
    return met.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("games"),
        count_where(F.col("ra") == WIN).alias("wins_a"),
        count_where(F.col("rb") == WIN).alias("wins_b"),
        count_where((F.col("ra") == DRAW) & (F.col("rb") == DRAW)).alias("draws"),
    )


def house_bot_record(facts: DataFrame, bot_id: int = 7) -> DataFrame:
    """How each opponent fared against the house bot: games, their wins, losses and draws,
    and how often the bot moved first. Joined on game_id, so the bot's volume never lands
    on one key."""
    bot = facts.where(F.col("player_id") == bot_id).select(
        "game_id", F.col("player_order").alias("bot_order")
    )
    others = facts.where(F.col("player_id") != bot_id).select("game_id", "player_id", "result")
    met = others.join(bot, "game_id")
    # (game_id, player_id) is the fact key and the bot has one row per game, so each joined
    # row is one game of one opponent.
    return met.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        count_where(F.col("result") == WIN).alias("wins"),
        count_where(F.col("result") == LOSE).alias("losses"),
        count_where(F.col("result") == DRAW).alias("draws"),
        count_where(F.col("bot_order") == 1).alias("bot_first"),
    )


def _facts_cte() -> str:
    from dropstat.operators.outcomes import facts_sql

    return f"WITH facts AS ({facts_sql('move_log')})\n"


# Test oracles in SQL, over a move_log view, each stating one job of this module.
GAME_SUMMARY_SQL = """
SELECT game_id, count(DISTINCT player_id) AS players, count(DISTINCT move_number) AS moves,
       count(*) AS rows, min(logged_at) AS started_at, max(logged_at) AS last_logged_at,
       CASE WHEN count(DISTINCT CASE WHEN result = 'win' THEN player_id END) = 1
            THEN min(CASE WHEN result = 'win' THEN player_id END) END AS winner_id,
       (count(CASE WHEN result = 'win' THEN 1 END) = 0
        AND count(CASE WHEN result = 'draw' THEN 1 END) > 0) AS is_draw
FROM move_log WHERE game_id IS NOT NULL GROUP BY game_id
"""

GAME_BOARD_SEQUENCE_SQL = "SELECT game_id, " + ", ".join(
    f"max(CASE WHEN move_number = {i} THEN move_column END) AS move_{i:02d}" for i in range(1, 17)
) + " FROM move_log WHERE game_id IS NOT NULL GROUP BY game_id"

GAME_LENGTH_OUTCOMES_SQL = """
WITH g AS (
  SELECT game_id, max(move_number) AS game_length,
         count(CASE WHEN result = 'win' THEN 1 END) > 0 AS decided,
         count(CASE WHEN result = 'draw' THEN 1 END) > 0 AS has_draw
  FROM move_log WHERE game_id IS NOT NULL GROUP BY game_id
)
SELECT game_length, count(*) AS games,
       count(CASE WHEN decided THEN 1 END) AS decided,
       count(CASE WHEN NOT decided AND has_draw THEN 1 END) AS drawn,
       count(CASE WHEN NOT decided AND NOT has_draw THEN 1 END) AS unresolved
FROM g GROUP BY game_length
"""

OPENING_SEQUENCES_SQL = _facts_cte() + """
, b AS (
  SELECT game_id,
         max(CASE WHEN move_number = 1 THEN move_column END) AS move_01,
         max(CASE WHEN move_number = 2 THEN move_column END) AS move_02,
         max(CASE WHEN move_number = 3 THEN move_column END) AS move_03
  FROM move_log WHERE game_id IS NOT NULL GROUP BY game_id
), fw AS (
  SELECT game_id, max(CASE WHEN player_order = 1 AND result = 'win' THEN 1 ELSE 0 END) AS fw
  FROM facts GROUP BY game_id
)
SELECT move_01, move_02, move_03, count(*) AS games,
       count(CASE WHEN fw = 1 THEN 1 END) AS first_player_wins,
       count(CASE WHEN fw = 1 THEN 1 END)::DOUBLE / count(*) AS win_share
FROM b LEFT JOIN fw USING (game_id)
WHERE move_01 IS NOT NULL AND move_02 IS NOT NULL AND move_03 IS NOT NULL
GROUP BY move_01, move_02, move_03
"""

COLUMN_USAGE_BY_MOVE_SQL = _facts_cte() + """
, long AS (
""" + "\n  UNION ALL ".join(
    f"SELECT {i} AS move_number, move_{i:02d} AS move_column FROM facts" for i in range(1, 17)
) + """
), c AS (
  SELECT move_number, move_column, count(*) AS plays FROM long
  WHERE move_column IS NOT NULL GROUP BY move_number, move_column
)
SELECT move_number, move_column, plays,
       plays::DOUBLE / sum(plays) OVER (PARTITION BY move_number) AS share
FROM c
"""

HEAD_TO_HEAD_SQL = _facts_cte() + """
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS games,
       count(CASE WHEN a.result = 'win' THEN 1 END) AS wins_a,
       count(CASE WHEN b.result = 'win' THEN 1 END) AS wins_b,
       count(CASE WHEN a.result = 'draw' AND b.result = 'draw' THEN 1 END) AS draws
FROM facts a JOIN facts b ON a.game_id = b.game_id AND a.player_id < b.player_id
GROUP BY a.player_id, b.player_id
"""

HOUSE_BOT_RECORD_SQL = _facts_cte() + """
SELECT o.player_id, count(*) AS games,
       count(CASE WHEN o.result = 'win' THEN 1 END) AS wins,
       count(CASE WHEN o.result = 'lose' THEN 1 END) AS losses,
       count(CASE WHEN o.result = 'draw' THEN 1 END) AS draws,
       count(CASE WHEN b.player_order = 1 THEN 1 END) AS bot_first
FROM facts o JOIN facts b ON o.game_id = b.game_id AND b.player_id = 7 AND o.player_id <> 7
GROUP BY o.player_id
"""
