"""Per-player jobs over the fact table.

Player-keyed aggregates use Spark's partial aggregation, so a player in a fifth of all games
reaches the final reducer as one partial row per map task. Rankings are computed from a
histogram of win counts instead of a global window, so no step sorts all players in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropstat.config import shared_root
from dropstat.functions.columns import DRAW, LOSE, WIN, count_where, ratio
from dropstat.operators.sequences import DAY, runs_of_flag


def player_records(facts: DataFrame) -> DataFrame:
    """games, wins, losses, draws and others per player_id."""
    result = F.col("result")
    return facts.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        count_where(result == WIN).alias("wins"),
        count_where(result == LOSE).alias("losses"),
        count_where(result == DRAW).alias("draws"),
    ).withColumn("others", F.col("games") - F.col("wins") - F.col("losses") - F.col("draws"))


def player_leaderboard(facts: DataFrame) -> DataFrame:
    """Every player with games, wins, losses, draws, others, win rate and rank by wins, where
    rank is 1 plus the number of players with more wins."""
    records = player_records(facts)
    histogram = records.groupBy("wins").agg(F.count(F.lit(1)).alias("players_with"))
    # The histogram has one row per distinct win count, so this window is small.
    better = Window.orderBy(F.col("wins").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(
        "wins", (F.coalesce(F.sum("players_with").over(better), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return records.join(ranks, "wins").select(
        "player_id", "games", "wins", "losses", "draws", "others",
        ratio(F.col("wins"), F.col("games")).alias("win_rate"),
        "rank",
    )


def top_players(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` players with the most wins, ties broken by player_id, with position 1..n.
    Spark plans the ordered limit as a per-partition top-n and one small merge."""
    records = player_records(facts).select("player_id", "wins", "games")
    top = records.orderBy(F.col("wins").desc(), F.col("player_id").asc()).limit(n)
    order = Window.orderBy(F.col("wins").desc(), F.col("player_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("position"), "player_id", "wins", "games"
    )


def opening_win_rate(facts: DataFrame) -> DataFrame:
    """Per opening column of the first player: games and the win, loss and draw rates within
    those games, with the percentile rank of the win rate among openings."""
    result = F.col("result")
    per_opening = (
        facts.where((F.col("player_order") == 1) & F.col("move_01").isNotNull())
        .groupBy(F.col("move_01").alias("first_game_move"))
        .agg(
            F.count(F.lit(1)).alias("games"),
            count_where(result == WIN).alias("w"),
            count_where(result == LOSE).alias("l"),
            count_where(result == DRAW).alias("d"),
        )
        .select(
            "first_game_move",
            "games",
            ratio(F.col("w"), F.col("games")).alias("win_rate"),
            ratio(F.col("l"), F.col("games")).alias("lose_rate"),
            ratio(F.col("d"), F.col("games")).alias("draw_rate"),
        )
    )
    # One row per opening column: a global window over it is tiny.
    return per_opening.withColumn(
        "win_rate_rank", F.percent_rank().over(Window.orderBy("win_rate"))
    )


def player_opening_preference(facts: DataFrame) -> DataFrame:
    """Each player's most frequent opening column when moving first (smallest on a tie), how
    many games they opened and the share of the favourite."""
    counts = (
        facts.where((F.col("player_order") == 1) & F.col("move_01").isNotNull())
        .groupBy("player_id", "move_01")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    best = counts.groupBy("player_id").agg(
        F.sum("c").cast("bigint").alias("first_games"),
        F.max(F.struct(F.col("c"), (-F.col("move_01")).alias("neg"))).alias("top"),
    )
    return best.select(
        "player_id",
        "first_games",
        (-F.col("top.neg")).cast("int").alias("favourite_column"),
        ratio(F.col("top.c"), F.col("first_games")).alias("favourite_share"),
    )


def game_starts(moves: DataFrame) -> DataFrame:
    """Start of each game: the least logged_at over its rows."""
    return moves.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.min("logged_at").alias("started_at")
    )


def player_win_streaks(moves: DataFrame, facts: DataFrame) -> DataFrame:
    """Each player's longest and current run of consecutive wins over their games ordered by
    start, then game_id."""
    games = facts.select("game_id", "player_id", "result").join(game_starts(moves), "game_id")
    runs = runs_of_flag(
        games,
        key="player_id",
        ts="started_at",
        tiebreak="game_id",
        flag=F.col("result") == WIN,
        chunk_seconds=DAY,
    )
    return runs.select(
        "player_id",
        F.col("n").alias("games"),
        F.col("longest").alias("longest_win_streak"),
        F.col("trailing").alias("current_streak"),
    )


def nationality_matchups(facts: DataFrame, latest: DataFrame) -> DataFrame:
    """Games and first-player wins per (first player's nat, second player's nat), over games
    with exactly one first and one second player; nat comes from the current profiles.

    Games are first reduced to (first id, second id) pairs, so the lookups of nat join a
    table of distinct pairings rather than every game."""
    per_game = facts.groupBy("game_id").agg(
        count_where(F.col("player_order") == 1).alias("n1"),
        count_where(F.col("player_order") == 2).alias("n2"),
        F.max(F.when(F.col("player_order") == 1, F.col("player_id"))).alias("first_id"),
        F.max(F.when(F.col("player_order") == 2, F.col("player_id"))).alias("second_id"),
        F.max(F.when(F.col("player_order") == 1, (F.col("result") == WIN).cast("int"))).alias("fw"),
    ).where((F.col("n1") == 1) & (F.col("n2") == 1))
    pairings = per_game.groupBy("first_id", "second_id").agg(
        F.count(F.lit(1)).alias("games"), count_where(F.col("fw") == 1).alias("first_wins")
    )
    # Both lookups read one copy of (id, nat), written once with a reliable checkpoint, so
    # the profile merge behind ``latest`` runs once rather than once per side.
    shared_root(latest.sparkSession)
    nats = latest.select("id", "nat").checkpoint(eager=True)
    first = nats.select(F.col("id").alias("first_id"), F.col("nat").alias("first_nat"))
    second = nats.select(F.col("id").alias("second_id"), F.col("nat").alias("second_nat"))
    named = pairings.join(first, "first_id", "left").join(second, "second_id", "left")
    return named.groupBy("first_nat", "second_nat").agg(
        F.sum("games").cast("bigint").alias("games"),
        F.sum("first_wins").cast("bigint").alias("first_wins"),
    )


# Test oracles in SQL, over a move_log view, each stating one job of this module.
def _facts_cte() -> str:
    from dropstat.operators.outcomes import facts_sql

    return f"WITH facts AS ({facts_sql('move_log')})\n"


PLAYER_LEADERBOARD_SQL = _facts_cte() + """
, rec AS (
  SELECT player_id, count(*) AS games,
         count(CASE WHEN result = 'win' THEN 1 END) AS wins,
         count(CASE WHEN result = 'lose' THEN 1 END) AS losses,
         count(CASE WHEN result = 'draw' THEN 1 END) AS draws
  FROM facts GROUP BY player_id
)
SELECT player_id, games, wins, losses, draws, games - wins - losses - draws AS others,
       wins::DOUBLE / games AS win_rate,
       CAST(rank() OVER (ORDER BY wins DESC) AS INTEGER) AS rank
FROM rec
"""

TOP_PLAYERS_SQL = _facts_cte() + """
SELECT CAST(row_number() OVER (ORDER BY wins DESC, player_id) AS INTEGER) AS position,
       player_id, wins, games
FROM (SELECT player_id, count(CASE WHEN result = 'win' THEN 1 END) AS wins, count(*) AS games
      FROM facts GROUP BY player_id) AS t
ORDER BY wins DESC, player_id LIMIT 10
"""

OPENING_WIN_RATE_SQL = _facts_cte() + """
SELECT first_game_move, games, win_rate, lose_rate, draw_rate,
       percent_rank() OVER (ORDER BY win_rate) AS win_rate_rank
FROM (
  SELECT move_01 AS first_game_move, count(*) AS games,
         count(CASE WHEN result = 'win' THEN 1 END)::DOUBLE / count(*) AS win_rate,
         count(CASE WHEN result = 'lose' THEN 1 END)::DOUBLE / count(*) AS lose_rate,
         count(CASE WHEN result = 'draw' THEN 1 END)::DOUBLE / count(*) AS draw_rate
  FROM facts WHERE player_order = 1 AND move_01 IS NOT NULL GROUP BY move_01
) AS t
"""

PLAYER_OPENING_PREFERENCE_SQL = _facts_cte() + """
, c AS (
  SELECT player_id, move_01, count(*) AS n FROM facts
  WHERE player_order = 1 AND move_01 IS NOT NULL GROUP BY player_id, move_01
), ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY player_id) AS first_games,
         row_number() OVER (PARTITION BY player_id ORDER BY n DESC, move_01) AS r
  FROM c
)
SELECT player_id, CAST(first_games AS BIGINT) AS first_games, move_01 AS favourite_column,
       n::DOUBLE / first_games AS favourite_share
FROM ranked WHERE r = 1
"""

PLAYER_WIN_STREAKS_SQL = _facts_cte() + """
, starts AS (SELECT game_id, min(logged_at) AS started_at FROM move_log
             WHERE game_id IS NOT NULL GROUP BY game_id),
g AS (
  SELECT f.player_id, f.game_id, s.started_at, f.result = 'win' AS w,
         row_number() OVER (PARTITION BY f.player_id ORDER BY s.started_at, f.game_id) AS i
  FROM facts f JOIN starts s USING (game_id)
), runs AS (
  SELECT player_id, i, w,
         i - row_number() OVER (PARTITION BY player_id, w ORDER BY i) AS grp FROM g
), lens AS (
  SELECT player_id, grp, count(*) AS len, max(i) AS last_i FROM runs WHERE w GROUP BY player_id, grp
), tot AS (SELECT player_id, count(*) AS games FROM g GROUP BY player_id)
SELECT t.player_id, t.games,
       coalesce((SELECT max(len) FROM lens l WHERE l.player_id = t.player_id), 0) AS longest_win_streak,
       coalesce((SELECT max(len) FROM lens l WHERE l.player_id = t.player_id AND l.last_i = t.games), 0)
         AS current_streak
FROM tot t
"""


def player_components(moves: DataFrame) -> DataFrame:
    """Communities of who has played whom: each player's component (its smallest player id)
    and the component's size."""
    from dropstat.operators.graph import connected_components

    seats = moves.where(F.col("game_id").isNotNull() & F.col("player_id").isNotNull()).select(
        "game_id", "player_id"
    ).distinct()
    pairs = seats.alias("x").join(seats.alias("y"), "game_id").where(
        F.col("x.player_id") < F.col("y.player_id")
    ).select(F.col("x.player_id").alias("src"), F.col("y.player_id").alias("dst")).distinct()
    vertices = seats.select(F.col("player_id").alias("id")).distinct()
    comp = connected_components(vertices, pairs)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("id").cast("int").alias("player_id"),
        F.col("component").cast("int").alias("component_id"),
        "component_size",
    )


def player_pagerank(facts: DataFrame) -> DataFrame:
    """PageRank of players over loss edges (loser to winner, weighted by games)."""
    from dropstat.operators.graph import pagerank

    losers = facts.where(F.col("result") == LOSE).select("game_id", F.col("player_id").alias("src"))
    winners = facts.where(F.col("result") == WIN).select("game_id", F.col("player_id").alias("dst"))
    edges = losers.join(winners, "game_id").where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    vertices = facts.select(F.col("player_id").alias("id")).distinct()
    return pagerank(vertices, edges).select(F.col("id").cast("int").alias("player_id"), "score")
