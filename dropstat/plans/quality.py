"""Checks of the raw move log: defect counts, conflicting repeats, contradictory results and
rows that arrived late. All are aggregates keyed by game, or global counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropstat.functions.columns import STANDARD_RESULTS, WIN, count_where

MOVE_LOG_COLUMNS = ("game_id", "player_id", "move_number", "move_column", "result", "logged_at")


def move_log_quality(moves: DataFrame) -> DataFrame:
    """One row per named check with the number of offending rows, pairs or games.

    Two passes over the log. One rolls rows up per (game_id, move_number), then per game,
    then to one row; every count is a sum or a min/max at each level, and the only distinct
    count is of (player_id, move_column) within a pair, which map-side partial aggregation
    bounds per task. The other counts distinct whole rows, shuffled by all columns so that
    no key gathers them."""
    gid, pid, mn, mc, res = (F.col(c) for c in ("game_id", "player_id", "move_number", "move_column", "result"))
    per_pair = moves.groupBy("game_id", "move_number").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(pid.isNull()).alias("null_player_id"),
        count_where(mc.isNull() | (mc < 1) | (mc > 4)).alias("bad_column"),
        count_where(res.isNotNull() & ~res.isin(*STANDARD_RESULTS)).alias("odd_result"),
        F.count_distinct(F.struct("player_id", "move_column")).alias("variants"),
        F.min(F.when(res == WIN, pid)).alias("winner_lo"),
        F.max(F.when(res == WIN, pid)).alias("winner_hi"),
    )
    keyed = gid.isNotNull() & mn.isNotNull()
    per_game = per_pair.groupBy("game_id").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(mn.isNull(), F.col("rows")).otherwise(0)).alias("null_move_number"),
        F.sum(F.when((mn < 1) | (mn > 16), F.col("rows")).otherwise(0)).alias("move_out_of_range"),
        F.sum("null_player_id").alias("null_player_id"),
        F.sum("bad_column").alias("bad_column"),
        F.sum("odd_result").alias("odd_result"),
        count_where(keyed & (F.col("variants") > 1)).alias("conflicting_moves"),
        F.max((mn == 1).cast("int")).alias("has_first"),
        F.min("winner_lo").alias("winner_lo"),
        F.max("winner_hi").alias("winner_hi"),
    )
    in_game = gid.isNotNull()
    row = per_game.agg(
        F.sum(F.when(gid.isNull(), F.col("rows")).otherwise(0)).alias("null_game_id"),
        F.sum("null_player_id").alias("null_player_id"),
        F.sum("null_move_number").alias("null_move_number"),
        F.sum("bad_column").alias("bad_column"),
        F.sum("move_out_of_range").alias("move_out_of_range"),
        F.sum("rows").alias("rows"),
        F.sum("conflicting_moves").alias("conflicting_moves"),
        count_where(in_game & (F.coalesce("has_first", F.lit(0)) == 0)).alias("games_without_move_1"),
        F.sum("odd_result").alias("odd_result"),
        count_where(in_game & (F.col("winner_lo") < F.col("winner_hi"))).alias("multi_winner_games"),
    )
    distinct_rows = moves.select(*MOVE_LOG_COLUMNS).distinct().select(F.count(F.lit(1))).scalar()
    row = row.withColumn("exact_repeats", F.col("rows") - distinct_rows)
    checks = [
        "null_game_id", "null_player_id", "null_move_number", "bad_column", "move_out_of_range",
        "exact_repeats", "conflicting_moves", "games_without_move_1", "odd_result",
        "multi_winner_games",
    ]
    pairs = ", ".join(f"'{c}', CAST(coalesce({c}, 0) AS BIGINT)" for c in checks)
    return row.select(F.expr(f"stack({len(checks)}, {pairs}) AS (check, offending)"))


def conflicting_moves(moves: DataFrame) -> DataFrame:
    """(game_id, move_number) pairs logged with more than one distinct (player_id,
    move_column), NULLs counting as values, with every row's time span."""
    keyed = moves.where(F.col("game_id").isNotNull() & F.col("move_number").isNotNull())
    return (
        keyed.groupBy("game_id", "move_number")
        .agg(
            F.count_distinct(F.struct("player_id", "move_column")).alias("variants"),
            F.count(F.lit(1)).alias("rows"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
        .where(F.col("variants") > 1)
    )


def contradictory_results(moves: DataFrame) -> DataFrame:
    """Games where more than one player recorded a result, or some result is not exactly
    'win', 'lose' or 'draw'; with the sorted distinct results."""
    res = F.col("result")
    per_game = moves.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.count_distinct(F.when(res.isNotNull(), F.col("player_id"))).alias("players_with_result"),
        F.array_sort(F.collect_set("result")).alias("results"),
        count_where(res.isNotNull() & ~res.isin(*STANDARD_RESULTS)).alias("odd"),
    )
    return per_game.where((F.col("players_with_result") > 1) | (F.col("odd") > 0)).select(
        "game_id", "players_with_result", "results"
    )


def out_of_order_moves(moves: DataFrame) -> DataFrame:
    """Rows logged after some later move of the same game, with the earliest later log time
    and the delay in seconds."""
    keyed = moves.where(F.col("game_id").isNotNull() & F.col("move_number").isNotNull())
    per_move = keyed.groupBy("game_id", "move_number").agg(F.min("logged_at").alias("first_at"))
    # A window over one game's distinct move numbers: a handful of rows.
    later = Window.partitionBy("game_id").orderBy(F.col("move_number").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_at = per_move.select(
        "game_id", "move_number", F.min("first_at").over(later).alias("next_logged_at")
    )
    joined = keyed.join(next_at, ["game_id", "move_number"]).where(
        F.col("next_logged_at") < F.col("logged_at")
    )
    delay = (F.unix_micros("logged_at") - F.unix_micros("next_logged_at")) / F.lit(1_000_000.0)
    return joined.select(
        "game_id", "player_id", "move_number", "logged_at", "next_logged_at",
        delay.alias("delay_seconds"),
    )


# Test oracles in SQL, over a move_log view, each stating one job of this module.
CONFLICTING_MOVES_SQL = """
SELECT game_id, move_number, count(DISTINCT (player_id, move_column)) AS variants,
       count(*) AS rows, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM move_log WHERE game_id IS NOT NULL AND move_number IS NOT NULL
GROUP BY game_id, move_number
HAVING count(DISTINCT (player_id, move_column)) > 1
"""

CONTRADICTORY_RESULTS_SQL = """
SELECT game_id,
       count(DISTINCT CASE WHEN result IS NOT NULL THEN player_id END) AS players_with_result,
       list_sort(list_distinct(list(result) FILTER (WHERE result IS NOT NULL))) AS results
FROM move_log WHERE game_id IS NOT NULL GROUP BY game_id
HAVING count(DISTINCT CASE WHEN result IS NOT NULL THEN player_id END) > 1
    OR count(CASE WHEN result IS NOT NULL AND result NOT IN ('win', 'lose', 'draw') THEN 1 END) > 0
"""

OUT_OF_ORDER_MOVES_SQL = """
WITH k AS (SELECT * FROM move_log WHERE game_id IS NOT NULL AND move_number IS NOT NULL),
pm AS (SELECT game_id, move_number, min(logged_at) AS first_at FROM k GROUP BY game_id, move_number),
nx AS (SELECT game_id, move_number,
              min(first_at) OVER (PARTITION BY game_id ORDER BY move_number DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS next_logged_at
       FROM pm)
SELECT k.game_id, k.player_id, k.move_number, k.logged_at, nx.next_logged_at,
       (epoch_us(k.logged_at) - epoch_us(nx.next_logged_at)) / 1000000.0 AS delay_seconds
FROM k JOIN nx USING (game_id, move_number)
WHERE nx.next_logged_at < k.logged_at
"""

MOVE_LOG_QUALITY_SQL = """
WITH g AS (
  SELECT game_id, max(CASE WHEN move_number = 1 THEN 1 ELSE 0 END) AS has_first,
         count(DISTINCT CASE WHEN result = 'win' THEN player_id END) AS winners
  FROM move_log WHERE game_id IS NOT NULL GROUP BY game_id
), cm AS (
  SELECT game_id, move_number FROM move_log
  WHERE game_id IS NOT NULL AND move_number IS NOT NULL
  GROUP BY game_id, move_number HAVING count(DISTINCT (player_id, move_column)) > 1
)
SELECT * FROM (VALUES
  ('null_game_id', (SELECT count(*) FROM move_log WHERE game_id IS NULL)),
  ('null_player_id', (SELECT count(*) FROM move_log WHERE player_id IS NULL)),
  ('null_move_number', (SELECT count(*) FROM move_log WHERE move_number IS NULL)),
  ('bad_column', (SELECT count(*) FROM move_log WHERE move_column IS NULL OR move_column NOT BETWEEN 1 AND 4)),
  ('move_out_of_range', (SELECT count(*) FROM move_log WHERE move_number NOT BETWEEN 1 AND 16)),
  ('exact_repeats', (SELECT count(*) FROM move_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM move_log))),
  ('conflicting_moves', (SELECT count(*) FROM cm)),
  ('games_without_move_1', (SELECT count(*) FROM g WHERE has_first = 0)),
  ('odd_result', (SELECT count(*) FROM move_log WHERE result IS NOT NULL AND result NOT IN ('win', 'lose', 'draw'))),
  ('multi_winner_games', (SELECT count(*) FROM g WHERE winners > 1))
) AS t("check", offending)
"""
