"""Activity over log time: daily and hourly volume, sessions, cohorts and answer times.

Days and weeks are computed from epoch microseconds, so they are UTC whatever the session
time zone is. Weeks start on Monday 00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropstat.operators.sequences import HOUR, session_starts

_US_PER_DAY = 86_400_000_000


def utc_day(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_US_PER_DAY)).cast("int"))


def utc_week_start(ts: str | Column) -> Column:
    """Monday of the UTC week holding ``ts``. Day 0 of the epoch was a Thursday."""
    c = F.col(ts) if isinstance(ts, str) else ts
    d = F.floor(F.unix_micros(c) / F.lit(_US_PER_DAY)).cast("int")
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def daily_active_players(moves: DataFrame) -> DataFrame:
    """Distinct players and games, and rows, per UTC day of logged_at."""
    return moves.groupBy(utc_day("logged_at").alias("day")).agg(
        F.count_distinct("player_id").alias("players"),
        F.count_distinct("game_id").alias("games"),
        F.count(F.lit(1)).alias("moves"),
    )


def approx_daily_active_players(moves: DataFrame, precision: int = 14) -> DataFrame:
    """Per UTC day: estimates of distinct players and games, and the exact row count.

    The sketches of a day take ``2**precision`` bytes at most. They list their values while these
    are few, so small days are practically exact; the standard error of large ones is 0.8 % by default."""
    distinct = lambda column: F.hll_sketch_estimate(F.hll_sketch_agg(column, precision)).cast("double")
    return moves.groupBy(utc_day("logged_at").alias("day")).agg(
        distinct("player_id").alias("players_estimate"),
        distinct("game_id").alias("games_estimate"),
        F.count(F.lit(1)).alias("moves"),
    )


def hourly_move_volume(moves: DataFrame) -> DataFrame:
    """Rows, distinct games and distinct players in one-hour windows aligned to UTC hours."""
    return (
        moves.groupBy(F.window("logged_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("moves"),
            F.count_distinct("game_id").alias("games"),
            F.count_distinct("player_id").alias("players"),
        )
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "moves", "games", "players",
        )
    )


def player_sessions(moves: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Each player's sessions: runs of rows in which no two consecutive rows are more than
    ``gap_minutes`` apart (exactly the gap stays in the session)."""
    rows = moves.where(F.col("player_id").isNotNull()).select("player_id", "game_id", "logged_at")
    with_start = session_starts(rows, "player_id", "logged_at", gap_minutes * 60, chunk_seconds=HOUR)
    return with_start.groupBy("player_id", "session_start").agg(
        F.max("logged_at").alias("session_end"),
        F.count(F.lit(1)).alias("moves"),
        F.count_distinct("game_id").alias("games"),
    ).select("player_id", "session_start", "session_end", "moves", "games")


def peak_players_online(moves: DataFrame) -> DataFrame:
    """Per UTC hour with a player online: the most players online at one instant, the first such
    instant, and how many were online on average.

    A player is online from the first to the last row of a session, both included. Sessions are cut
    at full hours, and arrivals and departures are summed per microsecond. The running count
    starts anew every second from what the seconds before it left, so that no task has to order a
    whole busy hour."""
    hour_us, second_us = 3_600_000_000, 1_000_000
    sessions = player_sessions(moves).select(F.unix_micros("session_start").alias("start"), F.unix_micros("session_end").alias("end"))
    floor = lambda us, unit: us - F.pmod(us, F.lit(unit))
    hours = F.sequence(floor(F.col("start"), hour_us), floor(F.col("end"), hour_us), F.lit(hour_us))
    after = F.col("hour") + hour_us
    parts = sessions.withColumn("hour", F.explode(hours)).select(
        "hour", F.greatest("start", "hour").alias("start"), F.least("end", after).alias("end"), (F.col("end") + 1 < after).alias("leaves")
    )
    average = parts.groupBy("hour").agg((F.sum(F.col("end") - F.col("start")) / F.lit(float(hour_us))).alias("average_players"))
    steps = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
        F.struct(F.when(F.col("leaves"), F.col("end") + 1).alias("at"), F.lit(-1).alias("step")),
    )
    changes = parts.select("hour", F.inline(steps)).where("at is not null").groupBy("hour", "at").agg(F.sum("step").alias("step"))
    changes = changes.withColumn("second", floor(F.col("at"), second_us))
    earlier = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = changes.groupBy("hour", "second").agg(F.sum("step").alias("net"))
    before = seconds.select("hour", "second", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    online = F.col("before") + F.sum("step").over(Window.partitionBy("hour", "second").orderBy("at"))
    counts = changes.join(before, ["hour", "second"]).select("hour", "at", online.alias("online"))
    peak = counts.groupBy("hour").agg(F.max(F.struct("online", (-F.col("at")).alias("at"))).alias("peak"))
    return peak.join(average, "hour").select(
        F.timestamp_micros("hour").alias("hour_start"), F.col("peak.online").alias("peak_players"),
        F.timestamp_micros(-F.col("peak.at")).alias("peak_at"), "average_players",
    )


def weekly_cohort_retention(moves: DataFrame) -> DataFrame:
    """Players grouped by the UTC week of their first row, and how many of them have rows in
    each later week.

    One pass: distinct (player, week) pairs, each player's first week by a window over their
    weeks (at most one row per week, however active the player is), then counts per (cohort,
    offset). Every player is active in their own first week, so a cohort's size is its count
    at offset 0, read by a window over the small result rather than a second pass."""
    weeks = (
        moves.where(F.col("player_id").isNotNull())
        .select("player_id", utc_week_start("logged_at").alias("week"))
        .distinct()
    )
    with_cohort = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("player_id")))
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = with_cohort.groupBy("cohort_week", offset.alias("week_offset")).agg(
        F.count(F.lit(1)).alias("active_players")
    )
    first_week = F.when(F.col("week_offset") == 0, F.col("active_players"))
    return active.select(
        "cohort_week", "week_offset", "active_players",
        F.max(first_week).over(Window.partitionBy("cohort_week")).alias("cohort_size"),
    )


def answer_gaps(moves: DataFrame) -> DataFrame:
    """One row per distinct move row with a previous move: player_id, ``gap_us`` in whole
    microseconds and ``gap`` in seconds, the row's logged_at minus the latest logged_at of the
    game's previous move number."""
    rows = (
        moves.where(
            F.col("game_id").isNotNull() & F.col("player_id").isNotNull() & F.col("move_number").isNotNull()
        )
        .distinct()
    )
    previous = (
        moves.where(F.col("game_id").isNotNull() & F.col("move_number").isNotNull())
        .groupBy("game_id", (F.col("move_number") + 1).alias("move_number"))
        .agg(F.max("logged_at").alias("prev_logged_at"))
    )
    joined = rows.join(previous, ["game_id", "move_number"])
    gap_us = F.unix_micros("logged_at") - F.unix_micros("prev_logged_at")
    return joined.select("player_id", gap_us.alias("gap_us"), (gap_us / F.lit(1_000_000.0)).alias("gap"))


def think_time_stats(moves: DataFrame) -> DataFrame:
    """Per player: number of answer gaps, their mean and their exact median. The median is
    found by counting (see ``exact_median``), so a very active player never has all of
    their gaps in one buffer."""
    from dropstat.operators.quantiles import exact_median

    stats = exact_median(answer_gaps(moves), "player_id", "gap_us", sum_of="gap")
    return stats.select(
        "player_id",
        F.col("n").alias("answers"),
        (F.col("total") / F.col("n")).alias("mean_seconds"),
        (F.col("median") / F.lit(1_000_000.0)).alias("median_seconds"),
    )


def approx_think_time_quantiles(moves: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per player: exact number of gaps and their 50th, 90th and 99th percentiles from a
    Greenwald-Khanna sketch of bounded size (rank error at most 1/``accuracy``)."""
    q = F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy)
    return answer_gaps(moves).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("answers"), q.alias("q")
    ).select(
        "player_id", "answers",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def heavy_players(moves: DataFrame, share: float = 0.01) -> DataFrame:
    """Players who make at least ``share`` of all rows with a non-NULL player_id, with their
    row counts. One scan: map-side partial counts per player, and the total taken from the
    same aggregate, so the counts reported are exact (an estimate with zero error)."""
    counts = moves.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("moves_estimate")
    )
    total = counts.select(F.sum("moves_estimate")).scalar()
    return counts.where(F.col("moves_estimate") >= total * F.lit(share))


# Test oracles in SQL, over a move_log view, each stating one job of this module.
_DAY_SQL = "(DATE '1970-01-01' + CAST(floor(epoch_us(logged_at) / 86400000000) AS INTEGER))"

DAILY_ACTIVE_PLAYERS_SQL = f"""
SELECT {_DAY_SQL} AS day, count(DISTINCT player_id) AS players,
       count(DISTINCT game_id) AS games, count(*) AS moves
FROM move_log GROUP BY 1
"""

HOURLY_MOVE_VOLUME_SQL = """
WITH h AS (SELECT *, CAST(floor(epoch_us(logged_at) / 3600000000) AS BIGINT) AS hr FROM move_log)
SELECT make_timestamp(hr * 3600000000) AS window_start,
       make_timestamp((hr + 1) * 3600000000) AS window_end,
       count(*) AS moves, count(DISTINCT game_id) AS games, count(DISTINCT player_id) AS players
FROM h GROUP BY hr
"""

WEEKLY_COHORT_RETENTION_SQL = f"""
WITH d AS (SELECT player_id, CAST(floor(epoch_us(logged_at) / 86400000000) AS INTEGER) AS dn
           FROM move_log WHERE player_id IS NOT NULL),
w AS (SELECT DISTINCT player_id, DATE '1970-01-01' + (dn - ((dn + 3) % 7)) AS week FROM d),
c AS (SELECT player_id, min(week) AS cohort_week FROM w GROUP BY player_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS active_players, s.cohort_size
FROM w JOIN c USING (player_id) JOIN s USING (cohort_week)
GROUP BY c.cohort_week, week_offset, s.cohort_size
"""

_GAPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM move_log
           WHERE game_id IS NOT NULL AND player_id IS NOT NULL AND move_number IS NOT NULL),
p AS (SELECT game_id, move_number + 1 AS move_number, max(logged_at) AS prev_at
      FROM move_log WHERE game_id IS NOT NULL AND move_number IS NOT NULL
      GROUP BY game_id, move_number),
gaps AS (SELECT r.player_id, (epoch_us(r.logged_at) - epoch_us(p.prev_at)) / 1000000.0 AS gap
         FROM r JOIN p USING (game_id, move_number))
"""

THINK_TIME_STATS_SQL = _GAPS_SQL + """
SELECT player_id, count(*) AS answers, avg(gap) AS mean_seconds, median(gap) AS median_seconds
FROM gaps GROUP BY player_id
"""

PLAYER_SESSIONS_SQL = """
WITH r AS (SELECT player_id, game_id, logged_at,
                  lag(logged_at) OVER (PARTITION BY player_id ORDER BY logged_at) AS prev
           FROM move_log WHERE player_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(logged_at) - epoch_us(prev) > 1800000000
                         THEN 1 ELSE 0 END)
                  OVER (PARTITION BY player_id ORDER BY logged_at
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM r)
SELECT player_id, min(logged_at) AS session_start, max(logged_at) AS session_end,
       count(*) AS moves, count(DISTINCT game_id) AS games
FROM s GROUP BY player_id, sid
"""

PEAK_PLAYERS_ONLINE_SQL = f"""
WITH sessions AS ({PLAYER_SESSIONS_SQL}),
spans AS (SELECT epoch_us(session_start) AS s, epoch_us(session_end) AS e FROM sessions),
parts AS (SELECT h, greatest(s, h) AS s, least(e, h + 3600000000) AS e
          FROM (SELECT s, e, unnest(range(s - s % 3600000000, e + 1, 3600000000)) AS h FROM spans)),
instants AS (SELECT DISTINCT h, s AS t FROM parts),
online AS (SELECT i.h, i.t, count(*) AS n FROM instants i JOIN parts p ON p.h = i.h AND p.s <= i.t AND i.t <= p.e
           GROUP BY i.h, i.t),
peaks AS (SELECT h, t, n FROM online QUALIFY row_number() OVER (PARTITION BY h ORDER BY n DESC, t) = 1)
SELECT make_timestamp(h) AS hour_start, n AS peak_players, make_timestamp(t) AS peak_at,
       (SELECT sum(e - s) FROM parts p WHERE p.h = peaks.h) / 3600000000.0 AS average_players
FROM peaks
"""
