"""Ordered per-key computations that stay parallel when one key holds a large share of rows.

A plain window partitioned by player puts all of one player's rows into one task; with a
house bot in a fifth of all games that task would hold a fifth of the data. Here each key's
rows are first cut into time chunks (a fixed number of seconds of the ordering timestamp),
the ordered work runs in a window partitioned by (key, chunk), and a small summary per
(key, chunk) carries what crosses chunk boundaries. The summary has one row per key and
active chunk, so the windows over it are tiny, and the cut depends only on the data, so a
recomputed partition gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropstat.config import shared_root

HOUR = 3600
DAY = 86400


def _chunk(ts: str, chunk_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(chunk_seconds * 1_000_000)).cast("bigint")


def runs_of_flag(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    flag: Column,
    chunk_seconds: int = DAY,
) -> DataFrame:
    """Per key, over rows ordered by (ts, tiebreak): ``n`` rows, ``longest`` run of
    consecutive rows where ``flag`` is true and ``trailing``, the run at the end.

    Each chunk is summarized as (n, all_true, prefix, suffix, best); summaries combine in
    chunk order with an associative rule, folded by ``aggregate`` over the key's chunks."""
    rows = df.select(key, ts, tiebreak, F.coalesce(flag, F.lit(False)).alias("_f")).withColumn(
        "_chunk", _chunk(ts, chunk_seconds)
    )
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(ts, tiebreak)
    # Rows of one run share the number of false rows before them.
    rows = rows.withColumn(
        "_breaks", F.sum(F.when(~F.col("_f"), 1).otherwise(0)).over(
            in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    )
    # Three branches read these rows; a reliable checkpoint computes the input and the chunk
    # window once instead of once per branch.
    shared_root(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    runs = (
        rows.where(F.col("_f"))
        .groupBy(key, "_chunk", "_breaks")
        .agg(F.count(F.lit(1)).alias("len"))
    )
    chunk_totals = rows.groupBy(key, "_chunk").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(~F.col("_f"), 1).otherwise(0)).alias("breaks")
    )
    run_stats = runs.join(chunk_totals, [key, "_chunk"]).groupBy(key, "_chunk").agg(
        F.max("len").alias("best"),
        F.max(F.when(F.col("_breaks") == 0, F.col("len"))).alias("prefix"),
        F.max(F.when(F.col("_breaks") == F.col("breaks"), F.col("len"))).alias("suffix"),
    )
    summary = chunk_totals.join(run_stats, [key, "_chunk"], "left").select(
        key,
        F.struct(
            F.col("_chunk").alias("chunk"),
            F.col("n").cast("bigint").alias("n"),
            (F.col("breaks") == 0).alias("all"),
            F.coalesce("prefix", F.lit(0)).cast("bigint").alias("prefix"),
            F.coalesce("suffix", F.lit(0)).cast("bigint").alias("suffix"),
            F.coalesce("best", F.lit(0)).cast("bigint").alias("best"),
        ).alias("s"),
    )
    per_key = summary.groupBy(key).agg(F.array_sort(F.collect_list("s")).alias("parts"))
    zero = F.struct(
        F.lit(0).cast("bigint").alias("n"),
        F.lit(True).alias("all"),
        F.lit(0).cast("bigint").alias("prefix"),
        F.lit(0).cast("bigint").alias("suffix"),
        F.lit(0).cast("bigint").alias("best"),
    )

    def combine(a: Column, b: Column) -> Column:
        return F.struct(
            (a["n"] + b["n"]).alias("n"),
            (a["all"] & b["all"]).alias("all"),
            F.when(a["all"], a["n"] + b["prefix"]).otherwise(a["prefix"]).alias("prefix"),
            F.when(b["all"], b["n"] + a["suffix"]).otherwise(b["suffix"]).alias("suffix"),
            F.greatest(a["best"], b["best"], a["suffix"] + b["prefix"]).alias("best"),
        )

    def step(acc: Column, part: Column) -> Column:
        return combine(
            acc,
            F.struct(
                part["n"].alias("n"), part["all"].alias("all"), part["prefix"].alias("prefix"),
                part["suffix"].alias("suffix"), part["best"].alias("best"),
            ),
        )

    folded = per_key.select(key, F.aggregate("parts", zero, step).alias("r"))
    return folded.select(
        key,
        F.col("r.n").alias("n"),
        F.col("r.best").alias("longest"),
        F.col("r.suffix").alias("trailing"),
    )


def session_starts(
    df: DataFrame,
    key: str,
    ts: str,
    gap_seconds: float,
    chunk_seconds: int = HOUR,
) -> DataFrame:
    """``df`` with ``session_start``: the first timestamp of the key's session holding each
    row. A session ends when the key's next row is more than ``gap_seconds`` later."""
    gap = F.lit(int(gap_seconds * 1_000_000))
    rows = df.withColumn("_chunk", _chunk(ts, chunk_seconds)).withColumn(
        "_us", F.unix_micros(F.col(ts))
    )
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_us")
    rows = rows.withColumn("_prev", F.lag("_us").over(in_chunk))
    internal_start = F.col("_prev").isNotNull() & ((F.col("_us") - F.col("_prev")) > gap)
    summary = rows.groupBy(key, "_chunk").agg(
        F.min("_us").alias("first_us"),
        F.max("_us").alias("last_us"),
        F.max(F.when(internal_start, F.col("_us"))).alias("last_internal_start"),
    )
    across = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("last_us").over(across)
    summary = summary.withColumn(
        "first_is_start", prev_last.isNull() | ((F.col("first_us") - prev_last) > gap)
    ).withColumn(
        "chunk_last_start",
        F.coalesce(
            F.col("last_internal_start"),
            F.when(F.col("first_is_start"), F.col("first_us")),
        ),
    ).withColumn(
        "carried_start",
        F.last("chunk_last_start", ignorenulls=True).over(
            across.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    joined = rows.join(
        summary.select(key, "_chunk", "first_is_start", "carried_start"), [key, "_chunk"]
    )
    own_start = F.when(
        internal_start | (F.col("_prev").isNull() & F.col("first_is_start")), F.col("_us")
    )
    # A range frame takes in rows tied on the timestamp, so exact repeats agree whichever of
    # them the sort puts first.
    started = F.max(own_start).over(
        in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.withColumn(
        "session_start", F.timestamp_micros(F.coalesce(started, F.col("carried_start")))
    ).drop("_chunk", "_us", "_prev", "first_is_start", "carried_start")
