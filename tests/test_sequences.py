"""Chunked run and session computations against brute force, with chunks small enough that
runs and sessions cross chunk boundaries. Rows are random and made up for the test."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from dropstat.operators.sequences import runs_of_flag, session_starts

T0 = datetime(2026, 1, 1)


def brute_runs(rows):
    by_key = {}
    for key, ts, tb, flag in rows:
        by_key.setdefault(key, []).append((ts, tb, flag))
    out = {}
    for key, items in by_key.items():
        items.sort()
        best = cur = 0
        for _, _, flag in items:
            cur = cur + 1 if flag else 0
            best = max(best, cur)
        out[key] = (len(items), best, cur)
    return out


def test_runs_cross_chunks(spark):
    rng = random.Random(11)
    rows = []
    for key in range(6):
        t = T0
        for i in range(rng.randint(1, 60)):
            t += timedelta(minutes=rng.randint(1, 90))
            rows.append((key, t, f"g{i:03d}", rng.random() < (0.8 if key == 0 else 0.4)))
    df = spark.createDataFrame(rows, "k int, ts timestamp, tb string, f boolean")
    got = runs_of_flag(df, "k", "ts", "tb", F.col("f"), chunk_seconds=3600)
    assert {r.k: (r.n, r.longest, r.trailing) for r in got.collect()} == brute_runs(rows)


def brute_sessions(rows, gap):
    by_key = {}
    for key, ts in rows:
        by_key.setdefault(key, []).append(ts)
    out = set()
    for key, times in by_key.items():
        times.sort()
        start = prev = times[0]
        count = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                out.add((key, start, prev, count))
                start, count = t, 0
            count += 1
            prev = t
        out.add((key, start, prev, count))
    return out


def test_sessions_cross_chunks_and_keep_exact_gap(spark):
    rng = random.Random(17)
    rows = []
    for key in range(5):
        t = T0
        for _ in range(rng.randint(1, 80)):
            t += rng.choice([timedelta(minutes=30), timedelta(minutes=5), timedelta(minutes=31),
                             timedelta(hours=3), timedelta(0)])
            rows.append((key, t))
    df = spark.createDataFrame(rows, "k int, ts timestamp")
    with_start = session_starts(df, "k", "ts", 30 * 60, chunk_seconds=600)
    got = with_start.groupBy("k", "session_start").agg(F.max("ts").alias("e"), F.count(F.lit(1)).alias("n"))
    assert {(r.k, r.session_start, r.e, r.n) for r in got.collect()} == brute_sessions(rows, 30 * 60)


def test_exact_median_matches_python(spark):
    import statistics

    from dropstat.operators.quantiles import exact_median

    rng = random.Random(23)
    rows = []
    for key in range(7):
        n = rng.choice([1, 2, 3, 10, 101, 400])
        rows += [(key, rng.choice([rng.randint(0, 50), rng.randint(-5_000_000, 90_000_000)])) for _ in range(n)]
    df = spark.createDataFrame(rows, "k int, v long")
    got = {r.k: (r.n, r.median) for r in exact_median(df, "k", "v", shift=8).collect()}
    for key in range(7):
        values = [v for k, v in rows if k == key]
        assert got[key] == (len(values), statistics.median(values))
