"""Exact medians per key without holding a key's values in one aggregation buffer.

Spark's exact ``median`` keeps every distinct value of a group in its buffer, which does not
fit when one key holds a large share of all rows. Here values are integers (for example
microseconds) and the middle ranks are found in two counting passes:

1. count values per (key, coarse bucket), with ``bucket = value >> shift``; a cumulative sum
   over a key's buckets, a table bounded by the value range rather than by the row count,
   tells which bucket holds each middle rank;
2. count values per (key, exact value) only inside those buckets, and a cumulative sum over
   them gives the two middle values.

Both passes are hash aggregates with map-side partial counts, so no task ever sees more
than one partial row per (key, value) from each map task. The (key, value) pairs are written
once with a reliable checkpoint, so both passes read that narrow table instead of computing
the input twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropstat.config import shared_root


def exact_median(
    df: DataFrame, key: str, value: str, shift: int = 20, sum_of: str | None = None
) -> DataFrame:
    """Per ``key``: ``n`` values and their median (the mean of the two middle values when
    ``n`` is even), for an integer ``value`` column. With ``sum_of``, also ``total``, the sum
    of that column, taken from the same bucket counts so the input is read only twice."""
    extra = [F.col(sum_of).alias("_s")] if sum_of else []
    vals = df.select(key, F.col(value).cast("bigint").alias("v"), *extra).where(F.col("v").isNotNull())
    shared_root(vals.sparkSession)
    vals = vals.checkpoint(eager=True)
    bucket_aggs = [F.count(F.lit(1)).alias("c")] + ([F.sum("_s").alias("s")] if sum_of else [])
    buckets = vals.groupBy(key, F.shiftright("v", shift).alias("b")).agg(*bucket_aggs)
    key_aggs = [F.sum("c").alias("n")] + ([F.sum("s").alias("total")] if sum_of else [])
    per_key = buckets.groupBy(key).agg(*key_aggs)
    targets = per_key.select(
        key, "n",
        F.floor((F.col("n") - 1) / 2).cast("bigint").alias("k1"),
        F.ceil((F.col("n") - 1) / 2).cast("bigint").alias("k2"),
    )
    by_bucket = Window.partitionBy(key).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("before", F.coalesce(F.sum("c").over(by_bucket), F.lit(0)))
    located = buckets.join(targets, key).where(
        ((F.col("k1") >= F.col("before")) & (F.col("k1") < F.col("before") + F.col("c")))
        | ((F.col("k2") >= F.col("before")) & (F.col("k2") < F.col("before") + F.col("c")))
    ).select(key, "b", "before", "k1", "k2", "n")
    inside = vals.withColumn("b", F.shiftright("v", shift)).join(located.select(key, "b"), [key, "b"])
    exact = inside.groupBy(key, "b", "v").agg(F.count(F.lit(1)).alias("c"))
    by_value = Window.partitionBy(key, "b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    exact = exact.withColumn("within", F.coalesce(F.sum("c").over(by_value), F.lit(0)))
    ranked = exact.join(located, [key, "b"]).withColumn("lo", F.col("before") + F.col("within")).withColumn(
        "hi", F.col("lo") + F.col("c")
    )
    picks = ranked.groupBy(key).agg(
        F.first("n").alias("n"),
        F.max(F.when((F.col("k1") >= F.col("lo")) & (F.col("k1") < F.col("hi")), F.col("v"))).alias("v1"),
        F.max(F.when((F.col("k2") >= F.col("lo")) & (F.col("k2") < F.col("hi")), F.col("v"))).alias("v2"),
    )
    medians = picks.select(key, "n", ((F.col("v1") + F.col("v2")) / F.lit(2.0)).alias("median"))
    if sum_of:
        medians = medians.join(per_key.select(key, "total"), key)
    return medians
