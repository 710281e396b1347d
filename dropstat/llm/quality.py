"""A quality classifier: ordinal regression of graded ratings on hashed text features.

One weight per feature serves all grades. The sum of a text's weights is compared with ordered
thresholds, which gives the probability that the text reaches each grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstat.llm.arrays import BLANKS, FOLD_ASCII, Texts, byte_hash, chunks, words
from dropstat.llm.hash_filter import hash_filter

#: Rated texts that the model is fitted on at most, chosen by a hash of their id.
SAMPLE = 12_000
#: Buckets that features are hashed into, and features that get a weight.
BUCKETS, FEATURES = 1 << 20, 400
#: Bytes of a word's stems.
STEMS = (5, 6, 7)
#: A feature counts only if at least so many rated texts have it.
MIN_TEXTS = 8
ROUNDS, STEP, SHRINK = 400, 0.05, 2e-4
#: A text is kept if it reaches the highest grade with at least this probability.
KEEP = 0.5

#: Bytes that are no part of a bare word: ASCII but for letters and digits.
BARE = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_MARKS = BARE & ~BLANKS
#: Upper limits of the ranges that a text's measures are sorted into.
_RANGES = np.array([0.01, 0.03, 0.06, 0.1, 0.15, 0.25, 0.4, 0.6, 0.8])


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of each text in order, and where each text's begin.

    A feature is a bare word, a word's stem (its first bytes), or the range that one of five
    measures lies in: the shares of capitals, of marks, of repeated words, of words that repeat
    the one before, and of marks that stand alone.
    """
    found, bare = words(texts), words(texts, BARE, fold=True)
    n, row, every = len(texts), bare.row_of_word(), bare.hash
    letters = byte_hash(FOLD_ASCII[texts.data])
    of, hashes = [row], [every]
    for size in STEMS:
        long = np.flatnonzero(bare.end - bare.start > size)
        of.append(row[long])
        hashes.append(letters.slices(bare.start[long], bare.start[long] + size))
    keyed = np.unique(np.concatenate(of).astype(np.uint64) << np.uint64(32) | np.concatenate(hashes) >> np.uint64(44))
    count = np.maximum(np.diff(bare.rows), 1)
    distinct = np.bincount((np.unique(row.astype(np.uint64) << np.uint64(32) | every >> np.uint64(32)) >> np.uint64(32)).astype(np.int64), minlength=n)
    again = np.bincount(row[1:][(every[1:] == every[:-1]) & (row[1:] == row[:-1])], minlength=n)
    size = np.maximum(np.diff(texts.offsets), 1)
    shares = [np.diff(np.concatenate(([0], np.cumsum(table[texts.data])))[texts.offsets]) / size for table in (_UPPER, _MARKS)]
    alone = np.maximum(np.diff(found.rows) - np.diff(bare.rows), 0) / np.maximum(np.diff(found.rows), 1)
    measures = np.stack([*shares, 1 - distinct / count, again / count, alone])
    ranges = np.searchsorted(_RANGES, measures) + 16 * np.arange(len(measures))[:, None]
    extra = (np.arange(n, dtype=np.uint64) << np.uint64(32)) + np.uint64(BUCKETS) + ranges.astype(np.uint64)
    keyed = np.sort(np.concatenate((keyed, extra.ravel())))
    return (keyed & np.uint64(0xFFFFFFFF)).astype(np.int64), np.searchsorted(keyed >> np.uint64(32), np.arange(n + 1, dtype=np.uint64))


@dataclass
class OrdinalModel:
    weights: np.ndarray  # of each bucket
    thresholds: np.ndarray  # between the grades, ascending

    def reach(self, total: np.ndarray) -> np.ndarray:
        """The probability of each grade above the lowest, or a higher one."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - total[:, None], -50, 50)))


def fit_ordinal(chosen: np.ndarray, cells: np.ndarray, grades: np.ndarray) -> OrdinalModel:
    """Fits weights and thresholds by gradient steps on the cumulative logistic likelihood.

    ``cells[i, j]`` is 1 if text ``i`` has feature ``chosen[j]``, else 0. With fewer than two
    grades every text gets the one there is.
    """
    weights = np.zeros(BUCKETS + 128)
    top = int(grades.max(initial=0))
    n = len(grades)
    if n == 0 or grades.min() == top:
        return OrdinalModel(weights, np.full(top, -50.0))
    above = np.arange(1, top + 1)
    share = np.clip([(grades >= k).mean() for k in above], 1e-6, 1 - 1e-6)
    start = -np.log(share / (1 - share))
    # the first threshold, the logs of the gaps above it, then the weights
    values = np.concatenate((start[:1], np.log(np.maximum(np.diff(start), 1e-3)), np.zeros(len(chosen))))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, ROUNDS + 1):
        limits = np.cumsum(np.concatenate((values[:1], np.exp(values[1:top]))))
        total = cells @ values[top:].astype(np.float32)
        reach = np.column_stack((np.ones(n), 1 / (1 + np.exp(np.clip(limits - total[:, None], -50, 50))), np.zeros(n)))
        low, high = reach[np.arange(n), grades], reach[np.arange(n), grades + 1]
        chance = np.maximum(low - high, 1e-12)
        slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_limit = np.array([(slope_low * (grades == k) - slope_high * (grades == k - 1)).sum() for k in above]) / n
        later = np.cumsum(by_limit[::-1])[::-1]
        down = np.concatenate((later[:1], later[1:] * np.exp(values[1:top]), -(cells.T @ (slope_low - slope_high).astype(np.float32)) / n + SHRINK * values[top:]))
        mean, square = 0.9 * mean + 0.1 * down, 0.99 * square + 0.01 * down**2
        values -= STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[chosen] = values[top:]
    return OrdinalModel(weights, np.cumsum(np.concatenate((values[:1], np.exp(values[1:top])))))


def _telling(rated: DataFrame) -> list[int]:
    """The features that go most clearly with ``grade``, so that a long text's many rare words add no noise."""
    n, mean, spread = rated.agg(F.count("*"), F.avg("grade"), F.stddev_pop("grade")).first()
    if not spread:
        return []
    having = F.col("having")
    signal = F.abs(F.col("graded") - mean * having) / F.sqrt(having * (1 - having / n) + 1)
    best = (
        rated.select("grade", F.explode("features").alias("feature")).groupBy("feature")
        .agg(F.count("*").alias("having"), F.sum("grade").alias("graded")).where(having.between(MIN_TEXTS, n - MIN_TEXTS))
        .select("feature", signal.alias("signal")).where(F.col("signal") > 4 * spread).orderBy(F.desc("signal"), "feature").limit(FEATURES)
    )
    return sorted(row.feature for row in best.collect())


def fit(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> OrdinalModel:
    """Fits on at most ``sample`` of the ratings (``id_col``, ``grade`` from 0), by the hash of their id.

    Ratings that are null are left out. An id that is rated or occurs more than once takes part
    once for each combination, up to ``2 * sample`` combinations in all.
    """
    rated = (
        ratings.where(F.col(id_col).isNotNull() & F.col("grade").isNotNull())
        .select(F.xxhash64(id_col).alias("key"), F.col("grade").cast("int").alias("grade")).orderBy("key", "grade").limit(sample).checkpoint()
    )
    wanted = hash_filter(rated, "key")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value(batch.column("key").to_numpy())))
            for rows, texts in chunks(batch):
                found, at = _features(texts)
                yield pa.record_batch({"key": rows.column("key"), "features": pa.ListArray.from_arrays(at.astype(np.int32), found.astype(np.int32))})

    described = docs.select(F.xxhash64(id_col).alias("key"), F.col(text_col).alias("text")).mapInArrow(describe, "key long, features array<int>")
    table = described.join(rated, "key").orderBy("key", "grade").limit(2 * sample).repartition("key").checkpoint()
    chosen = _telling(table)
    held = table.select("key", "grade", F.array_intersect("features", F.lit(chosen).cast("array<int>")).alias("held")).orderBy("key", "grade", "held").toArrow()
    grades, lists = held["grade"].to_numpy().astype(np.int64), held["held"].combine_chunks()
    cells = np.zeros((len(grades), len(chosen)), np.float32)
    cells[np.repeat(np.arange(len(grades)), pc.list_value_length(lists).to_numpy()), np.searchsorted(chosen, lists.flatten().to_numpy())] = 1
    return fit_ordinal(np.array(chosen, np.int64), cells, grades)


def grade(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """``id_col``, ``expected_grade``, ``p_top`` (the probability of the highest grade) and ``keep``.

    With ``carry``, returns the rows of ``docs`` to keep instead, unchanged. Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows, texts in chunks(batch, text_col):
                found, at = _features(texts)
                reach = model.reach(np.add.reduceat(model.weights[found], at[:-1]))
                top = reach[:, -1] if reach.shape[1] else np.ones(len(rows))
                if carry:
                    yield rows.filter(pa.array(top >= KEEP))
                else:
                    yield pa.record_batch({id_col: rows.column(id_col), "expected_grade": reach.sum(1), "p_top": top, "keep": top >= KEEP})

    if carry:
        return docs.mapInArrow(rate, docs.schema)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(rate, f"`{id_col}` {kind}, expected_grade double, p_top double, keep boolean")
