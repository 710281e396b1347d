"""Finding benchmark passages in a corpus, also where some of their words were replaced.

Spaced seeds are hashes of a few words at fixed places with gaps between them: a replaced word in
a gap changes nothing. Seeds of the benchmark items meet those of the texts in a join, and the
words around each meeting are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropstat.llm.arrays import RollingHash, Words, chunks, mix, words
from dropstat.llm.hash_filter import hash_filter

#: Which of ten consecutive words each seed reads. Any two replaced words in 14 leave a seed intact,
#: and so do 99 of 100 choices of four in 20.
MASKS = ("1101001101", "1110010011", "1010110101", "1001101011")
SPAN = len(MASKS[0])
#: A passage counts if this share of so many consecutive words agrees (of all its words, if it has fewer).
WINDOW, SHARE = 20, 0.8

#: ASCII but for letters and digits lies between words here, so marks don't matter.
_BARE = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_AROUND = WINDOW - SPAN


def _caseless(text: Column) -> Column:
    """The text in small letters, the same for every spelling in capitals: SS for ß, Σ for ς, I with or without a dot."""
    return F.lower(F.translate(F.upper(text), "İΣ", "Iσ"))


def _short(rows: pa.RecordBatch, found: Words, id_col: str, outside: int, keep=None) -> pa.RecordBatch:
    """One seed for each text of fewer words than a mask has: all its words."""
    size = np.diff(found.rows)
    short = np.flatnonzero((size > 0) & (size < SPAN))
    seed = mix(RollingHash(found.hash).slices(found.rows[short], found.rows[short + 1]))
    if keep is not None:
        known = keep.value(seed)
        short, seed = short[known], seed[known]
    around = np.full((len(short), SPAN + 2 * _AROUND), outside, np.int64)
    place = np.arange(SPAN)
    line, at = np.nonzero(place < size[short][:, None])
    around[line, at] = found.hash[found.rows[short][line] + at].view(np.int64) | 2
    ends = (np.arange(len(short) + 1) * around.shape[1]).astype(np.int32)
    return pa.record_batch({
        "seed": seed.view(np.int64), id_col: rows.column("id").take(pa.array(short)), f"{id_col}_at": np.zeros(len(short), np.int32),
        f"{id_col}_words": pa.ListArray.from_arrays(ends, around.ravel()),
    })


def _seeds(rows: pa.RecordBatch, id_col: str, outside: int, keep=None) -> Iterator[pa.RecordBatch]:
    """The seeds of some texts, each with the words around it; ``outside`` stands where a text has none."""
    for rows, texts in chunks(rows):
        found = words(texts, _BARE)
        yield _short(rows, found, id_col, outside, keep)
        row, n = found.row_of_word(), len(found.hash) - SPAN + 1
        if n <= 0:
            continue
        inside = row[:n] == row[SPAN - 1 :]
        hashes, places = [], []
        for number, mask in enumerate(MASKS):
            seed = np.full(n, number + 1, np.uint64)
            for offset in (i for i, bit in enumerate(mask) if bit == "1"):
                seed = seed * np.uint64(0x9E3779B97F4A7C15) + found.hash[offset : offset + n]
            seed = mix(seed)
            at = np.flatnonzero(inside if keep is None else inside & keep.value(seed))
            hashes.append(seed[at])
            places.append(at)
        at = np.concatenate(places)
        near = at[:, None] + np.arange(-_AROUND, SPAN + _AROUND)
        held = np.clip(near, 0, len(row) - 1)
        around = np.where((near == held) & (row[held] == row[at][:, None]), found.hash[held].view(np.int64) | 2, outside)
        ends = (np.arange(len(at) + 1) * around.shape[1]).astype(np.int32)
        yield pa.record_batch({
            "seed": np.concatenate(hashes).view(np.int64), id_col: rows.column("id").take(pa.array(row[at])),
            f"{id_col}_at": (at - found.rows[row[at]]).astype(np.int32), f"{id_col}_words": pa.ListArray.from_arrays(ends, around.ravel()),
        })


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each meeting of seeds, the most words that agree in a window around it, and the window's size."""
    for batch in batches:
        if not len(batch):
            continue
        item, text = (batch.column(c).flatten().to_numpy().reshape(len(batch), -1) for c in ("item_words", "text_words"))
        known = np.concatenate((np.zeros((len(batch), 1), int), np.cumsum(item != 0, 1)), 1)
        agree = np.concatenate((np.zeros((len(batch), 1), int), np.cumsum(item == text, 1)), 1)
        size = np.minimum(known[:, -1], WINDOW)
        start = np.arange(item.shape[1])
        to = np.minimum(start + size[:, None], item.shape[1])
        line = np.arange(len(batch))[:, None]
        whole = known[line, to] - known[:, :-1] == size[:, None]
        best = np.where(whole, agree[line, to] - agree[:, :-1], 0).max(1)
        yield pa.record_batch({"text": batch.column("text"), "item": batch.column("item"), "agreeing": best.astype(np.int32), "compared": size.astype(np.int32)})


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Pairs of a text and a benchmark item that share a passage.

    Returns ``id_col``, ``item_col``, and of the best matching stretch how many words were
    ``compared`` and ``agreeing``. Words are compared without marks and without regard to case, in
    any script. An item of fewer than ten words is too short to tell from chance within a text: it
    matches only texts that consist of just these words. Null texts and texts without words never match.
    """
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, id_col), (benchmark, item_col)))

    def read(name: str, outside: int, keep=None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _seeds(batch, name, outside, keep)

        return run

    items = (
        benchmark.select(F.col(item_col).alias("id"), _caseless(F.col(text_col)).alias("text"))
        .mapInArrow(read("item", 0), f"seed long, item {item_kind}, item_at int, item_words array<long>").dropDuplicates(["seed", "item_words", "item"])
    )
    known = hash_filter(items, "seed")
    texts = docs.select(F.col(id_col).alias("id"), _caseless(F.col(text_col)).alias("text")).mapInArrow(
        read("text", 1, known), f"seed long, text {kind}, text_at int, text_words array<long>"
    )
    return (
        texts.join(items, "seed").select("text", "item", "text_words", "item_words")
        .mapInArrow(_agreement, f"text {kind}, item {item_kind}, agreeing int, compared int")
        .where(F.col("agreeing") >= SHARE * F.col("compared"))
        .groupBy("text", "item").agg(F.max(F.struct("agreeing", "compared")).alias("best"))
        .select(F.col("text").alias(id_col), F.col("item").alias(item_col), "best.compared", "best.agreeing")
    )
