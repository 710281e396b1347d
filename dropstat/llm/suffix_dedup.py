"""Removal of every long byte string that occurs more than once, found with suffix arrays.

Suffixes that share a long prefix must meet in one sorted array. The places where they begin are
dealt out so that they do: each window of ``WINDOW`` bytes goes where the least hash of the short
strings in it (its anchor) sends it, and equal windows have equal anchors. Windows around one
anchor lie side by side and travel as one stretch of text; stretches whose anchor occurs once
in the corpus can't repeat and stay behind, and of equal stretches one is sorted. Where an anchor
has more text around it than one array should hold, as in a passage that many texts quote, its
stretches are cut: windows that begin about as far before the anchor share more than the anchor, and
this longer string takes its place. Each range of anchors then gets its suffix array by
the difference-cover algorithm: sort the triples that begin at two of three positions, recurse on
their names, and merge the remaining suffixes. Neighbours in the array that agree in their first
``WINDOW`` bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropstat.llm.arrays import Texts, byte_hash, chunks, mix, spread, window_anchors
from dropstat.llm.hash_filter import HashFilter, hash_filter

WINDOW = 400
#: Bytes of an anchor, and bytes of text that one suffix array should cover.
ANCHOR, ARRAY_BYTES = 32, 1 << 18
#: Parts into which the windows around a crowded anchor are cut, again and again until they are few enough.
PARTS = 8


def suffix_array(values: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``values`` (whole numbers above 0), in the order of the suffixes."""
    n = len(values)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: values[i:].tolist()), np.int64)
    padded = np.concatenate((values, np.zeros(3, values.dtype)))
    # an end of its own parts the two halves of the sample
    sample = np.concatenate((np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)))
    triples = _pack(padded[sample], padded[sample + 1], padded[sample + 2])
    order = np.argsort(triples)
    triples = triples[order]
    new = np.ones(len(sample), bool)
    np.not_equal(triples[1:], triples[:-1], out=new[1:])
    if not new.all():
        names = np.empty(len(sample), np.int32)
        names[order] = np.cumsum(new)
        order = suffix_array(names)
    sampled = sample[order]
    rank = np.zeros(n + 3, np.int32)
    rank[sampled] = np.arange(1, len(order) + 1)
    sampled = sampled[sampled < n]
    # How many sampled suffixes of either kind come before each of the rest.
    rest, one = np.arange(0, n, 3), sampled % 3 == 1
    one, two = sampled[one], sampled[~one]
    keys = _pack(padded[(both := np.concatenate((one, rest)))], rank[both + 1])
    order = np.argsort(keys[len(one) :])
    rest = rest[order]
    before = np.searchsorted(keys[: len(one)], keys[len(one) :][order])
    keys = _pack(padded[(both := np.concatenate((two, rest)))], padded[both + 1], rank[both + 2])
    before += np.searchsorted(keys[: len(two)], keys[len(two) :])
    result = np.empty(n, np.int64)
    at = before + np.arange(len(rest))
    result[at] = rest
    free = np.ones(n, bool)
    free[at] = False
    result[free] = sampled
    return result


def _pack(*columns: np.ndarray) -> np.ndarray:
    """One number for each row of the columns, in the order of the rows."""
    packed, used = columns[0].astype(np.int64), int(columns[0].max(initial=0)).bit_length()
    for column in columns[1:]:
        bits = int(column.max(initial=0)).bit_length()
        if used + bits > 63:
            packed = np.unique(packed, return_inverse=True)[1]
            used = len(packed).bit_length()
        packed = packed << bits | column
        used += bits
    return packed


def _stretches(texts: Texts, window: int, anchor: int, crowded: Sequence[HashFilter] = ()) -> tuple[np.ndarray, ...]:
    """For the windows around each anchor: their row, anchor, first byte, number, the hash of their text, and how often they were cut.

    ``crowded`` holds the anchors to cut, then those to cut once more, and so on. The last cut leaves
    single windows, each with all its text for an anchor.
    """
    rolling = byte_hash(texts.data)
    at = window_anchors(rolling.windows(anchor), window - anchor + 1)
    row = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    last = texts.offsets[1:] - 1 - window  # the last window of each text; a space follows the text
    inside = np.arange(len(at)) <= last[row[: len(at)]]
    begins = inside.copy()
    begins[1:] &= ~(inside[:-1] & (at[1:] == at[:-1]))
    first = np.flatnonzero(begins)
    count = np.add.reduceat(inside, first, dtype=np.int64) if len(first) else first
    at = at[first]
    anchors, cuts = rolling.slices(at, at + anchor), np.zeros(len(first), np.int64)
    low, width = at + anchor - window, window - anchor + 1  # the windows that can have this anchor
    for cut, full in enumerate(crowded, 1):
        split = (cuts == cut - 1) & full(anchors)
        width = -(-width // PARTS)
        part = (first[split] - low[split]) // width
        parts = (first[split] + count[split] - 1 - low[split]) // width - part + 1
        start, end, to = (np.repeat(x[split], parts) for x in (first, first + count, at))
        begin = np.repeat(low[split], parts) + spread(part, parts) * width
        start, end = np.maximum(start, begin), np.minimum(end, begin + width)
        shared = rolling.slices(np.minimum(begin + width - 1, to), begin + window)
        new = (start, end - start, to, shared, np.full(len(start), cut), begin)
        first, count, at, anchors, cuts, low = (np.concatenate((x[~split], y)) for x, y in zip((first, count, at, anchors, cuts, low), new, strict=True))
    return row[first], anchors, first, count, rolling.slices(first, first + count + window - 1), cuts


def _repeats(table: pa.Table, window: int) -> pa.Table:
    """The byte ranges of each stretch that are covered by windows which occur more than once."""
    merged = table.group_by("stretch", use_threads=False).aggregate([("copies", "sum"), ("text", "first")])
    merged = merged.filter(pc.is_valid(merged.column("text_first")))
    text = merged.column("text_first").combine_chunks().cast(pa.large_binary())
    size = pc.binary_length(text).to_numpy().astype(np.int64)
    start = np.concatenate(([0], np.cumsum(size + 1)))
    values = np.zeros(start[-1], np.int32)
    flat = np.frombuffer(text.buffers()[2], np.uint8)[: size.sum()]
    inside = np.ones(len(values), bool)
    inside[start[1:] - 1] = False
    values[inside] = flat
    values += 2
    values[~inside] = 1
    order = suffix_array(values)
    of = np.repeat(np.arange(len(size)), size + 1)
    order = order[order + window < start[of[order] + 1]]
    prefix = byte_hash(np.where(inside, values - 2, 0).astype(np.uint8)).slices(order, order + window)
    first = np.flatnonzero(np.concatenate(([True], prefix[1:] != prefix[:-1])))
    copies = np.add.reduceat(merged.column("copies_sum").to_numpy()[of[order]], first)
    again = np.sort(order[np.repeat(copies > 1, np.diff(np.append(first, len(order))))])
    begins = np.concatenate(([True], (again[1:] != again[:-1] + 1) | (of[again[1:]] != of[again[:-1]]))) if len(again) else np.empty(0, bool)
    low = again[begins]
    high = again[np.append(begins[1:], True)] + window if len(again) else low
    return pa.table({"stretch": merged.column("stretch").take(pa.array(of[low])), "low": low - start[of[low]], "high": high - start[of[low]]})


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Takes out each byte that is covered by a ``window``-byte string which starts anywhere else too.

    All copies go, the first included, also within one text and where they overlap; strings never
    run from one text into the next. Returns ``id_col``, ``kept`` (the bytes left, which may end in
    the middle of a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (unbroken runs that were
    taken out). Null texts are empty.
    """
    texts = docs.select(F.xxhash64(id_col, text_col).alias("row_hash"), F.col(text_col).alias("text"))

    def place_of(rows: pa.RecordBatch, texts: Texts, row: np.ndarray, first: np.ndarray) -> np.ndarray:
        return mix(rows.column("row_hash").to_numpy().view(np.uint64)[row] + (first - texts.offsets[row]).astype(np.uint64))

    crowded = []

    def stretches(texts: Texts) -> tuple[np.ndarray, ...]:
        return _stretches(texts, window, anchor, [anchors.value for anchors in crowded])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch):
                row, anchors, first, windows, stretch, cuts = stretches(texts)
                new = np.flatnonzero(cuts == len(crowded))
                stretch, one, copies = np.unique(stretch[new], return_index=True, return_counts=True)
                one = new[one]
                yield pa.record_batch({
                    "anchor": anchors[one].view(np.int64), "stretch": stretch.view(np.int64), "copies": copies,
                    "size": windows[one] + window - 1, "place": place_of(rows, texts, row[one], first[one]).view(np.int64),
                })

    around = Window.partitionBy("anchor")
    known = None
    while True:
        found = (
            texts.mapInArrow(count, "anchor long, stretch long, copies long, size long, place long").repartition("anchor")
            .groupBy("anchor", "stretch").agg(F.sum("copies").alias("copies"), F.max("size").alias("size"), F.min("place").alias("place"))
            .withColumn("all_copies", F.sum("copies").over(around)).withColumn("kinds", F.count("*").over(around)).withColumn("bytes", F.sum("size").over(around))
            .where("all_copies > 1").checkpoint()
        )
        full = (F.col("kinds") > 1) & (F.col("bytes") > ARRAY_BYTES)
        settled = found.where(~full)
        known = settled if known is None else known.unionByName(settled)
        if found.where(full).isEmpty():
            break
        crowded.append(hash_filter(found.where(full), "anchor"))
    # A stretch that has its anchor to itself has nothing to be sorted against: its copies repeat all of it.
    compared, alone = known.where("kinds > 1"), known.where("kinds = 1").select("stretch", F.lit(0).cast("long").alias("low"), F.col("size").alias("high"))
    arrays = 1 + (compared.agg(F.sum("size")).collect()[0][0] or 0) // ARRAY_BYTES
    shown = hash_filter(compared, "place")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch):
                row, anchors, first, windows, stretch, _ = stretches(texts)
                keep = np.flatnonzero(shown.value(place_of(rows, texts, row, first)))
                size = windows[keep] + window - 1
                ends = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
                text = pa.Array.from_buffers(pa.binary(), len(keep), [None, pa.py_buffer(ends), pa.py_buffer(texts.data[spread(first[keep], size)])])
                yield pa.record_batch({"anchor": anchors[keep].view(np.int64), "stretch": stretch[keep].view(np.int64), "copies": np.zeros(len(keep), np.int64), "text": text})

    ranges = (
        texts.mapInArrow(gather, "anchor long, stretch long, copies long, text binary")
        .unionByName(compared.select("anchor", "stretch", "copies", F.lit(None).cast("binary").alias("text")))
        .groupBy(F.pmod("anchor", F.lit(arrays)).alias("array")).applyInArrow(lambda t: _repeats(t, window), "stretch long, low long, high long")
        .unionByName(alone).checkpoint()
    )
    repeated = hash_filter(ranges, "stretch")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch):
                row, _, first, _, stretch, _ = stretches(texts)
                keep = repeated.value(stretch)
                row = row[keep]
                yield pa.record_batch({"row_hash": rows.column("row_hash").take(pa.array(row)), "at": first[keep] - texts.offsets[row], "stretch": stretch[keep].view(np.int64)})

    spans = (
        texts.mapInArrow(place, "row_hash long, at long, stretch long").distinct().join(ranges, "stretch")
        .groupBy("row_hash").agg(F.collect_list(F.col("at") + F.col("low")).alias("low"), F.collect_list(F.col("at") + F.col("high")).alias("high"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch):
                edge = np.zeros(len(texts.data) + 1, np.int32)
                for column, step in (("low", 1), ("high", -1)):
                    at = rows.column(column)
                    row = np.repeat(np.arange(len(rows)), pc.fill_null(pc.list_value_length(at), 0).to_numpy(zero_copy_only=False))
                    np.add.at(edge, texts.offsets[row] + at.flatten().to_numpy(zero_copy_only=False), step)
                gone = np.cumsum(edge[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                gone[texts.offsets[1:] - 1] = True  # the space after each text is not part of it
                ends = np.concatenate(([0], np.cumsum(~gone)))[texts.offsets]
                size = np.diff(texts.offsets) - 1
                kept = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(texts.data[~gone])])
                runs = np.diff(np.concatenate(([0], np.cumsum(begins)))[texts.offsets])
                yield pa.record_batch({id_col: rows.column("own_id"), "kept": kept, "n_bytes": size, "n_removed": size - np.diff(ends), "n_spans": runs})

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("own_id"), F.xxhash64(id_col, text_col).alias("row_hash"), F.col(text_col).alias("text"))
        .join(spans, "row_hash", "left").select("own_id", "text", "low", "high")
        .mapInArrow(remove, f"`{id_col}` {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
    )
