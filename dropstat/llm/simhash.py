"""Near-duplicate detection by SimHash fingerprints that differ in few bits.

A fingerprint's 64 bits are cut into segments of two, and the number of bits set in each segment
gives a point in 32 dimensions. Two points are never further apart (in Manhattan distance) than
their fingerprints differ in bits, so the points are joined by range on a grid and each pair that
comes near is then compared bit by bit. Points within three steps are within one step in one half of
the dimensions: each half has its own grid, in which a point looks at its own cell and the next ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropstat.config import shared_root
from dropstat.operators.graph import connected_components

#: Fingerprints link if they differ in at most this many bits. The grids rely on it: half of it is one step.
MOST_APART = 3
SHINGLE, SEED = 3, 42
#: Fingerprints of one cell that one task compares with those that look at it.
CROWD = 4096

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_PIECE = 1 << 20
_EVEN_BITS = 0x5555555555555555


def fingerprint(text: bytes) -> int:
    """The majority of each bit over the XXH64 hashes of all three-word shingles, repeats included.

    A text with fewer words has all its words as its one shingle; one without words has fingerprint 0.
    Long texts are hashed piece by piece.
    """
    ones, n, last, at = np.zeros(64, np.int64), 0, [], 0
    while at < len(text):
        gap = _BLANK.search(text, at + _PIECE)
        end = gap.start() if gap else len(text)
        words = last + text[at:end].translate(_LOWER).split()
        at, last = end, words[1 - SHINGLE :]
        line, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words]).tolist()
        starts = [0, *ends]
        hashes = np.array([xxhash.xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts, ends[SHINGLE - 1 :])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(hashes)
    if not n:
        return xxhash.xxh64_intdigest(b" ".join(last), SEED) if last else 0
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((fingerprint((text.as_py() or "").encode()) for text in batch.column("text")), np.uint64, len(batch))
        yield pa.record_batch({"id": batch.column("id"), "print": found.view(np.int64)})


def _bits_by_segment(fingerprint: Column) -> Column:
    """The number of bits set in each segment of two, written in the segment's own two bits."""
    even = F.lit(_EVEN_BITS)
    high, low = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(even), fingerprint.bitwiseAND(even)
    return F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseXOR(low))


def near_pairs(prints: DataFrame) -> DataFrame:
    """All pairs of different fingerprints (column ``print``, each once) that differ in at most three bits, as ``src`` and ``dst``.

    A fingerprint has at most 43,744 others that near, so the pairs stay in proportion to the input.
    """
    counts = _bits_by_segment(F.col("print"))
    halves = F.array(F.shiftrightunsigned(counts, 32), counts.bitwiseAND(F.lit(0xFFFFFFFF)).bitwiseOR(F.lit(1 << 32)))
    cells = prints.select("print", F.explode(halves).alias("cell"))
    # the next cell in a dimension, where the segment isn't full yet
    following = [F.when(F.col("cell").bitwiseAND(F.lit(2 << i)) == 0, F.col("cell") + F.lit(1 << i)) for i in range(0, 32, 2)]
    looks = cells.select(F.col("print").alias("src"), F.explode(F.array_compact(F.array("cell", *following))).alias("cell"))
    cells = cells.withColumnRenamed("print", "dst")
    keys = ["cell"]
    crowded = cells.groupBy("cell").count().where(F.col("count") > CROWD).select("cell", F.ceil(F.col("count") / CROWD).alias("parts")).checkpoint()
    if not crowded.isEmpty():
        parts = F.coalesce("parts", F.lit(1))
        cells = cells.join(crowded, "cell", "left").select("dst", "cell", F.pmod(F.xxhash64("dst"), parts).alias("part"))
        looks = looks.join(crowded, "cell", "left").select("src", "cell", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
        keys = ["cell", "part"]
    apart = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    met = looks.join(cells, keys).where((F.col("src") != F.col("dst")) & (apart <= MOST_APART))
    return met.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def fingerprint_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups texts whose fingerprints are connected by steps of at most three differing bits.

    Words are runs of anything but ASCII blanks, with A-Z folded to lower case. Null texts, and texts
    without words, have fingerprint 0 and link like any other. Equal fingerprints are compared once,
    however many texts have them.

    Returns ``id_col``, ``fingerprint`` (a long) and ``component_id``, the smallest id connected, the
    text's own included; it is null if none has an id.
    """
    shared_root(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    signed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_fingerprints, f"id {kind}, print long").checkpoint()
    prints = signed.groupBy("print").agg(F.min("id").alias("least")).checkpoint()
    links = near_pairs(prints.select("print")).checkpoint()
    linked = links.select(F.col("src").alias("id")).union(links.select("dst"))
    groups = connected_components(linked, links).select(F.col("id").alias("print"), F.col("component").alias("group"))
    least = prints.join(groups, "print", "left").select("print", "least", F.coalesce("group", "print").alias("group"))
    named = least.join(least.groupBy("group").agg(F.min("least").alias("component_id")), "group").select("print", "component_id")
    return signed.join(named, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")
