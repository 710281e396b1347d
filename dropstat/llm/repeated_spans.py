"""Removal of long word sequences that another document has already.

Every run of ``WINDOW`` words is an edge of a de Bruijn graph: it leads from the node of its first
``WINDOW - 1`` words to the node of its last. A document is a path, and documents that share a
passage share the edges. A node branches if documents reach or leave it in different ways, or start
or end there. Documents that meet on a path without branches stay together to its end, so each such
path is compacted to one row a document: its first edge, which names the path, and the document and
word positions it came from. These place the paths that repeat back in the texts.

Few nodes branch. So that not every node has to be written out, the nodes around one anchor (the
word group of least hash in the node, as its content decides) are first compared as a whole: where
all documents pass an anchor alike, none of its nodes branches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropstat.llm.arrays import RollingHash, Texts, chunks, mix, spread, window_anchors, words
from dropstat.llm.hash_filter import HashFilter, filter_bits, hash_filter

WINDOW = 50
#: Words of an anchor. Each node has ``window - anchor`` candidates.
ANCHOR = 10


class _Graph:
    """The nodes of some texts, in runs of neighbours that have one anchor in common."""

    def __init__(self, rows: pa.RecordBatch, texts: Texts, window: int, anchor: int):
        self.rows, self.size = rows, window - 1
        found = words(texts)
        self.starts, self.hash = found.rows, RollingHash(found.hash)
        self.texts = mix(rows.column("id").to_numpy().view(np.uint64)) ^ rows.column("text_hash").to_numpy().view(np.uint64)
        row = found.row_of_word()
        n = max(0, len(row) - self.size + 1)
        at = window_anchors(self.hash.windows(anchor), self.size - anchor + 1)[:n]
        inside = row[:n] == row[self.size - 1 :][:n]
        begins = inside.copy()
        begins[1:] &= ~(inside[:-1] & (at[1:] == at[:-1]))
        self.first = np.flatnonzero(begins)
        self.count = np.add.reduceat(inside, self.first, dtype=np.int64) if len(self.first) else self.first
        self.row = row[self.first]
        # anchors are the least of many hashes: spread them again over all values, as filters need
        self.anchor = mix(self.hash.slices(at[self.first], at[self.first] + anchor))

    def surroundings(self, row: np.ndarray, first: np.ndarray, count: np.ndarray | int) -> np.ndarray:
        """A hash of ``count`` nodes from ``first`` on with the word before and the word after. Where a text starts or ends, no other text has the same."""
        last = first + count + self.size - 1
        starts, ends = first == self.starts[row], last == self.starts[row + 1]
        return self.hash.slices(first - ~starts, last + ~ends) ^ np.where(starts | ends, self.texts[row], np.uint64(0))

    def runs(self) -> pa.RecordBatch:
        around = self.surroundings(self.row, self.first, self.count)
        return pa.record_batch({"anchor": self.anchor.view(np.int64), "around": around.view(np.int64), "id": self.rows.column("id").take(pa.array(self.row))})

    def nodes(self, anchors: HashFilter, only: HashFilter | None) -> pa.RecordBatch:
        """The nodes of some anchors, each with the edge that leaves it (null at a text's end)."""
        run = np.flatnonzero(anchors(self.anchor))
        at, row = spread(self.first[run], self.count[run]), np.repeat(self.row[run], self.count[run])
        node = self.hash.slices(at, at + self.size)
        if only is not None:
            keep = only(node)
            at, row, node = at[keep], row[keep], node[keep]
        ends = at + self.size == self.starts[row + 1]
        edge = self.hash.slices(at, at + self.size + ~ends)
        return pa.record_batch({
            "node": node.view(np.int64), "around": self.surroundings(row, at, 1).view(np.int64), "edge": pa.array(edge.view(np.int64), mask=ends),
            "id": self.rows.column("id").take(pa.array(row)), "text_hash": self.rows.column("text_hash").take(pa.array(row)),
            "at": (at - self.starts[row]).astype(np.int32),
        })


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    ids = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    text_hash = F.xxhash64(text_col)
    return docs.select(F.col(id_col).alias("own_id"), ids.alias("id"), text_hash.alias("text_hash"), F.col(text_col).alias("text"))


def _differing(rows: DataFrame, key: str) -> DataFrame:
    """The keys that texts of different ids share and that have different surroundings."""
    return (
        rows.groupBy(key).agg(*(f(c).alias(f"{name}_{c}") for c in ("around", "id") for name, f in (("low", F.min), ("high", F.max))))
        .where("low_around != high_around and low_id != high_id").select(key).checkpoint()
    )


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Where texts repeat a window of a text with a smaller id.

    Returns ``id`` (a null id counts as the largest), ``text_hash`` (``xxhash64`` of the text) and
    the words ``first`` to ``last``, the latter exclusive; spans may overlap. Rows with the same id
    never repeat each other, so a row that occurs twice keeps what its twin keeps. Texts shorter
    than a window, empty and null ones repeat nothing; an empty table gives no rows.
    """
    texts = _keyed(docs, id_col, text_col).select("id", "text_hash", "text")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, some in chunks(batch):
                yield _Graph(rows, some, window, anchor).runs()

    def nodes(anchors, only=None) -> DataFrame:
        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, some in chunks(batch):
                    yield _Graph(rows, some, window, anchor).nodes(anchors.value, only and only.value)

        return texts.mapInArrow(write, "node long, around long, edge long, id long, text_hash long, at int")

    crossed = _differing(texts.mapInArrow(runs, "anchor long, around long, id long"), "anchor")
    anchors = hash_filter(crossed, "anchor", filter_bits(crossed.count()))
    branching = _differing(nodes(anchors), "node")
    cuts = nodes(anchors, hash_filter(branching, "node", filter_bits(branching.count()))).join(branching, "node")
    # A path runs from one branching node of a text to the next. (A row that occurs twice also gives
    # paths without an edge, which lie within the real ones.)
    along = Window.partitionBy("id", "text_hash").orderBy("at")
    paths = cuts.select("edge", "id", "text_hash", "at", F.lead("at").over(along).alias("to")).where("edge is not null and to is not null").checkpoint()
    earliest = paths.groupBy("edge").agg(F.min("id").alias("near"), F.max("id").alias("far")).where("near != far").select("edge", "near")
    repeated = paths.join(earliest, "edge").where("near < id")
    return repeated.select("id", "text_hash", F.col("at").alias("first"), (F.col("to") + (window - 1)).alias("last"))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``id_col``, ``text`` without the words of ``repeated_spans``, ``n_words`` and ``n_removed``.

    The words left are joined by one space. Null texts have no words and become empty.
    """
    spans = (
        repeated_spans(docs, id_col, text_col, window)
        .groupBy("id", "text_hash").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch):
                found = words(texts)
                edge = np.zeros(len(found.start) + 1, np.int64)
                for column, step in (("first", 1), ("last", -1)):
                    at = rows.column(column)
                    row = np.repeat(np.arange(len(rows)), pc.fill_null(pc.list_value_length(at), 0).to_numpy(zero_copy_only=False))
                    np.add.at(edge, found.rows[row] + at.flatten().to_numpy(zero_copy_only=False), step)
                kept = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
                first = np.searchsorted(kept, found.rows)
                n_words, n_kept = np.diff(found.rows), np.diff(first)
                size = found.end[kept] - found.start[kept] + 1
                last = first[1:][n_kept > 0] - 1
                size[last] -= 1  # no space after a text's last word
                ends = np.concatenate(([0], np.cumsum(size)))
                data = texts.data[spread(found.start[kept], size)]
                space = np.ones(len(kept), bool)
                space[last] = False
                data[ends[1:][space] - 1] = 0x20
                text = pa.Array.from_buffers(pa.large_string(), len(rows), [None, pa.py_buffer(ends[first].astype(np.int64)), pa.py_buffer(data)])
                yield pa.record_batch({id_col: rows.column("own_id"), "text": text.cast(pa.string()), "n_words": n_words, "n_removed": n_words - n_kept})

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        _keyed(docs, id_col, text_col).join(spans, ["id", "text_hash"], "left").select("own_id", "text", "first", "last")
        .mapInArrow(remove, f"`{id_col}` {kind}, text string, n_words long, n_removed long")
    )
