"""Ranked lexical search: the documents that best match each item, by multiplying dense tiles.

Items lie in tiles: some items and the terms they use, as a matrix of term weights. Every task turns
its documents into matrices of term impacts over the same terms, a few documents at a time, and
multiplies the two. All values are whole numbers, and a tile is so small that its float64 sums stay
below 2**53, so every score is exact and ties are real ties.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropstat.llm.arrays import Texts, chunks, words

#: Bytes of item texts that are searched for in one pass over the documents.
BLOCK_BYTES = 1 << 24
#: Items and terms in a tile. Impacts stay below 10**6 and weights are split into digits below
#: ``DIGIT``, so a sum over a tile stays below ``TERMS * DIGIT * 10**6 < 2**53``.
ITEMS, TERMS, DIGIT = 256, 2048, 1 << 22

#: Bytes between terms: all of ASCII but digits and letters.
GAPS = np.zeros(256, bool)
for _low, _high in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
    GAPS[_low : _high + 1] = True

_NO_ID = np.iinfo(np.int64).max


def _frequencies(texts: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many terms each text has, and for each text and term of ``vocabulary`` in it: text, term, occurrences."""
    found = words(texts, GAPS, fold=True)
    at = np.searchsorted(vocabulary, found.hash)
    at[at == len(vocabulary)] = 0
    known = vocabulary[at] == found.hash if len(vocabulary) else np.zeros(len(at), bool)
    pairs, count = np.unique(found.row_of_word()[known] * max(1, len(vocabulary)) + at[known], return_counts=True)
    return np.diff(found.rows), *np.divmod(pairs, max(1, len(vocabulary))), count


@dataclass
class _Tile:
    """Weights of some terms in some items, one matrix for each digit."""

    items: slice
    terms: np.ndarray
    digits: list[np.ndarray]


def _tiles(item: np.ndarray, term: np.ndarray, weight: np.ndarray, n_items: int) -> Iterator[_Tile]:
    for low in range(0, n_items, ITEMS):
        items = slice(low, min(low + ITEMS, n_items))
        inside = (item >= items.start) & (item < items.stop)
        used = np.unique(term[inside])
        for first in range(0, len(used), TERMS):
            terms = used[first : first + TERMS]
            here = np.flatnonzero(inside & (term >= terms[0]) & (term <= terms[-1]))
            left = np.zeros((len(terms), items.stop - low), np.int64)
            left[np.searchsorted(terms, term[here]), item[here] - low] = weight[here]
            digits = []
            while left.any():
                digits.append((left % DIGIT).astype(np.float64))
                left //= DIGIT
            yield _Tile(items, terms, digits)


class _Leaders:
    """The ``k`` best documents of each item so far. Of equal scores the smaller id is better."""

    def __init__(self, n_items: int, k: int):
        self._k, self._most = k, 4 * k * n_items + (1 << 16)
        self._least = np.ones(n_items, np.int64)
        self._parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._held = 0

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        doc, item = np.nonzero(scores >= self._least)
        self._parts.append((item, scores[doc, item], ids[doc]))
        self._held += len(doc)
        if self._held > self._most:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        item, score, ids = (np.concatenate(part) for part in zip(*self._parts)) if self._parts else (np.empty(0, np.int64),) * 3
        order = np.lexsort((ids, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        best = order[place < self._k]
        last = order[place == self._k - 1]
        self._least[item[place == self._k - 1]] = score[last]
        item = item[place < self._k]
        self._parts, self._held = [(item, score[best], ids[best])], len(best)
        return self._parts[0]


def _search(docs: DataFrame, items: pa.Table, k: int, kind: str) -> DataFrame:
    """Ranks all documents for the items of one block."""
    context = docs.sparkSession.sparkContext
    item, term, count = [], [], []
    done = 0
    for batch in items.to_batches():
        for rows, texts in chunks(batch):
            found = words(texts, GAPS, fold=True)
            item.append(found.row_of_word() + done)
            term.append(found.hash)
            done += len(rows)
    vocabulary, at = np.unique(np.concatenate([np.empty(0, np.uint64), *term]), return_inverse=True)
    pairs, count = np.unique(np.concatenate([np.empty(0, np.int64), *item]) * max(1, len(vocabulary)) + at, return_counts=True)
    item, term = np.divmod(pairs, max(1, len(vocabulary)))
    known = context.broadcast(vocabulary)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, total = np.zeros(len(known.value), np.int64), 0, 0
        for batch in batches:
            for _, texts in chunks(batch):
                size, _, terms, _ = _frequencies(texts, known.value)
                holding += np.bincount(terms, minlength=len(holding))
                filled, total = filled + int((size > 0).sum()), total + int(size.sum())
        used = np.flatnonzero(holding)
        yield pa.record_batch({"term": np.append(used, -1), "docs": np.append(holding[used], filled), "terms": np.append(0 * used, total)})

    # at most one row for each term of the block, and one for the totals
    tallied = docs.select("text").mapInArrow(tally, "term long, docs long, terms long").groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms")).toArrow()
    at, held = tallied["term"].to_numpy(), tallied["docs"].to_numpy()
    n_docs, n_terms = int(held[at < 0].sum()), int(tallied["terms"].to_numpy().sum())
    holding = np.zeros(len(vocabulary), np.int64)
    holding[at[at >= 0]] = held[at >= 0]
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    tiles = context.broadcast(list(_tiles(item, term, count * weight[term], len(items))))
    names = context.broadcast(items.column("item").combine_chunks())

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = _Leaders(len(names.value), k)
        for batch in batches:
            for rows, texts in chunks(batch, rows=256):
                size, doc, term, count = _frequencies(texts, known.value)
                length = 75 + 25 * size * n_docs // max(1, n_terms)
                impact = 10**9 * count // (1000 * count + 12 * length[doc])
                scores = np.zeros((len(rows), len(names.value)), np.int64)
                for tile in tiles.value:
                    place = np.minimum(np.searchsorted(tile.terms, term), len(tile.terms) - 1)
                    inside = tile.terms[place] == term
                    impacts = np.zeros((len(rows), len(tile.terms)))
                    impacts[doc[inside], place[inside]] = impact[inside]
                    for power, digit in enumerate(tile.digits):
                        scores[:, tile.items] += (impacts @ digit).astype(np.int64) * DIGIT**power
                leaders.add(scores, pc.fill_null(rows.column("id"), _NO_ID).to_numpy())
        item, score, ids = leaders.settle()
        yield pa.record_batch({
            "item": item, "item_id": names.value.take(pa.array(item)), "doc_id": pa.array(ids, mask=ids == _NO_ID), "score": score,
        })

    best = docs.mapInArrow(rank, f"item long, item_id {kind}, doc_id long, score long")
    # every task names k documents an item: reduce them in parts before the last ranking
    for keys in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item, with equal scores by ascending id.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z folded to
    lower case. A term weighs more the fewer documents hold it; its impact grows with its occurrences
    in a document and falls with the document's length. Scores are whole numbers.

    Texts of any length are searched whole. Null and empty texts have no terms, are never found and
    find nothing. Repeated documents are ranked one by one; documents without an id (``id_col`` holds
    whole numbers) come after others of their score. Rows that repeat an item's id and text are one
    item; different texts under one id are ranked each on its own.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Items pass through the driver in
    blocks of about ``BLOCK_BYTES``, and the documents are read twice for each block.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kind = items.schema[item_col].dataType.simpleString()
    items = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where(F.length("text") > 0).distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = None
    for block in range(blocks):
        part = _search(docs, items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow(), k, kind)
        found = part if found is None else found.union(part)
    return found
