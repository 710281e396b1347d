"""Byte-level BPE encoding and decoding with the ranks of an existing vocabulary.

Texts are split into pieces. The distinct new pieces of a chunk are laid out as padded matrices
of bytes, one for each range of lengths, and every row of a matrix merges its leftmost pair of
least rank in each round until no pair is left to merge. Very long pieces, such as encoded files,
are merged one by one in the same order.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from dropstat.llm.arrays import Texts, byte_hash, chunks, join_slices

#: The pieces of a text that are encoded separately, as a pattern. ``split`` finds them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a task remembers before it starts afresh.
REMEMBERED = 400_000
#: Cells of a matrix that is merged at a time.
MATRIX_CELLS = 1 << 18
#: Bytes above which a piece is merged on its own, as the rounds of a matrix take time by the square of its width.
LONG_PIECE = 2048

_NONE = np.int32(np.iinfo(np.int32).max)
_SLOT_BITS = 20
_OTHER, _LETTER, _NUMBER, _BLANK, _END = range(5)

_kinds: np.ndarray | None = None


def _kind_table() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or something else."""
    global _kinds
    if _kinds is None:
        every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
        table = np.zeros(0x110000, np.uint8)
        for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_BLANK, r"\s+")):
            for found in regex.finditer(pattern, every):
                table[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
        table[0xD800:0xE000] = _OTHER
        _kinds = table
    return _kinds


def split(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces that ``PATTERN`` finds in each text: first bytes, ends, and each text's first piece."""
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    first_bytes = np.flatnonzero((texts.data & 0xC0) != 0x80)
    kind = _kind_table()[codes]
    ends = np.searchsorted(first_bytes, texts.offsets[1:] - 1)
    kind[ends] = _END
    begins = np.ones(len(codes) + 3, bool)
    begins[1 : len(codes)] = kind[1:] != kind[:-1]
    begins[ends] = begins[ends + 1] = True
    # The last blank before something else stands alone, or joins what follows if it is a space.
    last = np.flatnonzero((kind[:-1] == _BLANK) & (kind[1:] != _BLANK) & (kind[1:] != _END))
    begins[last] = True
    begins[last[codes[last] == 0x20] + 1] = False
    # An apostrophe that begins a piece takes one of a few endings with it.
    quote = np.flatnonzero((codes == 0x27) & begins[: len(codes)])
    padded = np.concatenate((codes, np.zeros(2, np.uint32)))
    one, two = padded[quote + 1], padded[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.isin(one.astype(np.uint64) << np.uint64(32) | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
    begins[quote[short | long] + 1] = False
    begins[quote[short] + 2] = True
    begins[quote[long] + 2] = False
    begins[quote[long] + 3] = True
    starts = np.flatnonzero(begins[: len(codes)])
    to = np.append(first_bytes, len(texts.data))[np.append(starts[1:], len(codes))]
    whole = kind[starts] != _END
    start, end = first_bytes[starts[whole]], to[whole]
    return start, end, np.searchsorted(start, texts.offsets)


class Tokenizer:
    """``tokens[i]`` is the byte string of token ``i``, which is also its merge rank."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens}

    @classmethod
    def load(cls, path: str) -> Tokenizer:
        """Reads a rank file of this machine: a base64 token and its rank on each line, from 0."""
        with open(path, "rb") as file:
            ranked = sorted((int(line[1]), base64.b64decode(line[0])) for line in map(bytes.split, file) if line)
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError(f"{path}: ranks must count from 0 without gaps")
        return cls([token for _, token in ranked])

    @cached_property
    def _single(self) -> np.ndarray:
        ids = {token: i for i, token in enumerate(self.tokens) if len(token) == 1}
        return np.array([ids[bytes([b])] for b in range(256)], np.int32)

    @cached_property
    def _spelled(self) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(self.tokens), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in self.tokens])))

    @cached_property
    def _hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all tokens in order, and the token of each."""
        flat, at = self._spelled
        hashes = byte_hash(flat).slices(at[:-1], at[1:])
        order = np.argsort(hashes)
        return hashes[order], order.astype(np.int32)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray, int]:
        """An open-addressed hash table from two token ids to the id of the token they merge into."""
        ids = {token: i for i, token in enumerate(self.tokens)}
        found = [(ids[t[:cut]] << 32 | ids[t[cut:]], i) for i, t in enumerate(self.tokens) for cut in range(1, len(t)) if t[:cut] in ids and t[cut:] in ids]
        pairs = np.array([pair for pair, _ in found], np.int64)
        merged = np.array([i for _, i in found], np.int32)
        keys, values = np.full(1 << _SLOT_BITS, -1, np.int64), np.full(1 << _SLOT_BITS, _NONE, np.int32)
        left, probe = np.arange(len(pairs)), 0
        while len(left):
            slot = _slot(pairs[left], probe)
            free = keys[slot] == -1
            keys[slot[free]] = pairs[left[free]]
            placed = keys[slot] == pairs[left]  # of several that want one slot, one has it now
            values[slot[placed]] = merged[left[placed]]
            left, probe = left[~placed], probe + 1
        return keys, values, probe

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into; ``_NONE`` for pairs that don't merge or hold padding."""
        keys, values, probes = self._pairs
        pair = left.astype(np.int64) << 32 | right.astype(np.int64)
        slot = _slot(pair, 0)
        found = np.where(keys[slot] == pair, values[slot], _NONE)
        open_ = np.flatnonzero((keys[slot] != pair) & (keys[slot] != -1))
        for probe in range(1, probes):
            if not len(open_):
                break
            slot = _slot(pair[open_], probe)
            hit = keys[slot] == pair[open_]
            found[open_[hit]] = values[slot[hit]]
            open_ = open_[~hit & (keys[slot] != -1)]
        found[right < 0] = _NONE
        return found

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merges a padded matrix of token ids; yields the rows that are done, and their numbers."""
        rows = np.arange(len(ids))
        ranks = self._merges(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows):
            if not ranks.shape[1]:
                yield rows, ids
                return
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            if (done := best == _NONE).any():
                yield rows[done], ids[done]
                keep = ~done
                rows, ids, ranks, at, best = rows[keep], ids[keep], ranks[keep], at[keep], best[keep]
                if not len(rows):
                    return
            line, width = np.arange(len(rows)), ids.shape[1]
            ids[line, at] = best
            kept = np.ones(ids.shape, bool)
            kept[line, at + 1] = False
            ids = ids[kept].reshape(len(rows), width - 1)
            kept = np.ones(ranks.shape, bool)
            kept[line, at] = False
            ranks = ranks[kept].reshape(len(rows), width - 2)
            for to in (at - 1, at):  # the pairs on either side of the merged token are new
                ok = np.flatnonzero((to >= 0) & (to < width - 2))
                ranks[ok, to[ok]] = self._merges(ids[ok, to[ok]], ids[ok, to[ok] + 1])

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merges one long piece by the same rule; a heap finds its leftmost pair of least rank, so time grows with the length alone."""
        n, none = len(ids), int(_NONE)
        ranks = [*self._merges(ids[:-1], ids[1:]).tolist(), none]
        ids, before, after = ids.tolist(), list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [rank << 40 | at for at, rank in enumerate(ranks) if rank != none]
        heapq.heapify(heap)
        known: dict[tuple[int, int], int] = {}
        while heap:
            rank, at = divmod(heapq.heappop(heap), 1 << 40)
            if ranks[at] != rank:  # this pair is gone
                continue
            gone = after[at]
            ids[at], ids[gone], ranks[at], ranks[gone] = rank, -1, none, none
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
            for left in (before[at], at):  # the pairs on either side of the merged token are new
                if left >= 0 and after[left] < n:
                    pair = ids[left], ids[after[left]]
                    if pair not in known:
                        known[pair] = int(self._merges(*np.array(pair, np.int32).reshape(2, 1))[0])
                    ranks[left] = known[pair]
                    if ranks[left] != none:
                        heapq.heappush(heap, ranks[left] << 40 | left)
        merged = np.array(ids, np.int32)
        return merged[merged >= 0]

    def _encode_pieces(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of the pieces end to end, and how many each has."""
        known, tokens = self._hashes
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        whole = known[at] == hashes
        order, sizes, flat = [np.flatnonzero(whole)], [np.ones(whole.sum(), np.int64)], [tokens[at[whole]]]
        length = end - start
        width = np.where(length <= 32, -(-length // 4) * 4, 1 << np.ceil(np.log2(np.maximum(length, 1))).astype(np.int64))
        for wide in np.unique(width[~whole]):
            members = np.flatnonzero(~whole & (width == wide))
            if wide > LONG_PIECE:
                for i in members.tolist():
                    flat.append(self._merge_long(self._single[data[start[i] : end[i]]]))
                    order.append(np.array([i]))
                    sizes.append(np.array([len(flat[-1])]))
                continue
            step = max(1, MATRIX_CELLS // int(wide))
            for part in (members[i : i + step] for i in range(0, len(members), step)):
                column = np.arange(length[part].max())
                cells = data[np.minimum(start[part, None] + column, len(data) - 1)]
                ids = np.where(column < length[part, None], self._single[cells], np.int32(-1))
                for rows, done in self._merge_rows(ids):
                    order.append(part[rows])
                    sizes.append((done >= 0).sum(1))
                    flat.append(done[done >= 0])
        order, sizes, flat = map(np.concatenate, (order, sizes, flat))
        back = np.argsort(order)
        return join_slices(flat, np.concatenate(([0], np.cumsum(sizes))), back), sizes[back]

    def encode(self, slices: Iterator[tuple[pa.RecordBatch, Texts]]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """For each slice of rows: the rows, their token ids end to end, and the offsets of each row's.

        Pieces are told apart by a 64-bit hash, and each is merged once while it is remembered.
        """
        known, where = np.empty(0, np.uint64), np.empty(0, np.int64)
        flat, offsets = np.empty(0, np.int32), np.zeros(1, np.int64)
        for rows, texts in slices:
            start, end, first = split(texts)
            hashes, one, which = np.unique(byte_hash(texts.data).slices(start, end), return_index=True, return_inverse=True)
            if len(known) > REMEMBERED:
                known, where, flat, offsets = known[:0], where[:0], flat[:0], offsets[:1]
            at = np.searchsorted(known, hashes)
            new = np.ones(len(hashes), bool)
            if len(known):
                new = known[np.minimum(at, len(known) - 1)] != hashes
            ids, sizes = self._encode_pieces(texts.data, start[one[new]], end[one[new]], hashes[new])
            where = np.insert(where, at[new], np.arange(len(known), len(known) + len(sizes)))
            known = np.insert(known, at[new], hashes[new])
            flat, offsets = np.concatenate((flat, ids)), np.concatenate((offsets, offsets[-1] + np.cumsum(sizes)))
            piece = where[np.searchsorted(known, hashes)][which]
            ends = np.concatenate(([0], np.cumsum(offsets[piece + 1] - offsets[piece])))
            yield rows, join_slices(flat, offsets, piece), ends[first]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that token ids stand for."""
        return join_slices(*self._spelled, ids)


def _slot(pair: np.ndarray, probe: int) -> np.ndarray:
    mixed = (pair.view(np.uint64) ^ (pair.view(np.uint64) >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(64 - _SLOT_BITS)).astype(np.int64) + probe) & ((1 << _SLOT_BITS) - 1)


def encode(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``tokens`` (an array of token ids) of every text; null texts count as empty.

    An input column named ``tokens`` gives way to the new one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    keep = [c for c in keep if c != "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (part for batch in batches for part in chunks(batch, text_col))
        for rows, ids, offsets in shared.value.encode(slices):
            tokens = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            yield pa.record_batch([*rows.select(keep).columns, tokens], [*keep, "tokens"])

    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*dict.fromkeys((*keep, text_col))).mapInArrow(run, f"{schema}tokens array<int>")


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``encoded`` with one more column, ``decoded``: the bytes that its ``tokens`` stand for (null: none).

    An input column named ``decoded`` gives way to the new one.
    """
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, 256) for batch in batches for i in range(0, len(batch), 256)):
            tokens = part.column("tokens")
            ends = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False))))
            ids = tokens.flatten().to_numpy(zero_copy_only=False)
            lengths = np.diff(shared.value._spelled[1])[ids]
            at = np.concatenate(([0], np.cumsum(lengths)))[ends].astype(np.int64)
            decoded = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(at), pa.py_buffer(shared.value.decode(ids))])
            yield pa.record_batch([*part.columns, decoded.cast(pa.binary())], [*part.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, decoded binary")
