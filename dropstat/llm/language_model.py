"""An interpolated modified Kneser-Ney n-gram model, counted in Spark and mapped by its workers.

Words are counted first and numbered by their place in the sorted arrays of word hashes. Tasks
then count n-grams of these numbers, which are merged by ranges of their contexts; each merge hands
on what the next shorter n-grams need: in how many different places they continue a text. The
counts are written to the shared folder as sorted hash arrays. A task that scores texts maps these
files into memory and finds its n-grams there, so the model needs no room on any heap and grows
with the corpus.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstat.config import new_run_id, shared_root
from dropstat.llm.arrays import Texts, chunks, mix, words

#: The hash that stands for the end of a text.
END = np.uint64(0x13198A2E03707344)
#: Word numbers with a meaning of their own; the words of the corpus follow.
UNKNOWN, BEGIN, FIRST_WORD = 0, 1, 2
#: Tokens that a task counts before it hands the counts on, and bytes of text scored at a time.
COUNTED, SCORED_BYTES = 1 << 21, 1 << 21
#: log2 of the bytes of text whose n-grams are merged in one go.
PART_BYTES = 24

#: Kinds of rows: where a table was written, and n-grams to merge (their length, or 0 for word hashes).
NOTE, WORD = -1, 0
_ROWS = "kind int, part int, keys binary, counts binary"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LARGE = 255


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' tokens, and the index of each text's first."""
    found = words(texts, fold=True)
    rows = found.rows + np.arange(len(found.rows))
    tokens = np.full(rows[-1], END, np.uint64)
    tokens[np.arange(len(found.hash)) + found.row_of_word()] = found.hash
    return tokens, rows


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def _hashes(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of what comes before each n-gram's last word, and that of the n-gram."""
    context = np.full(len(grams), grams.shape[1], np.uint64)
    for column in grams.T[:-1]:
        context = mix(context * _STEP + column)
    return context, mix(context * _STEP + grams[:, -1])


class HashTable:
    """Counts by 64-bit hash, as one array of bytes that can be mapped from a file.

    Hashes are sorted. Their first bits choose a bucket of a few entries, of the others 32 are
    stored (all if ``exact``), so one in some 500 million unknown hashes is taken for a known one.
    Most counts fit into a byte; larger ones lie in a list. The first count of a row is its largest.
    """

    def __init__(self, data: np.ndarray):
        n, columns, self._bits, large, width = data[:40].view(np.int64).tolist()
        at = 40

        def take(size: int, kind: str) -> np.ndarray:
            nonlocal at
            start, at = at, at + size * np.dtype(kind).itemsize
            return data[start:at].view(kind)

        self._large_at, self._large = take(large, "i8"), take(large * columns, "i8").reshape(-1, columns)
        self._rest, self._buckets = take(n, f"u{width}"), take((1 << self._bits) + 1, "u4")
        self._small = take(n * columns, "u1").reshape(-1, columns)

    @staticmethod
    def _split(keys: np.ndarray, bits: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        rest = keys << np.uint64(bits)
        return (keys >> np.uint64(64 - bits)).astype(np.int64), rest if width == 8 else (rest >> np.uint64(32)).astype(np.uint32)

    @classmethod
    def pack(cls, keys: np.ndarray, counts: np.ndarray, exact: bool = False) -> list[bytes]:
        """The bytes of a table of different keys, in any order, with one row of counts each."""
        order = np.argsort(keys)
        counts = counts.reshape(len(keys), -1)[order]
        bits, width = max(1, len(keys).bit_length() - 3), 8 if exact else 4
        bucket, rest = cls._split(keys[order], bits, width)
        large = np.flatnonzero(counts[:, 0] >= _LARGE)
        head = np.array([len(keys), counts.shape[1], bits, len(large), width], np.int64)
        buckets = np.searchsorted(bucket, np.arange((1 << bits) + 1)).astype(np.uint32)
        return [x.tobytes() for x in (head, large, counts[large].astype(np.int64), rest, buckets, np.minimum(counts, _LARGE).astype(np.uint8))]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where each key stands in the order of hashes; -1 for unknown ones."""
        bucket, rest = self._split(keys, self._bits, self._rest.itemsize)
        low, end = self._buckets[bucket].astype(np.int64), self._buckets[bucket + 1].astype(np.int64)
        high, last = end, len(self._rest) - 1
        while (low < high).any():
            middle = (low + high) >> 1
            less = (low < high) & (self._rest[np.minimum(middle, last)] < rest)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        return np.where((low < end) & (self._rest[np.minimum(low, last)] == rest), low, -1)

    def counts(self, places: np.ndarray) -> np.ndarray:
        """The counts at these places; zeros for -1."""
        found = np.where(places[:, None] < 0, 0, self._small[places].astype(np.int64))
        large = np.flatnonzero(found[:, 0] == _LARGE)
        found[large] = self._large[np.searchsorted(self._large_at, places[large])]
        return found


@dataclass
class LanguageModel:
    folder: str
    order: int
    bits: int  # each kind of table has up to 2**bits parts
    files: dict[str, dict[int, tuple[str, int]]] = field(default_factory=dict)  # name and size of each part of a table
    totals: dict[str, np.ndarray] = field(default_factory=dict)  # of each table: rows, how many have counts 1 to 4, sum

    def add(self, notes: DataFrame) -> None:
        """Takes in where tables were written."""
        for row in notes.where(F.col("kind") == NOTE).collect():
            table, name = row.keys.decode().split(":", 1)
            sums = np.frombuffer(row.counts, np.int64)
            self.files.setdefault(table, {})[row.part] = name, int(sums[0])
            self.totals[table] = self.totals.get(table, 0) + sums

    def total(self, table: str) -> np.ndarray:
        return self.totals.get(table, np.zeros(6, np.int64))

    def discounts(self, length: int) -> np.ndarray:
        """What is taken off counts of 0, 1, 2, and 3 or more of n-grams of this length."""
        seen = self.total(f"grams{length}")[1:5]
        one, two, three, four = np.maximum(seen, 1e-9)
        y = one / (one + 2 * two)
        found = np.array([0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three])
        # a corpus too small to show all four counts gets the usual middle values
        return np.where((found > 0) & (found < [1, 1, 2, 3]) & (seen.min() > 0), found, [0, 0.5, 1, 1.5])

    @property
    def tokens(self) -> int:
        return int(self.total("words")[5])

    @property
    def vocabulary(self) -> int:
        return int(self.total("words")[0])

    @property
    def number(self) -> type:
        """The type that holds a word's number."""
        return np.uint32 if self.vocabulary + FIRST_WORD < 1 << 32 else np.uint64


class Tables:
    """The tables of a model; each part is mapped into memory when it is first needed."""

    def __init__(self, model: LanguageModel):
        self._model, self._open = model, {}
        self._system, _ = fs.FileSystem.from_uri(model.folder)
        sizes = [model.files.get("words", {}).get(part, ("", 0))[1] for part in range(1 << model.bits)]
        self._first = np.cumsum([FIRST_WORD, *sizes])

    def _part(self, table: str, part: int) -> HashTable | None:
        if (table, part) not in self._open:
            name, _ = self._model.files.get(table, {}).get(part, (None, 0))
            self._open[table, part] = name and HashTable(self._map(name))
        return self._open[table, part]

    def _map(self, name: str) -> np.ndarray:
        if isinstance(self._system, fs.LocalFileSystem):
            return np.memmap(name, np.uint8, "r")
        # a store that can't be mapped: through a local copy that has no name, so it goes with the task
        with tempfile.TemporaryFile() as copy, self._system.open_input_stream(name) as source:
            while block := source.read(1 << 24):
                copy.write(block)
            copy.flush()
            return np.memmap(copy, np.uint8, "r")

    def _each_part(self, table: str, owner: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, HashTable, np.ndarray, np.ndarray]]:
        """Each part of a table that some keys belong to, with which these are and their places."""
        part = (owner >> np.uint64(64 - self._model.bits)).astype(np.uint16 if self._model.bits <= 16 else np.int64)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange((1 << self._model.bits) + 1))
        for i in np.flatnonzero(np.diff(edges)).tolist():
            if known := self._part(table, i):
                rows = order[edges[i] : edges[i + 1]]
                yield i, known, rows, known.places(mix(keys[rows]))

    def counts(self, table: str, owner: np.ndarray, keys: np.ndarray, columns: int = 1) -> np.ndarray:
        """The counts of each key, which lies in the part of its owner; zeros for unknown ones."""
        found = np.zeros((len(keys), columns), np.int64)
        for _, known, rows, places in self._each_part(table, owner, keys):
            found[rows] = known.counts(places)
        return found

    def words(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word and how often the corpus has it."""
        numbers, count = np.full(len(tokens), UNKNOWN, self._model.number), np.zeros(len(tokens), np.int64)
        for part, known, rows, places in self._each_part("words", tokens, tokens):
            numbers[rows] = np.where(places < 0, UNKNOWN, places + self._first[part])
            count[rows] = known.counts(places)[:, 0]
        return numbers, count

    def grams(self, numbers: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Each token with those before it; the start of a text is filled up."""
        before = self._model.order - 1
        at = np.arange(len(numbers)) + before * np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        padded = np.full(len(numbers) + before * (len(rows) - 1), BEGIN, numbers.dtype)
        padded[at + before] = numbers
        return np.lib.stride_tricks.sliding_window_view(padded, before + 1)[at]


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all rows, then their second bytes, and so on: like bytes lie together and compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(blocks: pa.ChunkedArray, kind: type, columns: int = 1) -> np.ndarray:
    """The values of several blocks of byte planes, one after another."""
    width = columns * np.dtype(kind).itemsize
    rows = np.concatenate([np.frombuffer(x, np.uint8).reshape(width, -1).T for x in blocks.to_pylist()])
    return np.ascontiguousarray(rows).view(kind)


def _cut(kind: int, owner: np.ndarray, keys: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """Keys and their counts as one row for each range of owners, sorted by the first column of the keys."""
    part = (owner >> np.uint64(64 - bits)).astype(np.int64)
    order = np.lexsort((keys.reshape(len(keys), -1)[:, 0], part))
    edges = np.searchsorted(part[order], np.arange((1 << bits) + 1)).tolist()
    full = [i for i in range(1 << bits) if edges[i] < edges[i + 1]]
    slices = lambda x: pa.array([_planes(x[order[edges[i] : edges[i + 1]]]) for i in full], pa.binary())
    return pa.record_batch({"kind": pa.array([kind] * len(full), pa.int32()), "part": pa.array(full, pa.int32()), "keys": slices(keys), "counts": slices(counts.astype(np.int64))})


def _store(folder: str, table: str, part: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Writes one part of a table; returns where, and what it adds to the totals.

    Every attempt of a task writes under a name of its own, so a repeated task does no harm.
    """
    system, root = fs.FileSystem.from_uri(folder)
    name = f"{root}/{table}-{part}-{uuid.uuid4().hex}"
    system.create_dir(root)
    with system.open_output_stream(name) as out:
        for block in HashTable.pack(mix(keys), counts, exact=table == "words"):
            out.write(block)
    first = counts.reshape(len(keys), -1)[:, 0]
    note = np.array([len(keys), *(int((first == n).sum()) for n in (1, 2, 3, 4)), int(first.sum())], np.int64)
    return pa.record_batch({"kind": pa.array([NOTE], pa.int32()), "part": pa.array([part], pa.int32()), "keys": pa.array([f"{table}:{name}".encode()], pa.binary()), "counts": pa.array([note.tobytes()], pa.binary())})


def _distinct(grams: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different n-grams with their summed counts (occurrences if none are given), contexts' hashes and own hashes."""
    context, own = _hashes(grams)
    order = np.argsort(own)
    first = _starts(own[order])
    sums = np.diff(np.append(first, len(own))) if counts is None else np.add.reduceat(counts[order], first)
    at = order[first]
    return grams[at], sums, context[at], own[at]


def _merge_words(folder: str) -> Callable[[tuple, pa.Table], pa.Table]:
    def merge(key: tuple, table: pa.Table) -> pa.Table:
        hashes, counts = _from_planes(table.column("keys"), np.uint64)[:, 0], _from_planes(table.column("counts"), np.int64)[:, 0]
        order = np.argsort(hashes)
        first = _starts(hashes[order])
        return pa.Table.from_batches([_store(folder, "words", key[1].as_py(), hashes[order[first]], np.add.reduceat(counts[order], first))])

    return merge


def _merge_grams(folder: str, bits: int, number: type) -> Callable[[tuple, pa.Table], pa.Table]:
    def merge(key: tuple, table: pa.Table) -> pa.Table:
        length, part = (x.as_py() for x in key)
        if length == NOTE:
            return table
        grams, counts, context, own = _distinct(_from_planes(table.column("keys"), number, length), _from_planes(table.column("counts"), np.int64)[:, 0])
        done = [_store(folder, f"grams{length}", part, own, counts)]
        if length > 1:
            order = np.argsort(context)
            first = _starts(context[order])
            shape = np.column_stack([np.add.reduceat(x[order].astype(np.int64), first) for x in (counts, counts == 1, counts == 2, counts > 2)])
            at = order[first]
            # a context that occurs once is known from the table of shorter n-grams, unless it only fills up a start
            kept = (shape[:, 0] > 1) | (grams[at, -2] == BEGIN)
            if kept.any():
                done.append(_store(folder, f"contexts{length}", part, context[at[kept]], shape[kept]))
            shorter, continued, before, own = _distinct(grams[:, 1:])
            done.append(_cut(length - 1, before if length > 2 else own, shorter, continued, bits))
        return pa.Table.from_batches(done)

    return merge


def fit(docs: DataFrame, order: int = 3, text_col: str = "text") -> LanguageModel:
    """Counts the n-grams of up to ``order`` tokens in ``docs``; null texts are empty and have only an end.

    N-grams are merged in parts, whose number grows with the text, so memory per task stays even.
    The files stay in the folder that ``spark.checkpoint.dir`` names until that is cleared.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(F.col(text_col)) + 1)).first()[0] or 0
    model = LanguageModel(f"{shared_root(spark)}/language-model-{new_run_id()}", order, max(1, (size >> PART_BYTES).bit_length()))
    folder, bits = model.folder, model.bits

    def counted(see: Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]], hand_on: Callable[[np.ndarray], pa.RecordBatch]) -> DataFrame:
        """Collects what ``see`` makes of the tokens and hands it on in large pieces."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            look, held, size = see(), [], 0
            for batch in batches:
                for _, texts in chunks(batch, text_col):
                    held.append(look(*_tokens(texts)))
                    size += len(held[-1])
                    if size >= COUNTED:
                        yield hand_on(np.concatenate(held))
                        held, size = [], 0
            if held:
                yield hand_on(np.concatenate(held))

        return docs.select(text_col).mapInArrow(run, _ROWS)

    def cut_words(tokens: np.ndarray) -> pa.RecordBatch:
        found, counts = np.unique(tokens, return_counts=True)
        return _cut(WORD, found, found, counts, bits)

    model.add(counted(lambda: lambda tokens, rows: tokens, cut_words).groupBy("kind", "part").applyInArrow(_merge_words(folder), _ROWS))
    shared = spark.sparkContext.broadcast(model)

    def see_grams() -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        tables = Tables(shared.value)
        return lambda tokens, rows: tables.grams(tables.words(tokens)[0], rows)

    def cut_grams(grams: np.ndarray) -> pa.RecordBatch:
        grams, counts, context, own = _distinct(grams)
        return _cut(order, context if order > 1 else own, grams, counts, bits)

    merged = counted(see_grams, cut_grams)
    for _ in range(order):
        merged = merged.groupBy("kind", "part").applyInArrow(_merge_grams(folder, bits, model.number), _ROWS)
    model.add(merged)
    return model


def log_probabilities(model: LanguageModel, tables: Tables, grams: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """log10 of the probability of each n-gram's last token after the others; ``rows`` holds each text's first."""
    if not model.tokens:
        return np.zeros(len(grams))
    chance, seen = np.full(len(grams), 1 / (model.vocabulary + 1)), None
    for length in range(1, model.order + 1):
        context, own = _hashes(grams[:, model.order - length :])
        count = tables.counts(f"grams{length}", context if length > 1 else own, own)[:, 0]
        if length == 1:
            kinds, one, two, _, _, total = model.total("grams1")
            shape = np.broadcast_to([total, one, two, kinds - one - two], (len(grams), 4))
        else:
            shape = tables.counts(f"contexts{length}", context, context, 4)
            once = np.concatenate(([False], seen[:-1] > 0)) & (shape[:, 0] == 0)
            once[rows[:-1]] = False
            shape[once] = 1, 1, 0, 0
        off, known = model.discounts(length), shape[:, 0] > 0
        count_known, total_known = count[known], shape[known, 0]
        left = shape[known, 1:] @ off[1:]
        chance[known] = (count_known - off[np.minimum(count_known, 3)] + left * chance[known]) / total_known
        seen = count
    return np.log10(chance)


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely the model finds each text; null texts are empty and have only an end.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (those the model has seen),
    ``base_score`` (log10 probability by single words with half a count added to each) and
    ``score`` (log10 probability by the model; perplexity is ``10 ** (-score / n_tokens)``). A
    model of no texts gives scores of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        tables = Tables(model)
        for batch in batches:
            for part, texts in chunks(batch, text_col, SCORED_BYTES):
                tokens, rows = _tokens(texts)
                row = np.repeat(np.arange(len(part)), np.diff(rows))
                numbers, count = tables.words(tokens)
                base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
                sums = [np.bincount(row, x, len(part)) for x in (count > 0, base, log_probabilities(model, tables, tables.grams(numbers, rows), rows))]
                yield pa.record_batch({id_col: part.column(id_col), "n_tokens": np.diff(rows), "n_known": sums[0].astype(np.int64), "base_score": sums[1], "score": sums[2]})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, n_known long, base_score double, score double")
