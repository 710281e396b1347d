"""Language identification with one Bloom filter that answers for all languages at once.

The filter is bit-sliced: each slot holds one bit per language, so the AND of an n-gram's slots
names every language in which the n-gram is common. A text takes the language that most of its
n-grams belong to, after the matches expected from the filter's false positives are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstat.llm.arrays import chunks, mix

#: Letters in an n-gram; a word's outer edges count as one blank each.
GRAM = 3
#: An n-gram belongs to a language if it makes up at least this share of the language's n-grams,
#: which bounds the n-grams of a language to the inverse of the share.
MIN_SHARE = 2e-5
#: Slots of the filter (a power of two) and slots read for each n-gram.
SLOTS, PROBES = 1 << 20, 3
#: The most languages one filter can tell apart. Each 64 of them take another 8 MB.
MAX_LANGUAGES = 1024
UNDETERMINED = "und"

_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """The lower-case form of every letter by code point, and 0 for all that is not a letter."""
    global _letters
    if _letters is None:
        table = np.zeros(0x110000, np.uint32)
        for code in range(0x110000):
            char = chr(code)
            if char.isalpha():
                low = char.lower()
                table[code] = ord(low) if len(low) == 1 else code
        _letters = table
    return _letters


def _grams(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of a batch: its rows, the n-gram hashes, the row of each, and the letters per row."""
    table = _letter_table()
    for rows, texts in chunks(batch, column):
        codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
        letters = np.zeros(len(codes) + 1, np.uint64)
        letters[1:] = table[codes]
        # a text starts at each byte offset; in code points that is the count of first bytes before it
        first = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
        offsets = first[texts.offsets]
        count = np.concatenate(([0], np.cumsum(letters[1:] > 0)))
        packed = letters[:-2].copy()
        middle = letters[1:-1]
        packed = (packed << np.uint64(42)) | (middle << np.uint64(21)) | letters[2:]
        at = np.flatnonzero(middle)  # a blank may stand at either end, never in the middle
        yield rows, mix(packed[at]), np.searchsorted(offsets, at, "right") - 1, count[offsets[1:]] - count[offsets[:-1]]


@dataclass
class LanguageFilter:
    languages: list[str]
    slots: np.ndarray  # one row for each 64 languages
    false_positive: np.ndarray  # for each language

    def matches(self, grams: np.ndarray) -> np.ndarray:
        """A bitmask of languages for each n-gram, one row for each 64 languages."""
        found = np.full((len(self.slots), len(grams)), np.iinfo(np.uint64).max, np.uint64)
        for slot in _slots(grams):
            found &= self.slots[:, slot]
        return found


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    low, high = grams & np.uint64(0xFFFFFFFF), grams >> np.uint64(32)
    for i in range(PROBES):
        yield (low + np.uint64(i) * (high | np.uint64(1))) & np.uint64(SLOTS - 1)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """Learns from every row whose language is given.

    N-grams are counted in each task, then summed per language; only those above ``MIN_SHARE``
    reach the driver, at most ``1 / MIN_SHARE`` for each language. More than ``MAX_LANGUAGES``
    languages are an error.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {}
            for rows, grams, row, _ in _grams(batch, text_col):
                langs = np.array(rows.column(lang_col).to_pylist(), object)
                names, codes = np.unique(langs, return_inverse=True)
                for i, name in enumerate(names):
                    found.setdefault(name, []).append(grams[codes[row] == i])
            for name, parts in found.items():
                grams, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.record_batch({"lang": pa.array([name] * len(grams), pa.string()), "gram": grams.view(np.int64), "n": n.astype(np.int64)})

    counts = (
        docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
        .select(F.col(text_col), F.col(lang_col).cast("string").alias(lang_col))
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).limit(MAX_LANGUAGES + 1).collect()}
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in {lang_col!r}")
    languages = sorted(totals)
    slots = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    for i, name in enumerate(languages):
        kept = counts.where((F.col("lang") == name) & (F.col("n") >= MIN_SHARE * totals[name])).select("gram").toArrow()
        for slot in _slots(kept["gram"].to_numpy().view(np.uint64)):
            slots[i // 64, slot] |= np.uint64(1 << i % 64)
    filled = [float(np.mean((slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1))) for i in range(len(languages))]
    return LanguageFilter(languages, slots, np.array(filled) ** PROBES)


def predict(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1, the share of n-grams that belong to it) of every text.

    A text that is null or has no letter is ``und`` with score 0, as is every text if nothing was
    learned. Equal shares go to the language whose name sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for rows, grams, row, letters in _grams(batch, text_col):
                found = model.matches(grams)
                n = np.maximum(np.bincount(row, minlength=len(rows)), 1)
                share = np.zeros((len(rows), len(names)))
                for i, noise in enumerate(model.false_positive):
                    hits = np.bincount(row, (found[i // 64] >> np.uint64(i % 64)) & np.uint64(1), len(rows))
                    share[:, i] = np.clip((hits / n - noise) / (1 - noise), 0, 1)
                best = share[:, :-1].argmax(1) if model.languages else np.zeros(len(rows), int)
                best[letters == 0] = len(names) - 1
                yield pa.record_batch({id_col: rows.column(id_col), "lang_pred": pa.array(names[best], pa.string()), "score": share[np.arange(len(rows)), best]})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(decide, f"`{id_col}` {kind}, lang_pred string, score double")
