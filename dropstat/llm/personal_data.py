"""Finding and removing personal data, and the words that would give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A word beside such an entity
can reveal it too: a word that is rarely seen without one certain entity tells who is meant once
the entity itself is gone. How much a word reveals is measured over the corpus: the pointwise
mutual information of word and entity, as a share of the entity's own information content. Words
above a threshold are replaced as well.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropstat.llm.arrays import chunks, words
from dropstat.llm.hash_filter import hash_filter

KINDS = ("email", "ip", "card", "phone", "term")
#: What a span of each kind is generalised to.
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]"}
#: Words on each side of an entity that may reveal it.
NEAR = 5
#: Share of an entity's information that a word may reveal.
DISCLOSURE = 0.9
#: Texts without evidence that are added to those with a word when its chance to reveal is estimated.
PRIOR = 0.5

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_DIGIT = re.compile(r"[0-9]")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0  # where the next address can begin: each part of the text is looked at once
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _is_card(found: str) -> bool:
    digits = [int(c) for c in _DIGIT.findall(found)]
    return 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(_DOUBLED[d] for d in digits[-2::-2])) % 10 == 0


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of each entity in ``text``, by kind as in ``KINDS``, then in order."""
    found = [(0, start, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
        found += [(2, *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def _surroundings(text: str, found: list[tuple[int, int, int]]) -> Iterator[dict]:
    """The words near each entity that are part of none."""
    taken = sorted((start, end) for _, start, end in found)
    for kind, start, end in found:
        near = [match.span() for match, _ in zip(_WORD.finditer(text, end), range(NEAR), strict=False)]
        back = max(0, start - 40 * NEAR)  # longer words than that tell nothing
        for match in list(_WORD.finditer(text, back, start))[-NEAR:]:
            if match.start() > back or back == 0:
                near.append(match.span())
        entity = re.sub(r"[^0-9]", "", text[start:end]) if kind else text[start:end].lower()
        for a, b in near:
            if not any(x < b and a < y for x, y in taken):
                yield {"entity": f"{kind}:{entity}", "word": text[a:b], "start": a, "end": b}


_SPANS = "array<struct<kind:int,start:int,end:int>>"
_NEAR = "array<struct<entity:string,word:string,start:int,end:int,seen:long>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
_NEAR_ARROW = pa.list_(pa.struct([("entity", pa.string()), ("word", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("seen", pa.int64())]))


def _text_counts(batch: pa.RecordBatch, wanted: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the wanted words in a batch of texts, and in how many texts each of them is."""
    hashes = [np.empty(0, np.uint64)]
    for _, part in chunks(batch):
        known = words(part)
        use = wanted(known.hash)
        row, each = known.row_of_word()[use], known.hash[use]
        order = np.lexsort((each, row))
        row, each = row[order], each[order]
        first = np.ones(len(row), bool)
        first[1:] = (row[1:] != row[:-1]) | (each[1:] != each[:-1])
        hashes.append(each[first])
    return np.unique(np.concatenate(hashes), return_counts=True)


def _word_hashes(batch: pa.RecordBatch) -> np.ndarray:
    """The hash of each word of a batch that has one word in each row."""
    return np.concatenate([np.empty(0, np.uint64), *(words(part).hash for _, part in chunks(batch, "word"))])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entities of each text and the words near them, with the number of texts of the batch that have the word."""
    for batch in batches:
        spans, near = [], []
        for rows, texts in chunks(batch):
            marks = np.concatenate(([0], np.cumsum((texts.data == 0x40) | ((texts.data >= 0x30) & (texts.data <= 0x39)))))
            marked = np.diff(marks[texts.offsets]) > 0
            for row, text in enumerate(rows.column("text")):
                found = find_entities(text.as_py() or "") if marked[row] else []
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                near.append(list(_surroundings(text.as_py(), found)) if found else [])
        beside = sorted({each["word"] for some in near for each in some})
        if beside:
            own = _word_hashes(pa.record_batch({"word": beside}))
            order = np.sort(own)
            value, n = _text_counts(batch, lambda hashes: order[np.minimum(np.searchsorted(order, hashes), len(order) - 1)] == hashes)
            seen = dict(zip(beside, n[np.searchsorted(value, own)].tolist(), strict=True))
            for each in (each for some in near for each in some):
                each["seen"] = seen[each["word"]]
        yield pa.record_batch({"id": batch.column("id"), "text_hash": batch.column("text_hash"), "entities": pa.array(spans, _SPANS_ARROW), "near": pa.array(near, _NEAR_ARROW)})


def _revealing(found: DataFrame, texts: DataFrame) -> DataFrame:
    """(entity, word) pairs where the word reveals more of the entity than ``DISCLOSURE``."""
    near = found.where(F.size("near") > 0).select("id", "text_hash", F.explode("near").alias("n")).groupBy("id", "text_hash", "n.entity", "n.word").agg(F.max("n.seen").alias("seen"))
    every = found.agg(F.count("*").alias("texts")).collect()[0][0]
    chance = F.col("entity_texts") / every

    def reveals(word_texts: str) -> Column:
        with_word = (F.col("together") + PRIOR * chance) / (F.col(word_texts) + PRIOR)
        return (F.log(with_word / chance) >= DISCLOSURE * -F.log(chance)) & (chance < 1)

    entities = near.select("entity", "id", "text_hash").distinct().groupBy("entity").agg(F.count("*").alias("entity_texts"))
    beside = near.groupBy("word", "id", "text_hash").agg(F.max("seen").alias("seen")).groupBy("word").agg(F.greatest(F.count("*"), F.max("seen")).alias("least_texts"))
    # A word is in at least as many texts as it stands beside entities in, or as one batch has: that rules most words out.
    pairs = (
        near.groupBy("entity", "word").agg(F.count("*").alias("together"))
        .join(entities, "entity").join(beside, "word").where(reveals("least_texts")).checkpoint()
    )

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"key": _word_hashes(batch).view(np.int64), "word": batch.column("word")})

    keys = pairs.select("word").distinct().mapInArrow(key, "key long, word string").checkpoint()
    wanted = hash_filter(keys, "key")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, n = _text_counts(batch, wanted.value)
            yield pa.record_batch({"key": value.view(np.int64), "n": n})

    seen = texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("word_texts")).join(keys, "key").select("word", "word_texts")
    return pairs.join(seen, "word").where(reveals("word_texts")).select("entity", "word")


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text_hash`` (``xxhash64`` of the text) and ``spans`` of every text.

    A span is a struct of ``kind`` (a place in ``KINDS``), ``start`` and ``end`` in characters, the
    end exclusive; spans are in this order and may overlap across kinds. Null texts have none.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(_scan, f"id {kind}, text_hash long, entities {_SPANS}, near {_NEAR}").checkpoint()
    terms = (
        found.where(F.size("near") > 0).select("text_hash", F.explode("near").alias("n")).select("text_hash", "n.*")
        .join(_revealing(found, texts), ["entity", "word"])
        .groupBy("text_hash").agg(F.collect_set(F.struct(F.lit(KINDS.index("term")).alias("kind"), "start", "end")).alias("terms"))
    )
    return found.join(terms, "text_hash", "left").select(
        F.col("id").alias(id_col), "text_hash", F.when(F.col("terms").isNull(), F.col("entities")).otherwise(F.concat("entities", F.array_sort("terms"))).alias("spans")
    )


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every personal span in ``text_col`` replaced by the label of its kind.

    Where spans overlap, the one that begins first (the longer of two) gives the label for all.
    """
    text_hash, found_col = ("_" * max(map(len, docs.columns)) + name for name in ("text", "spans"))  # no column has these names
    spans = (
        personal_spans(docs, id_col, text_col).where(F.size("spans") > 0)
        .select(F.col("text_hash").alias(text_hash), F.col("spans").alias(found_col)).dropDuplicates([text_hash])
    )

    columns, place = docs.columns, docs.columns.index(text_col)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, found in zip(batch.column(text_col), batch.column(found_col), strict=True):
                text, parts, at = text.as_py(), [], 0
                for span in sorted(found.as_py() or [], key=lambda s: (s["start"], -s["end"])):
                    if span["start"] >= at:
                        parts += [text[at : span["start"]], LABELS[KINDS[span["kind"]]]]
                    at = max(at, span["end"])
                texts.append(text if text is None else "".join(parts) + text[at:])
            yield batch.select(columns).set_column(place, text_col, pa.array(texts, pa.string()))

    return docs.withColumn(text_hash, F.xxhash64(text_col)).join(spans, text_hash, "left").select(*columns, found_col).mapInArrow(replace, docs.schema)
