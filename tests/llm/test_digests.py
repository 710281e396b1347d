"""Corpus jobs that return digests, compared with plain Python; empty tables and very long texts."""

import base64
import hashlib
import os
import re
from collections import Counter

import pytest
import tiktoken

from dropstat.llm import byte_bpe, jobs, language_model, repeated_spans, suffix_dedup, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def _digest(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _by_id(result, texts) -> dict:
    rows = result.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    return {r.doc_id: tuple(r[1:]) for r in rows}


def test_token_digests(spark, folder, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = _by_id(jobs.token_digests(spark, folder), texts)
    for i, text in texts.items():
        ids = plain.encode_ordinary(text)
        assert found[i] == (len(ids), _digest(",".join(map(str, ids))), _digest(text))


def test_unrepeated_words(spark, folder, texts):
    words, first = {i: WORD.findall(text) for i, text in sorted(texts.items())}, {}
    for i, own in words.items():
        for at in range(len(own) - 49):
            first.setdefault(tuple(own[at : at + 50]), i)
    found = _by_id(jobs.unrepeated_words(spark, folder), texts)
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - 49) if first[tuple(own[at : at + 50])] < i for k in range(50)}
        assert found[i] == (len(own), len(gone), _digest(" ".join(w for at, w in enumerate(own) if at not in gone)))


def test_unrepeated_bytes(spark, folder, texts):
    data = {i: text.encode() for i, text in texts.items()}
    key = lambda own, at: hashlib.blake2b(own[at : at + 400], digest_size=16).digest()
    seen = Counter(key(own, at) for own in data.values() for at in range(len(own) - 399))
    found = _by_id(jobs.unrepeated_bytes(spark, folder), texts)
    for i, own in data.items():
        gone = bytearray(len(own))
        for at in range(len(own) - 399):
            if seen[key(own, at)] > 1:
                gone[at : at + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(own, gone, strict=True) if not g)
        assert found[i] == (len(own), sum(gone), len(re.findall(b"\1+", gone)), _digest(kept))


def _is_valid(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        twice = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        return 13 <= len(digits) <= 19 and (twice + sum(digits[-1::-2])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_digests(spark, folder, texts):
    found = _by_id(jobs.personal_data_spans(spark, folder), texts)
    for i, text in texts.items():
        spans = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(p, text) if _is_valid(kind, m[0])] for kind, p in PATTERNS.items()}
        base = [span for own in spans.values() for span in own]
        *counts, digest, every = found[i]
        assert counts == [len(own) for own in spans.values()]
        assert digest == _digest(",".join(base)) and set(base) <= {*every.split(","), ""}


def test_empty_tables(table, spark):
    nothing = table(["a"]).limit(0)
    for result in (
        repeated_spans.remove_repeated(nothing), suffix_dedup.remove_repeated_bytes(nothing),
        language_model.score(nothing, language_model.fit(nothing)), byte_bpe.encode(nothing, jobs.tokenizer()),
    ):
        assert not result.collect()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert not vector_search.top_products(vectors, vectors).collect()


def test_very_long_texts(table):
    long = " ".join(f"word{i}" for i in range(200_000))  # 2 MB, a third of it copied by the next text
    part = " ".join(f"word{i}" for i in range(70_000))
    docs = table([long, part, "short"])
    words = {r.doc_id: (r.n_words, r.n_removed) for r in repeated_spans.remove_repeated(docs).collect()}
    assert words == {0: (200_000, 0), 1: (70_000, 70_000), 2: (1, 0)}
    copied = {r.doc_id: r.n_removed for r in suffix_dedup.remove_repeated_bytes(docs).collect()}
    assert copied == {0: len(part), 1: len(part), 2: 0}
    scored = {r.doc_id: r.n_known for r in language_model.score(docs, language_model.fit(docs)).collect()}
    assert scored == {0: 200_001, 1: 70_001, 2: 2}
