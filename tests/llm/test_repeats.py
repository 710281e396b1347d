"""Operators that compare texts: repeated spans, similar texts, benchmark passages, near vectors, the pipeline."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dropstat.llm import decontamination, repeated_spans, suffix_dedup, vector_search
from tests.llm.conftest import ODD

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _corpus(seed: int) -> list[str | None]:
    """Texts with shared passages, near copies, exact copies and repeats of their own."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = [" ".join(pick.choices(words, k=pick.randint(10, 90))) for _ in range(6)]
    texts: list[str | None] = list(ODD)
    for _ in range(60):
        parts = [pick.choice(passage) if pick.random() < 0.4 else " ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(pick.randint(1, 5))]
        texts.append("  ".join(parts))
        if pick.random() < 0.4:
            near = texts[-1].split(" ")
            near[pick.randrange(len(near))] = "edit"
            texts += [" ".join(near), texts[-1]]
    counting = [" ".join(f"n{i}" for i in range(n)) for n in range(1, 25)]  # each one word longer than the last
    return [*texts, "la " * 400, "la " * 500, *counting]


@pytest.mark.parametrize("window", [12, 50])
def test_repeated_words_match_brute_force(table, window):
    texts = _corpus(1)
    tokens = [WORD.findall(t or "") for t in texts]
    first: dict[tuple, int] = {}
    for i, own in enumerate(tokens):
        for at in range(len(own) - window + 1):
            first.setdefault(tuple(own[at : at + window]), i)
    for row in repeated_spans.remove_repeated(table(texts), window=window).collect():
        own = tokens[row.doc_id]
        gone = {at + k for at in range(len(own) - window + 1) if first[tuple(own[at : at + window])] < row.doc_id for k in range(window)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.text == " ".join(w for at, w in enumerate(own) if at not in gone)


def test_suffix_array_matches_sorting():
    pick = random.Random(2)
    for _ in range(500):
        values = np.array([pick.randint(1, pick.choice((1, 2, 50))) for _ in range(pick.randint(0, 40))], np.int32)
        assert suffix_dedup.suffix_array(values).tolist() == sorted(range(len(values)), key=lambda i: values[i:].tolist())


def _check_repeated_bytes(table, texts: list[str | None], window: int) -> None:
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for own in data:
        for at in range(len(own) - window + 1):
            seen[own[at : at + window]] = seen.get(own[at : at + window], 0) + 1
    for row in suffix_dedup.remove_repeated_bytes(table(texts), window=window).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own) + 1, bool)
        for at in range(len(own) - window + 1):
            if seen[own[at : at + window]] > 1:
                gone[at : at + window] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(own, gone, strict=False) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(own), gone.sum(), (gone[:-1] > np.append(False, gone[:-2])[: len(own)]).sum() if len(own) else 0)


@pytest.mark.parametrize("window", [60, 400])
def test_repeated_bytes_match_brute_force(table, window):
    _check_repeated_bytes(table, _corpus(3), window)


@pytest.mark.parametrize("length", [100, 390, 600])
def test_a_passage_in_many_surroundings_is_sorted_in_small_arrays(table, monkeypatch, length):
    sort = suffix_dedup._repeats

    def sort_few(rows, window):
        assert sum(len(t) for t in rows.column("text").to_pylist() if t) < 60_000
        return sort(rows, window)

    monkeypatch.setattr(suffix_dedup, "ARRAY_BYTES", 10_000)
    monkeypatch.setattr(suffix_dedup, "_repeats", sort_few)
    pick = random.Random(9)
    some = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    passage, ends = some(length), [some(450) for _ in range(4)]
    texts = [some(450) + passage + some(450) for _ in range(150)]
    texts += [some(450) + passage + end[: pick.randint(0, 450)] + some(50) for end in ends * 3]
    _check_repeated_bytes(table, texts, 400)


def test_benchmark_passages_are_found_with_replaced_words(spark, table):
    pick = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    items = [pick.choices(words, k=n) for n in (14, 20, 35, 60, 5)]
    texts, expected = [*ODD, *(" ".join(pick.choices(words, k=200)) for _ in range(20))], set()
    for item, own in enumerate(items[:4]):
        for edits in range(3):
            copy = list(own)
            for at in pick.sample(range(len(copy)), edits):
                copy[at] = "other"
            expected.add((len(texts), item))
            texts.append(" ".join([*pick.choices(words, k=30), *copy, *pick.choices(words, k=30)]).upper())
    # an item of five words counts only where a text has no others
    expected.add((len(texts), 4))
    texts += [" ".join(items[4]).title() + "!", " ".join([*items[4], "more"]), " ".join(items[4][:4])]
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (9, None), (10, "")], "item_id long, text string")
    found = decontamination.contaminated(table(texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert decontamination.contaminated(table(texts), benchmark.limit(0)).count() == 0


def test_benchmark_passages_are_found_in_any_case(spark, table):
    pick = random.Random(10)
    words = [f"{w}{i}" for w in ("canción", "łódź", "straße", "οδός", "миг") for i in "abcdefgh"]
    item = " ".join(pick.choices(words, k=20))
    texts = [item, item.upper(), item.title(), " ".join(pick.choices(words, k=20))]
    for passage in (item, item.upper()):
        benchmark = spark.createDataFrame([(0, passage)], "item_id long, text string")
        found = decontamination.contaminated(table(texts), benchmark).collect()
        assert {(r.doc_id, r.compared, r.agreeing) for r in found} == {(i, 20, 20) for i in range(3)}


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 40)
    pick = np.random.default_rng(7)
    rows = [(i, pick.normal(size=40).round(1).tolist()) for i in range(150)]
    rows += [(200 + i, rows[i][1]) for i in range(10)]  # ties
    odd = [(300, None), (301, []), (302, [None] * 40), (303, [float("nan")] * 40), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.top_products(table, table.where("vec_id % 50 = 0")).collect()
    ids, whole = np.array([i for i, _ in rows]), np.floor(np.array([x for _, x in rows], np.float32).astype(float) * 256)
    expected = set()
    for query in np.flatnonzero(ids % 50 == 0):
        score = whole @ whole[query]
        best = [j for j in np.lexsort((ids, -score)) if j != query][:5]
        expected |= {(ids[query], rank + 1, ids[j], int(score[j])) for rank, j in enumerate(best)}
    assert {tuple(r) for r in found} == expected


def test_pipeline_keeps_clean_documents_and_drops_copies(spark, table, tmp_path):
    pick = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    clean = [" ".join(pick.choices(words, k=100)) for _ in range(10)]
    leak = " ".join(pick.choices(words, k=30))
    texts = [*clean, clean[0], clean[1] + " more", f"{clean[2][:50]} {leak}", "write to a.b@c.example.org today"]  # an address made up for the test
    docs = table([*texts, "twice", "twice", "no id"], [*range(len(texts)), 50, 50, None])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in result if r.doc_id is not None) == [*range(10), 13, 50]
    assert [r.text for r in result if r.doc_id == 13] == ["write to [EMAIL] today"]
    assert sum(r.doc_id is None for r in result) == 1


def test_stages_judge_each_text_where_ids_repeat_or_are_missing(spark, table, tmp_path):
    pick = random.Random(11)
    one, two, three, leak = (" ".join(pick.choices([f"w{i}" for i in range(500)], k=60)) for _ in range(4))
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(0, one), (1, two), (1, one), (None, one + " more"), (None, three), (None, three), (2, leak), (2, "short"), (None, leak + " more"), (None, None), (None, None)]
    docs = table([text for _, text in rows], [i for i, _ in rows]).withColumn("row_key", F.lit("mine"))
    left = lambda found: sorted(((r.doc_id, r.text) for r in found.where("row_key = 'mine'").collect()), key=str)
    stages = dict(corpus_pipeline.STAGES)
    expected = [(0, one), (1, two), (2, leak), (2, "short"), (None, three), (None, None), (None, None)]
    assert left(stages["near_copies"](spark, docs, str(tmp_path))) == sorted(expected, key=str)
    assert left(stages["benchmark_leaks"](spark, docs, str(tmp_path))) == sorted((r for r in rows if leak not in (r[1] or "")), key=str)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, table, tmp_path, name):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert dict(corpus_pipeline.STAGES)[name](spark, table(["a"]).limit(0), str(tmp_path)).count() == 0
