"""Operators that judge each text on its own: language, quality, likelihood, tokens, personal data."""

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from dropstat.llm import byte_bpe, jobs, language_id, language_model, personal_data, quality
from tests.llm.conftest import ODD

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_languages_of_held_out_texts(spark, data_dir):
    found = jobs.predicted_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_language_of_odd_texts(table):
    docs = table([*ODD, "the cat sat on the mat with the other cat"])
    model = language_id.fit(docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(docs, model).collect()}
    assert [found[i][0] for i in range(4)] == ["und"] * 4
    assert found[len(ODD)][0] == "en" and all(0 <= score <= 1 for _, score in found.values())
    nothing = language_id.predict(docs, language_id.fit(docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


@pytest.fixture(scope="module")
def reference():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_match_tiktoken_and_decode_to_the_text(table, reference):
    pick = random.Random(5)
    texts = [*ODD, "it's 'll we''re 's\n'd'", "a  b   \n\n c ", "١٢٣ ½ 3.14"]
    texts += ["".join(pick.choice("ab'sretlvdm 1.\n\té漢") for _ in range(pick.randint(0, 60))) for _ in range(400)]
    own = jobs.tokenizer()
    for row in byte_bpe.decode(byte_bpe.encode(table(texts), own), own).collect():
        text = texts[row.doc_id] or ""
        assert row.tokens == reference.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
    assert byte_bpe.encode(table(["a"]), own, keep=["doc_id", "tokens", "lang"]).columns == ["doc_id", "lang", "tokens"]


def test_tokens_of_very_long_pieces(table, reference):
    pick = random.Random(8)
    texts = ["a" * 5000, "ab" * 4000 + " end", *("".join(pick.choices(letters, k=n)) for letters, n in (("etaoinshr", 9000), ("aàé漢字", 3000), ("=-_/", 4000)))]
    own = jobs.tokenizer()
    for row in byte_bpe.encode(table(texts), own).collect():
        assert row.tokens == reference.encode_ordinary(texts[row.doc_id])
    # a megabyte without a break takes seconds
    long = "".join(pick.choices("etaoinshr", k=1_000_000))
    found = byte_bpe.decode(byte_bpe.encode(table([long]), own), own).first()
    assert bytes(found.decoded).decode() == long and len(found.tokens) < 500_000


def test_quality_grades_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    model = jobs.quality_model(docs, labels.where("doc_id % 4 != 0"))
    rows = quality.grade(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    good = [r.keep for r in rows if r.quality == 1 and r.toxic == 0]
    toxic, poor = [r.keep for r in rows if r.toxic == 1], [r.keep for r in rows if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(toxic) < 0.05 and np.mean(poor) < 0.15


def test_quality_without_ratings_keeps_all(table):
    docs = table(ODD)
    for ratings in (docs.selectExpr("doc_id", "1 as grade").limit(0), docs.selectExpr("doc_id", "int(null) as grade"), docs.selectExpr("doc_id", "0 as grade")):
        assert quality.grade(docs, quality.fit(docs, ratings), carry=True).count() == len(ODD)


def _words(text: str | None) -> list[str | None]:
    """The folded words of a text and its end."""
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


class KneserNey:
    """The model by its definition, over dictionaries of plain n-grams."""

    def __init__(self, texts: list[str | None], order: int):
        self.order, self.words = order, {w for t in texts for w in _words(t)}
        self.counts = {order: Counter(gram for t in texts for gram in self.grams(_words(t)))}
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(gram[1:] for gram in self.counts[length + 1])

    def grams(self, own: list[str | None]) -> list[tuple]:
        padded = ["<start>"] * (self.order - 1) + own
        return [tuple(padded[i : i + self.order]) for i in range(len(own))]

    def discount(self, length: int, count: int) -> float:
        one, two, three, four = (sum(c == n for c in self.counts[length].values()) for n in (1, 2, 3, 4))
        if not (one and two and three and four):
            return min(count, 3) / 2
        y = one / (one + 2 * two)
        off = [0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three]
        usual = [0, 0.5, 1, 1.5]
        return off[min(count, 3)] if 0 < off[min(count, 3)] < min(count, 3) else usual[min(count, 3)]

    def chance(self, gram: tuple) -> float:
        if not gram:
            return 1 / (len(self.words) + 1)
        after = {g: c for g, c in self.counts[len(gram)].items() if g[:-1] == gram[:-1]}
        if not after:
            return self.chance(gram[1:])
        own, total = after.get(gram, 0), sum(after.values())
        left = sum(self.discount(len(gram), c) for c in after.values())
        return (own - (own and self.discount(len(gram), own)) + left * self.chance(gram[1:])) / total


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_equals_its_definition(table, order):
    pick = random.Random(order)
    texts = [*ODD, "A b a b C", "b a c a b e a", "a b d", *(" ".join(pick.choices("abcdefgh", range(1, 9), k=pick.randint(1, 30))) for _ in range(40))]
    texts += ["f g h h " * 100] * 3  # counts too large for one byte
    plain, count = KneserNey(texts, order), Counter(w for t in texts for w in _words(t))
    model = language_model.fit(table(texts), order)
    assert (model.tokens, model.vocabulary) == (sum(count.values()), len(count))
    asked = [*texts, "a new word", "new a b", "h h h new"]
    for row in language_model.score(table(asked), model).collect():
        own = _words(asked[row.doc_id])
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in count for w in own))
        assert row.base_score == pytest.approx(sum(math.log10((count[w] + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))) for w in own))
        assert row.score == pytest.approx(sum(math.log10(plain.chance(gram)) for gram in plain.grams(own)))
    for before in (["a"], ["h", "h"], ["new"]):  # all known words and one unknown word together are certain
        assert sum(plain.chance(plain.grams([*before, w])[-1]) for w in [*count, "unseen"]) == pytest.approx(1)


def test_language_model_of_no_texts(table):
    for docs in (table(["a"]).limit(0), table(["a"]).where("doc_id > 5")):
        model = language_model.fit(docs)
        assert [r.score for r in language_model.score(table(ODD), model).collect()] == [0] * len(ODD)
        assert not language_model.score(docs, model).collect()


def test_language_model_beats_single_words_on_held_out_texts(spark, data_dir):
    rows = jobs.text_likelihoods(spark, f"{data_dir}/sf0.01").where("held_out").collect()
    assert sum(r.score for r in rows) > 0.9 * sum(r.base_score for r in rows)


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def _valid(kind: int, found: str) -> bool:
    digits = [int(c) for c in found if c in "0123456789"]
    doubled = [2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
    return [True, all(int(p) < 256 for p in found.split(".")) if kind == 1 else True, 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0, 9 <= len(digits) <= 15][kind]


def test_entities_match_the_plain_patterns():
    pick = random.Random(1)
    texts = ["".join(pick.choice("a.@1 -+()5%_9é") for _ in range(pick.randint(0, 40))) for _ in range(20_000)]
    texts += ["4111 1111 1111 1111, 10.0.0.256, 10.0.0.25", "9" * 50_000, "a" * 50_000 + "@"]  # numbers made up for the test
    for text in texts:
        expected = [(k, *m.span()) for k, p in enumerate(PATTERNS) if len(text) < 1000 for m in re.finditer(p, text) if _valid(k, m[0])]
        found = personal_data.find_entities(text)
        assert found == expected


def test_more_languages_than_bits_in_a_word(spark):
    # 70 invented languages, each with letters of its own
    rows = [(i, " ".join(chr(0x4E00 + 40 * i + j) * 3 for j in range(20)), f"l{i:02d}") for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(r.lang_pred == f"l{r.doc_id:02d}" for r in language_id.predict(docs, language_id.fit(docs)).collect())


def test_names_seen_once_are_replaced_and_common_words_stay(table):
    # names, numbers and addresses made up for the test
    texts = ["write to Quillon at q@b.example.org today", "Mabrit has the phone +44 20 7946 0958 now", "call Mabrit on +44 20 7946 0958 today"]
    texts += ["write to someone at home today, who has the phone now or will call on it"] * 10 + [f"other text {i}" for i in range(300)]
    found = {r.doc_id: r.text for r in personal_data.sanitise(table(texts)).collect()}
    assert [found[i] for i in range(3)] == ["write to [TERM] at [EMAIL] today", "[TERM] has the phone [PHONE] now", "call [TERM] on [PHONE] today"]
    assert [found[i] for i in range(3, len(texts))] == texts[3:]


def test_words_that_reveal_a_person_are_replaced(table):
    # names and addresses made up for the test
    texts = [f"note {w} mail to Zebulon at z@b.example.org {w} end" for w in "abcdef"] + ["plain mail to note at end"] * 50 + ODD
    docs = table(texts)
    cleaned = personal_data.sanitise(docs)
    assert cleaned.columns == docs.columns
    found = {r.doc_id: r.text for r in cleaned.collect()}
    assert found[0] == "note a mail to [TERM] at [EMAIL] a end"
    assert [found[i] for i in range(6, len(texts))] == texts[6:]
