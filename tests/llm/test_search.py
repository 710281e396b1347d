"""Lexical search, SimHash groups and the prefix trie against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from dropstat.llm import lexical_search, prefix_trie, simhash
from tests.llm.conftest import ODD

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def ranked(docs, items, k):
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    held = {i: Counter(terms(text)) for i, text in docs}
    sizes = {i: sum(c.values()) for i, c in held.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(t for c in held.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, counts in held.items():
            m = 75 + 25 * sizes[i] * n // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text)
            )
            scores += [(-score, i)] if score else []
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("tile", [None, (3, 5, 1 << 9)])
def test_ranked_documents(spark, table, monkeypatch, tile):
    if tile:
        for name, value in zip(("ITEMS", "TERMS", "DIGIT"), tile):
            monkeypatch.setattr(lexical_search, name, value)
        monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 200)
    rng = random.Random(3)
    names = ["Ärger", "ärger", "x1", "The", "the", "漢字", "node", "v2"] + [f"w{i}" for i in range(40)]
    text = lambda n: "".join(rng.choice(names) + rng.choice([" ", "-", "\n", "?! "]) for _ in range(n))
    texts = [*ODD, *(text(rng.randint(1, 30)) for _ in range(80)), text(30_000)]
    texts += texts[-9:-1]  # repeated rows have equal scores
    items = [(i, text(rng.randint(1, 12))) for i in range(12)] + [(90, "the " * 3000), (91, None), (92, "..."), (93, "unheard of")]
    got = lexical_search.rank_documents(table(texts), spark.createDataFrame(items + items[:1], "item_id long, text string"), 5)
    assert sorted(map(tuple, got.collect())) == sorted(ranked(list(enumerate(texts)), items, 5))


def test_search_of_nothing(spark, table):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.rank_documents(table(["a"]).limit(0), items).isEmpty()
    assert lexical_search.rank_documents(table(["a"]), items.limit(0)).isEmpty()


def test_missing_ids_come_last(spark, table):
    docs = table(["a b", "a b", "c"], [None, 5, 6])
    items = spark.createDataFrame([(None, "a")], "item_id string, text string")
    assert [row[:3] for row in lexical_search.rank_documents(docs, items).orderBy("rank").collect()] == [(None, 1, 5), (None, 2, None)]


def majority(text):
    found = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def least_linked(prints):
    """The smallest index reachable from each fingerprint, by comparing all of them."""
    least = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            near = min(least[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
            changed |= near < least[i]
            least[i] = min(near, least[i])
    return least


@pytest.mark.parametrize("crowd", [simhash.CROWD, 2])
def test_fingerprint_groups(table, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    monkeypatch.setattr(simhash, "_PIECE", 50)
    rng = random.Random(5)
    base = [f"Wörd{rng.randint(0, 500)}" for _ in range(300)]
    near = []
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(300)] = "changed"
        near.append("\t".join(copy))
    texts = [*ODD, *near, *near[:5], "one two", "ONE  two\n", " ".join(f"t{i}" for i in range(20_000))]
    expected = [majority(text) for text in texts]
    got = sorted(simhash.fingerprint_components(table(texts)).collect())
    assert [row.fingerprint % 2**64 for row in got] == expected
    assert [row.component_id for row in got] == least_linked(expected)
    assert simhash.fingerprint_components(table(texts).limit(0)).isEmpty()


def test_near_pairs_are_all_found(spark):
    rng = random.Random(7)
    prints = {0, 2**64 - 1}
    for _ in range(150):
        one = rng.getrandbits(64)
        prints |= {one, *(one ^ sum(1 << bit for bit in rng.sample(range(64), n)) for n in (1, 2, 3, 3, 4))}
    signed = [x - 2**64 if x >> 63 else x for x in prints]
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    got = [tuple(row) for row in simhash.near_pairs(spark.createDataFrame([(x,) for x in signed], "print long")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def trie(conversations):
    """Every prefix with its statistics, from a dict of turn lists."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        yield convs[0], len(node), parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()


def test_prefix_nodes(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK", 8)
    rng = random.Random(11)
    # turns made up for the test
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "Größe", "no"]))
    told = {c: [turn() for _ in range(rng.randint(0, 6))] for c in range(-5, 60)}
    told[70] = [turn() for _ in range(50)]
    told[71] = told[70][:37] + [turn() for _ in range(30)]
    told[69] = told[70][:20]
    told[72] = told[71]
    rows = [(c, i, *t) for c, turns in told.items() for i, t in enumerate(turns, 1)] + [(c, None, "", "") for c, turns in told.items() if not turns]
    turns = spark.createDataFrame(rows, "conv_id long, position long, role string, text string").repartition(5)
    got = [tuple(row) for row in prefix_trie.prefix_nodes(turns).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(trie(told), key=lambda r: r[:2])
    assert prefix_trie.prefix_nodes(turns.limit(0)).isEmpty()


def test_turns_are_numbered(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK", 2)
    rows = [(1, 4, "b", "x"), (1, None, None, "z"), (1, 4, "a", "y"), (1, 0, "c", None), (1, 9, "d", ""), (1, 9, "d", ""), (None, 1, "e", ""), (2, 7, "f", "")]
    got = prefix_trie.number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    expected = [(1, 1, "", "z"), (1, 2, "c", ""), (1, 3, "a", "y"), (1, 4, "b", "x"), (1, 5, "d", ""), (1, 6, "d", ""), (2, 1, "f", "")]
    assert sorted(map(tuple, got.collect())) == expected
