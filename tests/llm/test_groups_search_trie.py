"""Near-duplicate groups, ranked search and the conversation trie against plain Python.

All texts and chat turns are made up for the tests.
"""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorcast.llm import circulant, prefixtrie, ranking

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, low long, doc string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(n, seed, size=5000):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, size, n)]


@pytest.fixture(scope="module")
def rows():
    """Copies with few to many edits, shortened copies, texts with a common passage, and odd rows."""
    rng, base, passage = np.random.default_rng(3), words(150, 1), words(60, 2)
    texts = [None, "", " \t\n", "one", "One", "one two three", "É é", "x" * 50_000, " ".join(words(20_000, 5))]
    for k in range(60):
        copy = list(base)
        for at in rng.integers(0, 150, k // 6):
            copy[at] = f"new{rng.integers(0, 40)}"
        texts.append(" ".join(copy))
    texts += [" ".join(base[:n]) for n in range(80, 150, 6)]
    texts += [" ".join(words(30, 50 + k) + passage + words(k, 90 + k)) for k in range(30)]
    texts += [" ".join(base)] * 5
    out = [(i, t, 1, "extra") for i, t in enumerate(texts)]
    # Repeated rows, a key with two texts, and a row without a key.
    return [*out, out[12], out[20], (30, " ".join(passage), 2, None), (None, " ".join(base), 3, None)]


def groups(rows, n=4, percent=80):
    sets = []
    for key, text, *_ in rows:
        found = WORD.findall(lower(text))
        sets.append((key, {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()))
    group, changed = {k: k for k, _ in sets if k is not None}, True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if (None not in (a, b) and group[a] != group[b] and x
                        and 100 * len(x & y) >= percent * len(x | y)):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return [(k, len(s), None if k is None else group[k]) for k, s in sets]


def test_near_duplicate_groups(spark, rows, monkeypatch):
    monkeypatch.setattr(circulant, "SMALL_BLOCK", 5)  # larger blocks get a hub again
    found = circulant.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(groups(rows), key=str)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(8)
    a = rng.integers(0, 1 << 63, 900).astype(np.uint64)
    both = np.concatenate([a[:600], a[300:]])
    minima = circulant.signatures(both, np.array([0, 600, 1200]), 512)
    assert abs((minima[:, 0] == minima[:, 1]).mean() - 1 / 3) < 0.08


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert circulant.near_duplicates(none).count() == 0
    assert ranking.best_documents(none, items).count() == 0
    assert ranking.best_documents(items, items.where("false"), "item_id").count() == 0
    talks = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefixtrie.prefix_trie(prefixtrie.sequences(talks)).count() == 0


def best(docs, queries, top):
    docs = [(k, Counter(TERM.findall(lower(t)))) for k, t, *_ in docs]
    count, total = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    for item, text in queries:
        scores = []
        for key, c in docs:
            m = 25 + 75 * sum(c.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in TERM.findall(lower(text)) if t in c)
            if score > 0 and key is not None:
                scores.append((-score, key))
        yield from ((item, i + 1, k, -s) for i, (s, k) in enumerate(sorted(scores)[:top]))


@pytest.mark.parametrize("block", [512, 2])
def test_ranking(spark, rows, monkeypatch, block):
    monkeypatch.setattr(ranking, "BLOCK_QUERIES", block)
    monkeypatch.setattr(ranking, "PLACES", 64)  # many terms share a place: bounds are loose, results exact
    queries = [("a", " ".join(words(30, 1))), ("b", "One two, TWO two!"), ("c", None), ("d", ""), ("e", "absent"),
               ("f", " ".join(words(60, 2)) * 3), (None, "é w1 w2 w3"), ("a", "three")]
    found = ranking.best_documents(spark.createDataFrame(rows, SCHEMA).repartition(4),
                                   spark.createDataFrame(queries, "item_id string, text string"), top=7)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(best(rows, queries, 7), key=str)


def trie(talks):
    turns = defaultdict(list)
    for conv, turn, role, text in talks:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(x)] for c, x in turns.items()}
    whole = {}
    for c in own:
        h = zlib.crc32(str(c).encode()) % 6
        whole[c] = tuple(own.get(c - c % 100, [])[:h] + own[c][h:])
    members = defaultdict(list)
    for c, s in whole.items():
        for d in range(len(s) + 1):
            members[s[:d]].append(c)
    for node, inside in members.items():
        below = [s for s in members if s[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(inside) if whole[c] == node)
        yield (min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
               sum(len(s) == len(node) + 1 for s in below),
               sum(not any(len(t) > len(s) and t[:len(s)] == s for t in below) for s in below),
               sum((len(members[s]) - 1) * len(s[-1][1]) for s in below if s),
               hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("part_turns", [250_000, 9])
def test_conversation_trie(spark, part_turns):
    rng, talks = np.random.default_rng(4), []
    for conv in [*range(0, 60), *range(205, 240), 1000]:
        for turn in range(rng.integers(1, 7)):
            text = "hello there" if turn < 2 and conv % 3 else f"text {rng.integers(0, 4)} é"
            talks.append((conv, turn, "user" if turn % 2 == 0 else "assistant", text))
    talks += [(7, None, None, None), (7, 1, "user", "twice"), (7, 1, "user", "twice"), (None, 1, "user", "lost")]
    frame = spark.createDataFrame(talks, "conv_id long, turn long, role string, text string")
    found = prefixtrie.prefix_trie(prefixtrie.with_family_opening(
        prefixtrie.sequences(frame.withColumn("low", F.lit(1)).repartition(3))), part_turns)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(trie(talks), key=str)
