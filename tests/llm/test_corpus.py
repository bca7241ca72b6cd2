"""Corpus operators against plain Python on small rows. All texts are made up for the tests."""

import re
import zlib
from collections import Counter
from itertools import pairwise, product
from math import log10
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorcast.llm import (decontaminate, hmm, language, ngram_join, packing, quality, records,
                            sharding, tokencount, toxicity)
from sensorcast.llm.checksums import crc32c
from sensorcast.llm.tokens import TextEncoder, read_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, tokens long"


def words(n, seed=0, prefix="w"):
    rng = np.random.default_rng(seed)
    return [f"{prefix}{x}" for x in rng.integers(0, 5000, n)]


@pytest.fixture(scope="module")
def rows():
    base = words(120)
    edited = base[:60] + ["other"] + base[61:]
    half = base[:60] + words(60, 9)
    texts = [None, "", " \n\t ", "one two", "One  TWO", " ".join(base), " ".join(base),
             " ".join(edited), " ".join(half), " ".join(words(9000, 3)), "x" * 40_000,
             "a <|endoftext|> b", "é ß　漢字, ok.\n\nnext  line", "same line here\n" * 40]
    out = [(i, t, "en" if i % 2 else "fr", "s", 7) for i, t in enumerate(texts)]
    return out + [out[5], (None, "no key", "en", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def in_order(found):
    return sorted(map(tuple, found), key=str)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(rows, name):
    spec = read_tokenizer(name)
    plain, fast = Tokenizer.from_str(spec), TextEncoder(spec)
    rng = np.random.default_rng(1)
    parts = [" ", "\n", "\t", "a", "B", "é", ",", ".", "'s", "1", "²", "<|endoftext|>", "\x1c", "the"]
    texts = [r[1] or "" for r in rows] + ["".join(rng.choice(parts, 20)) for _ in range(3000)]
    for text in texts:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert fast.encode(text) == np.array(ids, "<u4").tobytes(), repr(text)


def test_token_counts_and_their_store(docs, none, rows, tmp_path):
    spec, store = read_tokenizer("byte_bpe_50k.json"), f"{tmp_path}/counts"
    plain = Tokenizer.from_str(spec)
    want = in_order((r[0], len((r[1] or "").encode()),
                     len(plain.encode(r[1] or "", add_special_tokens=False))) for r in rows)
    assert in_order(tokencount.count_tokens(docs, spec, store).collect()) == want
    size = docs.sparkSession.read.parquet(store).count()
    assert in_order(tokencount.count_tokens(docs, spec, store).collect()) == want
    assert docs.sparkSession.read.parquet(store).count() == size == len({r[1] or "" for r in rows})
    assert tokencount.count_tokens(none, spec, store).count() == 0


def test_packing_keeps_every_token_once(docs, none, rows):
    spec = read_tokenizer("word_bpe_49k.json")
    pieces = packing.pack(docs, spec).collect()
    plain = Tokenizer.from_str(spec)
    whole = Counter(np.array([*plain.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
                    for r in rows if r[0] != 5)
    by_doc, windows = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    built = Counter(b"".join(bytes(p.tokens) for p in sorted(ps, key=lambda p: p.start))
                    for k, ps in by_doc.items() if k != 5)
    assert built == whole
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    assert packing.pack(none, spec).count() == 0


def test_differencing_balances_windows():
    sizes = np.random.default_rng(5).integers(1, 400, 800)
    owner, largest = packing.difference(sizes, 40)
    assert largest == np.bincount(owner, sizes).max() and largest - sizes.sum() / 40 < 5


def test_records_round_trip(docs, none, rows, tmp_path):
    assert crc32c(np.frombuffer(b"123456789", np.uint8), np.array([0, 9]))[0] == 0xE3069283
    spec = read_tokenizer("byte_bpe_50k.json")
    plain, at, want = Tokenizer.from_str(spec), 0, []
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*plain.encode(r[1] or "", add_special_tokens=False).ids, 0]
        want.append((r[0], at, np.array(ids, "<u4").tobytes()))
        at += len(ids)
    index = records.write_records(docs, f"{tmp_path}/a", spec)
    found = records.read_records(index, f"{tmp_path}/a", spec)
    assert in_order((r[0], r[1], bytes(r[2])) for r in found.collect()) == in_order(want)
    file = next(Path(f"{tmp_path}/a").glob("*.records"))
    data = bytearray(file.read_bytes())
    data[14] ^= 1
    file.write_bytes(data)
    with pytest.raises(Exception, match="checksum"):
        records.read_records(index, f"{tmp_path}/a", spec).collect()
    assert records.write_records(none, f"{tmp_path}/b", spec).count() == 0


def test_shards_are_equal_and_complete(docs, none, rows, tmp_path):
    found = sharding.write_shards(docs, f"{tmp_path}/a", shards=5, bucket_bytes=20_000).collect()
    assert in_order(tuple(r.record) for r in found) == in_order(rows)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.write_shards(none, f"{tmp_path}/b").count() == 0


def test_similarity_groups_equal_brute_force(spark, docs, none, rows):
    rng = np.random.default_rng(2)
    base, more = words(200, 4), []
    for i in range(100, 220):
        copy = list(base)
        for k in rng.integers(0, 200, rng.integers(0, 12)):
            copy[k] = f"new{rng.integers(0, 30)}"
        more.append((i, " ".join(copy[:rng.integers(150, 201)]), "en", "s", 1))
    table = [*rows, *more]
    sets = [(r[0], {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
            for r in table for w in [WORD.findall((r[1] or "").lower())]]
    group = {k: k for k, _ in sets if k is not None}
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if None not in (a, b) and group[a] < group[b] and x and 4 * len(x & y) >= 3 * len(x | y):
                    group[b], changed = group[a], True
    found = ngram_join.similarity_components(spark.createDataFrame(table, SCHEMA)).collect()
    assert in_order((r.node, r.n_shingles) for r in found) == in_order((k, len(x)) for k, x in sets)
    assert {r.node: r.component for r in found} == {**group, None: None}
    assert ngram_join.similarity_components(none).count() == 0
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {4, 6, 7}


def test_copies_share_the_hub_with_the_fewest_changes(spark):
    # Document 1 has 12 shingles of its own before those of the group, document 9 has none.
    own = {1: 12, 2: 5, 3: 8, 9: 0}
    columns = spark.createDataFrame([(s, doc, 100, n + s) for doc, n in own.items() for s in range(25 - n)],
                                    "shingle long, doc long, size int, place int")
    assert {(r.a, r.b) for r in ngram_join.hub_pairs(columns).collect()} == {(1, 9), (2, 9), (3, 9)}


def test_documents_with_different_hubs_need_a_first_column_with_enough_behind_it(spark):
    # Documents 1 and 2 share their first 25 of 100 shingles. Document 3 shares five, behind 20 others.
    places = {1: range(25), 2: range(25), 3: range(20, 25)}
    columns = spark.createDataFrame([(s, doc, 100, s, doc, doc) for doc, at in places.items() for s in at],
                                    "shingle long, doc long, size int, place int, component long, hub long")
    assert [(r.a, r.b) for r in ngram_join.pairs_of_several_hubs(columns).collect()] == [(1, 2)]


def test_quality_counts_and_boilerplate(spark, docs, none):
    menu = "home about contact terms privacy imprint " * 12
    table = [(i, f"{menu}\n" + " ".join(words(80 if i % 2 else 10, i)), "en", "host", 1) for i in range(40)]
    found = {r.doc_id: r for r in quality.judge(spark.createDataFrame(table, SCHEMA)).collect()}
    assert all(found[i].boilerplate_words == 72 for i in range(40))
    assert not any(found[i].kept for i in range(0, 40, 2))
    odd = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert odd[13].n_dup_lines == 39 and odd[13].n_repeat_words == odd[13].n_words == 120
    assert odd[0].n_words == 0 and odd[0].base_failed and not odd[0].kept
    assert quality.judge(none).count() == 0


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    notice = " ".join(words(20, 5, "n"))
    table = [(i, "\n".join([" ".join(words(80, i)), *([notice] if i < shared else [])]), "en", host, 1)
             for host, size, shared in (("small", 20, 11), ("large", 300, 11), ("rare", 300, 10))
             for i in range(size)]
    found = quality.judge(spark.createDataFrame(table, SCHEMA).withColumn(
        "doc_id", F.concat_ws(" ", "source", "doc_id"))).where("boilerplate_words > 0").collect()
    assert Counter(r.doc_id.split()[0] for r in found) == {"small": 11, "large": 11}
    assert {r.boilerplate_words for r in found} == {20}


def test_toxic_texts_are_caught(spark, docs, none):
    table = [(i, " ".join([*words(60, i), *(["vilest", "rotten"] if i % 4 == 0 else [])]), int(i % 4 == 0))
             for i in range(400)]
    labelled = spark.createDataFrame(table, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.where("doc_id < 200"))
    found = {r.doc_id: r for r in toxicity.score_texts(labelled.where("doc_id >= 200"), model).collect()}
    assert all(r.toxic for k, r in found.items() if k % 4 == 0)
    assert sum(r.toxic for k, r in found.items() if k % 4) < 0.05 * 150
    assert {r.severity for r in toxicity.score_texts(docs.where("text is null"), model).collect()} == {0}
    assert toxicity.train(labelled.where("toxic = 0")) is None
    assert toxicity.score_texts(none, None).count() == 0
    assert toxicity.drop_toxic(docs, model).columns == docs.columns


@pytest.mark.parametrize("toxic_of_ten", [5, 8])
def test_toxic_texts_are_caught_when_most_labels_are_toxic(spark, toxic_of_ten):
    table = [(i, " ".join([*words(60, i), *(["vilest", "rotten"] if i % 10 < toxic_of_ten else [])]),
              int(i % 10 < toxic_of_ten)) for i in range(600)]
    labelled = spark.createDataFrame(table, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.where("doc_id < 400"))
    kept = toxicity.drop_toxic(labelled.where("doc_id >= 400"), model).collect()
    assert not any(r.toxic for r in kept)
    assert len(kept) > 0.95 * 20 * (10 - toxic_of_ten)


def test_training_tasks_follow_the_cores_and_not_the_corpus(spark):
    texts = spark.range(400, numPartitions=200).selectExpr("concat('word ', id) AS text")
    assert hmm.in_long_tasks(texts).rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert hmm.in_long_tasks(texts).count() == 400


def test_language_model_counts_and_likelihood(spark, docs, none, rows):
    found = hmm.score_texts(docs, docs, rounds=1, counted_words=50).collect()
    texts = [(r[0], [*WORD.findall((r[1] or "").lower()), None]) for r in rows]
    seen = Counter(w for _, t in texts for w in t)
    size = log10(sum(seen.values()) + len(seen) + 1)
    want = {k: sum(log10(seen[w] + 1) - size for w in t) for k, t in texts}
    assert all(abs(r.base_score - want[r.doc_id]) < 1e-6 * (1 + len(want)) * 10 for r in found)
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in found)
    rng = np.random.default_rng(0)
    model = hmm.Model.from_counts(rng.random((40 + hmm.STATES + 1, hmm.STATES)))
    symbols, state = rng.integers(0, 40, 30), model.first.astype(float)
    for t, s in enumerate(symbols):
        state = (state @ model.step if t else state) * model.emit[s]
    value = hmm.log_likelihood(symbols, np.array([0, 30]), model)[0]
    assert abs(value - np.log(state.sum())) < 1e-3
    # Expected counts of two short texts, from the probabilities of all paths through the states.
    symbols, bounds = rng.integers(0, 40, 5), np.array([0, 3, 5])
    want = np.zeros((40 + hmm.STATES + 1, hmm.STATES))
    for text in (symbols[:3], symbols[3:]):
        paths = list(product(range(hmm.STATES), repeat=len(text)))
        chance = np.array([model.first[p[0]] * np.prod([model.emit[s, k] for s, k in zip(text, p, strict=True)])
                           * np.prod([model.step[j, k] for j, k in pairwise(p)]) for p in paths])
        for p, share in zip(paths, chance / chance.sum(), strict=True):
            want[-1, p[0]] += share
            for s, k in zip(text, p, strict=True):
                want[s, k] += share
            for j, k in pairwise(p):
                want[40 + j, k] += share
    assert np.allclose(hmm.expected_counts(symbols, bounds, model), want, atol=1e-4)
    assert hmm.score_texts(none, none, rounds=1).count() == 0


def test_benchmark_passages(spark, docs, none):
    item, short = words(30, 77, "q"), ["Tiny", "item"]
    bench = spark.createDataFrame([("a", " ".join(item)), ("b", "tiny, ITEM"), ("c", None), ("b2", "tiny item")],
                                  "item_id string, text string")
    table = spark.createDataFrame([
        (1, " ".join(words(50, 1) + item[5:20] + words(50, 2))), (2, " ".join(item[:12])),
        (3, " ".join(short)), (4, None), (5, " ".join(words(900, 6) + item[:13]))], "doc_id long, text string")
    for size in (1 << 20, 5):  # one index, and several searched one after another
        found = {r.doc_id: (r.n_words, r.hit_words, sorted(r["items"])) for r in
                 decontaminate.find_passages(table, bench, index_words=size).collect()}
        assert found == {1: (115, list(range(50, 65)), ["a"]), 2: (12, [], []), 3: (2, [0, 1], ["b", "b2"]),
                         4: (0, [], []), 5: (913, list(range(900, 913)), ["a"])}
    assert {r.doc_id for r in decontaminate.drop_contaminated(table, bench).collect()} == {2, 4, 5}
    assert decontaminate.find_passages(none, bench).count() == 0
    assert decontaminate.find_passages(docs, bench.where("false")).count() == docs.count()


def test_hits_of_all_indexes_count_together(spark):
    a, b = words(13, 78, "q"), words(13, 79, "r")
    bench = spark.createDataFrame([("a", " ".join(a)), ("b", " ".join(b))], "item_id string, text string")
    # Each item alone covers under one word in twenty of the first text; both together cover more.
    table = spark.createDataFrame([(1, " ".join(words(400, 1) + a + b)), (2, " ".join(words(400, 2) + a)),
                                   (3, " ".join(a)), (3, " ".join(words(9, 3))), (4, None)],
                                  "doc_id long, text string")
    one, several = (sorted((r.doc_id, r.text or "") for r in decontaminate.drop_contaminated(
        table, bench, index_words=size).collect()) for size in (1 << 20, 5))
    assert one == several and [k for k, _ in one] == [2, 3, 4]


def test_languages_on_held_out_texts(spark, docs, none):
    make = lambda letters, i: " ".join("".join(np.random.default_rng((i, k)).choice(list(letters), 5))
                                       for k in range(60))
    table = [(i, make("abcde" if i % 2 else "vwxyé", i), "x" if i % 2 else "y") for i in range(200)]
    frame = spark.createDataFrame(table, "doc_id long, text string, lang string")
    model = language.train(frame.where("doc_id < 100"))
    found = language.predict(frame.where("doc_id >= 100"), model).collect()
    assert all(r.language == ("x" if r.doc_id % 2 else "y") and r.languages == [r.language] for r in found)
    both = spark.createDataFrame([(1, make("abcde", 900) + " " + make("vwxyé", 901)), (2, "12 ¿ 3"), (3, None)],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in language.predict(both, model).collect()}
    assert sorted(found[1].languages) == ["x", "y"] and 0.4 < found[1].share < 0.6
    assert found[2].language == found[3].language == "und"
    assert language.predict(none, model).count() == 0
    assert {r.language for r in language.predict(both, language.train(none)).collect()} == {"und"}


def test_unlabelled_corpus_keeps_its_texts(spark, docs, rows):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    more = spark.createDataFrame([(90, "12 ¿ 3"), (91, "漢字"), (92, "7 é")], "doc_id long, text string")
    model = language.train(unlabelled)
    kept = language.drop_undetermined(unlabelled, model)
    assert kept.columns == docs.columns
    assert in_order([r.text] for r in kept.collect()) == in_order((r[1],) for r in rows if (r[1] or "").strip())
    assert {r.doc_id for r in language.drop_undetermined(more, model).collect()} == {91, 92}
