"""Operators read whole texts and find what they should; all texts and credentials here are made up for the tests."""

from __future__ import annotations

import random
import time
from collections import defaultdict

import numpy as np
import pandas as pd

from fleetlens.llm import common, near_duplicates, repeated_passages, secret_scan, toxicity
from fleetlens.llm.common import prepare
from fleetlens.llm.vector_search import top_k_inner


def test_long_words_and_unspaced_languages_are_read_to_their_end():
    long = "x" * 30
    first, second = (toxicity.word_buckets([(long + end).encode()]) for end in "ab")
    assert (first != second).any()
    assert len(toxicity.split_words("今日は良い天気 ok")) == 8


def test_credentials_without_a_keyword_are_found(spark):
    rng = random.Random(8)

    def key():
        return "sk" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789abcdefghijklmnopqrstuvwxyz", k=26))

    def other():
        return rng.choice([f"mail{rng.randint(0, 99)}.example.com", ".".join(str(rng.randint(10, 255)) for _ in range(4)),
                           "".join(rng.choices("0123456789", k=16)), f"2026-02-{rng.randint(10, 28)}T10:00", f"file_{rng.randint(1, 999)}.tar.gz"])

    bare = {k: key() for k in range(1000, 1300)}
    rows = [(k, f"set token = {key()} now, see {other()}") for k in range(1000)] + [(k, f"use {v} or {other()} here") for k, v in bare.items()]
    prepare(spark)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    texts, found = dict(rows), defaultdict(set)
    for row in secret_scan.find_secrets(docs).collect():
        found[row.doc_id] = {texts[row.doc_id][s.start:s.end] for s in row.spans}
    assert sum(v in found[k] for k, v in bare.items()) >= 0.9 * len(bare)
    extra = sum(len(found[k] - {bare[k]}) for k in bare) + sum(len(found[k]) - 1 for k in range(1000))
    assert extra <= 13


def test_rare_formats_among_many_credentials_are_learned(spark):
    # One labelled credential in 10,000 has a format of its own; all are made up for the test.
    rng = random.Random(4)

    def rare():
        return "".join(rng.choices("+/=", k=24)) + str(rng.randint(0, 9))

    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=20)) for _ in range(100_000)]
    for k in range(0, len(keys), 10_000):
        keys[k] = rare()
    rows = [(k, " ".join(f"token: {v}" for v in keys[k::1000]) + f" in file{k}.example.com") for k in range(1000)]
    prepare(spark)
    grammar = secret_scan.learn_grammar(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert all(grammar.score(rare()) > grammar.threshold for _ in range(50))


def test_near_duplicate_groups_equal_all_comparisons(spark):
    rng = random.Random(9)
    words = [f"w{k}" for k in range(400)]
    rows, template = [], rng.choices(words, k=60)
    for k in range(60):
        text = rng.choices(words, k=rng.randint(3, 80))
        for copy in range(rng.randint(1, 8)):
            changed = [rng.choice(words) if rng.random() < 0.02 * copy else w for w in text]
            rows.append((len(rows), " ".join(template + changed if k % 3 == 0 else changed)))
    rows += [(len(rows), ""), (len(rows) + 1, None)]
    sets = {doc: set(near_duplicates.shingles(text).tolist()) for doc, text in rows}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    prepare(spark)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), g) for d, g in group.items()}


def test_threshold_lies_between_the_labels():
    import pandas as pd

    counts = pd.DataFrame({"bin": [-20, -10, 0, 30, 40], "toxic": [0, 0, 1, 0, 1], "n": [50, 9, 1, 2, 20]})
    assert toxicity.best_threshold(counts) == np.float64(35 * toxicity.BIN)


def test_sieve_keeps_every_wanted_row_and_few_others(spark):
    prepare(spark)
    rows, wanted = spark.range(20_000).toDF("doc"), spark.range(0, 20_000, 7).toDF("x")
    left = common.sieved(rows, "doc", wanted)
    assert left.join(wanted, left.doc == wanted.x).count() == wanted.count() <= left.count() < 1.01 * wanted.count()
    assert common.sieved(rows, "doc", wanted.limit(0)).count() == 0


def test_very_sure_answers_count_for_the_thresholds(spark, monkeypatch):
    def fit(self, texts, y):
        self.offset = np.float32(60)  # so far out, a score is rounded to 1

    monkeypatch.setattr(toxicity.Classifier, "fit", fit)
    prepare(spark)
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(200)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id bigint, toxic int")
    assert 0 < toxicity.toxicity_score(toxicity.learn_toxicity(docs, labels)).func(iter([docs.toPandas().text])).__next__().min() < 1


def test_vectors_meet_their_queries_without_a_broadcast(spark):
    prepare(spark)
    rng = np.random.default_rng(3)
    rows = [(k, [float(x) for x in rng.normal(size=4)]) for k in range(300)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = top_k_inner(vectors, vectors.filter("vec_id % 50 = 0"), 5, shard_rows=40, block_rows=2)
    assert len(found.collect()) == 30
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_shared_anchors_cost_no_more_in_many_chunks():
    keys = np.random.default_rng(1).integers(0, 150_000, 300_000).astype(np.uint32) << np.uint32(1)
    took = {}
    for n_chunks in (3, 3000):
        own = [np.unique(k) for k in np.split(keys, n_chunks)]
        rows = pd.DataFrame({"chunk": range(n_chunks), "part": 0, "keys": [k.tobytes() for k in own]})
        began = time.process_time()
        found = repeated_passages._shared_anchors(rows)
        took[n_chunks] = time.process_time() - began
        values, times = np.unique(np.concatenate(own), return_counts=True)
        several = set(values[times > 1].tolist())
        assert [np.frombuffer(k, np.uint32).tolist() for k in found["keys"]] == [[x for x in k.tolist() if x in several] for k in own]
    assert took[3000] < 20 * took[3] + 0.5
