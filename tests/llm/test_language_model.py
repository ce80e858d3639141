"""Scores of the n-gram model against one written out plainly, on small texts made up for the test."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import language_model
from fleetlens.llm.common import prepare
from fleetlens.llm.ngram_trie import DISCOUNT, GrowingNumbers, Successors

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def plain_scores(texts: list[str | None], learned: list[bool], order: int) -> list[tuple]:
    tokens = [[None, *(t or "").encode().translate(LOWER).split(), None] for t in texts]
    pairs, contexts, kinds = Counter(), Counter(), Counter()
    for words, learn in zip(tokens, learned):
        for at in range(1, len(words)) if learn else ():
            for n in range(1, min(order, at + 1)):
                context = tuple(words[at - n:at])
                kinds[context] += (context, words[at]) not in pairs
                pairs[context, words[at]] += 1
                contexts[context] += 1
    words_seen = {c[0]: n for c, n in contexts.items() if len(c) == 1}
    total, found = sum(words_seen.values()), []
    for words in tokens:
        base = score = 0.0
        for at in range(1, len(words)):
            alone = chance = (words_seen.get(words[at], 0) + 0.5) / (total + 0.5 * (len(words_seen) + 1))
            for n in range(1, min(order, at + 1)):
                context = tuple(words[at - n:at])
                if context in contexts:
                    count = pairs.get((context, words[at]), 0)
                    chance = (max(count - DISCOUNT, 0) + DISCOUNT * kinds[context] * chance) / contexts[context]
            base, score = base + math.log10(alone), score + math.log10(chance)
        found.append((len(words) - 1, sum(w in words_seen for w in words[1:]), total, base, score))
    return found


@pytest.mark.parametrize("order,shard_tokens", [(2, 1 << 21), (2, 150), (3, 400)])
def test_scores_equal_a_plain_model(spark, monkeypatch, order, shard_tokens):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)
    monkeypatch.setattr(language_model, "BATCH_TOKENS", 1000)
    rng = np.random.default_rng(5)
    names = np.array(["the", "The", "cat", "Sat", "on", "mat", "É", "é", "日本", "x" * 3000, *map(str, range(40))])
    texts = [" ".join(rng.choice(names, rng.integers(1, 120))) for _ in range(60)] + ["", None, " \n\t ", "the " * 3000, "never seen"]
    learned = [i % 5 != 1 for i in range(len(texts) - 1)] + [False]
    prepare(spark)
    docs = spark.createDataFrame([(i, t, l, -1.0) for i, (t, l) in enumerate(zip(texts, learned))],
                                 "doc_id bigint, text string, learn boolean, score double").repartition(3)
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("learn"), order).collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(plain_scores(texts, learned, order)):
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == want[:3]
        assert row.base_score == pytest.approx(want[3])
        # A stored probability is at most half a step off.
        assert abs(row.score - want[4]) <= row.n_tokens / 48 + 1e-9


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    prepare(spark)
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2**60 + 1, None)], "doc_id bigint, text string")
    got = language_model.score_texts(docs, F.lit(True)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 2), (1, 3), (1, 3), (2**60 + 1, 1)]
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert {r.n_known for r in language_model.score_texts(docs, F.lit(False)).collect()} == {0}


def test_growing_numbers_come_back():
    rng = np.random.default_rng(2)
    for steps in (rng.integers(0, 3, 1000), rng.integers(0, 5000, 700), np.zeros(9, np.int64), np.array([0, 10**7, 0, 1])):
        values = np.cumsum(steps)
        assert (GrowingNumbers(values)[np.arange(len(values))] == values).all()


def test_successors_are_found_below_their_context_only():
    level = Successors(np.array([7, 7, 7, 9], np.uint64), np.array([1, 5, 5, 2], np.uint32), np.array([1, 2, 1, 0]))
    totals, kinds, codes = level.look_up(np.array([7, 8, 9], np.uint64), np.array([3, 1, 1]), np.array([1, 2, 5, 1, 2], np.uint32))
    assert list(totals) == [4, 0, 0] and list(kinds) == [2, 0, 0] and list(codes > 0) == [True, False, True, False, False]
