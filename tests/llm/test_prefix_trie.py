"""The prefix trie against one built in memory, on small conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from fleetlens.llm import prefix_trie
from fleetlens.llm.common import prepare

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for name in sorted(conversations):
        for depth in range(len(conversations[name]) + 1):
            members[tuple(conversations[name][:depth])].append(name)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        names = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(names) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(n) for n in names if len(conversations[n]) == len(node))
        rows.add((names[0], len(node), members[node[:-1]][0] if node else None, len(names), len(children[node]), leaves[node],
                  saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("widths", [(12, 24), (12, 12)])
def test_trie_equals_one_built_in_memory(spark, monkeypatch, widths):
    # A narrow sketch proves little, and the result stays the same.
    monkeypatch.setattr(prefix_trie, "SMALLEST_WIDTH", widths[0])
    monkeypatch.setattr(prefix_trie, "LARGEST_WIDTH", widths[1])
    rng, conversations = random.Random(4), {}
    for name in range(-3, 700):
        if name % 3 == 0 or name < 1:
            turns = [("user", "hello"), ("bot", "é"), ("user", "")][:rng.randint(0, 3)]
        else:
            turns = [(rng.choice(["user", "bot"]), rng.choice(["a", "b", "long text"])) for _ in range(rng.randint(1, 7))]
        conversations[name] = turns
    conversations[900] = [("user", str(k)) for k in range(1500)]
    rows = [(c, k, r or None, t or None, "x") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    prepare(spark)
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4),
                                    spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_trie(conversations)


def test_missing_values_and_an_empty_table(spark):
    prepare(spark)
    turns = spark.createDataFrame([(1, None, None, None, ""), (1, 0, "user", "a", ""), (None, 0, "user", "a", ""), (2, 5, "", "", ""),
                                   (2, 5, "", "", "")], SCHEMA)
    found = {tuple(r) for r in prefix_trie.prefix_trie(turns).collect()}
    assert found == plain_trie({1: [("", ""), ("user", "a")], 2: [("", ""), ("", "")]})
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
