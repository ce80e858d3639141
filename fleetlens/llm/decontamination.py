"""Benchmark decontamination: find passages of test questions and answers in a corpus.

One Aho-Corasick automaton holds every window of the normalised benchmark
items, so each document is scanned once however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import fresh_name, word_bytes

HITS = ("struct<n_words:bigint,n_hit:bigint,items:array<string>,"
        "spans:array<struct<start:bigint,end:bigint>>>")


def windows(text: str | None, size: int) -> set[str]:
    """Every run of ``size`` words, blank-separated, with a blank at both ends; a text
    with fewer words is one window, a text without words has none."""
    words = word_bytes(text).decode("latin-1").split(" ")
    words = [w for w in words if w]
    if not words:
        return set()
    return {f" {' '.join(words[i:i + size])} " for i in range(max(1, len(words) - size + 1))}


def build_automaton(items: list[tuple[str, str | None]], size: int):
    """Automaton over the windows of ``(item id, text)`` rows; its values are
    ``(number of words, item ids)``.  None if no item has a word."""
    import ahocorasick

    owners: dict[str, set[str]] = {}
    for item, text in items:
        for window in windows(text, size):
            owners.setdefault(window, set()).add(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        automaton.add_word(window, (window.count(" ") - 1, tuple(ids)))
    automaton.make_automaton()
    return automaton


def scan(automaton, words: list[bytes], hit: np.ndarray | None, items: set[str]) -> np.ndarray | None:
    """Add the automaton's matches in one document to ``hit`` (a flag per word; None until
    the first match) and to ``items``."""
    found = list(automaton.iter(f" {b' '.join(words).decode('latin-1')} "))
    if not found:
        return hit
    if hit is None:
        hit = np.zeros(len(words), bool)
    # The blank after word k ends a match on words ..k.
    ends = np.cumsum([len(w) + 1 for w in words])
    last = np.searchsorted(ends, [end for end, _ in found])
    for k, (_, (n, ids)) in zip(last, found):
        hit[k - n + 1:k + 1] = True
        items.update(ids)
    return hit


def original_spans(raw: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Code point ranges in the original text of the runs of hit words."""
    data = np.frombuffer(raw, np.uint8)
    inside = np.concatenate(([False], data != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    flags = np.concatenate(([False], hit, [False])).astype(np.int8)
    change = np.diff(flags)
    first, past = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return [{"start": int(points[starts[a]]), "end": int(points[ends[b - 1]])} for a, b in zip(first, past)]


def benchmark_hits(benchmark: DataFrame, size: int = 10, block_bytes: int = 32 << 20):
    """A column function that finds the ``benchmark`` (item_id, text) windows of ``size``
    words in a text column.

    It returns the number of words, the number inside any occurrence of a window,
    the ids of the items with an occurring window (distinct, sorted as text) and
    the hit ranges in code points of the original text.  Null texts and texts
    without words have no words and no hits; items with a null id or no words
    are left out.

    Items are read in blocks of at most about ``block_bytes`` of text, each with
    its own automaton, so a worker holds one bounded automaton at a time.  The
    usual benchmark fits one block.
    """
    spark = benchmark.sparkSession
    items = (benchmark.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull())
             .select(F.col("item_id").cast("string").alias("item"), "text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = int(total // block_bytes) + 1
    blocks = []
    for b in range(n_blocks):
        own = items.filter(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == b) if n_blocks > 1 else items
        blocks.append(spark.sparkContext.broadcast([(r.item, r.text) for r in own.toLocalIterator()]))

    @F.pandas_udf(HITS)
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        kept = build_automaton(blocks[0].value, size) if len(blocks) == 1 else None
        for texts in batches:
            raws = [word_bytes(t) for t in texts]
            found = [[None, set()] for _ in raws]
            for block in blocks:
                automaton = kept if len(blocks) == 1 else build_automaton(block.value, size)
                if automaton is None:
                    continue
                for own, raw in zip(found, raws):
                    if words := raw.split():
                        own[0] = scan(automaton, words, *own)
            yield pd.DataFrame({
                "n_words": [len(raw.split()) for raw in raws],
                "n_hit": [0 if hit is None else int(hit.sum()) for hit, _ in found],
                "items": [sorted(ids) for _, ids in found],
                "spans": [[] if hit is None else original_spans(raw, hit) for raw, (hit, _) in zip(raws, found)],
            })

    return hits


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_hit, items and spans, as
    :func:`benchmark_hits` finds them.  Repeated rows give repeated results; other
    columns are ignored."""
    found = benchmark_hits(benchmark, size)
    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark window."""
    name = fresh_name(docs, "_found")
    found = docs.withColumn(name, benchmark_hits(benchmark, size)("text"))
    return found.filter(F.col(f"{name}.n_hit") == 0).drop(name)
