"""Score texts with an n-gram model that grows with its corpus.

Texts are turned into word numbers in batches.  Each batch asks for its distinct n-grams only,
and contributes what it counted of them.  Contexts are dealt into shards; a shard merges all
counts into one trie level, answers every batch in the order of its questions, and is gone.
No task holds the whole model, and nothing is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import prepare, saved
from fleetlens.llm.near_duplicates import LOWER, MIX
from fleetlens.llm.ngram_trie import DISCOUNT, Successors, probabilities

# The mark that ends a text, which also stands before its first word.  Words have even numbers,
# longer contexts odd ones.
END = np.uint64(0x5DEECE66C << 20)
# Words in a batch and in a shard, about; a longer text is a batch of its own.
BATCH_TOKENS, SHARD_TOKENS = 1 << 20, 1 << 21
# A word with this share of a batch may need several shards.
COMMON = 1 / 4096


@dataclass(frozen=True)
class Routing:
    """How contexts are dealt into shards: those of the ``common`` words by their successors' hashes
    too, in ``2 ** bits`` ranges."""

    shards: int
    common: np.ndarray
    bits: np.ndarray


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of texts as the hashes of their distinct words and the words' numbers."""
    import xxhash

    ids, named, learns, texts, held, number = [], [], [], [], 0, TaskContext.get().partitionId() << 32

    def row() -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts], np.int32)
        learned = np.repeat(np.array(learns, bool), sizes)
        words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
        n = np.bincount(tokens[learned], minlength=len(words))
        often = np.flatnonzero(n > COMMON * len(tokens))
        # Most of the high bytes are zero, so they compress well side by side.
        planes = np.ascontiguousarray(tokens.astype(np.uint32)[:, None].view(np.uint8).T)
        values = [number, len(tokens), int(learned.sum()), np.array(ids, np.int64).tobytes(), np.array(named, bool).tobytes(),
                  np.array(learns, bool).tobytes(), sizes.tobytes(), words.tobytes(), planes.tobytes(),
                  words[often].view(np.int64).tolist(), n[often].tolist()]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, ENCODED)], schema=ENCODED)

    for batch in batches:
        for doc, text, learn in zip(*[batch.column(i).to_pylist() for i in range(3)]):
            words = (text or b"").translate(LOWER).split()
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            texts.append(np.append(hashes & ~np.uint64(1), END))
            ids.append(doc or 0)
            named.append(doc is not None)
            learns.append(bool(learn))
            held += len(words) + 1
            if held >= BATCH_TOKENS:
                yield row()
                ids, named, learns, texts, held, number = [], [], [], [], 0, number + 1
    if texts:
        yield row()


ENCODED = pa.schema([("batch", pa.int64()), ("n", pa.int64()), ("n_learned", pa.int64()), ("ids", pa.binary()), ("named", pa.binary()),
                     ("learns", pa.binary()), ("sizes", pa.binary()), ("words", pa.binary()), ("tokens", pa.binary()),
                     ("common", pa.list_(pa.int64())), ("common_n", pa.list_(pa.int64()))])


class Questions:
    """The distinct n-grams of one batch, in the order in which shards are asked for them."""

    def __init__(self, row, order: int, routing: Routing):
        self.sizes, self.words = np.frombuffer(row.sizes, np.int32), np.frombuffer(row.words, np.uint64)
        self.tokens = np.frombuffer(row.tokens, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel().astype(np.int64)
        n, end = len(self.tokens), np.searchsorted(self.words, END)
        before = np.append(end, self.tokens[:-1])
        # The contexts of one word, then those of two and more, each with its number at every place (-1: none).
        roots, self.contexts, name, back = [self.words], [before], self.words[before], before
        for length in range(2, order):
            inside = (back != end) & (self.contexts[-1] >= 0)
            back = np.append(end, back[:-1])
            name = ((name ^ name >> np.uint64(31)) * MIX + self.words[back]) | np.uint64(1)
            known, place = np.unique(name[inside], return_inverse=True)
            context = np.full(n, -1)
            context[inside] = place + sum(map(len, roots))
            self.contexts.append(context)
            roots.append(known)
        roots = np.concatenate(roots)
        learned = np.repeat(np.frombuffer(row.learns, bool), self.sizes)
        asked = np.concatenate([c * len(self.words) + self.tokens for c in self.contexts])
        pairs, self.pair = np.unique(asked, return_inverse=True)
        counts = np.bincount(self.pair, np.tile(learned, order - 1), len(pairs)).astype(np.uint32)
        none = np.searchsorted(pairs, 0)
        pairs, counts, self.pair = pairs[none:], counts[none:], self.pair.reshape(order - 1, n) - none
        owner, successor = pairs // len(self.words), (self.words[pairs % len(self.words)] >> np.uint64(32))
        # One entry for each context, or for each range of its successors.
        at = np.minimum(np.searchsorted(routing.common, roots), max(len(routing.common) - 1, 0))
        bits = np.where(routing.common[at] == roots, routing.bits[at], 0) if len(routing.common) else np.zeros(len(roots), np.int64)
        self.first = np.append(0, np.cumsum(1 << bits))
        parts = np.arange(self.first[-1]) - np.repeat(self.first[:-1], 1 << bits)
        keys = np.repeat(roots, 1 << bits) + parts.astype(np.uint64) * MIX
        shard = (((keys ^ keys >> np.uint64(29)) * MIX >> np.uint64(20)) % np.uint64(routing.shards)).astype(np.int64)
        self.entries = np.argsort(shard, kind="stable")
        rank = np.empty_like(self.entries)
        rank[self.entries] = np.arange(len(rank))
        self.entry = self.first[owner] + (successor >> (32 - bits[owner]).astype(np.uint64)).astype(np.int64)
        self.order = np.lexsort([successor, rank[self.entry]])
        self.keys, self.shard = keys[self.entries], shard[self.entries]
        self.degrees = np.bincount(rank[self.entry], minlength=len(rank)).astype(np.uint32)
        self.successors, self.counts = successor[self.order].astype(np.uint32), counts[self.order]

    def pieces(self, batch: int) -> pd.DataFrame:
        """One row for each shard asked."""
        shards, start = np.unique(self.shard, return_index=True)
        start = np.append(start, len(self.shard))
        at = np.append(0, np.cumsum(self.degrees, dtype=np.int64))[start]
        return pd.DataFrame([(s, batch, self.keys[a:b].tobytes(), self.degrees[a:b].tobytes(), self.successors[c:d].tobytes(),
                              self.counts[c:d].tobytes()) for s, a, b, c, d in zip(shards, start, start[1:], at, at[1:])],
                            columns=["shard", "batch", "keys", "degrees", "successors", "counts"])

    def scores(self, totals: np.ndarray, kinds: np.ndarray, codes: np.ndarray, n: int, n_words: int) -> dict[str, np.ndarray]:
        """Scores of the batch's texts from all shards' answers; ``n`` and ``n_words`` are the corpus's."""
        def own_order(values, order):
            back = np.empty_like(values)
            back[order] = values
            return back

        parts = own_order(totals, self.entries)
        total = np.add.reduceat(parts, self.first[:-1])
        kinds = np.add.reduceat(own_order(kinds, self.entries), self.first[:-1])
        rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        owner = np.searchsorted(self.first, self.entry, "right") - 1
        seen = probabilities(own_order(codes, self.order)) * parts[self.entry] / np.maximum(total[owner], 1)
        count = total[self.tokens]
        alone = (count + 0.5) / (n + 0.5 * (n_words + 1))
        chance = alone
        for context, pair in zip(self.contexts, self.pair):
            chance = np.where(context < 0, chance, seen[np.maximum(pair, 0)] + rest[context] * chance)
        starts = np.cumsum(self.sizes) - self.sizes
        return {"n_tokens": self.sizes.astype(np.int64), "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                "base_score": np.add.reduceat(np.log10(alone), starts), "score": np.add.reduceat(np.log10(chance), starts)}


def _routing(encoded: DataFrame, order: int) -> tuple[Routing, int]:
    """The routing for all batches, and the number of tokens to learn from."""
    total, learned = encoded.agg(F.sum("n"), F.sum("n_learned")).first()
    shards = -(-(total or 0) * (order - 1) // SHARD_TOKENS) or 1
    often = (encoded.select(F.explode(F.arrays_zip("common", "common_n")).alias("c")).groupBy("c.common")
             .agg(F.sum("c.common_n").alias("n")).filter(F.col("n") * shards > (total or 0)).orderBy("common").collect())
    words = np.array([r.common for r in often], np.int64).view(np.uint64)
    bits = np.array([min(16, (r.n * shards // total).bit_length()) for r in often], np.int64)
    by_word = np.argsort(words)
    return Routing(shards, words[by_word], bits[by_word]), learned or 0


def score_texts(docs: DataFrame, learns: Column, order: int = 2) -> DataFrame:
    """The log10 probability of every text under a model of those for which ``learns`` is true.

    Tokens are runs of characters other than ASCII white space, A-Z lower-cased, and a final end
    mark; a null text counts as empty.  Returns one row per row of ``docs`` (doc_id, text), repeated
    and null ids included: doc_id, n_tokens, ``n_known`` (tokens that the model has seen),
    ``train_tokens``, ``base_score`` (words scored alone, by their smoothed counts) and ``score``.

    ``score`` interpolates n-grams of up to ``order`` tokens with absolute discounting.  Stored
    probabilities are rounded to 1/24 of a factor of ten.  Below a context a word is known by 32 bits
    of its hash, so an unseen successor is taken for one of ``k`` seen ones with probability
    ``k / 2**32``; single words are told apart by 64 bits.
    """
    prepare(docs.sparkSession)
    rows = docs.select("doc_id", F.col("text").cast("binary"), F.coalesce(learns, F.lit(False)))
    types = {pa.int64(): "bigint", pa.binary(): "binary", pa.list_(pa.int64()): "array<bigint>"}
    encoded = saved(rows.mapInArrow(_encoded, ", ".join(f"{f.name} {types[f.type]}" for f in ENCODED)), "word_numbers")
    routing, learned = _routing(encoded, order)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield Questions(row, order, routing).pieces(row.batch)

    dealt = [word + np.arange(1 << b, dtype=np.uint64) * MIX for word, b in zip(routing.common, routing.bits)]
    dealt = np.concatenate([np.empty(0, np.uint64), *dealt])

    def answer(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys, degrees, successors, counts = ([np.frombuffer(v, t) for v in rows[c]] for c, t in
                                             (("keys", np.uint64), ("degrees", np.uint32), ("successors", np.uint32), ("counts", np.uint32)))
        level = Successors(np.concatenate([np.repeat(k, d) for k, d in zip(keys, degrees)]), np.concatenate(successors), np.concatenate(counts))
        found = [level.look_up(k, d, s) for k, d, s in zip(keys, degrees, successors)]
        result = pd.DataFrame([(t.tobytes(), k.tobytes(), c.tobytes()) for t, k, c in found], columns=["totals", "kinds", "codes"])
        words = np.count_nonzero(~np.isin(level.names, dealt) & (level.names & np.uint64(1) == 0))
        return result.assign(batch=rows.batch.to_numpy(), shard=key[0], n_words=[words] + [0] * (len(rows) - 1))

    asked = encoded.drop("common", "common_n").mapInPandas(
        ask, "shard bigint, batch bigint, keys binary, degrees binary, successors binary, counts binary")
    answers = saved(asked.groupBy("shard").applyInPandas(
        answer, "totals binary, kinds binary, codes binary, batch bigint, shard bigint, n_words bigint"), "answers")
    n_words = (answers.agg(F.sum("n_words")).first()[0] or 0) + len(routing.common)

    def total(batch: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row, found = next(batch.itertuples(index=False)), found.sort_values("shard")
        totals, kinds, codes = (np.frombuffer(b"".join(found[c]), t) for c, t in
                                (("totals", np.int64), ("kinds", np.int64), ("codes", np.uint8)))
        scores = Questions(row, order, routing).scores(totals, kinds, codes, learned, n_words)
        ids = pd.array(np.frombuffer(row.ids, np.int64), "Int64")
        ids[~np.frombuffer(row.named, bool)] = pd.NA
        return pd.DataFrame({"doc_id": ids, **scores, "train_tokens": learned})

    return (encoded.drop("common", "common_n").groupBy("batch").cogroup(answers.groupBy("batch")).applyInPandas(
        total, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, train_tokens bigint"))
