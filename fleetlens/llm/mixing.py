"""Mix sources to target weights: fixed-length blocks drawn per output shard.

Each source's documents form one stream of words, cut into blocks.  Every output
shard draws how many blocks it takes from each source; the draws number the
source's slots, and a pseudorandom permutation of its block indices fills them.
A source that is drawn beyond its size starts over with a new permutation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import saved

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
# The streams are laid out in at most about this many bucket rows, which the driver reads.
MAX_BUCKETS = 50_000


def source_key(source: Column | str) -> Column:
    """The source as text that sorts and joins a null like any other value: null is empty, others start with ``=``."""
    return F.coalesce(F.concat(F.lit("="), F.col(source) if isinstance(source, str) else source), F.lit(""))


def target_sizes(sizes: Sequence[int], weights: Sequence[int], cap: float = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``; a source stops at ``cap`` times its size and the
    others share the excess by weight, until none is above."""
    total, targets, free = float(sum(sizes)), [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        left = total - sum(t for i, t in enumerate(targets) if i not in free)
        unit = left / sum(weights[i] for i in free)
        over = {i for i in free if weights[i] * unit > cap * sizes[i]}
        for i in over or free:
            targets[i] = float(cap * sizes[i]) if over else weights[i] * unit
        free = free - over if over else set()
    return targets


def draw_counts(slots: np.ndarray, n_shards: int, seed: int) -> np.ndarray:
    """Slots of each source (column) in each shard (row): multinomial draws whose chances follow
    what every source still has to give.  A draw beyond that is repeated among the others,
    so the columns add up to ``slots``."""
    rng, left = np.random.default_rng(seed), slots.astype(np.int64).copy()
    counts = np.zeros((n_shards, len(slots)), np.int64)
    for shard in range(n_shards):
        want = -(-int(left.sum()) // (n_shards - shard))
        while want > 0:
            drawn = np.minimum(rng.multinomial(want, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            want -= int(drawn.sum())
    return counts


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of ``0..n-1`` at ``index``: a four-round Feistel network over the
    next even number of bits, applied again while a value falls outside."""
    half = max(1, (max(1, n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    value, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right = value[todo] >> np.uint64(half), value[todo] & mask
        for r in range(4):
            mixed = (right + np.uint64((key * 4 + r) & 0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xC2B2AE3D27D4EB4F)
            left, right = right, left ^ (mixed >> np.uint64(33) & mask)
        value[todo] = left << np.uint64(half) | right
        todo = value >= np.uint64(n)
    return value.astype(np.int64)


@dataclass
class MixPlan:
    """``streams``: per document its place in its source's word stream, with ``columns`` asked for;
    ``slots``: (key, shard, slot, block) of the output; ``sources``: key, source_size, target."""

    streams: DataFrame
    slots: DataFrame
    sources: DataFrame
    block_words: int


def plan_mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), block_words: int = 128, n_shards: int = 256,
             seed: int = 29, columns: Sequence[str] = ()) -> MixPlan:
    """Lay out the streams and draw the mix.

    Sources in code point order, null last, weigh ``weights``, repeated; the mix
    has as many words as the corpus.  Each source's documents are dealt into
    buckets by a hash of their ids and ordered in them, so a source with most of
    the rows still spans many tasks.  The driver reads a row per source and per
    bucket, the latter bounded by :data:`MAX_BUCKETS` besides one per source.
    """
    spark = docs.sparkSession

    def by_source(rows: list[tuple], schema: str) -> DataFrame:
        """One row per source, broadcast unless there are too many."""
        table = spark.createDataFrame(rows, schema)
        return F.broadcast(table) if len(rows) <= MAX_BUCKETS else table

    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = docs.select("doc_id", source_key("source").alias("key"), size.alias("size"), *columns)
    sizes = saved(sized.select("doc_id", "key", "size"), "sizes")
    stats = {r.key: (r.n, r.words) for r in sizes.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("words")).collect()}
    keys = sorted(stats, key=lambda k: (k == "", k))
    per_bucket = max(100, sum(n for n, _ in stats.values()) // MAX_BUCKETS)
    n_buckets = by_source([(k, -(-stats[k][0] // per_bucket)) for k in keys], "key string, n_buckets bigint")
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), "n_buckets")

    def bucketed(df: DataFrame) -> DataFrame:
        return df.join(n_buckets, "key").withColumn("bucket", place).drop("n_buckets")

    sums = {(r.key, r.bucket): r.words for r in
            bucketed(sizes).groupBy("key", "bucket").agg(F.sum("size").alias("words")).collect()}
    offsets, at = [], {}
    for k, b in sorted(sums):
        offsets.append((k, b, at.get(k, 0)))
        at[k] = at.get(k, 0) + sums[k, b]
    order = Window.partitionBy("key", "bucket").orderBy("doc_id", "size")
    offsets = spark.createDataFrame(offsets, "key string, bucket bigint, offset bigint")
    streams = (bucketed(sized if columns else sizes)
               .withColumn("row", F.row_number().over(order))
               .withColumn("start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
               .join(F.broadcast(offsets), ["key", "bucket"])
               .withColumn("start", F.col("start") + F.col("offset")).drop("bucket", "offset"))

    words = [stats[k][1] for k in keys]
    targets = target_sizes(words, [weights[i % len(weights)] for i in range(len(keys))])
    n_blocks = [-(-w // block_words) for w in words]
    # A source's last block may be short, so a slot holds size / n_blocks words on average.
    wanted = [min(MAX_REPEATS * n, round(n * t / w)) if w else 0 for t, n, w in zip(targets, n_blocks, words)]
    counts = draw_counts(np.array(wanted, np.int64), n_shards, seed)
    first = np.cumsum(counts, axis=0) - counts
    draws = [(k, i, shard, int(first[shard, i]), int(counts[shard, i]), n_blocks[i])
             for i, k in enumerate(keys) for shard in range(n_shards) if counts[shard, i]]

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for r in rows.itertuples(index=False):
                for at in range(0, r.n, 1 << 20):
                    slot = np.arange(r.first + at, r.first + min(r.n, at + (1 << 20)), dtype=np.int64)
                    block = np.empty_like(slot)
                    for epoch in np.unique(slot // r.n_blocks):
                        own = slot // r.n_blocks == epoch
                        block[own] = permuted(slot[own] % r.n_blocks, r.n_blocks, seed + 1009 * r.source + int(epoch))
                    yield pd.DataFrame({"key": r.key, "shard": r.shard, "slot": slot, "block": block})

    draws = spark.createDataFrame(draws, "key string, source int, shard int, first bigint, n bigint, n_blocks bigint")
    slots = draws.mapInPandas(fill, "key string, shard int, slot bigint, block bigint")
    sources = by_source(list(zip(keys, words, targets)), "key string, source_size bigint, target double")
    return MixPlan(streams, slots, sources, block_words)


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): doc_id, ``size`` in words, its source's
    ``source_size`` and ``target``, and ``taken``, the words that the mix takes of it, repeats counted.

    Null texts have size 0.  No document is taken more than three times.
    """
    plan = plan_mix(docs, **options)
    n = plan.block_words
    times = plan.slots.groupBy("key", "block").agg(F.count("*").alias("times"))
    first, last = F.floor(F.col("start") / n), F.floor((F.col("start") + F.col("size") - 1) / n)
    pieces = plan.streams.withColumn("block", F.explode(F.sequence(first, F.greatest(first, last))))
    inside = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * n) - F.greatest("start", F.col("block") * n)
    taken = (pieces.join(times, ["key", "block"], "left").groupBy("doc_id", "key", "start", "row", "size")
             .agg(F.sum(inside * F.coalesce("times", F.lit(0))).alias("taken")))
    return taken.join(plan.sources, "key").select("doc_id", "size", "source_size", "target", "taken")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: ``shard``, ``slot`` (unique within a source), ``source`` and the block's ``text``.

    Words are those of ``docs`` (doc_id, text, source), joined by single blanks;
    documents follow each other in a block, which a source's last block may not fill.
    """
    plan = plan_mix(docs, columns=["text"], **options)
    n = plan.block_words

    @F.pandas_udf("array<struct<block:bigint,start:bigint,text:string>>")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.Series:
        def pieces(text, start):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            edges = [0, *range(n - start % n, len(words), n), len(words)] if words else []
            return [{"block": (start + a) // n, "start": start + a, "text": b" ".join(words[a:b]).decode("utf-8", "replace")}
                    for a, b in zip(edges, edges[1:])]
        return pd.Series([pieces(t, s) for t, s in zip(texts, starts)])

    pieces = plan.streams.select("key", F.explode(cut("text", "start")).alias("p")).select("key", "p.*")
    blocks = (pieces.groupBy("key", "block").agg(F.sort_array(F.collect_list(F.struct("start", "text"))).alias("parts"))
              .select("key", "block", F.array_join("parts.text", " ").alias("text")))
    source = F.when(F.col("key") != "", F.expr("substring(key, 2)"))
    return plan.slots.join(blocks, ["key", "block"]).select("shard", "slot", source.alias("source"), "text")
