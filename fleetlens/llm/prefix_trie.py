"""The trie of conversation prefixes, for sharing the work on turns that conversations have in common.

Most prefixes belong to one conversation.  A count-min sketch of all prefix digests finds
them: it never counts too low, so an estimate of one proves that a prefix, and every longer
one, occurs once.  What follows the first proven prefix of a conversation is given out as it
is.  Only the prefixes up to it are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import prepare, saved

# The sketch has two rows with four cells for each prefix, up to 2 ** LARGEST_WIDTH cells of a
# byte.  Beyond that it proves less, and more prefixes are grouped exactly.
SMALLEST_WIDTH, LARGEST_WIDTH = 12, 24
PIECE = 1 << 12
NO_IDS = hashlib.sha256(b"").hexdigest()
NODE = ["high", "low"]


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth: the prefix's 128-bit digest (``high``, ``low``), the digest
    of the one before it, the last text's bytes and whether the conversation ends there.

    A digest combines the hashes of all turns with their places, so it is a running
    aggregate; texts are hashed before the shuffle.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = turns.select("conv_id", F.lit(1).alias("kind"), "turn", role.alias("role"), F.xxhash64(F.lit(1), role, text).alias("a"),
                           F.xxhash64(F.lit(2), role, text).alias("b"), F.octet_length(text).alias("bytes"))
    nothing = F.lit(0).cast("bigint")
    roots = turns.select("conv_id").union(conversations.select("conv_id")).distinct().select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"),
        nothing.alias("a"), nothing.alias("b"), F.lit(0).alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy("kind", F.asc_nulls_first("turn"), "role", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = content.union(roots).filter("conv_id is not null").withColumn("depth", F.row_number().over(order) - 1)
    digests = placed.select("*", F.bit_xor(F.xxhash64("depth", "a")).over(so_far).alias("high"),
                            F.bit_xor(F.xxhash64("depth", "b")).over(so_far).alias("low"))
    return digests.select("conv_id", F.col("depth").cast("bigint").alias("depth"), "high", "low", F.col("bytes").cast("bigint").alias("bytes"),
                          F.lag("high").over(order).alias("parent_high"), F.lag("low").over(order).alias("parent_low"),
                          F.lead("depth").over(order).isNull().alias("ends"))


def prefix_sketch(prefixes: DataFrame) -> np.ndarray:
    """Count-min sketch of the digests, two rows of cells that stop at two."""
    wanted = 4 * prefixes.count()
    width = 1 << min(max(wanted.bit_length(), SMALLEST_WIDTH), LARGEST_WIDTH)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros((2, width), np.uint8)
        for batch in batches:
            for row, name in enumerate(NODE):
                place, n = np.unique(batch[name].to_numpy() & (width - 1), return_counts=True)
                cells[row, place] = np.minimum(cells[row, place] + np.minimum(n, 2), 2)
        pieces = cells.reshape(-1, PIECE)
        for at in np.array_split(np.flatnonzero(pieces.any(axis=1)), max(1, len(pieces) // 256)):
            yield pd.DataFrame({"piece": at, "cells": [pieces[i].tobytes() for i in at]})

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(PIECE, np.uint8)
        for cells in rows.cells:
            total = np.minimum(total + np.frombuffer(cells, np.uint8), 2)
        return pd.DataFrame({"piece": [key[0]], "cells": [total.tobytes()]})

    schema = "piece bigint, cells binary"
    merged = prefixes.select(*NODE).mapInPandas(count, schema).groupBy("piece").applyInPandas(merge, schema)
    sketch = np.zeros((2 * width // PIECE, PIECE), np.uint8)
    for row in merged.toLocalIterator():
        sketch[row.piece] = np.frombuffer(row.cells, np.uint8)
    return sketch.reshape(2, width)


def screened(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` with ``alone``, the depth of their conversation's first prefix that is proven to occur once."""
    spark = prefixes.sparkSession
    sketch = spark.sparkContext.broadcast(prefix_sketch(prefixes.filter("depth > 0")))

    @F.pandas_udf("boolean")
    def proven(high: pd.Series, low: pd.Series) -> pd.Series:
        cells = sketch.value
        last = cells.shape[1] - 1
        return pd.Series(np.minimum(cells[0, high.to_numpy() & last], cells[1, low.to_numpy() & last]) == 1)

    checked = prefixes.withColumn("once", proven("high", "low"))
    first = F.min(F.when(F.col("once") & (F.col("depth") > 0), F.col("depth"))).over(Window.partitionBy("conv_id"))
    return checked.withColumn("alone", first).drop("once")


def ended_digests(heads: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined ids of the conversations that end at each node.

    Ids are sorted and joined in ranges, so many ids of one node are few rows in the end;
    the last step reads a node's pieces in order and holds one at a time.
    """
    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = batch.astype({"conv_id": str}).assign(first=batch.conv_id).groupby(NODE, sort=False)
            yield runs.agg(first=("first", "first"), ids=("conv_id", ",".join)).reset_index()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for high, low, ids in zip(batch.high, batch.low, batch.ids):
                if node == (high, low):
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = (high, low), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "digest"])
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "digest"])

    ids, pieces = [*NODE, "conv_id"], [*NODE, "first"]
    ranges = heads.filter("ends").select(*ids).repartitionByRange(*ids).sortWithinPartitions(*ids)
    return (ranges.mapInPandas(joined, "high bigint, low bigint, first bigint, ids string")
            .repartition(*NODE).sortWithinPartitions(*pieces).mapInPandas(hashed, "high bigint, low bigint, digest string"))


def shared_nodes(heads: DataFrame) -> DataFrame:
    """The nodes of all ``heads``, grouped exactly.

    A node's smallest member stands for it, and then for all its deeper nodes too.  So a
    subtree's sums are those of its members' own nodes from that depth on, and one
    grouping gives them, however deep the trie is.
    """
    members = heads.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("bytes").alias("bytes"),
                                       F.count("*").alias("n"), F.count_if("ends").alias("n_ended"))
    own = members.select("conv_id", "depth", ((F.col("n") - 1) * F.col("bytes")).alias("saved"),
                         (F.col("n") == F.col("n_ended")).cast("int").alias("leaf"))
    down = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = down.rowsBetween(Window.unboundedPreceding, 0)
    is_alone = F.coalesce(F.col("depth") == F.col("alone"), F.lit(False))
    stands = F.col("saved").isNotNull()
    # The part of a conversation from its first proven prefix on is a chain with one leaf.
    weighed = (heads.join(own, ["conv_id", "depth"], "left")
               .select("*", F.sum(F.coalesce("saved", F.lit(0))).over(below).alias("saved_below"),
                       F.sum(F.when(is_alone, 1).otherwise(F.coalesce("leaf", F.lit(0)))).over(below).alias("leaves_below"),
                       F.when(is_alone, ~F.col("ends")).otherwise(F.coalesce(F.lag(stands).over(down), F.lit(False))).alias("child"),
                       F.coalesce(F.lead(stands).over(down), F.lit(False)).alias("stands_above")))
    first = F.min(F.struct("conv_id", "parent_high", "parent_low", "stands_above"))
    return weighed.groupBy(*NODE).agg(
        first.alias("m"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.count_if("child").alias("n_children"),
        F.sum("leaves_below").alias("n_leaves"), F.sum("saved_below").alias("saved_tokens")).select("*", "m.*").drop("m")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct conversation prefix, the empty one included.

    ``turns`` holds conv_id, turn, role and text; a conversation's turns are ordered by turn
    (null first), then role and a hash of the text, and null roles and texts count as empty.
    ``conversations`` (conv_id) adds ones that may have no turns.  Rows without a conv_id take no
    part.  A repeated row is a turn of its own.

    ``conv_id`` and ``depth`` name a node by its smallest member; ``parent_conv_id`` is its parent's.
    ``n_convs`` counts members and ``n_children`` children; ``n_leaves`` counts leaves and
    ``saved_tokens`` sums ``(n_convs - 1)`` times the bytes of the last text, both over the subtree.
    ``ends_sha256`` is the digest of the members that end at the node.
    """
    prepare(turns.sparkSession)
    conversations = turns.select("conv_id").limit(0) if conversations is None else conversations
    prefixes = saved(screened(saved(conversation_prefixes(turns, conversations), "prefixes")), "screened")
    heads = prefixes.filter("alone is null or depth <= alone")
    tails = prefixes.filter("depth > alone")
    nodes = saved(shared_nodes(heads), "nodes")
    least = prefixes.agg(F.min("conv_id")).first()[0]
    known = (F.when(F.col("depth") == 1, F.lit(least)).when(F.col("stands_above"), F.col("conv_id"))).cast("bigint")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    branching = (F.col("depth") > 1) & ~F.col("stands_above")
    linked = (nodes.filter(~branching).withColumn("parent_conv_id", known).select(*NODE, *columns)
              .union(nodes.filter(branching).join(parents, ["parent_high", "parent_low"]).select(*NODE, *columns)))
    grouped = (linked.join(ended_digests(heads), NODE, "left")
               .select(*columns, F.coalesce("digest", F.lit(NO_IDS)).alias("ends_sha256")))
    one = F.lit(1).cast("bigint")
    return grouped.union(tails.select(
        "conv_id", "depth", "conv_id", one, F.when(F.col("ends"), 0).otherwise(1).cast("bigint"), one, F.lit(0).cast("bigint"),
        F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(NO_IDS)))
