"""Exact top-k search by inner product, with pivot-table elimination.

Every vector's distances to a few pivots are computed once.  By the triangle
inequality, the largest difference between a query's and a candidate's
distances to a pivot bounds their own distance from below, and so their inner
product from above.  Candidates are scored in order of that bound until it
falls below the k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.relational import top_k_per_group

PACK = "ids binary, vectors binary, distances binary"


def scaled(vector, scale: float, width: int) -> np.ndarray | None:
    """``floor(scale * x)`` of each component, zeros up to ``width``; None if the vector is null or
    holds a null or non-finite component."""
    if vector is None:
        return None
    x = np.array([np.nan if c is None else c for c in vector], np.float64)
    if not np.isfinite(x).all():
        return None
    return np.pad(np.floor(scale * x), (0, width - len(x)))


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best_in_shard(query_id: int, query: np.ndarray, to_pivots: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  table: np.ndarray, squares: np.ndarray, k: int, step: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the query's ``k`` best other vectors in one shard, ties to smaller ids."""
    apart = np.abs(table - to_pivots).max(axis=1)
    square = query @ query
    # The last term covers rounding.
    bound = (square + squares - apart ** 2) / 2 + 1e-9 * (square + squares) + 1e-6
    bound[ids == query_id] = -np.inf
    order = np.argsort(-bound, kind="stable")
    best_ids, best = np.empty(0, np.int64), np.empty(0)
    for at in range(0, len(order), step):
        rows = order[at:at + step]
        if bound[rows[0]] == -np.inf or (len(best) == k and bound[rows[0]] < best[-1]):
            break
        rows = rows[bound[rows] > -np.inf]
        best_ids, best = np.append(best_ids, ids[rows]), np.append(best, vectors[rows] @ query)
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
    return best_ids, best


def top_k_inner(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256, n_pivots: int = 24,
                shard_rows: int = 4096, block_rows: int = 2048) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but those of its own id.

    ``vectors`` and ``queries`` hold (vec_id, embedding); components are turned
    into ``floor(scale * x)`` first, and scores are exact while they stay below
    2**53.  Returns query_id, rank (from 1), vec_id and score, ties to smaller
    ids; fewer rows if there are fewer vectors.  Rows with a null id, a null
    vector or a null or non-finite component take no part; shorter vectors count as
    padded with zeros.

    Vectors are packed into shards and queries into blocks of bounded size, and
    each pair of a block and a shard is one piece of work.  Blocks, by far the smaller
    side, are copied to every shard.  The copies are shuffled, never broadcast: Spark
    judges their size without the copying, and all of them would meet in the driver.
    """
    spark = vectors.sparkSession
    usable = vectors.filter("vec_id is not null and embedding is not null").select("vec_id", "embedding")
    asking = queries.filter("vec_id is not null and embedding is not null").select("vec_id", "embedding")
    total, width = usable.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = max(width or 0, asking.agg(F.max(F.size("embedding"))).first()[0] or 0)
    n_shards, n_blocks = -(-total // shard_rows) or 1, -(-asking.count() // block_rows) or 1
    picked = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * n_pivots).collect()
    pivots = [v for r in picked if (v := scaled(r.embedding, scale, width)) is not None][:n_pivots]
    table = spark.sparkContext.broadcast(np.array(pivots).reshape(-1, width) if pivots else np.zeros((1, width)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        own = [(i, v) for i, e in zip(rows.vec_id, rows.embedding) if (v := scaled(e, scale, width)) is not None]
        if not own:
            return pd.DataFrame({"part": [], "ids": [], "vectors": [], "distances": []})
        ids, x = np.array([i for i, _ in own], np.int64), np.stack([v for _, v in own])
        return pd.DataFrame({"part": [rows.part.iloc[0]], "ids": [ids.tobytes()], "vectors": [x.tobytes()],
                             "distances": [distances(x, table.value).tobytes()]})

    def packed(df: DataFrame, parts: int, name: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id", F.lit(parts)), F.lit(parts)).alias("part")
        return (df.select(part, "vec_id", "embedding").groupBy("part")
                .applyInPandas(pack, f"part bigint, {PACK}").withColumnRenamed("part", name))

    shards = packed(usable, n_shards, "shard")
    blocks = packed(asking, n_blocks, "block").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)).cast("array<bigint>")))
    blocks = blocks.select("shard", F.struct("ids", "vectors", "distances").alias("asking"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = len(table.value)
        for batch in batches:
            for r in batch.itertuples(index=False):
                ids, x = np.frombuffer(r.ids, np.int64), np.frombuffer(r.vectors).reshape(-1, width)
                near, squares = np.frombuffer(r.distances).reshape(-1, n), (x ** 2).sum(axis=1)
                q_ids, q = np.frombuffer(r.asking["ids"], np.int64), np.frombuffer(r.asking["vectors"]).reshape(-1, width)
                found = [best_in_shard(i, v, d, ids, x, near, squares, k)
                         for i, v, d in zip(q_ids, q, np.frombuffer(r.asking["distances"]).reshape(-1, n))]
                yield pd.DataFrame({"query_id": np.repeat(q_ids, [len(f) for f, _ in found]),
                                    "vec_id": np.concatenate([f for f, _ in found]),
                                    "score": np.concatenate([s for _, s in found]).astype(np.int64)})

    found = shards.join(blocks.hint("merge"), "shard").select("ids", "vectors", "distances", "asking") \
        .mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    best = top_k_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return best.select("query_id", "rank", "vec_id", "score")
