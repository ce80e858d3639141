"""Table versions: differential exports, point-in-time rebuilds and tag batches.

Updates never modify a table in place; they produce the next version as a
new DataFrame (to be written to a new location).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from fleetlens.functions.columns import utc_ts


# Buckets that a saved version is cut into.  Only their digests, one small row each, are compared as a whole.
N_BUCKETS = 256
BUCKET = "key_bucket"


def _row_hash(schema: StructType, seed: int) -> Column:
    """Hash of a row that tells nulls from missing places, which plain hashes pass over."""
    parts = [F.lit(seed)]
    for field in schema:
        value = F.col(field.name)
        if isinstance(field.dataType, MapType):
            value = F.array_sort(F.map_entries(value))
        nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        parts += [value, F.to_json(F.struct(value), {"ignoreNullFields": "false"}) if nested else value.isNull()]
    return F.xxhash64(*parts)


def save_version(df: DataFrame, path: str, keys: Sequence[str], n_buckets: int = N_BUCKETS) -> None:
    """Write a version of a table in buckets of its keys (``rows/``), with a digest of each (``digests/``).

    A digest holds the number of rows and the sums of two row hashes, so it does not depend on their
    order, and repeated rows count.  Large buckets are written by several tasks.
    """
    filed = df.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int"))
    filed.hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(f"{path}/rows")
    (df.sparkSession.read.schema(filed.schema).parquet(f"{path}/rows").groupBy(BUCKET)
     .agg(F.count("*").alias("n"), *[F.sum(_row_hash(df.schema, seed).cast("decimal(38,0)")).alias(f"h{seed}") for seed in (1, 2)])
     .coalesce(1).write.parquet(f"{path}/digests"))


def changed_buckets(spark: SparkSession, base: str, current: str) -> list[int]:
    """Buckets of two saved versions whose rows differ; reads their digests only."""
    old, new = (spark.read.parquet(f"{p}/digests") for p in (base, current))
    same = old.join(new, old.columns, "left_semi").select(BUCKET)
    every = old.select(BUCKET).union(new.select(BUCKET)).distinct()
    return sorted(r[0] for r in every.join(same, BUCKET, "left_anti").collect())


def version_diff(spark: SparkSession, base: str, current: str, keys: Sequence[str]) -> DataFrame:
    """:func:`table_diff` of two versions written by :func:`save_version` with the same keys and
    number of buckets; only the buckets that differ are read and joined."""
    changed = F.col(BUCKET).isin(changed_buckets(spark, base, current))
    old, new = (spark.read.parquet(f"{p}/rows").filter(changed).drop(BUCKET) for p in (base, current))
    return table_diff(old, new, keys)


def table_diff(base: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows inserted, changed or deleted in ``current`` relative to ``base``.

    A full outer join on the (null-safe) keys; a row changed when any non-key
    column differs (null-safe).  Returns ``op`` (I, U or D) and the current
    row (the base row for deletes).
    """
    keys = list(keys)
    values = [c for c in current.columns if c not in keys]
    # Marker columns tell which side a row came from, even when a key is null.
    bb = base.select(*[F.col(x).alias("b_" + x) for x in base.columns], F.lit(True).alias("b__in_base"))
    cc = current.select(*[F.col(x).alias("c_" + x) for x in current.columns], F.lit(True).alias("c__in_cur"))
    on = None
    for k in keys:
        cond = F.col("b_" + k).eqNullSafe(F.col("c_" + k))
        on = cond if on is None else on & cond
    j = bb.join(cc, on, "full_outer")
    in_base = F.coalesce(F.col("b__in_base"), F.lit(False))
    in_cur = F.coalesce(F.col("c__in_cur"), F.lit(False))
    changed = F.lit(False)
    for v in values:
        changed = changed | ~F.col("b_" + v).eqNullSafe(F.col("c_" + v))
    op = F.when(in_cur & ~in_base, F.lit("I")).when(in_base & ~in_cur, F.lit("D")).when(changed, F.lit("U"))
    pick = [F.when(in_cur, F.col("c_" + x)).otherwise(F.col("b_" + x)).alias(x) for x in current.columns]
    return j.select(op.alias("op"), *pick).filter(F.col("op").isNotNull())


def table_as_of(base: DataFrame, changes: DataFrame, keys: Sequence[str], as_of: str,
                change_ts: str = "change_ts", op: str = "op") -> DataFrame:
    """Rebuild a table at ``as_of`` from a base snapshot and its change log.

    The change log holds rows with ``op`` (I, U or D) and ``change_ts``; per
    key the last change at or before ``as_of`` wins (``max_by``, combined
    map-side), deletes remove the key, and keys without changes keep their
    base row.
    """
    keys = list(keys)
    cols = base.columns
    t = utc_ts(as_of)
    last = (changes.filter(F.col(change_ts) <= t)
            .groupBy(*keys).agg(F.max_by(F.struct(op, *[c for c in cols if c not in keys]), F.col(change_ts))
                                .alias("_last")))
    untouched = base.join(last.select(*keys), keys, "left_anti")
    applied = (last.filter(F.col("_last." + op) != "D")
               .select(*keys, *[F.col("_last." + c).alias(c) for c in cols if c not in keys]))
    return untouched.select(*cols).unionByName(applied.select(*cols))


def tags_long(volumes: DataFrame) -> DataFrame:
    """Volume tags as one row per resource, namespace and key (null or empty lists give none)."""
    return (volumes.select(F.col("id").alias("resource_id"), F.explode_outer("tags").alias("t"))
            .filter(F.col("t").isNotNull())
            .select("resource_id", "t.namespace", "t.key", "t.value"))


def apply_tags(tags: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of tag ``set`` / ``remove`` operations; the last write per
    resource, namespace and key wins (by ``seq``)."""
    k = ["resource_id", "namespace", "key"]
    last = changes.groupBy(*k).agg(F.max_by(F.struct("action", "value"), "seq").alias("_last"))
    kept = tags.join(last.select(*k), k, "left_anti")
    sets = last.filter(F.col("_last.action") == "set").select(*k, F.col("_last.value").alias("value"))
    return kept.select(*k, "value").unionByName(sets)
