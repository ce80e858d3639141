"""General relational building blocks: top-k, per-group top-k, global
numbering, de-duplication of repeated rows, pattern filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import star_pattern_to_like


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a map-side top-k (``TakeOrderedAndProject``):
    every task keeps only its best ``k`` rows, and only those are numbered.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; the ``row_number() <= k`` filter plans as a
    group limit that drops losing rows before the shuffle."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def number_within_groups(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                         name: str = "order") -> DataFrame:
    """Number the rows of each ``by`` group 1..n in ``order`` without moving a
    group into one task.

    Rows are range-partitioned on ``by + order`` and checkpointed (so the range
    bounds and partition contents stay fixed); a large group spans several
    partitions.  Each (partition, group) piece's row count gives its offset
    within the group -- a table of one row per piece, numbered by a window per
    group -- and each row's number is its position in its piece plus that
    offset.  ``order`` must be a total order within a group.
    """
    by = list(by)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    spark = df.sparkSession
    from fleetlens.session import checkpoint_root

    checkpoint_root(spark)
    keys = [F.col(c) for c in by] + order_cols
    ranged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())).checkpoint()
    pieces = ranged.groupBy(*by, "_pid").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*by).orderBy("_pid") if by else Window.orderBy("_pid")
    offsets = pieces.select(*by, "_pid", (F.sum("_n").over(before) - F.col("_n")).alias("_offset"))
    if not by:
        # One row per partition: a proven bound, so the table is broadcast.
        offsets = F.broadcast(offsets)
    w = Window.partitionBy("_pid", *by).orderBy(*order_cols)
    return (ranged.join(offsets, [*by, "_pid"])
            .withColumn(name, (F.row_number().over(w) + F.col("_offset")).cast("int"))
            .drop("_pid", "_offset"))


def number_globally(df: DataFrame, order: Sequence[str | Column], name: str = "order") -> DataFrame:
    """Number all rows 1..N in ``order`` without moving them into one task
    (see :func:`number_within_groups`; the whole table is one group)."""
    return number_within_groups(df, [], order, name)


def wildcard_filter(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` matches a ``*`` wildcard pattern, ignoring case; every
    other character, ``_`` and ``%`` included, matches itself."""
    return df.filter(F.col(column).ilike(star_pattern_to_like(pattern)))
