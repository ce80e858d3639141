"""Table-level statistics and data-quality checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import label_entries, utc_date, utc_ts
from fleetlens.operators.timeseries import spread_readings
from fleetlens.session import path_exists


def inequality_pair_sum(df: DataFrame, value: str) -> DataFrame:
    """``sum(x + y)`` and the count over all pairs of rows with ``x < y``.

    Computed without forming pairs.  Every pair of rows with different values
    is ordered exactly one way, so with N rows, value sum S and c_v rows of
    each value v::

        pair_sum = (N - 1) * S - sum_v v * c_v * (c_v - 1)
        n_pairs  = N (N - 1) / 2 - sum_v c_v (c_v - 1) / 2

    One aggregation per distinct value (combined map-side), then one global
    aggregate of those partials -- linear in the rows, no theta join.
    """
    dec = "decimal(38,0)"
    per_value = (df.filter(F.col(value).isNotNull())
                 .groupBy(F.col(value).cast(dec).alias("v"))
                 .agg(F.count("*").cast(dec).alias("c")))
    tot = per_value.agg(F.sum("c").alias("n"), F.sum(F.col("v") * F.col("c")).alias("s"),
                        F.sum(F.col("v") * F.col("c") * (F.col("c") - 1)).alias("same_sum"),
                        F.sum(F.col("c") * (F.col("c") - 1)).alias("same_pairs2"))
    n = F.coalesce(F.col("n"), F.lit(0).cast(dec))
    return tot.select(
        F.coalesce((n - 1) * F.col("s") - F.col("same_sum"), F.lit(0).cast(dec)).cast(dec).alias("pair_sum"),
        F.coalesce(((n * (n - 1)) - F.col("same_pairs2")) / 2, F.lit(0).cast(dec)).cast(dec).alias("n_pairs"))


def column_statistics(df: DataFrame, columns: Sequence[str], fraction: float | None = None,
                      seed: int = 7) -> DataFrame:
    """Rows, nulls, distinct non-null values, minimum and maximum of each column.

    The columns are unpivoted to ``(column, value)``, counted per distinct
    value (spread over tasks by value), then summarised per column -- no
    multi-distinct expansion of every row.  With ``fraction`` the statistics
    describe a Bernoulli sample of the rows (a sampled statistics update);
    by default every row counts.
    """
    if fraction is not None and fraction < 1.0:
        df = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("value"))
                                         for c in columns])).alias("kv")).select("kv.*")
    per_value = long.groupBy("column", "value").agg(F.count("*").alias("c"))
    return per_value.groupBy("column").agg(
        F.sum("c").alias("n"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("c"))), F.lit(0)).alias("n_null"),
        F.count("value").alias("n_distinct"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))


# Registers (as a power of two) of the distinct-count sketches, and the accuracy parameter of the quantile ones.
DISTINCT_LG_K = 14
QUANTILE_K = 400
SKETCH_SCHEMA = ("column string, n bigint, n_null bigint, min_value bigint, max_value bigint, distinct_sketch binary, "
                 "quantile_sketch binary")


def column_sketches(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Mergeable statistics of each column per group of ``by``: rows, nulls, extremes, and sketches of
    the distinct values and the quantiles (null if the column has no value)."""
    value = F.col("value")
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("value")) for c in columns])
    return df.select(*by, F.inline(pairs)).groupBy(*by, "column").agg(
        F.count("*").alias("n"), F.count_if(value.isNull()).alias("n_null"), F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.when(F.count(value) > 0, F.hll_sketch_agg(value, F.lit(DISTINCT_LG_K))).alias("distinct_sketch"),
        F.when(F.count(value) > 0, F.kll_sketch_agg_bigint(value, F.lit(QUANTILE_K))).alias("quantile_sketch"))


def update_column_sketches(df: DataFrame, columns: Sequence[str], path: str, since: dt.date | None = None) -> DataFrame:
    """Bring the table of :func:`column_sketches` per UTC day of ``ts`` under ``path`` up to date and return it.

    Rows are read from ``since`` on; by default from the last day that the table has, as that day may
    have grown.  Name an earlier day if rows came late.  Days are replaced as a whole, so a call that
    breaks off is made good by the next.  Rows without a time are in no day.
    """
    spark, schema = df.sparkSession, SKETCH_SCHEMA + ", day date"
    if since is None and path_exists(spark, path):
        since = spark.read.schema(schema).parquet(path).agg(F.max("day")).first()[0]
    new = df.filter(F.col("ts").isNotNull() if since is None else F.col("ts") >= utc_ts(f"{since} 00:00:00"))
    (column_sketches(new.withColumn("day", utc_date(F.col("ts"))), columns, ["day"]).repartition("day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return spark.read.schema(schema).parquet(path)


def merged_statistics(sketches: DataFrame) -> DataFrame:
    """Statistics of each column over all groups of :func:`column_sketches`: exact counts and extremes,
    estimated distinct values and quantiles."""
    merged = sketches.groupBy("column").agg(
        F.sum("n").alias("n"), F.sum("n_null").alias("n_null"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"), F.hll_union_agg("distinct_sketch").alias("d"),
        F.kll_merge_agg_bigint("quantile_sketch").alias("q"))
    filled = F.col("n") > F.col("n_null")
    quantiles = [F.when(filled, F.kll_sketch_get_quantile_bigint("q", F.lit(p))).alias(name)
                 for name, p in (("median", 0.5), ("p95", 0.95), ("p99", 0.99))]
    return merged.select("column", "n", "n_null", F.when(filled, F.hll_sketch_estimate("d")).otherwise(0).alias("n_distinct"),
                         "min_value", "max_value", *quantiles)


def sample_integrity(samples: DataFrame) -> DataFrame:
    """Data-quality problems of the samples table per metric: repeated rows,
    conflicting readings, null and NaN values, out-of-domain values and label
    values with leading or trailing blanks."""
    # One shuffle on (label entries, day); both per-reading aggregations below group by
    # supersets of those keys and run inside it.  The day splits hot series.
    keyed = samples.withColumn("entries", label_entries("labels")).withColumn("day", utc_date(F.col("ts")))
    keyed = spread_readings(keyed, ["metric", "instance", "entries", "day"], samples.count())
    v = F.col("value")
    finite = v.isNotNull() & ~F.isnan(v)
    bad_domain = finite & ((v < 0) | (F.col("metric").endswith("_percent") & (v > 100)))
    blank = F.exists(F.map_values("labels"), lambda x: x != F.trim(x))
    # NaN equals NaN in Spark grouping, so a repeated NaN row is a repeat, as any other copy.
    per_row = (keyed.groupBy("metric", "instance", "entries", "day", "ts", "value")
               .agg(F.count("*").alias("copies"), F.max(F.when(blank, 1).otherwise(0)).alias("blank")))
    per_key = (per_row.groupBy("metric", "instance", "entries", "day", "ts")
               .agg(F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows"),
                    F.count_if(finite).alias("distinct_finite"),
                    F.sum(F.when(v.isNull(), F.col("copies")).otherwise(0)).alias("n_null"),
                    F.sum(F.when(F.isnan(v), F.col("copies")).otherwise(0)).alias("n_nan"),
                    F.sum(F.when(bad_domain, F.col("copies")).otherwise(0)).alias("n_bad_domain"),
                    F.sum(F.when(F.col("blank") == 1, F.col("copies")).otherwise(0)).alias("n_blank_labels"),
                    F.count_if(v.isNotNull()).alias("distinct_non_null")))
    return per_key.groupBy("metric").agg(
        F.sum("rows").alias("n_rows"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("n_repeats"),
        F.count_if(F.col("distinct_non_null") > 1).alias("n_conflicts"),
        F.sum("n_null").alias("n_null"), F.sum("n_nan").alias("n_nan"),
        F.sum("n_bad_domain").alias("n_bad_domain"), F.sum("n_blank_labels").alias("n_blank_labels"))
