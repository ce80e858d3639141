"""Ingest of raw scraped samples into the clean, day-partitioned samples table.

Validation sends unusable rows (empty names, clock errors) to a quarantine
table with the reason; rows with a null, NaN or infinite value are dropped and
counted; one reading remains per series and timestamp (the largest value when
readings conflict).  A run merges its rows into the days they belong to, so late
rows join what earlier runs accepted, and re-running on the same input -- or on
input with repeated rows -- leaves the same table.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import is_finite, utc_date
from fleetlens.operators.timeseries import Span, bad_row_reason, by_day, clean_samples, spread_readings
from fleetlens.session import scratch_path

CLEAN_COLUMNS = ["metric", "instance", "series", "labels", "ts", "value", "day"]

CLEAN_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()), T.StructField("instance", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ts", T.TimestampType()), T.StructField("value", T.DoubleType()),
    T.StructField("day", T.DateType()),
])


@dataclass
class IngestPaths:
    """Where one ingest writes: the clean table, the quarantine and the run counts."""
    clean: str
    quarantine: str
    counts: str


def clean_for_table(samples: DataFrame, valid: Span) -> DataFrame:
    """The rows of the clean table, with the ``day`` partition column (UTC date)."""
    clean = clean_samples(samples, chunk=by_day, valid=valid)
    return clean.withColumnRenamed("chunk", "day").select(*CLEAN_COLUMNS)


def quarantine_rows(samples: DataFrame, valid: Span) -> DataFrame:
    """Unusable raw rows with the reason they were rejected."""
    reason = bad_row_reason(valid)
    return samples.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def ingest_counts(samples: DataFrame, valid: Span) -> DataFrame:
    """Per metric: raw rows, quarantined rows and dropped null / NaN / infinite values."""
    bad = bad_row_reason(valid).isNotNull()
    return samples.groupBy("metric").agg(
        F.count("*").alias("n_raw"), F.count_if(bad).alias("n_quarantined"),
        F.count_if(~bad & F.col("value").isNull()).alias("n_null"),
        F.count_if(~bad & F.isnan("value")).alias("n_nan"),
        F.count_if(~bad & ~is_finite("value") & F.col("value").isNotNull() & ~F.isnan("value")).alias("n_infinite"))


def write_clean(clean: DataFrame, path: str) -> None:
    """Write the clean rows partitioned by day, replacing only the days present.

    The rows keep the (series, day) hash partitioning of the clean step, so
    every task writes its share of each day in parallel (no single task ever
    holds a whole day); within a file rows are clustered by series so that
    readers of one series or time range skip most row groups.
    """
    (clean.sortWithinPartitions("day", "metric", "instance", "series", "ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def with_earlier_rows(samples: DataFrame, path: str, valid: Span) -> DataFrame:
    """``samples`` with what earlier runs accepted for the same days, read from the clean table at ``path``."""
    spark = samples.sparkSession
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path):
        return samples
    valid = samples.filter(bad_row_reason(valid).isNull())
    days = [r.day for r in valid.select(utc_date("ts").alias("day")).distinct().collect()]
    columns = ["metric", "instance", "labels", "ts", "value"]
    return samples.select(columns).union(read_clean(spark, path).filter(F.col("day").isin(days)).select(columns))


def ingest_samples(samples: DataFrame, paths: IngestPaths, valid: Span) -> DataFrame:
    """Run the ingest: quarantine, counts and clean table; returns the clean table as written.

    The merged days are written to a new folder first and replace the old ones
    from there.  Quarantine and counts keep a partition ``run`` for each
    different input, named by its counts and times.
    """
    spark = samples.sparkSession
    times = samples.groupBy("metric").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    counts = ingest_counts(samples, valid)
    state = sorted(map(str, counts.join(times, counts["metric"].eqNullSafe(times["metric"])).collect()))
    run = hashlib.sha256("\n".join(state).encode()).hexdigest()[:16]
    for found, path in ((quarantine_rows(samples, valid), paths.quarantine), (counts, paths.counts)):
        found.write.mode("overwrite").parquet(f"{path}/run={run}")
    staged = scratch_path(spark, "samples-staged")
    merged = with_earlier_rows(samples, paths.clean, valid)
    write_clean(clean_for_table(merged, valid), staged)
    ready = read_clean(spark, staged)
    write_clean(spread_readings(ready, ["metric", "instance", "series", "day"], ready.count()), paths.clean)
    return read_clean(spark, paths.clean)


def read_clean(spark, path: str) -> DataFrame:
    """Read the clean samples table back with its declared schema."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


__all__ = ["CLEAN_COLUMNS", "CLEAN_SCHEMA", "IngestPaths", "clean_for_table", "ingest_counts", "ingest_samples",
           "quarantine_rows", "read_clean", "write_clean"]
