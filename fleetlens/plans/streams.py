"""Streaming reports: each runs its stream over the fleet table files available
under ``data_dir`` and returns the stream's final output table.

Outputs and checkpoints go under ``out_dir`` (by default a new folder in the
shared checkpoint location); running again with the same ``out_dir``
resumes from the checkpoint and writes no row twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans.ingest import VALID
from fleetlens.plans.metrics import clean_samples_sql
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_table
from fleetlens.streaming import jobs


def _dirs(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    out = out_dir or scratch_path(spark, name)
    return os.path.join(out, "data"), os.path.join(out, "checkpoint")


# Part files that a micro-batch reads at most, so that the first one does not hold the whole backlog.
MAX_FILES = 1000


def _source(spark: SparkSession, data_dir: str, table: str, max_files: int = MAX_FILES) -> DataFrame:
    return jobs.read_stream(spark, data_dir, table, max_files, file_glob=f"{table}.parquet")


def samples_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream samples into the clean day-partitioned table, one reading per series and
    time; bad rows go to a side table, and late ones are listed in one."""
    data, ckpt = _dirs(spark, "samples-stream-ingest", out_dir)
    return jobs.stream_ingest(spark, _source(spark, data_dir, "samples"), data, ckpt, valid=VALID)


def stream_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming CPU rollups per instance in tumbling 5-minute and sliding 15-minute
    windows, published once the watermark passes and complete at the end."""
    data, ckpt = _dirs(spark, "stream-rollup", out_dir)
    return jobs.stream_rollup(spark, _source(spark, data_dir, "samples"), data, ckpt, valid=VALID)


def stream_counter_rate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming per-second counter rates with the previous reading kept as state."""
    data, ckpt = _dirs(spark, "stream-counter-rate", out_dir)
    return jobs.stream_counter_rate(spark, _source(spark, data_dir, "samples"), read_table(spark, data_dir, "samples"),
                                    data, ckpt, VALID)


def stream_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming refit of each CPU series at every micro-batch; current gauges."""
    data, ckpt = _dirs(spark, "stream-forecast", out_dir)
    return jobs.stream_forecast(spark, _source(spark, data_dir, "samples"), data, ckpt, valid=VALID)


def stream_replica_latency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming replica latency rows, each snapshot row written once."""
    data, ckpt = _dirs(spark, "stream-replica-latency", out_dir)
    return jobs.stream_replica_latency(spark, _source(spark, data_dir, "replica_states"),
                                       read_table(spark, data_dir, "replicas"), data, ckpt)


STREAM_ROLLUP_SQL = f"""
WITH clean AS ({clean_samples_sql("metric = 'db_cpu_process_percent'")}),
b AS (SELECT instance, value, epoch_us(ts) // 300000000 AS k FROM clean),
t AS (SELECT 'tumbling_5m' AS size, k AS ks, 300 AS width, instance, value FROM b
      UNION ALL SELECT 'sliding_15m', k - j, 900, instance, value FROM b, range(0, 3) r(j))
SELECT size, to_timestamp(ks * 300) AS window_start, to_timestamp(ks * 300 + width) AS window_end, instance,
       avg(value) AS avg_cpu, count(*) AS n
FROM t GROUP BY size, ks, width, instance
"""


def stream_memory_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming memory-pressure events, each written once despite overlapping collections."""
    data, ckpt = _dirs(spark, "stream-memory-events", out_dir)
    return jobs.stream_memory_events(spark, _source(spark, data_dir, "ring_buffer"), data, ckpt)
