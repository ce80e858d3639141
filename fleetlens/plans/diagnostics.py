"""Resource diagnostics reports: I/O latency per drive, I/O between snapshots,
ring-buffer memory and scheduler events, buffer-pool use."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import diagnostics as diag
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_table


def io_latency_by_drive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, write and overall latency and bytes per operation per instance and
    drive, from each file's latest cumulative counters."""
    return diag.io_latency(read_table(spark, data_dir, "file_stats"), read_table(spark, data_dir, "db_files"))


def io_delta_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and snapshot interval: I/O added since the previous snapshot, with
    per-interval latency; restarts are marked."""
    return diag.io_delta(read_table(spark, data_dir, "file_stats"))


def memory_pressure_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resource-monitor ring-buffer records shredded into typed memory events, once
    per event although collections overlap.

    Malformed records are left out; their number per instance is written to
    ``malformed_counts/`` under ``out_dir``, by default a new folder in the shared
    checkpoint location.
    """
    ring = read_table(spark, data_dir, "ring_buffer").filter(F.col("ring_buffer_type") == diag.RESOURCE_MONITOR)
    counts = diag.malformed_records(ring).filter("n_malformed > 0").select("instance", "n_malformed")
    counts.write.mode("overwrite").parquet(os.path.join(out_dir or scratch_path(spark, "memory-events"), "malformed_counts"))
    return diag.memory_pressure_events(ring)


def scheduler_cpu_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduler-monitor records shredded into process, other and idle CPU per event."""
    return diag.scheduler_cpu_history(read_table(spark, data_dir, "ring_buffer"))


def ring_buffer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and malformed records per instance and ring-buffer type."""
    return diag.malformed_records(read_table(spark, data_dir, "ring_buffer"))


def buffer_pool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached MB per instance and database from buffer descriptors (one row per cached
    page), named through the file list."""
    pages = read_table(spark, data_dir, "buffer_pages").dropDuplicates(["instance", "database_id", "file_id", "page_id"])
    names = (read_table(spark, data_dir, "db_files").groupBy("instance", "database_id")
             .agg(F.min("database_name").alias("database_name")))
    return (diag.buffer_pool_usage(pages).join(names, ["instance", "database_id"], "left")
            .select("instance", "database_id", "database_name", "cached_pages", "cached_mb"))


_LATEST_SQL = """
SELECT instance, database_id, file_id, arg_max(num_of_reads, ts) AS r, arg_max(num_of_writes, ts) AS w,
       arg_max(io_stall_read_ms, ts) AS sr, arg_max(io_stall_write_ms, ts) AS sw, arg_max(io_stall, ts) AS st,
       arg_max(num_of_bytes_read, ts) AS br, arg_max(num_of_bytes_written, ts) AS bw
FROM file_stats GROUP BY ALL"""

IO_LATENCY_BY_DRIVE_SQL = f"""
WITH l AS ({_LATEST_SQL}),
f AS (SELECT DISTINCT ON (instance, database_id, file_id) instance, database_id, file_id,
             substr(physical_name, 1, 2) AS drive FROM db_files),
s AS (SELECT l.instance, f.drive, sum(r) AS r, sum(w) AS w, sum(sr) AS sr, sum(sw) AS sw, sum(st) AS st,
             sum(br) AS br, sum(bw) AS bw
      FROM l JOIN f USING (instance, database_id, file_id) GROUP BY ALL)
SELECT instance, drive,
       CASE WHEN r = 0 THEN 0 ELSE sr // r END AS read_latency_ms,
       CASE WHEN sw = 0 THEN 0 WHEN w = 0 THEN NULL ELSE sw // w END AS write_latency_ms,
       CASE WHEN r + w = 0 THEN 0 ELSE st // (r + w) END AS overall_latency_ms,
       CASE WHEN r = 0 THEN 0 ELSE br // r END AS bytes_per_read,
       CASE WHEN sw = 0 THEN 0 WHEN w = 0 THEN NULL ELSE bw // w END AS bytes_per_write,
       CASE WHEN r + w = 0 THEN 0 ELSE (br + bw) // (r + w) END AS bytes_per_transfer
FROM s
"""

IO_DELTA_BY_FILE_SQL = """
WITH s AS (SELECT DISTINCT ON (instance, database_id, file_id, ts) * FROM file_stats),
p AS (SELECT *, lag(ts) OVER w AS prev_ts, lag(num_of_reads) OVER w AS pr, lag(num_of_writes) OVER w AS pw,
             lag(io_stall_read_ms) OVER w AS psr, lag(io_stall_write_ms) OVER w AS psw, lag(io_stall) OVER w AS pst,
             lag(num_of_bytes_read) OVER w AS pbr, lag(num_of_bytes_written) OVER w AS pbw
      FROM s WINDOW w AS (PARTITION BY instance, database_id, file_id ORDER BY ts)),
d AS (SELECT *, (num_of_reads < pr OR num_of_writes < pw OR io_stall_read_ms < psr OR io_stall_write_ms < psw
                 OR io_stall < pst OR num_of_bytes_read < pbr OR num_of_bytes_written < pbw) AS reset
      FROM p WHERE prev_ts IS NOT NULL)
SELECT instance, database_id, file_id, ts, prev_ts,
       CASE WHEN reset THEN NULL ELSE num_of_reads - pr END AS d_reads,
       CASE WHEN reset THEN NULL ELSE num_of_writes - pw END AS d_writes,
       CASE WHEN reset THEN NULL ELSE io_stall_read_ms - psr END AS d_stall_read_ms,
       CASE WHEN reset THEN NULL ELSE io_stall_write_ms - psw END AS d_stall_write_ms,
       CASE WHEN reset OR num_of_reads - pr = 0 THEN NULL ELSE (io_stall_read_ms - psr) / (num_of_reads - pr) END
         AS read_latency_ms,
       CASE WHEN reset OR num_of_writes - pw = 0 THEN NULL ELSE (io_stall_write_ms - psw) / (num_of_writes - pw) END
         AS write_latency_ms,
       reset
FROM d
"""

BUFFER_POOL_USAGE_SQL = """
WITH p AS (SELECT instance, database_id, count(*) AS cached_pages
           FROM (SELECT DISTINCT instance, database_id, file_id, page_id FROM buffer_pages) GROUP BY ALL),
n AS (SELECT instance, database_id, min(database_name) AS database_name FROM db_files GROUP BY ALL)
SELECT p.instance, p.database_id, n.database_name, p.cached_pages, p.cached_pages * 8 // 1024 AS cached_mb
FROM p LEFT JOIN n USING (instance, database_id)
"""
