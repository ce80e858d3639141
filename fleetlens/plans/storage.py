"""Storage-array reports: capacity, top-k volumes, hot volumes, tags, snapshots,
per-host rollups, latency quantiles and table statistics of volume performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.columns import star_pattern_to_like
from fleetlens.operators import quality, storage
from fleetlens.operators.relational import number_globally, wildcard_filter
from fleetlens.plans.ingest import VALID
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_table

AS_OF = "2026-02-09 00:00:00"
HOT_WINDOW = ("2026-02-06 00:00:00", "2026-02-07 00:00:00")
PERF_NUMERIC = ["reads_per_sec", "writes_per_sec", "bytes_per_read", "bytes_per_write", "read_bytes_per_sec",
                "write_bytes_per_sec", "usec_per_read_op", "usec_per_write_op"]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def volume_capacity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume inventory flattened: space fields beside each volume, sizes in GiB, used share."""
    return storage.capacity_report(_t(spark, data_dir, "volumes"))


def top_volumes_by_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten live volumes that use the most physical space."""
    return storage.top_by_space(_t(spark, data_dir, "volumes"), 10)


def hot_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten volume and half-hour pairs by total IOPS on one day, for volumes
    whose name contains ``sqln``."""
    return storage.hot_resources(_t(spark, data_dir, "volume_perf"), *HOT_WINDOW, 1800, 10,
                                 name_like=star_pattern_to_like("*sqln*"))


def volume_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volumes whose name matches ``*LOG0*`` ignoring case (``_`` and ``%`` literal)."""
    return wildcard_filter(_t(spark, data_dir, "volumes"), "name", "*LOG0*").select("id", "name")


def tagged_volume_perf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance rows of the volumes tagged ``dba`` / ``tier`` = ``gold``."""
    return storage.tagged_perf(_t(spark, data_dir, "volumes"), _t(spark, data_dir, "volume_perf"),
                               "dba", "tier", "gold").select(
        "id", "name", "ts", "reads_per_sec", "writes_per_sec", "usec_per_read_op", "usec_per_write_op")


def old_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live snapshots older than 14 days at the end of the week, numbered oldest first."""
    cands = storage.old_snapshot_candidates(_t(spark, data_dir, "snapshots"), AS_OF, 14)
    return number_globally(cands, ["created", "id"], "order").select(
        "id", "name", "source_name", "created", "age_days", "order")


def low_reduction_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volumes with data reduction of 4.0 or less and their snapshot counts."""
    return storage.low_reduction(_t(spark, data_dir, "volumes"), _t(spark, data_dir, "snapshots"), 4.0)


def top_volumes_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's three volumes with the highest mean read rate over the week."""
    return storage.top_volumes_per_host(_t(spark, data_dir, "volume_perf"), 3)


def host_iops_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and half hour: the sum of its volumes' mean reads, writes and bytes per second."""
    return storage.host_rollup(_t(spark, data_dir, "volume_perf"), 1800)


def volume_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile read latency per volume and hour."""
    return storage.latency_quantiles(_t(spark, data_dir, "volume_perf"), 3600)


def inequality_pair_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of ``a + b`` and the count over all row pairs of volume performance with
    read rates ``a < b``."""
    return quality.inequality_pair_sum(_t(spark, data_dir, "volume_perf"), "reads_per_sec")


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, distinct values, minimum and maximum of every numeric column of
    volume performance."""
    return quality.column_statistics(_t(spark, data_dir, "volume_perf"), PERF_NUMERIC)


def column_statistics_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statistics of every numeric column of volume performance from sketches kept per day:
    exact counts and extremes, estimated distinct values, median and upper quantiles.

    With an ``out_dir`` of an earlier call, only the days since then are read."""
    out = out_dir or scratch_path(spark, "column-sketches")
    return quality.merged_statistics(quality.update_column_sketches(_t(spark, data_dir, "volume_perf"), PERF_NUMERIC, out))


_PERF = "(SELECT DISTINCT ON (id, ts) * FROM volume_perf)"
_HOST = "CASE WHEN contains(name, '-') THEN regexp_extract(name, '^(.*)-[^-]*$', 1) ELSE name END"

VOLUME_CAPACITY_REPORT_SQL = """
SELECT id, name, destroyed, provisioned / 1073741824.0 AS provisioned_gib,
       space.total_physical / 1073741824.0 AS total_physical_gib, space.data_reduction AS data_reduction,
       space.snapshots / 1073741824.0 AS snapshots_gib,
       CASE WHEN provisioned = 0 OR provisioned IS NULL THEN NULL ELSE space.total_physical / provisioned END
         AS used_share,
       coalesce(len(tags), 0) AS n_tags
FROM volumes
"""

TOP_VOLUMES_BY_SPACE_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY space.total_physical DESC NULLS LAST, id) AS rank, id, name,
                      space.total_physical AS total_physical
               FROM volumes WHERE NOT destroyed) WHERE rank <= 10
"""

HOT_VOLUMES_SQL = f"""
WITH p AS (SELECT * FROM {_PERF} WHERE ts > TIMESTAMPTZ '2026-02-06 00:00:00+00'
                                     AND ts <= TIMESTAMPTZ '2026-02-07 00:00:00+00' AND name ILIKE '%sqln%'),
b AS (SELECT id, to_timestamp((epoch_us(ts) // 1800000000) * 1800) AS bucket_start, max(name) AS name,
             avg(reads_per_sec) AS avg_reads, avg(writes_per_sec) AS avg_writes FROM p GROUP BY ALL)
SELECT * FROM (SELECT row_number() OVER (ORDER BY avg_reads + avg_writes DESC, id, bucket_start) AS rank,
                      id, name, bucket_start, avg_reads, avg_writes, avg_reads + avg_writes AS iops FROM b)
WHERE rank <= 10
"""

VOLUME_NAME_SEARCH_SQL = "SELECT id, name FROM volumes WHERE name ILIKE '%LOG0%'"

TAGGED_VOLUME_PERF_SQL = f"""
SELECT id, name, ts, reads_per_sec, writes_per_sec, usec_per_read_op, usec_per_write_op FROM {_PERF}
WHERE id IN (SELECT id FROM volumes
             WHERE len(list_filter(tags, lambda t: t.namespace = 'dba' AND t.key = 'tier'
                                   AND lower(trim(t.value)) = 'gold')) > 0)
"""

OLD_SNAPSHOTS_SQL = """
SELECT id, name, source_name, created,
       floor((epoch_us(TIMESTAMPTZ '2026-02-09 00:00:00+00') - epoch_us(created)) / 86400000000.0)::INT AS age_days,
       row_number() OVER (ORDER BY created, id) AS "order"
FROM snapshots WHERE NOT destroyed AND created < TIMESTAMPTZ '2026-01-26 00:00:00+00'
"""

LOW_REDUCTION_VOLUMES_SQL = """
SELECT v.id, v.name, v.space.data_reduction AS data_reduction,
       count(s.id) AS n_snapshots, count(s.id) FILTER (WHERE s.suffix LIKE 'auto-%') AS n_auto
FROM volumes v LEFT JOIN snapshots s ON s.source_name = v.name AND NOT s.destroyed
WHERE v.space.data_reduction IS NOT NULL AND v.space.data_reduction <= 4.0
GROUP BY v.id, v.name, v.space.data_reduction
"""

TOP_VOLUMES_PER_HOST_SQL = f"""
WITH a AS (SELECT id, max(name) AS name, avg(reads_per_sec) AS avg_reads FROM {_PERF} GROUP BY id),
r AS (SELECT {_HOST} AS host, row_number() OVER (PARTITION BY {_HOST} ORDER BY avg_reads DESC, id) AS rank,
             id, name, avg_reads FROM a)
SELECT * FROM r WHERE rank <= 3
"""

HOST_IOPS_ROLLUP_SQL = f"""
WITH b AS (SELECT id, to_timestamp((epoch_us(ts) // 1800000000) * 1800) AS bucket_start, max(name) AS name,
                  avg(reads_per_sec) AS r, avg(writes_per_sec) AS w, avg(read_bytes_per_sec) AS rb,
                  avg(write_bytes_per_sec) AS wb
           FROM {_PERF} GROUP BY ALL)
SELECT {_HOST} AS host, bucket_start, sum(r) AS reads_per_sec, sum(w) AS writes_per_sec,
       sum(rb) AS read_bytes_per_sec, sum(wb) AS write_bytes_per_sec
FROM b GROUP BY ALL
"""

INEQUALITY_PAIR_SUM_SQL = """
SELECT sum(x.reads_per_sec + y.reads_per_sec)::DECIMAL(38,0) AS pair_sum, count(*)::DECIMAL(38,0) AS n_pairs
FROM volume_perf x JOIN volume_perf y ON x.reads_per_sec < y.reads_per_sec
"""

COLUMN_STATISTICS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) AS n, count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct, "
    f"min({c}) AS min_value, max({c}) AS max_value FROM volume_perf" for c in PERF_NUMERIC)



# Suffix of the volume groups of a server with many volumes.
VOLUME_GROUP = "-p[0-9]+$"


def volume_latency_vs_cpu(spark: SparkSession, data_dir: str, tolerance_seconds: int = 900) -> DataFrame:
    """Each volume performance reading with its host's latest CPU reading at or
    before it (within fifteen minutes): storage latency next to database CPU load.

    An instance belongs to the server in its ``host`` label, and so do the
    numbered volume groups of a large server.
    """
    from fleetlens.functions.columns import label
    from fleetlens.operators import timeseries as ts_ops
    from pyspark.sql import functions as F

    perf = storage.distinct_perf(_t(spark, data_dir, "volume_perf")).select(
        "id", "name", "ts", "usec_per_read_op", "usec_per_write_op",
        F.regexp_replace(storage.host_of("name"), VOLUME_GROUP, "").alias("host"))
    cpu = (ts_ops.clean_samples(_t(spark, data_dir, "samples"), ["db_cpu_process_percent"], valid=VALID)
           .groupBy(F.substring_index(label("host"), ".", 1).alias("host"), F.col("ts").alias("cpu_ts"))
           .agg(F.max("value").alias("cpu_percent")))
    aligned = ts_ops.asof_join(perf, cpu, ["host"], "ts", "cpu_ts", ["cpu_percent"], tolerance_seconds)
    return aligned.select("id", "name", "ts", "usec_per_read_op", "usec_per_write_op", "cpu_ts", "cpu_percent")


VOLUME_LATENCY_VS_CPU_SQL = f"""
WITH v AS (SELECT DISTINCT ON (id, ts) id, name, ts, usec_per_read_op, usec_per_write_op,
             regexp_replace({_HOST}, '{VOLUME_GROUP}', '') AS host
           FROM volume_perf),
c AS (SELECT split_part(labels['host'], '.', 1) AS host, ts AS cpu_ts, max(value) AS cpu_percent
      FROM samples WHERE metric = 'db_cpu_process_percent' AND value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
        AND trim(metric) <> '' AND trim(instance) <> ''
        AND ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'
      GROUP BY ALL)
SELECT v.id, v.name, v.ts, v.usec_per_read_op, v.usec_per_write_op,
       CASE WHEN epoch_us(v.ts) - epoch_us(c.cpu_ts) <= 900000000 THEN c.cpu_ts END AS cpu_ts,
       CASE WHEN epoch_us(v.ts) - epoch_us(c.cpu_ts) <= 900000000 THEN c.cpu_percent END AS cpu_percent
FROM v ASOF LEFT JOIN c ON v.host = c.host AND v.ts >= c.cpu_ts
"""


def hot_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten host and half-hour pairs by total IOPS (the sum of the host's volume
    means) on one day: the busiest servers rather than the busiest volumes."""
    from pyspark.sql import functions as F

    from fleetlens.functions.columns import utc_ts
    from fleetlens.operators.relational import top_k

    start, end = HOT_WINDOW
    perf = _t(spark, data_dir, "volume_perf").filter(
        (F.col("ts") > utc_ts(start)) & (F.col("ts") <= utc_ts(end)))
    hosts = storage.host_rollup(perf, 1800).withColumn("iops", F.col("reads_per_sec") + F.col("writes_per_sec"))
    return top_k(hosts, [F.col("iops").desc(), F.col("host"), F.col("bucket_start")], 10).select(
        F.col("rank").cast("int"), "host", "bucket_start", "reads_per_sec", "writes_per_sec", "iops")


HOT_HOSTS_SQL = f"""
WITH p AS (SELECT * FROM {_PERF} WHERE ts > TIMESTAMPTZ '2026-02-06 00:00:00+00'
                                     AND ts <= TIMESTAMPTZ '2026-02-07 00:00:00+00'),
b AS (SELECT id, to_timestamp((epoch_us(ts) // 1800000000) * 1800) AS bucket_start, max(name) AS name,
             avg(reads_per_sec) AS r, avg(writes_per_sec) AS w FROM p GROUP BY ALL),
h AS (SELECT {_HOST} AS host, bucket_start, sum(r) AS reads_per_sec, sum(w) AS writes_per_sec FROM b GROUP BY ALL)
SELECT * FROM (SELECT row_number() OVER (ORDER BY reads_per_sec + writes_per_sec DESC, host, bucket_start) AS rank,
                      host, bucket_start, reads_per_sec, writes_per_sec, reads_per_sec + writes_per_sec AS iops FROM h)
WHERE rank <= 10
"""
