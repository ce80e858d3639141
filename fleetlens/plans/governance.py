"""Governance reports: configuration compliance, data quality, table versions,
tag batches and backup striping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import utc_ts
from fleetlens.operators import quality, tables
from fleetlens.operators.diagnostics import FILE_KEY, IO_COUNTERS
from fleetlens.operators.policy import (OBSERVED, Rule, compliance_check as check_rules, latest_settings, observed_settings,
                                        stripe_targets)
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_table

AS_OF = "2026-02-09 00:00:00"
BASE_VERSION_AT = "2026-02-05 00:00:00"
REBUILD_AT = "2026-02-07 00:00:00"

# The post-install rules checked on every instance.
FLEET_RULES = [
    Rule("tempdb has at least four data files", "tempdb_data_files", "at_least", "4"),
    Rule("tempdb data file count is 4 or 8", "tempdb_data_files", "in_set", ["4", "8"]),
    Rule("tempdb data files are uniform", "tempdb_uniform", "equals_recommended"),
    Rule("no database file on the system drive", "files_on_system_drive", "equals", "false"),
    Rule("largest file growth is at most 1 GB", "max_file_growth", "at_most", "131072"),
    Rule("full backup within a day", "hours_since_full_backup", "at_most", "24"),
    Rule("integrity check within a week", "hours_since_integrity_check", "at_most", "168"),
    Rule("memory limit is as recommended", "max_server_memory_mb", "equals_recommended"),
    Rule("parallelism is as recommended", "max_dop", "equals_recommended"),
    Rule("backups are compressed", "backup_compression", "equals", "1"),
    Rule("remote administration is on", "remote_admin_connections", "equals", "1"),
    Rule("job history keeps 1000 rows a job", "job_history_rows_per_job", "at_least", "1000"),
    Rule("failed logins stay out of the log", "trace_flags", "contains", "3226"),
    Rule("operator has a mail address", "operator_email", "pattern", r"[^@\s]+@[^@\s]+\.[^@\s]+"),
]


def compliance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail per instance and post-install rule over the settings that servers report
    and those observed in the fleet tables; a setting missing on an instance fails."""
    files, reported = read_table(spark, data_dir, "db_files"), read_table(spark, data_dir, "server_settings")
    observed = observed_settings(files, read_table(spark, data_dir, "backup_history"),
                                 read_table(spark, data_dir, "command_log"), AS_OF)
    # What can be observed is not taken from a server's report.
    own = [r.setting for r in FLEET_RULES if r.setting not in OBSERVED]
    settings = observed.unionByName(latest_settings(reported.filter(F.col("name").isin(own))))
    return check_rules(settings, FLEET_RULES, files.select("instance").union(reported.select("instance")))


def integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality problems of the samples table per metric."""
    return quality.sample_integrity(read_table(spark, data_dir, "samples"))


def _counters_at(stats: DataFrame, at: str | None) -> DataFrame:
    s = stats if at is None else stats.filter(F.col("ts") <= utc_ts(at))
    latest = s.groupBy(*FILE_KEY).agg(F.max_by(F.struct("ts", *IO_COUNTERS), "ts").alias("s"))
    return latest.select(*FILE_KEY, "s.*")


# A version has one row for each database file of the fleet, so few buckets do.
VERSION_BUCKETS = 16


def table_diff(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Differential export of the per-file I/O counter table: files added, changed or
    gone since the version of 5 February.  Both versions are saved in buckets with digests,
    so that only buckets with changes are read again."""
    stats = read_table(spark, data_dir, "file_stats")
    out = out_dir or scratch_path(spark, "table-diff")
    base, current = f"{out}/base", f"{out}/current"
    for at, path in ((BASE_VERSION_AT, base), (None, current)):
        tables.save_version(_counters_at(stats, at), path, FILE_KEY, VERSION_BUCKETS)
    return tables.version_diff(spark, base, current, FILE_KEY)


def table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-file I/O counter table as of 7 February, rebuilt from the 5 February
    version plus the change log of later snapshots."""
    stats = read_table(spark, data_dir, "file_stats").dropDuplicates(FILE_KEY + ["ts"])
    base = _counters_at(stats, BASE_VERSION_AT)
    changes = (stats.filter(F.col("ts") > utc_ts(BASE_VERSION_AT))
               .withColumn("op", F.lit("U")).withColumn("change_ts", F.col("ts")))
    return tables.table_as_of(base, changes, FILE_KEY, REBUILD_AT)


def apply_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume tags after a clean-up batch: values normalised (trimmed, lower case) and
    the tags of destroyed volumes removed; the last operation per tag wins."""
    volumes = read_table(spark, data_dir, "volumes")
    current = tables.tags_long(volumes)
    normalise = (current.filter(F.col("value").isNotNull() & (F.col("value") != F.lower(F.trim("value"))))
                 .select("resource_id", "namespace", "key", F.lit("set").alias("action"),
                         F.lower(F.trim("value")).alias("value"), F.lit(1).alias("seq")))
    retire = (current.join(volumes.filter("destroyed").select(F.col("id").alias("resource_id")), "resource_id")
              .select("resource_id", "namespace", "key", F.lit("remove").alias("action"),
                      F.lit(None).cast("string").alias("value"), F.lit(2).alias("seq")))
    return tables.apply_tags(current, normalise.unionByName(retire))


# Files that every backup is written to.
BACKUP_FILES = 8


def stripe_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each instance's backup directories per mirror and give each an equal, contiguous range of files."""
    return stripe_targets(read_table(spark, data_dir, "server_settings"), BACKUP_FILES)


STRIPE_ASSIGN_SQL = """
WITH latest AS (SELECT instance, name, arg_max(configured, collected_at) AS value FROM server_settings
                WHERE name IN ('backup_directories', 'mirror_directories') GROUP BY ALL),
lists AS (SELECT instance, CASE WHEN name = 'backup_directories' THEN 0 ELSE 1 END AS mirror,
                 list_filter(list_transform(string_split(value, ','), lambda d: trim(d, ' ')), lambda d: d <> '') AS items FROM latest),
per AS (SELECT instance, coalesce(max(len(items)) FILTER (WHERE mirror = 0), 0) AS n, coalesce(max(len(items)) FILTER (WHERE mirror = 1), 0) AS m,
               len(list_distinct(flatten(list(items)))) AS n_distinct FROM lists GROUP BY instance),
usable AS (SELECT instance, n FROM per WHERE n > 0 AND m IN (0, n) AND n_distinct = n + m AND 8 % n = 0)
SELECT instance, mirror, t AS target_number, items[t] AS directory, (t - 1) * 8 // n + 1 AS first_file, t * 8 // n AS last_file
FROM lists JOIN usable USING (instance), unnest(range(1, len(items) + 1)) r(t)
"""


INTEGRITY_CHECK_SQL = """
WITH k AS (SELECT *, list_sort(map_entries(labels)) AS series,
                  len(list_filter(map_values(labels), lambda v: v <> trim(v, ' '))) > 0 AS blank
           FROM samples),
r AS (SELECT metric, instance, series, ts, value, count(*) AS copies, bool_or(blank) AS blank
      FROM k GROUP BY metric, instance, series, ts, value),
c AS (SELECT metric, instance, series, ts FROM r WHERE value IS NOT NULL
      GROUP BY ALL HAVING count(*) > 1)
SELECT r.metric, sum(copies) AS n_rows, sum(copies) - count(*) AS n_repeats,
       (SELECT count(*) FROM c WHERE c.metric = r.metric) AS n_conflicts,
       coalesce(sum(copies) FILTER (WHERE value IS NULL), 0) AS n_null,
       coalesce(sum(copies) FILTER (WHERE isnan(value)), 0) AS n_nan,
       coalesce(sum(copies) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)
                AND (value < 0 OR (r.metric LIKE '%\\_percent' ESCAPE '\\' AND value > 100))), 0) AS n_bad_domain,
       coalesce(sum(copies) FILTER (WHERE blank), 0) AS n_blank_labels
FROM r GROUP BY r.metric
"""
