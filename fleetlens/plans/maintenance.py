"""Maintenance audit-log reports and database inventory selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import inventory as inv
from fleetlens.operators import maintenance as mt
from fleetlens.sources.tables import read_table

AS_OF = "2026-02-09 00:00:00"
REQUIRED_JOBS = ["DBCC_CHECKDB", "UPDATE_STATISTICS", "BACKUP_LOG"]
SELECTION_RULES = "USER_DATABASES,-%archive%"
REQUESTED_DATABASES = "orders, Billing, crm, ledger, missing_db, tenant%"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "command_log")


def _inventory(spark: SparkSession, data_dir: str, with_states: bool = True) -> DataFrame:
    states = read_table(spark, data_dir, "replica_states") if with_states else None
    return inv.database_inventory(read_table(spark, data_dir, "db_files"), states)


# ------------------------------------------------------------------ audit log

def command_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maintenance command labelled succeeded, failed, not executed or unfinished, with duration."""
    return mt.command_outcomes(_log(spark, data_dir))


def last_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest successful run of each command type per instance and database."""
    return mt.last_success(_log(spark, data_dir))


def maintenance_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether integrity checks, statistics updates and log backups succeeded on every
    instance within the last seven days."""
    return mt.job_freshness(_log(spark, data_dir), REQUIRED_JOBS, AS_OF, 7)


def purge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maintenance log rows of the last 30 days (see :func:`write_purged_history`
    for writing them as a new table version)."""
    return mt.purge_before(_log(spark, data_dir), AS_OF, 30).select(
        "id", "instance", "database_name", "command_type", "start_time", "end_time", "error_number")


def qualified_object_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bracket-quoted three-part names and path-safe name parts of logged objects."""
    return mt.qualified_names(_log(spark, data_dir))


def xml_audit_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-style XML detail for every maintenance audit row."""
    return mt.xml_audit_detail(_log(spark, data_dir))


# ------------------------------------------------------------------ inventory

def database_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet's database inventory: system or user, replicated or not, files and size."""
    return _inventory(spark, data_dir)


def select_by_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """User databases on every instance except archives, with the selecting rule's position."""
    return inv.select_by_patterns(_inventory(spark, data_dir), SELECTION_RULES)


def unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested database names that do not exist on an instance (wildcards ignored)."""
    return inv.unmatched_requests(_inventory(spark, data_dir, False), REQUESTED_DATABASES)


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Databases of one instance whose names clash once made path-safe and upper-cased."""
    return inv.name_collisions(_inventory(spark, data_dir, False))


def database_list_per_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted, comma-separated user database names per instance."""
    return inv.user_database_lists(_inventory(spark, data_dir, False))


def tempdb_file_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each instance's tempdb data files share one size and one growth."""
    return inv.uniformity(read_table(spark, data_dir, "db_files"), "tempdb", 0)


def missing_on_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """User databases present on one replica server of a group and absent from another."""
    return inv.missing_on_replica(read_table(spark, data_dir, "replicas"), read_table(spark, data_dir, "db_files"))


def split_instance_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server and instance parts of every instance name."""
    return inv.split_instance_names(read_table(spark, data_dir, "db_files"))


COMMAND_OUTCOMES_SQL = """
WITH d AS (SELECT *, CASE WHEN end_time IS NULL THEN NULL
                          ELSE epoch(date_trunc('second', end_time))::BIGINT - epoch(date_trunc('second', start_time))::BIGINT
                     END AS duration_sec FROM command_log)
SELECT id, instance, command_type,
       CASE WHEN end_time IS NULL THEN 'Unfinished' WHEN error_number IS NULL THEN 'Not Executed'
            WHEN error_number = 0 THEN 'Succeeded' ELSE 'Failed' END AS outcome,
       duration_sec,
       CASE WHEN duration_sec IS NULL THEN NULL
            ELSE (CASE WHEN duration_sec >= 86400 THEN (duration_sec // 86400)::VARCHAR || '.' ELSE '' END)
                 || lpad(((duration_sec % 86400) // 3600)::VARCHAR, 2, '0') || ':'
                 || lpad(((duration_sec % 3600) // 60)::VARCHAR, 2, '0') || ':'
                 || lpad((duration_sec % 60)::VARCHAR, 2, '0') END AS duration_text
FROM d
"""

LAST_SUCCESS_SQL = """
SELECT instance, database_name, command_type, max(start_time) AS last_success_start, count(*) AS n_success
FROM command_log WHERE error_number = 0 GROUP BY ALL
"""

MAINTENANCE_FRESHNESS_SQL = """
WITH i AS (SELECT DISTINCT instance FROM command_log),
r AS (SELECT unnest(['DBCC_CHECKDB', 'UPDATE_STATISTICS', 'BACKUP_LOG']) AS command_type),
l AS (SELECT instance, command_type, max(start_time) AS last_success FROM command_log
      WHERE error_number = 0 GROUP BY ALL)
SELECT i.instance, r.command_type, l.last_success,
       coalesce(l.last_success > TIMESTAMPTZ '2026-02-02 00:00:00+00'
                AND l.last_success <= TIMESTAMPTZ '2026-02-09 00:00:00+00', false) AS ok
FROM i, r LEFT JOIN l ON l.instance = i.instance AND l.command_type = r.command_type
"""

PURGE_HISTORY_SQL = """
SELECT id, instance, database_name, command_type, start_time, end_time, error_number FROM command_log
WHERE start_time >= TIMESTAMPTZ '2026-01-10 00:00:00+00'
"""

QUALIFIED_OBJECT_NAME_SQL = """
SELECT id,
       '[' || replace(database_name, ']', ']]') || '].[' || replace(schema_name, ']', ']]') || '].['
           || replace(object_name, ']', ']]') || ']' AS quoted,
       regexp_replace(database_name || '_' || schema_name || '_' || object_name, '[\\\\/:*?"<>|]', '', 'g') AS path_safe
FROM command_log WHERE object_name IS NOT NULL
"""

_INVENTORY_SQL = """
SELECT f.instance, f.database_name, min(database_id) AS database_id, min(database_id) <= 4 AS is_system,
       bool_or(r.instance IS NOT NULL) AS is_replicated, count(*) AS n_files, sum(size) * 8 // 1024 AS size_mb,
       coalesce(sum(size) FILTER (WHERE type = 1), 0) * 8 // 1024 AS log_size_mb
FROM db_files f LEFT JOIN (SELECT DISTINCT instance, database_name FROM replica_states) r
  ON r.instance = f.instance AND r.database_name = f.database_name
GROUP BY f.instance, f.database_name"""

DATABASE_INVENTORY_SQL = _INVENTORY_SQL

SELECT_BY_PATTERNS_SQL = f"""
SELECT instance, database_name, 1 AS position FROM ({_INVENTORY_SQL})
WHERE NOT is_system AND NOT (database_name ILIKE '%archive%')
"""

UNMATCHED_REQUESTS_SQL = """
WITH i AS (SELECT DISTINCT instance FROM db_files),
r AS (SELECT unnest(['orders', 'Billing', 'crm', 'ledger', 'missing_db']) AS requested_name)
SELECT i.instance, r.requested_name FROM i, r
WHERE NOT EXISTS (SELECT 1 FROM db_files f WHERE f.instance = i.instance
                  AND lower(f.database_name) = lower(r.requested_name))
"""

NAME_COLLISIONS_SQL = """
WITH n AS (SELECT DISTINCT instance, database_name,
                  upper(regexp_replace(database_name, '[\\\\/:*?"<>|]', '', 'g')) AS clean_name FROM db_files)
SELECT instance, clean_name, count(*) AS n, string_agg(database_name, ',' ORDER BY database_name) AS names
FROM n GROUP BY ALL HAVING count(*) >= 2
"""

DATABASE_LIST_PER_INSTANCE_SQL = """
WITH n AS (SELECT instance, database_name FROM db_files GROUP BY ALL HAVING min(database_id) >= 5)
SELECT instance, count(*) AS n, string_agg(database_name, ',' ORDER BY database_name) AS names
FROM n GROUP BY ALL
"""

TEMPDB_FILE_UNIFORMITY_SQL = """
SELECT instance, count(*) AS n_files, count(DISTINCT size) AS n_sizes, count(DISTINCT growth) AS n_growths,
       count(DISTINCT size) = 1 AND count(DISTINCT growth) = 1 AS uniform
FROM db_files WHERE database_name = 'tempdb' AND type = 0 GROUP BY ALL
"""

MISSING_ON_REPLICA_SQL = """
WITH s AS (SELECT DISTINCT group_id, replica_server_name AS server FROM replicas),
d AS (SELECT DISTINCT instance AS server, database_name FROM db_files WHERE database_id >= 5)
SELECT p.group_id, d.database_name, p.server AS present_on, m.server AS missing_on
FROM s p JOIN d USING (server) JOIN s m ON m.group_id = p.group_id AND m.server <> p.server
WHERE NOT EXISTS (SELECT 1 FROM d x WHERE x.server = m.server AND x.database_name = d.database_name)
"""

SPLIT_INSTANCE_NAME_SQL = """
SELECT DISTINCT instance, split_part(instance, '\\', 1) AS server,
       CASE WHEN contains(instance, '\\') THEN substr(instance, strpos(instance, '\\') + 1) ELSE 'MSSQLSERVER' END
         AS instance_name
FROM db_files
"""
