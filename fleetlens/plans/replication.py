"""Replication reports: replica status, queue drain time and commit lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import replication as rep
from fleetlens.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "replica_states"), read_table(spark, data_dir, "replicas")


def replica_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each replica-state snapshot row with its replica's server name, commit mode,
    role, health, progress times and queues."""
    return rep.replica_status(*_inputs(spark, data_dir)).select(*rep.STATUS_COLUMNS)


def replica_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds the send and redo queues of each local replica row take to drain."""
    return rep.queue_latency(*_inputs(spark, data_dir)).select(*rep.LATENCY_COLUMNS)


def replica_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each secondary's last commit is behind the primary's, per snapshot."""
    return rep.replica_lag(*_inputs(spark, data_dir))


def failover_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replicas that each availability group could fail over to now, best first, and how far each is behind."""
    return rep.failover_plan(*_inputs(spark, data_dir))


def replica_outage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outage of a database replica: when it began and ended, its largest lag and
    when the replica had caught up."""
    return rep.outages(*_inputs(spark, data_dir))


_SNAPSHOTS_SQL = """
SELECT DISTINCT ON (instance, ts, replica_id, group_database_id) * FROM replica_states"""

REPLICA_STATUS_SQL = f"""
WITH s AS ({_SNAPSHOTS_SQL})
SELECT s.instance, s.ts, s.replica_id, s.group_database_id, r.replica_server_name, r.availability_mode_desc,
       s.database_name, s.is_local, s.is_primary_replica, s.synchronization_state_desc,
       s.synchronization_health_desc, s.last_hardened_time, s.last_commit_time, s.log_send_queue_size,
       s.redo_queue_size
FROM s JOIN replicas r ON s.group_id = r.group_id AND s.replica_id = r.replica_id
"""


def _drain_sql(q: str, r: str) -> str:
    return (f"CASE WHEN NOT s.is_local OR s.{q} IS NULL OR s.{r} IS NULL THEN NULL "
            f"ELSE try_cast(round(s.{q}::DECIMAL(20,0) / (CASE WHEN s.{r} = 0 THEN 1 ELSE s.{r} END)::DECIMAL(20,0), 2)"
            f" AS DECIMAL(10,2)) END")


REPLICA_LATENCY_REPORT_SQL = f"""
WITH s AS ({_SNAPSHOTS_SQL})
SELECT s.instance, s.ts, s.replica_id, s.group_database_id, r.replica_server_name, s.database_name,
       s.is_primary_replica, s.log_send_queue_size, {_drain_sql('log_send_queue_size', 'log_send_rate')} AS send_latency_sec,
       s.redo_queue_size, {_drain_sql('redo_queue_size', 'redo_rate')} AS redo_latency_sec
FROM s JOIN replicas r ON s.group_id = r.group_id AND s.replica_id = r.replica_id
"""

REPLICA_LAG_REPORT_SQL = f"""
WITH s AS ({_SNAPSHOTS_SQL})
SELECT rs.instance, rs.ts, rs.replica_id, rs.group_database_id, r.replica_server_name, rs.database_name,
       coalesce(epoch(date_trunc('second', p.last_commit_time))::BIGINT
                - epoch(date_trunc('second', rs.last_commit_time))::BIGINT, 0) AS secs_behind_primary,
       p.last_commit_time AS primary_last_commit_time, rs.last_commit_time AS secondary_last_commit_time,
       rs.last_redone_time AS secondary_last_redone_time
FROM s rs
JOIN s p ON p.instance = rs.instance AND p.ts = rs.ts AND p.group_id = rs.group_id
        AND p.group_database_id = rs.group_database_id AND p.is_primary_replica
JOIN replicas r ON rs.group_id = r.group_id AND rs.replica_id = r.replica_id
WHERE NOT rs.is_local
"""

REPLICA_OUTAGE_REPORT_SQL = f"""
WITH lag AS ({REPLICA_LAG_REPORT_SQL}),
s AS (SELECT x.instance, x.replica_id, x.group_database_id, x.ts, r.replica_server_name, lag.secs_behind_primary AS behind,
             x.synchronization_health_desc AS health, x.synchronization_health_desc IS DISTINCT FROM 'HEALTHY' AS down
      FROM ({_SNAPSHOTS_SQL}) x LEFT JOIN lag USING (instance, ts, replica_id, group_database_id)
      LEFT JOIN replicas r ON x.group_id = r.group_id AND x.replica_id = r.replica_id WHERE NOT x.is_local),
g AS (SELECT *, count(*) FILTER (WHERE NOT down) OVER (PARTITION BY instance, replica_id, group_database_id ORDER BY ts) AS run
      FROM s),
o AS (SELECT instance, replica_id, group_database_id, min(ts) AS started, max(ts) AS last_ts,
             max(replica_server_name) AS replica_server_name, count(*) AS n_snapshots,
             CASE WHEN bool_or(health = 'NOT_HEALTHY') THEN 'NOT_HEALTHY' ELSE 'PARTIALLY_HEALTHY' END AS worst_health,
             max(behind) AS max_secs_behind
      FROM g WHERE down GROUP BY instance, replica_id, group_database_id, run)
SELECT o.instance, o.replica_id, o.group_database_id, started, any_value(o.replica_server_name) AS replica_server_name,
       min(s.ts) AS ended, any_value(n_snapshots) AS n_snapshots, any_value(worst_health) AS worst_health,
       any_value(max_secs_behind) AS max_secs_behind, min(s.ts) FILTER (WHERE s.behind <= 0) AS caught_up
FROM o LEFT JOIN s ON s.instance = o.instance AND s.replica_id = o.replica_id
                  AND s.group_database_id = o.group_database_id AND s.ts > o.last_ts
GROUP BY o.instance, o.replica_id, o.group_database_id, started
"""


FAILOVER_PLAN_SQL = f"""
WITH lag AS ({REPLICA_LAG_REPORT_SQL}),
s AS ({_SNAPSHOTS_SQL}),
latest AS (SELECT s.*, r.replica_server_name, r.availability_mode_desc,
                  row_number() OVER (PARTITION BY s.group_id, s.replica_id, s.group_database_id ORDER BY s.ts DESC, s.instance) AS place
           FROM s JOIN replicas r ON r.group_id = s.group_id AND r.replica_id = s.replica_id
           WHERE NOT s.is_local AND NOT s.is_primary_replica),
d AS (SELECT group_id, count(DISTINCT group_database_id) AS n_databases FROM latest GROUP BY group_id),
p AS (SELECT l.group_id, l.replica_id, l.replica_server_name, d.n_databases,
             count(*) FILTER (WHERE synchronization_state_desc = 'SYNCHRONIZED' AND synchronization_health_desc = 'HEALTHY') AS n_synchronized,
             max(lag.secs_behind_primary) AS max_secs_behind,
             n_synchronized = d.n_databases AND l.availability_mode_desc = 'SYNCHRONOUS_COMMIT' AS ready
      FROM latest l JOIN d ON d.group_id = l.group_id
      LEFT JOIN lag ON lag.instance = l.instance AND lag.ts = l.ts AND lag.replica_id = l.replica_id
                   AND lag.group_database_id = l.group_database_id
      WHERE place = 1 GROUP BY l.group_id, l.replica_id, l.replica_server_name, l.availability_mode_desc, d.n_databases)
SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY ready DESC, max_secs_behind ASC NULLS LAST, replica_id) AS candidate FROM p
"""
