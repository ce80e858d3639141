"""Availability-group replication reports over replica-state snapshots.

``replica_states`` holds one row per observer (``instance``), snapshot time
(``ts``), replica and database; the primary sees every replica, a secondary
only itself.  ``replicas`` is the (small, per-replica) configuration table.
Joins against it are left to Catalyst: it broadcasts the configuration only
while its measured size stays under the broadcast threshold, and falls back
to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_KEY = ["instance", "ts", "replica_id", "group_database_id"]

STATUS_COLUMNS = [
    "instance", "ts", "replica_id", "group_database_id", "replica_server_name",
    "availability_mode_desc", "database_name", "is_local", "is_primary_replica",
    "synchronization_state_desc", "synchronization_health_desc", "last_hardened_time",
    "last_commit_time", "log_send_queue_size", "redo_queue_size",
]

LATENCY_COLUMNS = [
    "instance", "ts", "replica_id", "group_database_id", "replica_server_name", "database_name",
    "is_primary_replica", "log_send_queue_size", "send_latency_sec", "redo_queue_size",
    "redo_latency_sec",
]


def distinct_snapshots(states: DataFrame) -> DataFrame:
    """Collapse repeated snapshot rows (rows equal in the snapshot key are copies)."""
    return states.dropDuplicates(SNAPSHOT_KEY)


def with_replica_config(snapshots: DataFrame, replicas: DataFrame) -> DataFrame:
    """Snapshot rows joined to their replica's server name and commit mode (inner join)."""
    cfg = replicas.select("group_id", "replica_id", "replica_server_name", "availability_mode_desc")
    return snapshots.join(cfg, ["group_id", "replica_id"], "inner")


def replica_status(states: DataFrame, replicas: DataFrame) -> DataFrame:
    """Distinct snapshot rows with their replica's server name and commit mode."""
    return with_replica_config(distinct_snapshots(states), replicas)


def latency_rows(snapshots: DataFrame, replicas: DataFrame) -> DataFrame:
    """Drain-time columns for already de-duplicated snapshot rows (batch or stream)."""
    return with_replica_config(snapshots, replicas).select(
        "*", drain_seconds("log_send_queue_size", "log_send_rate").alias("send_latency_sec"),
        drain_seconds("redo_queue_size", "redo_rate").alias("redo_latency_sec")).select(*LATENCY_COLUMNS)


def drain_seconds(queue_kb: str, rate_kb_s: str) -> Column:
    """Seconds to drain a queue at the current rate, DECIMAL(10,2), local rows only.

    A zero rate divides by one (the queue size itself); a missing queue or
    rate (an offline replica) gives null; a value too large for the type gives null.
    """
    q, r = F.col(queue_kb), F.col(rate_kb_s)
    rate = F.when(r == 0, F.lit(1)).otherwise(r).cast("decimal(20,0)")
    secs = F.round(q.cast("decimal(20,0)") / rate, 2)
    return (F.when(~F.col("is_local") | q.isNull() | r.isNull(), F.lit(None))
            .otherwise(secs).try_cast("decimal(10,2)"))


def queue_latency(states: DataFrame, replicas: DataFrame) -> DataFrame:
    """Estimated send and redo queue drain time of each local replica row."""
    return replica_status(states, replicas).select(
        "*", drain_seconds("log_send_queue_size", "log_send_rate").alias("send_latency_sec"),
        drain_seconds("redo_queue_size", "redo_rate").alias("redo_latency_sec"))


def with_primary_commit(states: DataFrame) -> DataFrame:
    """Distinct snapshot rows with their snapshot's primary commit time, and whether it has a primary row.

    One shuffle by (observer, snapshot, database) serves both the de-duplication
    and the window that finds the primary's row.
    """
    snaps = states.repartition("instance", "ts", "group_database_id").dropDuplicates(SNAPSHOT_KEY)
    w = Window.partitionBy("instance", "ts", "group_database_id", "group_id")
    is_primary = F.coalesce(F.col("is_primary_replica"), F.lit(False))
    return (snaps.withColumn("_has_primary", F.max(is_primary.cast("int")).over(w))
            .withColumn("primary_last_commit_time", F.max(F.when(is_primary, F.col("last_commit_time"))).over(w)))


def seconds_behind() -> Column:
    """Whole seconds a row's last commit is behind its primary's; a missing time counts as no lag."""
    behind = F.unix_seconds("primary_last_commit_time") - F.unix_seconds("last_commit_time")
    return F.coalesce(behind, F.lit(0)).cast("bigint")


def replica_lag(states: DataFrame, replicas: DataFrame) -> DataFrame:
    """Seconds each secondary's last commit is behind the primary's, per snapshot.

    Each non-local row is paired with the primary row of the same observer,
    snapshot, group and database; whole seconds are compared (each time
    truncated to the second) and a missing time counts as no lag.
    """
    cfg = replicas.select("group_id", "replica_id", "replica_server_name")
    joined = (with_primary_commit(states).filter(~F.col("is_local") & (F.col("_has_primary") == 1))
              .join(cfg, ["group_id", "replica_id"], "inner"))
    return joined.select(
        "instance", "ts", "replica_id", "group_database_id", "replica_server_name", "database_name",
        seconds_behind().alias("secs_behind_primary"), "primary_last_commit_time", F.col("last_commit_time").alias("secondary_last_commit_time"),
        F.col("last_redone_time").alias("secondary_last_redone_time"))


def outages(states: DataFrame, replicas: DataFrame) -> DataFrame:
    """Each outage of a database replica as its observer saw it: a longest run of
    snapshots that are not healthy, with its worst state, largest commit lag, end
    and the time at which the replica had caught up.

    A window holds one replica's snapshots of one database.  The time of catching
    up is found on the reversed order, where it is a running value.
    """
    cfg = (replicas.groupBy("group_id", "replica_id")
           .agg(F.min("replica_server_name").alias("replica_server_name")).withColumn("_known", F.lit(True)))
    behind = F.when(F.col("_known") & (F.col("_has_primary") == 1), seconds_behind())
    key = ["instance", "replica_id", "group_database_id"]
    rows = (with_primary_commit(states).filter(~F.col("is_local")).join(cfg, ["group_id", "replica_id"], "left")
            .select(*key, "ts", "replica_server_name", behind.alias("behind"),
                    F.col("synchronization_health_desc").alias("health"),
                    (~F.col("synchronization_health_desc").eqNullSafe("HEALTHY")).alias("down")))
    by_time = Window.partitionBy(*key).orderBy("ts")
    later = Window.partitionBy(*key).orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    begins = F.col("down") & ~F.lag("down", 1, False).over(by_time)
    runs = (rows.withColumn("next_ts", F.lead("ts").over(by_time)).withColumn("begins", begins.cast("int"))
            .withColumn("caught_up", F.min(F.when(F.col("behind") <= 0, F.col("ts"))).over(later))
            .withColumn("run", F.sum("begins").over(by_time)).filter("down"))
    return runs.groupBy(*key, "run").agg(
        F.min("ts").alias("started"), F.max("replica_server_name").alias("replica_server_name"),
        F.max_by("next_ts", "ts").alias("ended"), F.count("*").alias("n_snapshots"),
        F.when(F.max((F.col("health") == "NOT_HEALTHY").cast("int")) == 1, "NOT_HEALTHY")
        .otherwise("PARTIALLY_HEALTHY").alias("worst_health"),
        F.max("behind").alias("max_secs_behind"), F.max_by("caught_up", "ts").alias("caught_up")).drop("run")


def failover_plan(states: DataFrame, replicas: DataFrame) -> DataFrame:
    """Each group's secondary replicas in the order in which it should fail over to them.

    Only the latest snapshot row of each replica's database counts.  A replica is ``ready`` if it commits
    synchronously and all databases of its group are synchronized and healthy on it; one that it lacks is not.
    Ready replicas come first, then those least behind.
    """
    cfg = replicas.select("group_id", "replica_id", "replica_server_name", "availability_mode_desc")
    rows = with_primary_commit(states).filter(~F.col("is_local") & ~F.col("is_primary_replica")).join(cfg, ["group_id", "replica_id"])
    synchronized = (F.col("synchronization_state_desc") == "SYNCHRONIZED") & (F.col("synchronization_health_desc") == "HEALTHY")
    latest = F.min_by(F.struct(synchronized.alias("synchronized"), F.when(F.col("_has_primary") == 1, seconds_behind()).alias("behind")),
                      F.struct(-F.unix_micros("ts"), "instance"))
    per_database = rows.groupBy(*cfg.columns, "group_database_id").agg(latest.alias("s"))
    databases = per_database.groupBy("group_id").agg(F.count_distinct("group_database_id").alias("n_databases"))
    per_replica = per_database.groupBy(*cfg.columns).agg(F.count_if("s.synchronized").alias("n_synchronized"),
                                                         F.max("s.behind").alias("max_secs_behind")).join(databases, "group_id")
    ready = (F.col("n_synchronized") == F.col("n_databases")) & (F.col("availability_mode_desc") == "SYNCHRONOUS_COMMIT")
    order = Window.partitionBy("group_id").orderBy(F.desc("ready"), F.asc_nulls_last("max_secs_behind"), "replica_id")
    return per_replica.withColumn("ready", ready).select(
        "group_id", "replica_id", F.row_number().over(order).alias("candidate"), "replica_server_name", "ready", "n_databases",
        "n_synchronized", "max_secs_behind")
