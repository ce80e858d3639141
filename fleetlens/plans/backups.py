"""Backup reports: sizes, retention, restore chains, chain breaks, last good
backups, next backup type, throughput and file names."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import remove_path_unsafe
from fleetlens.operators import backups as bk
from fleetlens.operators import inventory
from fleetlens.operators.policy import backup_targets, stripe_targets
from fleetlens.plans.governance import BACKUP_FILES
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_table

AS_OF = "2026-02-09 00:00:00"
RETENTION_HOURS = 168
RESTORE_TARGET = "2026-02-08 12:00:00"


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backup_history")


def backup_with_database_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every backup set with the current size of its database, summed over its files."""
    return bk.with_database_size(_history(spark, data_dir), read_table(spark, data_dir, "db_files")).select(
        "backup_set_id", "instance", "database_name", "type", "backup_size", "database_size_mb")


def backup_retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backup sets expired under a 168-hour retention, keeping logs needed after the
    last good full or differential."""
    return bk.retention_plan(_history(spark, data_dir), AS_OF, RETENTION_HOURS)


def restore_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database, the ordered backups to restore to noon of the last day."""
    return bk.restore_chain(_history(spark, data_dir), RESTORE_TARGET)


def restore_script(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The commands that bring every database back to the restore target, also written as one script
    per server to ``scripts/`` under ``out_dir`` (by default a new folder in the shared checkpoint location)."""
    history = _history(spark, data_dir)
    commands = bk.restore_script(bk.restore_chain(history, RESTORE_TARGET), history, RESTORE_TARGET)
    order = ["instance", "database_name", "position"]
    scripts = commands.repartition("instance").sortWithinPartitions(*order).select("instance", F.concat("command", F.lit(";")).alias("value"))
    scripts.write.mode("overwrite").partitionBy("instance").text(os.path.join(out_dir or scratch_path(spark, "restore"), "scripts"))
    return commands


def log_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every break in each database's log backup chain."""
    return bk.log_chain_breaks(_history(spark, data_dir))


def last_backup_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database and type: the last good backup, hours since, and good sets in the last week."""
    return bk.last_good_by_type(_history(spark, data_dir), AS_OF, 7)


def backup_type_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the next log backup run does with each database: the type it runs, why it was
    escalated, and why it is skipped."""
    return bk.backup_type_plan(read_table(spark, data_dir, "databases"), _history(spark, data_dir), "LOG", AS_OF)


def backup_run_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every file that the next backup run writes, on every mirror.

    Databases whose names would clash in paths are listed in ``name_clashes/`` under ``out_dir`` (by
    default a new folder in the shared checkpoint location), and instances without usable backup
    directories in ``rejected_targets/``.
    """
    out = out_dir or scratch_path(spark, "backup-run")
    settings = read_table(spark, data_dir, "server_settings")
    due = backup_type_plan(spark, data_dir).filter("skipped is null")
    clashes = inventory.name_collisions(inventory.database_inventory(read_table(spark, data_dir, "db_files")))
    clean = due.withColumn("clean_name", F.upper(remove_path_unsafe("database_name")))
    left_out = clean.join(clashes, ["instance", "clean_name"]).select("instance", "database_id", "database_name", "names")
    left_out.write.mode("overwrite").parquet(os.path.join(out, "name_clashes"))
    targets = backup_targets(settings, BACKUP_FILES)
    rejected = due.select("instance").distinct().join(targets, "instance", "left").select(
        "instance", F.when(F.col("targets").isNull(), F.lit("no settings")).otherwise(F.col("rejected")).alias("reason"))
    rejected.filter("reason is not null").write.mode("overwrite").parquet(os.path.join(out, "rejected_targets"))
    return bk.backup_run_files(clean.join(clashes, ["instance", "clean_name"], "left_anti"), stripe_targets(settings, BACKUP_FILES), AS_OF)


def recent_backups_per_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every database with its three latest good backups; one without any has a row of its own."""
    return bk.recent_backups(read_table(spark, data_dir, "databases"), _history(spark, data_dir), 3)


RECENT_BACKUPS_PER_DATABASE_SQL = """
WITH good AS (SELECT *, row_number() OVER (PARTITION BY instance, database_name
                                           ORDER BY backup_start_date DESC, backup_set_id DESC) AS place
              FROM backup_history WHERE backup_finish_date IS NOT NULL AND NOT is_damaged)
SELECT d.instance, d.database_id, d.database_name, coalesce(g.place, 0) AS rank, g.backup_set_id, g.type, g.backup_start_date,
       g.backup_size, g.physical_device_name
FROM databases d LEFT JOIN good g ON g.instance = d.instance AND g.database_name = d.database_name AND g.place <= 3
"""


def backup_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration and MB/s of every finished backup set."""
    return bk.throughput(_history(spark, data_dir))


def render_backup_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backup file name and full path per backup set from the default name template."""
    return bk.render_backup_path(_history(spark, data_dir))


BACKUP_WITH_DATABASE_SIZE_SQL = """
SELECT b.backup_set_id, b.instance, b.database_name, b.type, b.backup_size, s.database_size_mb
FROM backup_history b LEFT JOIN (SELECT instance, database_name, sum(size) * 8 // 1024 AS database_size_mb
                                 FROM db_files GROUP BY ALL) s USING (instance, database_name)
"""

BACKUP_RETENTION_PLAN_SQL = """
WITH a AS (SELECT instance, database_name, max(backup_start_date) AS anchor FROM backup_history
           WHERE type IN ('D', 'I') AND NOT is_damaged GROUP BY ALL),
h AS (SELECT b.*, a.anchor,
             CASE WHEN b.type = 'L' THEN CASE WHEN a.anchor IS NULL THEN NULL
                                              ELSE least(TIMESTAMPTZ '2026-02-02 00:00:00+00', a.anchor) END
                  ELSE TIMESTAMPTZ '2026-02-02 00:00:00+00' END AS effective_cutoff
      FROM backup_history b LEFT JOIN a USING (instance, database_name))
SELECT backup_set_id, instance, database_name, type, backup_start_date, effective_cutoff,
       coalesce(backup_start_date < effective_cutoff, false) AS expire
FROM h
"""

LOG_CHAIN_BREAKS_SQL = """
WITH l AS (SELECT *, lag(backup_set_id) OVER w AS prev_backup_set_id, lag(last_lsn) OVER w AS prev_last_lsn
           FROM backup_history WHERE type = 'L' AND NOT is_copy_only
           WINDOW w AS (PARTITION BY instance, database_name ORDER BY first_lsn, backup_set_id))
SELECT instance, database_name, backup_set_id, prev_backup_set_id, prev_last_lsn, first_lsn,
       (first_lsn - prev_last_lsn)::DECIMAL(26,0) AS gap
FROM l WHERE prev_last_lsn IS NOT NULL AND first_lsn <> prev_last_lsn
"""

LAST_BACKUP_BY_TYPE_SQL = """
SELECT instance, database_name, type, max(backup_start_date) AS last_start,
       (epoch_us(TIMESTAMPTZ '2026-02-09 00:00:00+00') - epoch_us(max(backup_start_date))) / 3600e6 AS hours_since,
       count(*) FILTER (WHERE backup_start_date > TIMESTAMPTZ '2026-02-02 00:00:00+00'
                        AND backup_start_date <= TIMESTAMPTZ '2026-02-09 00:00:00+00') AS n_last_7d
FROM backup_history WHERE backup_finish_date IS NOT NULL AND NOT is_damaged GROUP BY ALL
"""

BACKUP_THROUGHPUT_SQL = """
SELECT backup_set_id, instance, database_name, type,
       (epoch_us(backup_finish_date) - epoch_us(backup_start_date)) / 1e6 AS duration_sec,
       CASE WHEN backup_finish_date = backup_start_date THEN NULL
            ELSE backup_size / 1048576.0 / ((epoch_us(backup_finish_date) - epoch_us(backup_start_date)) / 1e6) END
         AS mb_per_sec
FROM backup_history WHERE backup_finish_date IS NOT NULL
"""

RESTORE_CHAIN_SQL = """
WITH RECURSIVE u AS (SELECT * FROM backup_history WHERE NOT is_damaged AND NOT is_copy_only
                                                  AND backup_finish_date IS NOT NULL),
f AS (SELECT instance, database_name, arg_max(backup_set_id, (backup_start_date, backup_set_id)) AS id
      FROM u WHERE type = 'D' AND backup_start_date <= TIMESTAMPTZ '2026-02-08 12:00:00+00' GROUP BY ALL),
fullset AS (SELECT u.* FROM u JOIN f ON u.backup_set_id = f.id),
dd AS (SELECT d.instance, d.database_name, arg_max(d.backup_set_id, (d.backup_start_date, d.backup_set_id)) AS id
       FROM u d JOIN fullset USING (instance, database_name)
       WHERE d.type = 'I' AND d.database_backup_lsn = fullset.checkpoint_lsn
         AND d.backup_start_date <= TIMESTAMPTZ '2026-02-08 12:00:00+00' GROUP BY ALL),
diff AS (SELECT u.* FROM u JOIN dd ON u.backup_set_id = dd.id),
base AS (SELECT fullset.instance, fullset.database_name, coalesce(diff.last_lsn, fullset.last_lsn) AS base_last_lsn,
                CASE WHEN diff.backup_set_id IS NULL THEN 1 ELSE 2 END AS heads
         FROM fullset LEFT JOIN diff USING (instance, database_name)),
logs AS (SELECT u.* FROM u WHERE type = 'L'),
first_log AS (SELECT l.instance, l.database_name,
                     arg_min(l.backup_set_id, (l.first_lsn, l.backup_set_id)) AS id
              FROM logs l JOIN base b USING (instance, database_name)
              WHERE l.first_lsn <= b.base_last_lsn AND b.base_last_lsn < l.last_lsn GROUP BY ALL),
chain(instance, database_name, backup_set_id, last_lsn, n, late) AS (
  SELECT l.instance, l.database_name, l.backup_set_id, l.last_lsn, 1,
         l.backup_start_date >= TIMESTAMPTZ '2026-02-08 12:00:00+00'
  FROM logs l JOIN first_log f ON l.backup_set_id = f.id
  UNION ALL
  SELECT c.instance, c.database_name, nx.backup_set_id, nx.last_lsn, c.n + 1,
         nx.backup_start_date >= TIMESTAMPTZ '2026-02-08 12:00:00+00'
  FROM chain c JOIN LATERAL (SELECT * FROM logs l WHERE l.instance = c.instance AND l.database_name = c.database_name
                             AND l.first_lsn = c.last_lsn ORDER BY l.backup_set_id LIMIT 1) nx ON true
  WHERE NOT c.late),
reached AS (SELECT instance, database_name, bool_or(late) AS complete FROM chain GROUP BY ALL),
steps AS (SELECT instance, database_name, 1 AS step, backup_set_id FROM fullset
          UNION ALL SELECT instance, database_name, 2, backup_set_id FROM diff
          UNION ALL SELECT c.instance, c.database_name, c.n + b.heads, c.backup_set_id
                    FROM chain c JOIN base b USING (instance, database_name))
SELECT s.instance, s.database_name, s.step, s.backup_set_id, h.type, h.first_lsn, h.last_lsn,
       coalesce(r.complete, false) AS complete
FROM steps s JOIN backup_history h ON h.backup_set_id = s.backup_set_id
LEFT JOIN reached r ON r.instance = s.instance AND r.database_name = s.database_name
"""


def recovery_point_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database over the last week: longest gap between good backups, hours since
    the last one, and whether either passes a one-hour recovery point objective."""
    return bk.recovery_point_gaps(_history(spark, data_dir), AS_OF, 7, 1.0)


RECOVERY_POINT_GAPS_SQL = """
WITH g AS (SELECT *, (epoch_us(backup_finish_date)
                      - epoch_us(lag(backup_finish_date) OVER (PARTITION BY instance, database_name
                                                               ORDER BY backup_finish_date, backup_set_id))) / 3600e6 AS gap
           FROM backup_history
           WHERE backup_finish_date IS NOT NULL AND NOT is_damaged AND NOT is_copy_only
             AND backup_finish_date > TIMESTAMPTZ '2026-02-02 00:00:00+00'
             AND backup_finish_date <= TIMESTAMPTZ '2026-02-09 00:00:00+00'),
d AS (SELECT instance, database_name, count(*) AS n_backups, max(gap) AS max_gap_hours,
             max(backup_finish_date) AS last_finish FROM g GROUP BY ALL)
SELECT instance, database_name, n_backups, max_gap_hours, last_finish,
       (epoch_us(TIMESTAMPTZ '2026-02-09 00:00:00+00') - epoch_us(last_finish)) / 3600e6 AS hours_since_last,
       coalesce(max_gap_hours, 0) > 1.0
         OR (epoch_us(TIMESTAMPTZ '2026-02-09 00:00:00+00') - epoch_us(last_finish)) / 3600e6 > 1.0 AS breach
FROM d
"""


RESTORE_SCRIPT_SQL = f"""
WITH chain AS ({RESTORE_CHAIN_SQL}),
steps AS (SELECT c.instance, c.database_name, c.step, c.backup_set_id, c.complete, h.type, h.is_snapshot, h.physical_device_name AS device,
                 '[' || replace(c.database_name, ']', ']]') || ']' AS name,
                 c.step = max(c.step) OVER (PARTITION BY c.instance, c.database_name) AS is_last
          FROM chain c JOIN backup_history h USING (backup_set_id))
SELECT instance, database_name, step AS position, backup_set_id, complete,
       'RESTORE ' || CASE type WHEN 'L' THEN 'LOG ' ELSE 'DATABASE ' END || name || ' FROM '
       || CASE WHEN lower(device) LIKE 'https://%' THEN 'URL' ELSE 'DISK' END || ' = N''' || replace(device, '''', '''''') || ''' WITH '
       || CASE WHEN type = 'D' AND is_snapshot THEN 'METADATA_ONLY, ' ELSE '' END || CASE type WHEN 'D' THEN 'REPLACE, ' ELSE '' END
       || 'NORECOVERY' || CASE WHEN type = 'L' AND complete AND is_last THEN ', STOPAT = N''2026-02-08T12:00:00''' ELSE '' END AS command
FROM steps
UNION ALL
SELECT instance, database_name, max(step) + 1, NULL, bool_and(complete), 'RESTORE DATABASE ' || name || ' WITH RECOVERY'
FROM steps GROUP BY instance, database_name, name
"""
