"""Backup, maintenance-log and inventory reports against reference SQL, plus
hand-worked cases for durations, retention and rule selection."""

import datetime as dt

import pytest

from fleetlens.operators import backups as bk
from fleetlens.operators import inventory as inv
from fleetlens.operators import maintenance as mt
from fleetlens.plans import backups as bplans
from fleetlens.plans import maintenance as mplans
from fleetlens.sources.tables import SCHEMAS
from tests.conftest import assert_frames_match

CASES = [
    (bplans.backup_with_database_size, bplans.BACKUP_WITH_DATABASE_SIZE_SQL),
    (bplans.backup_retention_plan, bplans.BACKUP_RETENTION_PLAN_SQL),
    (bplans.log_chain_breaks, bplans.LOG_CHAIN_BREAKS_SQL),
    (bplans.last_backup_by_type, bplans.LAST_BACKUP_BY_TYPE_SQL),
    (bplans.backup_throughput, bplans.BACKUP_THROUGHPUT_SQL),
    (bplans.restore_chain, bplans.RESTORE_CHAIN_SQL),
    (bplans.recovery_point_gaps, bplans.RECOVERY_POINT_GAPS_SQL),
    (mplans.command_outcomes, mplans.COMMAND_OUTCOMES_SQL),
    (mplans.last_success, mplans.LAST_SUCCESS_SQL),
    (mplans.maintenance_freshness, mplans.MAINTENANCE_FRESHNESS_SQL),
    (mplans.purge_history, mplans.PURGE_HISTORY_SQL),
    (mplans.qualified_object_name, mplans.QUALIFIED_OBJECT_NAME_SQL),
    (mplans.database_inventory, mplans.DATABASE_INVENTORY_SQL),
    (mplans.select_by_patterns, mplans.SELECT_BY_PATTERNS_SQL),
    (mplans.unmatched_requests, mplans.UNMATCHED_REQUESTS_SQL),
    (mplans.name_collisions, mplans.NAME_COLLISIONS_SQL),
    (mplans.database_list_per_instance, mplans.DATABASE_LIST_PER_INSTANCE_SQL),
    (mplans.tempdb_file_uniformity, mplans.TEMPDB_FILE_UNIFORMITY_SQL),
    (mplans.missing_on_replica, mplans.MISSING_ON_REPLICA_SQL),
    (mplans.split_instance_name, mplans.SPLIT_INSTANCE_NAME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_frames_match(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_frames_match(job(spark, odd_dir), duck_odd, sql)


def test_duration_text(spark):
    t = dt.datetime(2026, 2, 1)
    rows = [(1, "i", "X", t, t + dt.timedelta(seconds=59), 0), (2, "i", "X", t, t + dt.timedelta(seconds=90061), 5),
            (3, "i", "X", t, None, None), (4, "i", "X", t, t, None)]
    df = spark.createDataFrame(rows, "id long, instance string, command_type string, start_time timestamp, "
                                     "end_time timestamp, error_number int")
    got = {r.id: (r.outcome, r.duration_text) for r in mt.command_outcomes(df).collect()}
    assert got == {1: ("Succeeded", "00:00:59"), 2: ("Failed", "1.01:01:01"), 3: ("Unfinished", None),
                   4: ("Not Executed", "00:00:00")}


def _history(spark, rows):
    full = []
    for (sid, typ, start, damaged) in rows:
        full.append((sid, "i", "db", typ, start, start + dt.timedelta(minutes=1), None, None, None, None,
                     False, damaged, False, 1, "/b/x"))
    return spark.createDataFrame(full, SCHEMAS["backup_history"])


def test_logs_are_kept_back_to_the_last_full(spark):
    as_of = dt.datetime(2026, 2, 9)
    h = _history(spark, [(1, "D", as_of - dt.timedelta(hours=200), False),
                         (2, "L", as_of - dt.timedelta(hours=190), False),
                         (3, "L", as_of - dt.timedelta(hours=205), False)])
    got = {r.backup_set_id: (r.effective_cutoff, r.expire)
           for r in bk.retention_plan(h, "2026-02-09 00:00:00", 168).collect()}
    assert got[2] == (as_of - dt.timedelta(hours=200), False)
    assert got[3] == (as_of - dt.timedelta(hours=200), True)
    assert got[1] == (as_of - dt.timedelta(hours=168), True)
    no_full = _history(spark, [(4, "L", as_of - dt.timedelta(hours=500), False)])
    r = bk.retention_plan(no_full, "2026-02-09 00:00:00", 168).collect()[0]
    assert r.effective_cutoff is None and r.expire is False


def test_exclusion_wins_and_underscore_is_literal(spark):
    df = spark.createDataFrame([("s", "db_1", 5, False, False), ("s", "db_2", 6, False, False),
                                ("s", "dbx2", 7, False, False)],
                               "instance string, database_name string, database_id int, is_system boolean, "
                               "is_replicated boolean")
    got = {r.database_name: r.position for r in inv.select_by_patterns(df, "-db_2,db%").collect()}
    assert got == {"db_1": 2, "dbx2": 2}


def test_backup_paths_stay_within_the_device_limit(spark, sf_dir):
    rows = bplans.render_backup_path(spark, sf_dir).collect()
    assert rows and all(r.path_length <= 259 for r in rows)
    assert all("{" not in r.file_name for r in rows)
