"""Replication and diagnostics reports against reference SQL, a Python
brute-force shredder for the XML ring buffer, and hand-worked cases."""

import datetime as dt
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from fleetlens.operators import diagnostics as diag
from fleetlens.operators import replication as rep
from fleetlens.plans import diagnostics as dplans
from fleetlens.plans import replication as rplans
from tests.conftest import assert_frames_match

CASES = [
    (rplans.replica_status, rplans.REPLICA_STATUS_SQL),
    (rplans.replica_latency_report, rplans.REPLICA_LATENCY_REPORT_SQL),
    (rplans.replica_lag_report, rplans.REPLICA_LAG_REPORT_SQL),
    (rplans.failover_plan, rplans.FAILOVER_PLAN_SQL),
    (dplans.io_latency_by_drive, dplans.IO_LATENCY_BY_DRIVE_SQL),
    (dplans.io_delta_by_file, dplans.IO_DELTA_BY_FILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_frames_match(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_frames_match(job(spark, odd_dir), duck_odd, sql)


def _state_rows(spark, rows):
    schema = ("instance string, ts timestamp, group_id string, replica_id string, group_database_id string, "
              "is_local boolean, is_primary_replica boolean, log_send_queue_size bigint, log_send_rate bigint, "
              "redo_queue_size bigint, redo_rate bigint, last_commit_time timestamp, last_redone_time timestamp, "
              "database_name string")
    return spark.createDataFrame(rows, schema)


def test_drain_time_divides_zero_rate_by_one(spark):
    t = dt.datetime(2026, 2, 5)
    states = _state_rows(spark, [
        ("a", t, "g", "r1", "d", True, True, 500, 100, 500, 0, t, t, "db"),
        ("a", t, "g", "r2", "d", False, False, 500, 100, None, 10, t, t, "db"),
        ("a", t, "g", "r3", "d", True, False, None, 100, 7, None, t, t, "db")])
    replicas = spark.createDataFrame([("g", "r1", "s1", "SYNC"), ("g", "r2", "s2", "SYNC"), ("g", "r3", "s3", "SYNC")],
                                     "group_id string, replica_id string, replica_server_name string, "
                                     "availability_mode_desc string")
    got = {r.replica_id: (r.send_latency_sec, r.redo_latency_sec)
           for r in rep.queue_latency(states, replicas).collect()}
    assert float(got["r1"][0]) == 5.0 and float(got["r1"][1]) == 500.0
    assert got["r2"] == (None, None)
    assert got["r3"] == (None, None)


def test_lag_counts_second_boundaries_and_null_is_zero(spark):
    t = dt.datetime(2026, 2, 5)
    states = _state_rows(spark, [
        ("p", t, "g", "r1", "d", True, True, None, None, None, None, dt.datetime(2026, 2, 5, 0, 0, 1, 100000), t, "db"),
        ("p", t, "g", "r2", "d", False, False, 1, 1, 1, 1, dt.datetime(2026, 2, 5, 0, 0, 0, 900000), t, "db"),
        ("p", t, "g", "r3", "d", False, False, 1, 1, 1, 1, None, t, "db")])
    replicas = spark.createDataFrame([("g", "r2", "s2"), ("g", "r3", "s3")],
                                     "group_id string, replica_id string, replica_server_name string")
    got = {r.replica_id: r.secs_behind_primary for r in rep.replica_lag(states, replicas).collect()}
    assert got == {"r2": 1, "r3": 0}


def test_write_guard_tests_stall_not_count(spark):
    fs = spark.createDataFrame([("i", dt.datetime(2026, 2, 5), 5, 1, 0, 4, 0, 0, 0, 0, 4096),
                                ("i", dt.datetime(2026, 2, 5), 5, 2, 0, 0, 0, 9, 9, 0, 0)],
                               "instance string, ts timestamp, database_id int, file_id int, num_of_reads bigint, "
                               "num_of_writes bigint, io_stall_read_ms bigint, io_stall_write_ms bigint, "
                               "io_stall bigint, num_of_bytes_read bigint, num_of_bytes_written bigint")
    files = spark.createDataFrame([("i", 5, 1, "D:\\data\\a.mdf"), ("i", 5, 2, "E:\\log\\a.ldf")],
                                  "instance string, database_id int, file_id int, physical_name string")
    got = {r.drive: r for r in diag.io_latency(fs, files).collect()}
    assert got["D:"].write_latency_ms == 0 and got["D:"].bytes_per_write == 0
    assert got["E:"].write_latency_ms is None and got["E:"].bytes_per_write is None


def _brute_force_events(path, ring_type, fields):
    rows = pq.read_table(path).to_pylist()
    best = {}
    for r in rows:
        if r["ring_buffer_type"] != ring_type or r["record"] is None:
            continue
        try:
            root = ET.fromstring(r["record"])
        except ET.ParseError:
            continue
        key = (r["instance"], r["ticks"])
        if key in best and best[key][0] <= r["collected_at"]:
            continue
        vals = []
        for p, cast in fields:
            el = root.find(p)
            vals.append(None if el is None or el.text is None else cast(el.text))
        when = r["collected_at"] + dt.timedelta(milliseconds=r["ticks"] - r["ms_ticks"])
        best[key] = (r["collected_at"], when, vals)
    return {k: (v[1].timestamp(), *v[2]) for k, v in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_memory_events_match_brute_force(spark, folder):
    import os

    from tests.conftest import data_root

    d = os.path.join(data_root(), folder)
    fields = [("ResourceMonitor/Notification", str), ("ResourceMonitor/IndicatorsSystem", int),
              ("MemoryRecord/MemoryUtilization", int), ("MemoryNode/ReservedMemory", int),
              ("MemoryNode/CommittedMemory", int), ("MemoryRecord/TotalPhysicalMemory", int),
              ("MemoryRecord/AvailablePhysicalMemory", int), ("MemoryRecord/TotalPageFile", int),
              ("MemoryRecord/AvailablePageFile", int)]
    want = _brute_force_events(os.path.join(d, "ring_buffer.parquet"), diag.RESOURCE_MONITOR, fields)
    got = {(r[0], r[1]): (r[2].timestamp(), *r[3:]) for r in dplans.memory_pressure_events(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scheduler_events_match_brute_force(spark, folder):
    import os

    from tests.conftest import data_root

    d = os.path.join(data_root(), folder)
    fields = [("SchedulerMonitorEvent/SystemHealth/ProcessUtilization", int),
              ("SchedulerMonitorEvent/SystemHealth/SystemIdle", int)]
    want = _brute_force_events(os.path.join(d, "ring_buffer.parquet"), diag.SCHEDULER_MONITOR, fields)
    want = {k: (*v, None if v[1] is None or v[2] is None else max(0, 100 - v[1] - v[2])) for k, v in want.items()}
    got = {(r[0], r[1]): (r[2].timestamp(), *r[3:]) for r in dplans.scheduler_cpu_history(spark, d).collect()}
    assert got == want


def test_malformed_records_are_counted(spark, sf_dir):
    q = dplans.ring_buffer_quality(spark, sf_dir).groupBy().sum("n_malformed").collect()[0][0]
    rows = pq.read_table(f"{sf_dir}/ring_buffer.parquet").to_pylist()
    bad = 0
    for r in rows:
        try:
            ET.fromstring(r["record"])
        except (ET.ParseError, TypeError):
            bad += 1
    assert q == bad
