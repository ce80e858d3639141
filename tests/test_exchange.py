"""Sources, sinks and table versions: exact round trips, parsers on made-up
lines (including malformed ones), and the laws of diffs, rebuilds and tag batches."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from fleetlens.operators import backups as bk
from fleetlens.operators import maintenance as mt
from fleetlens.operators import policy, tables
from fleetlens.plans import governance
from fleetlens.sources import text_formats
from fleetlens.sources.tables import SCHEMAS, read_table
from tests.conftest import rows_of_spark


def _scratch():
    return tempfile.mkdtemp(prefix="fleetlens-test-")


def _rows(df, cols=None):
    return sorted(rows_of_spark(df.select(*(cols or df.columns))), key=lambda r: tuple(str(x) for x in r))


# ------------------------------------------------------------------ JSON range responses

def test_range_responses_parse_times_as_doubles(spark):
    # Made-up response documents for the test.
    doc = {"data": {"result": [
        {"metric": {"__name__": "db_cpu_percent", "sql_instance": "s1", "job": "mssql"},
         "values": [[1.700000000123e9, "12.5"], ["1770163200.557", "1e3"]]},
        {"metric": {"__name__": "db_cpu_percent", "sql_instance": "s2"}, "values": []}]}}
    docs = spark.createDataFrame([(json.dumps(doc),)], "value string")
    got = text_formats.parse_range_responses(docs).select(
        "metric", "instance", "series", F.unix_micros("ts").alias("us"), "value").collect()
    assert [(r.metric, r.instance, r.series, r.us, r.value) for r in got] == [
        ("db_cpu_percent", "s1", "job=mssql,sql_instance=s1", 1700000000123000, 12.5),
        ("db_cpu_percent", "s1", "job=mssql,sql_instance=s1", 1770163200557000, 1000.0)]


# ------------------------------------------------------------------ exposition text


def test_exposition_lines_with_broken_or_repeated_labels_are_counted(spark):
    # Made-up lines for the test.
    lines = ["m{garbage here} 1 1000", 'm{a="1",a="2"} 1 1000', 'm{a="1",b="x, y"} 2 1000', "m{} 3 1000"]
    parsed = text_formats.parse_exposition(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert [r.value for r in text_formats.exposition_samples(parsed).collect()] == [2.0, 3.0]
    assert text_formats.count_unparsable(parsed).first().n_unparsable == 2


def test_latest_gauge_ties_take_the_largest_value(spark):
    t = dt.datetime(2026, 2, 3)
    df = spark.createDataFrame([("g", 'a\\b"c', t, 1.0), ("g", 'a\\b"c', t, 3.0), ("g", 'a\\b"c', t - dt.timedelta(1), 9.0)],
                               "metric string, instance string, ts timestamp, value double")
    r = text_formats.latest_gauge_lines(df, ["g"]).collect()[0]
    assert r.value == 3.0 and r.line == 'g{sql_instance="a\\\\b\\"c"} 3.0'


# ------------------------------------------------------------------ process logs

def test_process_logs_split_into_typed_columns(spark):
    # Made-up tool output for the test.
    rows = [("h1", "USER PID %CPU %MEM VSZ RSS TTY STAT START TIME COMMAND"),
            ("h1", "mssql 1234 97.5 61.2 8123456 4012345 ? Sl 09:12 88:01 /opt/mssql/bin/sqlservr -x --y"),
            ("h1", "root 1 0.0 0.1 1000 200 ? Ss Feb02 0:02 /sbin/init"), ("h1", "")]
    got = text_formats.parse_process_log(spark.createDataFrame(rows, "host string, value string"), "ps").collect()
    assert [(r.user, r.pid, r.cpu_pct, r.command) for r in got] == [
        ("mssql", 1234, 97.5, "/opt/mssql/bin/sqlservr -x --y"), ("root", 1, 0.0, "/sbin/init")]
    vm = [("h2", "procs -----------memory---------- ---swap-- -----io---- -system-- ------cpu-----"),
          ("h2", " r  b   swpd   free   buff  cache   si   so    bi    bo   in   cs us sy id wa st"),
          ("h2", " 2  0      0 812340  10240 204800    0    0     5    12  100  200  7  3 90  0  0")]
    v = text_formats.parse_process_log(spark.createDataFrame(vm, "host string, value string"), "vmstat").collect()
    assert len(v) == 1 and (v[0].r, v[0].free, v[0].id) == (2, 812340, 90)


# ------------------------------------------------------------------ CSV external table


# ------------------------------------------------------------------ file listing


# ------------------------------------------------------------------ named tables, rewrites, exports


# ------------------------------------------------------------------ table versions

def test_applying_a_diff_to_the_base_gives_the_current_table(spark, odd_dir):
    stats = read_table(spark, odd_dir, "file_stats")
    base = governance._counters_at(stats, governance.BASE_VERSION_AT)
    current = governance._counters_at(stats, None)
    key = ["instance", "database_id", "file_id"]
    diff = tables.table_diff(base, current, key)
    changes = diff.withColumn("change_ts", F.lit("2026-02-08 00:00:00").cast("timestamp"))
    rebuilt = tables.table_as_of(base, changes, key, "2026-02-09 00:00:00")
    assert _rows(rebuilt) == _rows(current)
    assert tables.table_diff(current, current, key).count() == 0


def test_diff_marks_inserts_updates_and_deletes(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    cur = spark.createDataFrame([(2, "B"), (3, "c"), (None, "n")], "k int, v string")
    got = sorted((r.op, r.k, r.v) for r in tables.table_diff(base, cur, ["k"]).collect())
    assert got == [("D", 1, "a"), ("I", 3, "c"), ("U", 2, "B")]


def test_rebuild_at_a_time_takes_the_last_change(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    t = dt.datetime(2026, 2, 5)
    ch = spark.createDataFrame([("U", 1, "a2", t), ("U", 1, "a3", t + dt.timedelta(hours=2)), ("D", 2, None, t),
                                ("I", 3, "c", t + dt.timedelta(days=3))],
                               "op string, k int, v string, change_ts timestamp")
    got = sorted(tuple(r) for r in tables.table_as_of(base, ch, ["k"], "2026-02-05 01:00:00").collect())
    assert got == [(1, "a2")]
    got = sorted(tuple(r) for r in tables.table_as_of(base, ch, ["k"], "2026-02-09 00:00:00").collect())
    assert got == [(1, "a3"), (3, "c")]


def test_tag_batch_last_write_wins(spark):
    tags = spark.createDataFrame([("v1", "dba", "tier", "Gold "), ("v1", "dba", "owner", "x"), ("v2", "dba", "tier", "b")],
                                 "resource_id string, namespace string, key string, value string")
    ch = spark.createDataFrame([("v1", "dba", "tier", "set", "gold", 1), ("v1", "dba", "tier", "set", "silver", 2),
                                ("v1", "dba", "owner", "remove", None, 1), ("v3", "app", "x", "set", "y", 1),
                                ("v2", "dba", "tier", "remove", None, 1), ("v2", "dba", "tier", "set", "c", 2)],
                               "resource_id string, namespace string, key string, action string, value string, seq int")
    got = sorted(tuple(r) for r in tables.apply_tags(tags, ch).collect())
    assert got == [("v1", "dba", "tier", "silver"), ("v2", "dba", "tier", "c"), ("v3", "app", "x", "y")]


def test_apply_tags_report_normalises_values(spark, odd_dir):
    got = governance.apply_tags(spark, odd_dir).collect()
    assert all(r.value is None or r.value == r.value.strip().lower() for r in got)


# ------------------------------------------------------------------ policy

def test_compliance_operators_and_missing_settings(spark):
    settings = spark.createDataFrame(
        [("a", "files", "4", None), ("a", "mode", "FULL", "FULL"), ("a", "path", "/var/opt/x", None),
         ("b", "files", "2", None), ("b", "mode", "SIMPLE", "FULL")],
        "instance string, name string, running string, recommended string")
    rules = [policy.Rule("r1", "files", "at_least", "4"), policy.Rule("r2", "files", "at_most", "3"),
             policy.Rule("r3", "mode", "equals_recommended"), policy.Rule("r4", "path", "pattern", "/var/.*"),
             policy.Rule("r5", "path", "contains", "OPT"), policy.Rule("r6", "mode", "in_set", ["FULL", "BULK"]),
             policy.Rule("r7", "mode", "equals", "FULL")]
    got = {(r.instance, r.rule): r.passed for r in policy.compliance_check(settings, rules).collect()}
    assert got == {("a", "r1"): True, ("a", "r2"): False, ("a", "r3"): True, ("a", "r4"): True, ("a", "r5"): True,
                   ("a", "r6"): True, ("a", "r7"): True, ("b", "r1"): False, ("b", "r2"): True, ("b", "r3"): False,
                   ("b", "r4"): False, ("b", "r5"): False, ("b", "r6"): False, ("b", "r7"): False}


# ------------------------------------------------------------------ audit detail, backup names and plans

def test_audit_detail_xml_parses_back(spark, sf_dir):
    log = read_table(spark, sf_dir, "command_log")
    detail = mt.xml_audit_detail(log)
    schema = "database_name string, object_name string, command_type string, error_number int"
    back = detail.select("id", F.from_xml("detail", schema).alias("x")).select("id", "x.*")
    want = log.select("id", "database_name", "object_name", "command_type", "error_number")
    assert _rows(back) == _rows(want)


def test_backup_paths_shorten_long_database_names(spark):
    long_name = "d" * 300
    h = spark.createDataFrame(
        [(1, "srv\\INST", long_name, "D", dt.datetime(2026, 2, 3, 4, 5, 6), None, None, None, None, None, False,
          False, True, 1, "/var/opt/mssql/backup/x.bak"),
         (2, "srv", "db", "L", dt.datetime(2026, 2, 3, 4, 5, 6), None, None, None, None, None, False, False, False,
          1, "/var/opt/mssql/backup/y.trn")], SCHEMAS["backup_history"])
    got = {r.backup_set_id: r for r in bk.render_backup_path(h).collect()}
    assert got[1].path_length == 259 and got[1].file_name.startswith("ddd")
    assert got[2].file_name == "db--LOG--20260203T040506Z--srv.trn"
    named = h.filter("backup_set_id = 1").withColumn("database_name", F.lit("db"))
    names = {bk.render_backup_path(named.withColumn("instance", F.lit(i))).first().file_name
             for i in ("srv__a\\INST", "srv_a\\INST")}
    assert names == {"db--FULL--copy--20260203T040506Z--srv__a--INST.bak", "db--FULL--copy--20260203T040506Z--srv_a--INST.bak"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compliance_report_has_every_rule_for_every_instance(spark, folder):
    from tests.conftest import data_root

    d = os.path.join(data_root(), folder)
    got = governance.compliance_check(spark, d)
    n_inst = read_table(spark, d, "db_files").select("instance").distinct().count()
    assert got.count() == n_inst * len(governance.FLEET_RULES)
    assert got.filter(F.col("passed").isNull()).count() == 0
