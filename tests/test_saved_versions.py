"""Saved table versions, daily column sketches and reported settings."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators import policy, quality, tables
from fleetlens.plans import storage
from fleetlens.sources.tables import read_table


def test_diff_of_saved_versions_reads_changed_buckets_only(spark, tmp_path):
    schema = "k bigint, v string, at timestamp, tags array<string>"
    at = dt.datetime(2026, 2, 1, 0, 0, 0, 1)
    base = spark.createDataFrame([(k, str(k), at, ["a", None]) for k in range(300)] + [(None, "none", None, None)], schema)
    # Changes that a careless digest misses: a null that moves, one microsecond, one changed null key.
    current = spark.createDataFrame(
        [(k, str(k), at, ["a", None]) for k in range(300) if k not in (5, 6, 7)]
        + [(5, "5", at, [None, "a"]), (6, "6", at + dt.timedelta(microseconds=1), ["a", None]), (None, None, None, None), (900, "n", None, None)], schema)
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    tables.save_version(base, old, ["k"])
    tables.save_version(current, new, ["k"])
    want = sorted(map(str, tables.table_diff(base, current, ["k"]).collect()))
    assert len(want) == 5
    assert sorted(map(str, tables.version_diff(spark, old, new, ["k"]).collect())) == want
    assert 1 <= len(tables.changed_buckets(spark, old, new)) <= 5
    assert tables.changed_buckets(spark, old, old) == []
    assert tables.version_diff(spark, old, old, ["k"]).count() == 0


def test_daily_sketches_add_up(spark, sf_dir, tmp_path):
    perf = read_table(spark, sf_dir, "volume_perf").filter("ts is not null")
    cut, out = F.lit("2026-02-05 12:00:00").cast("timestamp"), str(tmp_path / "days")
    quality.update_column_sketches(perf.filter(F.col("ts") < cut), storage.PERF_NUMERIC, out)
    # The second call sees no row of the days before the last one kept.
    recent = perf.filter(F.col("ts") >= F.lit("2026-02-04 00:00:00").cast("timestamp"))
    got = {r.column: r for r in quality.merged_statistics(quality.update_column_sketches(recent, storage.PERF_NUMERIC, out)).collect()}
    exact = quality.column_statistics(perf, storage.PERF_NUMERIC).collect()
    assert len(got) == len(exact) == len(storage.PERF_NUMERIC)
    for e in exact:
        g = got[e.column]
        assert (g.n, g.n_null, g.min_value, g.max_value) == (e.n, e.n_null, e.min_value, e.max_value)
        assert abs(g.n_distinct - e.n_distinct) <= 0.03 * e.n_distinct + 1
        below, upto = perf.agg(F.count_if(F.col(e.column) < g.p95), F.count_if(F.col(e.column) <= g.p95)).first()
        assert below / (e.n - e.n_null) - 0.02 <= 0.95 <= upto / (e.n - e.n_null) + 0.02


def test_sketches_of_empty_columns(spark, tmp_path):
    rows = spark.createDataFrame([(dt.datetime(2026, 2, 1), None)], "ts timestamp, v bigint")
    got = quality.merged_statistics(quality.update_column_sketches(rows, ["v"], str(tmp_path / "days"))).collect()
    assert [tuple(r) for r in got] == [("v", 1, 1, 0, None, None, None, None, None)]


def test_latest_reported_setting_counts(spark):
    day = dt.datetime(2026, 2, 1)
    rows = [("i", "max_dop", "4", "8", "8", day), ("i", "max_dop", "8", None, "8", day + dt.timedelta(hours=1)), ("i", "xps", None, None, None, day)]
    reported = spark.createDataFrame(rows, "instance string, name string, configured string, running string, recommended string, collected_at timestamp")
    settings = policy.latest_settings(reported)
    assert {tuple(r) for r in settings.collect()} == {("i", "max_dop", "8", "8"), ("i", "xps", None, None)}
    rules = [policy.Rule("a", "max_dop", "equals_recommended"), policy.Rule("b", "xps", "equals", "1")]
    assert {r.rule: r.passed for r in policy.compliance_check(settings, rules).collect()} == {"a": True, "b": False}
