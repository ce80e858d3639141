"""Late rows and label sets with commas and equal signs, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import timeseries as ts_ops
from fleetlens.operators.ingest import IngestPaths, ingest_samples
from fleetlens.operators.quality import sample_integrity
from fleetlens.plans import diagnostics, replication
from fleetlens.plans.ingest import VALID
from fleetlens.sources.tables import SCHEMAS, read_table
from fleetlens.streaming import jobs

START = dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc)
# Both label maps have the same text when joined by commas.
ALIKE = [{"env": "1,job=2"}, {"env": "1", "job": "2"}]


def samples(spark, rows):
    return spark.createDataFrame([("x_total", "i", labels, START + dt.timedelta(seconds=s), v) for labels, s, v in rows], SCHEMAS["samples"])


def test_label_sets_with_the_same_text_stay_apart(spark):
    df = samples(spark, [(labels, 0, float(k)) for k, labels in enumerate(ALIKE)])
    assert {(r.value, r.n_series) for r in ts_ops.label_values(df, "x_total", "env").collect()} == {("1,job=2", 1), ("1", 1)}
    found = sample_integrity(df).first()
    assert (found.n_conflicts, found.n_repeats) == (0, 0)


@pytest.mark.parametrize("kept", [10**6, 60])
def test_counter_stream_corrects_late_readings(spark, tmp_path, kept):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    order = [0, 600, 30, 900, 90, 60, 870, 1200, 630, 900, 15]
    for batch, second in enumerate(order):
        # The repeated reading brings a larger value, which wins.
        value = 50.0 if batch == 9 else float(second % 400)
        samples(spark, [(labels, second, value + k) for k, labels in enumerate(ALIKE)]).coalesce(1).write.mode("append").parquet(source)
        if batch in (3, 10):
            stream = jobs.read_stream(spark, source, "samples", 1, "*.parquet")
            got = jobs.stream_counter_rate(spark, stream, spark.read.schema(SCHEMAS["samples"]).parquet(source), out + "/d", out + "/c",
                                           VALID, kept)
    want = ts_ops.counter_delta(ts_ops.clean_samples(spark.read.schema(SCHEMAS["samples"]).parquet(source), valid=VALID))
    columns = ["ts", "prev_ts", "delta", "per_sec", "reset"]
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))


def test_replica_latency_does_not_depend_on_arrival(spark, sf_dir, tmp_path):
    states = read_table(spark, sf_dir, "replica_states")
    days = [r.d for r in states.select(F.to_date("ts").alias("d")).distinct().orderBy(F.desc("d")).collect()]
    for day in days:
        states.filter(F.to_date("ts") == F.lit(day)).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    got = jobs.stream_replica_latency(spark, jobs.read_stream(spark, str(tmp_path / "in"), "replica_states", 1, "*.parquet"),
                                      read_table(spark, sf_dir, "replicas"), str(tmp_path / "d"), str(tmp_path / "c"))
    want = replication.replica_latency_report(spark, sf_dir).select(got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_ingest_keeps_a_day_in_any_session_zone(spark, tmp_path, zone):
    paths = IngestPaths(*[str(tmp_path / name) for name in "abc"])
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ingest_samples(samples(spark, [({}, k, 1.0) for k in range(100)]), paths, VALID)
        assert ingest_samples(samples(spark, [({}, 200, 1.0)]), paths, VALID).count() == 101
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_malformed_memory_records_are_counted(spark, odd_dir, tmp_path):
    diagnostics.memory_pressure_events(spark, odd_dir, str(tmp_path))
    ring = read_table(spark, odd_dir, "ring_buffer").filter("ring_buffer_type = 'RING_BUFFER_RESOURCE_MONITOR'")
    cut = ring.filter(~F.rtrim("record").endswith("</Record>")).count()
    assert spark.read.parquet(str(tmp_path / "malformed_counts")).agg(F.sum("n_malformed")).first()[0] >= cut > 0
