"""Ingest laws and streaming jobs: idempotent reruns, restart from checkpoints,
late rows, and equality with the batch reports."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import ingest
from fleetlens.plans import diagnostics as dplans
from fleetlens.plans import ingest as iplans
from fleetlens.plans import metrics as mplans
from fleetlens.plans import replication as rplans
from fleetlens.plans import streams
from fleetlens.plans.ingest import VALID
from fleetlens.sources.tables import SCHEMAS, read_table
from fleetlens.streaming import jobs
from tests.conftest import assert_frames_match, rows_of_spark

KEY = ["metric", "instance", "series", "ts"]


def _sorted_rows(df, cols):
    return sorted(rows_of_spark(df.select(*cols)), key=lambda r: tuple(str(x) for x in r))


def _scratch():
    return tempfile.mkdtemp(prefix="fleetlens-test-")


def test_ingest_matches_clean_reference_and_is_idempotent(spark, odd_dir, duck_odd):
    out = _scratch()
    first = iplans.samples_ingest(spark, odd_dir, out)
    cols = ["metric", "instance", "series", "ts", "value", "day"]
    sql = mplans.clean_samples_sql()
    want = f"SELECT metric, instance, series, ts, value, CAST(timezone('UTC', ts) AS DATE) AS day FROM ({sql})"
    assert_frames_match(first.select(*cols), duck_odd, want)
    before = _sorted_rows(first, cols)
    again = iplans.samples_ingest(spark, odd_dir, out)
    assert _sorted_rows(again, cols) == before
    assert again.groupBy(*KEY).count().filter("count > 1").count() == 0


def test_ingest_with_repeated_rows_gives_the_same_table(spark, odd_dir):
    raw = read_table(spark, odd_dir, "samples")
    doubled = raw.unionByName(raw.limit(500))
    a = ingest.ingest_samples(raw, ingest.IngestPaths(*[os.path.join(_scratch(), x) for x in "abc"]), VALID)
    b = ingest.ingest_samples(doubled, ingest.IngestPaths(*[os.path.join(_scratch(), x) for x in "abc"]), VALID)
    cols = ["metric", "instance", "series", "ts", "value"]
    assert _sorted_rows(a, cols) == _sorted_rows(b, cols)


def test_ingest_quarantines_bad_rows_and_counts_dropped_values(spark):
    t = dt.datetime(2026, 2, 3, 10, 0, 0)
    rows = [("m", "i", {"a": "1"}, t, 1.0), (" ", "i", {"a": "1"}, t, 2.0), ("m", "", {"a": "1"}, t, 3.0),
            ("m", "i", {"a": "1"}, dt.datetime(2025, 12, 31), 4.0), ("m", "i", {"a": "1"}, t, None),
            ("m", "i", {"a": "1"}, t + dt.timedelta(seconds=1), float("nan")),
            ("m", "i", {"a": "1"}, t + dt.timedelta(seconds=2), float("inf"))]
    raw = spark.createDataFrame(rows, SCHEMAS["samples"])
    out = _scratch()
    paths = ingest.IngestPaths(os.path.join(out, "clean"), os.path.join(out, "q"), os.path.join(out, "c"))
    clean = ingest.ingest_samples(raw, paths, VALID)
    assert clean.count() == 1
    reasons = sorted(r.reason for r in spark.read.parquet(paths.quarantine).collect())
    assert reasons == ["empty instance", "empty metric", "ts out of range"]
    c = spark.read.parquet(paths.counts).collect()
    assert (sum(r.n_null for r in c), sum(r.n_nan for r in c), sum(r.n_infinite for r in c)) == (1, 1, 1)


# Rows arrive latest first, so nearly all of them are late.
ORDER = "latest first"


def _split_table(src_file, out_dir, table, n_parts, order_col):
    """Copy a table into ``n_parts`` files in order of ``order_col`` (a staged arrival)."""
    time = "ts" if table == "samples" else "collected_at"
    t = pq.read_table(src_file).sort_by([(time, "descending")] if order_col == ORDER else order_col)
    os.makedirs(out_dir, exist_ok=True)
    step = (t.num_rows + n_parts - 1) // n_parts
    paths = []
    for i in range(n_parts):
        part = t.slice(i * step, step)
        p = os.path.join(out_dir, f"part{i:02d}.{table}.parquet")
        pq.write_table(part, p + ".tmp")
        paths.append(p)
    return paths


def _arrive(paths, upto):
    for p in paths[:upto]:
        if not os.path.exists(p):
            os.replace(p + ".tmp", p)


def test_stream_ingest_in_one_batch_equals_batch_ingest(spark, odd_dir):
    a = streams.samples_stream_ingest(spark, odd_dir, _scratch())
    b = iplans.samples_ingest(spark, odd_dir, _scratch())
    cols = ["metric", "instance", "series", "ts", "value", "day"]
    assert _sorted_rows(a, cols) == _sorted_rows(b, cols)


def test_stream_ingest_restart_writes_no_row_twice(spark, odd_dir):
    src = os.path.join(_scratch(), "src")
    paths = _split_table(os.path.join(odd_dir, "samples.parquet"), src, "samples", 4, "ts")
    out = _scratch()
    data, ckpt = os.path.join(out, "data"), os.path.join(out, "ckpt")
    _arrive(paths, 2)
    jobs.stream_ingest(spark, jobs.read_stream(spark, src, "samples", 1, "*.parquet"), data, ckpt, valid=VALID)
    _arrive(paths, 4)
    final = jobs.stream_ingest(spark, jobs.read_stream(spark, src, "samples", 1, "*.parquet"), data, ckpt, valid=VALID)
    assert final.groupBy(*KEY).count().filter("count > 1").count() == 0
    one = _scratch()
    whole = jobs.stream_ingest(spark, jobs.read_stream(spark, src, "samples", 1, "*.parquet"), os.path.join(one, "d"),
                               os.path.join(one, "c"), valid=VALID)
    cols = ["metric", "instance", "series", "ts", "value"]
    assert _sorted_rows(final, cols) == _sorted_rows(whole, cols)


def test_stream_ingest_sends_late_rows_to_side_table(spark):
    src = os.path.join(_scratch(), "src")
    os.makedirs(src)
    t0 = dt.datetime(2026, 2, 3, 10, 0, 0, tzinfo=dt.timezone.utc)
    schema = pa.schema([("metric", pa.string()), ("instance", pa.string()),
                        ("labels", pa.map_(pa.string(), pa.string())), ("ts", pa.timestamp("us", tz="UTC")),
                        ("value", pa.float64())])

    def write(name, rows):
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(src, name))

    lab = [("sql_instance", "i")]
    write("a.samples.parquet", [{"metric": "m", "instance": "i", "labels": lab, "ts": t0 + dt.timedelta(seconds=s),
                                 "value": float(s)} for s in (0, 30, 600)])
    out = _scratch()
    data, ckpt = os.path.join(out, "data"), os.path.join(out, "ckpt")
    jobs.stream_ingest(spark, jobs.read_stream(spark, src, "samples", 1, "*.parquet"), data, ckpt, valid=VALID)
    write("b.samples.parquet", [{"metric": "m", "instance": "i", "labels": lab, "ts": t0 + dt.timedelta(seconds=s),
                                 "value": v} for s, v in ((30, 99.0), (120, 5.0), (570, 7.0), (630, 8.0))])
    final = jobs.stream_ingest(spark, jobs.read_stream(spark, src, "samples", 1, "*.parquet"), data, ckpt, valid=VALID)
    t0_us = int(t0.timestamp()) * 1_000_000
    got = sorted(r.s for r in final.select(((F.unix_micros("ts") - t0_us) / 1_000_000).alias("s")).collect())
    late = sorted(r.value for r in spark.read.parquet(os.path.join(data, "late")).collect())
    assert late == [5.0, 99.0]
    assert got == [0, 30, 120, 570, 600, 630]
    assert final.filter(F.unix_micros("ts") == t0_us + 30_000_000).first().value == 99.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_replica_latency_equals_batch(spark, folder):
    from tests.conftest import data_root

    d = os.path.join(data_root(), folder)
    a = streams.stream_replica_latency(spark, d, _scratch())
    b = rplans.replica_latency_report(spark, d)
    assert _sorted_rows(a, a.columns) == _sorted_rows(b, a.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_memory_events_equal_batch(spark, folder):
    from tests.conftest import data_root

    d = os.path.join(data_root(), folder)
    a = streams.stream_memory_events(spark, d, _scratch())
    b = dplans.memory_pressure_events(spark, d)
    assert _sorted_rows(a, a.columns) == _sorted_rows(b, a.columns)


def test_stream_memory_events_over_staged_collections(spark, odd_dir):
    src = os.path.join(_scratch(), "src")
    paths = _split_table(os.path.join(odd_dir, "ring_buffer.parquet"), src, "ring_buffer", 3, ORDER)
    _arrive(paths, 3)
    out = _scratch()
    got = jobs.stream_memory_events(spark, jobs.read_stream(spark, src, "ring_buffer", 1, "*.parquet"),
                                    os.path.join(out, "d"), os.path.join(out, "c"))
    batch = dplans.memory_pressure_events(spark, odd_dir)
    assert _sorted_rows(got, got.columns) == _sorted_rows(batch, got.columns)


def test_stream_counter_rate_equals_counter_delta(spark, odd_dir, duck_odd):
    a = streams.stream_counter_rate(spark, odd_dir, _scratch())
    assert_frames_match(a, duck_odd, mplans.COUNTER_DELTA_SQL)


@pytest.mark.parametrize("order", ["ts", ORDER])
def test_stream_counter_rate_keeps_state_across_batches(spark, odd_dir, order):
    src = os.path.join(_scratch(), "src")
    paths = _split_table(os.path.join(odd_dir, "samples.parquet"), src, "samples", 3, order)
    out = _scratch()
    _arrive(paths, 1)
    table = spark.read.schema(SCHEMAS["samples"]).option("pathGlobFilter", "*.parquet")
    jobs.stream_counter_rate(spark, jobs.read_stream(spark, src, "samples", 1, "*.parquet"), table.parquet(src),
                             os.path.join(out, "d"), os.path.join(out, "c"), valid=VALID)
    _arrive(paths, 3)
    staged = jobs.stream_counter_rate(spark, jobs.read_stream(spark, src, "samples", 1, "*.parquet"), table.parquet(src),
                                      os.path.join(out, "d"), os.path.join(out, "c"), valid=VALID)
    batch = mplans.counter_delta(spark, odd_dir)
    cols = ["metric", "instance", "series", "ts", "prev_ts", "reset"]
    assert staged.groupBy("metric", "instance", "series", "ts").count().filter("count > 1").count() == 0
    assert _sorted_rows(staged, cols) == _sorted_rows(batch, cols)


def test_stream_rollup_tumbling_rows_equal_cpu_average(spark, sf_dir):
    got = streams.stream_rollup(spark, sf_dir, _scratch())
    tumbling = got.filter(F.col("size") == "tumbling_5m").select(
        F.col("window_start").alias("bucket_start"), "instance", "avg_cpu", F.col("n").alias("n_samples"))
    want = mplans.cpu_avg_by_instance(spark, sf_dir)
    a = _sorted_rows(tumbling, want.columns)
    b = _sorted_rows(want, want.columns)
    assert len(a) == len(b)
    assert all(x[:2] == y[:2] and abs(x[2] - y[2]) < 1e-9 and x[3] == y[3] for x, y in zip(a, b))


def test_stream_forecast_publishes_floored_gauges(spark, sf_dir):
    got = streams.stream_forecast(spark, sf_dir, _scratch()).collect()
    assert got and all(r.value >= 0 for r in got)
    assert {r.gauge for r in got} <= {"db_cpu_process_percent_yhat", "db_cpu_process_percent_yhat_lower",
                                      "db_cpu_process_percent_yhat_upper"}



def test_reports_from_the_clean_table_match_reports_from_raw_samples(spark, odd_dir):
    from fleetlens.operators import timeseries as ts_ops

    clean_table = iplans.samples_ingest(spark, odd_dir, _scratch())
    counters = clean_table.filter(F.col("metric").endswith("_total"))
    a = ts_ops.counter_delta(ts_ops.from_clean_table(counters))
    b = mplans.counter_delta(spark, odd_dir)
    cols = ["metric", "instance", "series", "ts", "prev_ts", "delta", "reset"]
    assert _sorted_rows(a, cols) == _sorted_rows(b, cols)


@pytest.mark.parametrize("order", ["ts", ORDER])
def test_staged_samples_give_the_batch_results_after_a_restart(spark, odd_dir, duck_odd, order):
    src = os.path.join(_scratch(), "src")
    paths = _split_table(os.path.join(odd_dir, "samples.parquet"), src, "samples", 4, order)
    data, ckpt = os.path.join(_scratch(), "data"), os.path.join(_scratch(), "ckpt")
    for n in (2, 4):
        _arrive(paths, n)
        windows = jobs.stream_rollup(spark, jobs.read_stream(spark, src, "samples", 1, "*.parquet"), data, ckpt, valid=VALID)
    assert_frames_match(windows, duck_odd, streams.STREAM_ROLLUP_SQL)
    clean = jobs.publish_clean(spark, data, VALID)
    cols = ["metric", "instance", "series", "ts", "value", "day"]
    assert _sorted_rows(clean, cols) == _sorted_rows(iplans.samples_ingest(spark, odd_dir, _scratch()), cols)


def test_streams_survive_batches_without_usable_rows(spark):
    # Made-up rows for the test: one without a value, one record that is no XML.
    src, out = _scratch(), _scratch()
    row = ("db_cpu_process_percent", "i", {"sql_instance": "i"}, dt.datetime(2026, 2, 3), None)
    record = ("i", dt.datetime(2026, 2, 3), 5, "RING_BUFFER_RESOURCE_MONITOR", 1, "<Record")
    for name, value in (("samples", row), ("ring_buffer", record)):
        spark.createDataFrame([value], SCHEMAS[name]).write.parquet(f"{src}/{name}.parquet")
    for _ in range(2):
        for job in (streams.samples_stream_ingest, streams.stream_rollup, streams.stream_forecast,
                    streams.stream_counter_rate, streams.stream_memory_events):
            assert job(spark, src, f"{out}/{job.__name__}").count() == 0
        for name, value in (("samples", row), ("ring_buffer", record)):
            spark.createDataFrame([value], SCHEMAS[name]).write.mode("append").parquet(f"{src}/{name}.parquet")
