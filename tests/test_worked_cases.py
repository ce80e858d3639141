"""Hand-worked cases of the rate and buffer-pool rules."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators import diagnostics as diag
from fleetlens.operators import timeseries as ts_ops
from fleetlens.plans.ingest import VALID
from fleetlens.sources.tables import SCHEMAS


def _counter(spark, points, start=dt.datetime(2026, 2, 3, 10, 0, 0)):
    rows = [("c_total", "i", {"sql_instance": "i"}, start + dt.timedelta(seconds=s), v) for s, v in points]
    return spark.createDataFrame(rows, SCHEMAS["samples"])


def test_rate_counts_a_reset_as_the_new_value(spark):
    # 100, 160, 30 at 0, 30 and 60 s: increase 60 + 30 over 60 s.
    raw = _counter(spark, [(0, 100.0), (30, 160.0), (60, 30.0)])
    clean = ts_ops.clean_samples(raw, chunk=ts_ops.by_bucket(300), valid=VALID)
    r = ts_ops.window_rate(clean).collect()
    assert len(r) == 1 and r[0].rate == 1.5


def test_instant_rate_uses_the_last_two_readings(spark):
    raw = _counter(spark, [(0, 100.0), (30, 160.0), (60, 30.0)])
    clean = ts_ops.clean_samples(raw, chunk=ts_ops.by_step(900), valid=VALID)
    r = ts_ops.instant_rate(clean).collect()
    assert len(r) == 1 and r[0].irate == 1.0


def test_a_single_reading_gives_no_rate(spark):
    clean = ts_ops.clean_samples(_counter(spark, [(0, 100.0)]), chunk=ts_ops.by_bucket(300), valid=VALID)
    assert ts_ops.window_rate(clean).count() == 0


def test_buffer_pool_megabytes_truncate(spark):
    pages = spark.range(255).select(F.lit("i").alias("instance"), F.lit(5).alias("database_id"))
    r = diag.buffer_pool_usage(pages).collect()[0]
    assert (r.cached_pages, r.cached_mb) == (255, 1)
