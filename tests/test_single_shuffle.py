"""Reports that compare neighbouring readings, or average per volume, read and shuffle their input once."""

import pytest

from fleetlens.plans import diagnostics, metrics, storage

JOBS = [metrics.counter_delta, metrics.counter_resets, metrics.scrape_gaps, metrics.instant_values,
        diagnostics.io_delta_by_file, storage.volume_latency_quantiles]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_scan_and_one_shuffle_without_broadcasts(spark, sf_dir, job):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert plan.count("FileScan") == 1 and plan.count("Exchange ") == 1, plan
