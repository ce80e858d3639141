"""Metric reports against their reference SQL, on the shared tables and on the
odd tables (nulls, NaNs, repeated rows and conflicting readings)."""

import pytest

from fleetlens.plans import ingest as i
from fleetlens.plans import metrics as m
from tests.conftest import assert_frames_match

CASES = [
    (m.read_rate_by_database, m.READ_RATE_BY_DATABASE_SQL),
    (m.wait_irate_by_instance, m.WAIT_IRATE_BY_INSTANCE_SQL),
    (m.cpu_avg_by_instance, m.CPU_AVG_BY_INSTANCE_SQL),
    (m.instant_values, m.INSTANT_VALUES_SQL),
    (m.downsample_series, m.DOWNSAMPLE_SERIES_SQL),
    (m.series_summary, m.SERIES_SUMMARY_SQL),
    (m.label_values, m.LABEL_VALUES_SQL),
    (m.counter_delta, m.COUNTER_DELTA_SQL),
    (m.counter_resets, m.COUNTER_RESETS_SQL),
    (m.scrape_gaps, m.SCRAPE_GAPS_SQL),
    (m.sliding_counter_rates, m.SLIDING_COUNTER_RATES_SQL),
    (m.write_rate_by_database, m.WRITE_RATE_BY_DATABASE_SQL),
    (i.ingest_counts, i.INGEST_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_frames_match(job(spark, sf_dir), duck, sql, rel=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_frames_match(job(spark, odd_dir), duck_odd, sql, rel=1e-9, abs_tol=1e-6)
