"""Forecast bands: reference SQL for the linear model, laws for both models."""

import datetime as dt

import numpy as np
import pytest

from fleetlens.operators import forecast as fc
from fleetlens.plans import forecasting as plans
from tests.conftest import assert_frames_match

CASES = [
    (plans.forecast_linear_band, plans.FORECAST_LINEAR_BAND_SQL),
    (plans.forecast_band_gauges, plans.FORECAST_BAND_GAUGES_SQL),
    (plans.band_breaches, plans.BAND_BREACHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_frames_match(job(spark, sf_dir), duck, sql, rel=1e-7, abs_tol=1e-6)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_frames_match(job(spark, odd_dir), duck_odd, sql, rel=1e-6, abs_tol=1e-6)


def _series(spark, values, start="2026-02-08 12:00:00", step=30):
    t0 = dt.datetime.fromisoformat(start)
    rows = [("m", "i", "s", t0 + dt.timedelta(seconds=step * k), float(v)) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, instance string, series string, ts timestamp, value double")


def test_exact_line_has_zero_width_band(spark):
    band = fc.linear_band(_series(spark, [2.0 + 0.5 * k for k in range(10)])).collect()
    assert len(band) == 40
    for r in band:
        assert r.yhat_lower <= r.yhat <= r.yhat_upper
        assert abs(r.yhat_upper - r.yhat_lower) < 1e-9


def test_band_orders_bounds_and_needs_three_points(spark):
    assert fc.linear_band(_series(spark, [1.0, 2.0])).count() == 0
    rows = fc.linear_band(_series(spark, [1.0, 5.0, 2.0, 7.0])).collect()
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in rows)


def test_gauges_floor_at_zero_without_upper_clamp(spark):
    pts = spark.createDataFrame([("cpu", "i", "s", dt.datetime(2026, 2, 9), -2.0, -5.0, 120.0),
                                 ("cpu", "j", "s", dt.datetime(2026, 2, 9), None, None, None)],
                                "metric string, instance string, series string, ts timestamp, "
                                "yhat double, yhat_lower double, yhat_upper double")
    got = {(r.gauge, r.instance): r.value for r in fc.band_to_gauges(pts).collect()}
    assert got == {("cpu_yhat", "i"): 0.0, ("cpu_yhat_lower", "i"): 0.0, ("cpu_yhat_upper", "i"): 120.0}


def test_changepoint_model_without_changepoints_is_the_line():
    rng = np.random.default_rng(3)
    t = np.arange(200, dtype=float) * 30 + 1.77e9
    y = 5 + 0.01 * (t - t[0]) + rng.normal(0, 1, len(t))
    predict, sd = fc.fit_changepoint_trend(t, y, n_changepoints=0)
    b, a = np.polyfit(t - t[0], y, 1)
    assert np.allclose(predict(t), a + b * (t - t[0]), atol=1e-6)
    resid = y - (a + b * (t - t[0]))
    assert sd == pytest.approx(np.sqrt(resid @ resid / (len(t) - 2)))


def test_changepoint_model_recovers_a_trend_break():
    t = np.arange(400, dtype=float) * 30
    y = np.where(t < t[200], 10 + 0.001 * t, 10 + 0.001 * t[200] + 0.02 * (t - t[200]))
    predict, _ = fc.fit_changepoint_trend(t, y)
    future = t[-1] + np.arange(1, 31)
    slope = (predict(future)[-1] - predict(future)[0]) / 29
    assert slope == pytest.approx(0.02, rel=0.05)
    line_b = np.polyfit(t, y, 1)[0]
    assert abs(line_b - 0.02) > 0.005


def test_changepoint_band_publishes_three_floored_gauges_per_series(spark):
    df = _series(spark, [50 + (k % 7) for k in range(120)])
    gauges = fc.band_to_gauges(fc.latest_band(fc.changepoint_band(df))).collect()
    assert sorted(g.gauge for g in gauges) == ["m_yhat", "m_yhat_lower", "m_yhat_upper"]
    assert all(g.value >= 0 for g in gauges)


def test_fourier_terms_capture_a_cycle():
    t = np.arange(0, 3 * 86400, 300, dtype=float) + 1.77e9
    y = 40 + 10 * np.sin(2 * np.pi * t / 86400) + 0.00001 * (t - t[0])
    predict, sd = fc.fit_changepoint_trend(t, y, n_changepoints=0, fourier_order=2)
    assert sd < 1e-6
    future = t[-1] + np.arange(1, 31) * 60.0
    want = 40 + 10 * np.sin(2 * np.pi * future / 86400) + 0.00001 * (future - t[0])
    assert np.allclose(predict(future), want, atol=1e-4)
    _, sd_plain = fc.fit_changepoint_trend(t, y, n_changepoints=0)
    assert sd_plain > 5
