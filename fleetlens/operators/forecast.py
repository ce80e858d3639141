"""Per-series forecast bands and anomaly flags.

Two models:

* :func:`linear_band` -- a least-squares line per series with a residual
  band.  Pure column expressions over a per-series window, so it stays in
  the JVM; one shuffle by series key.
* :func:`changepoint_band` -- a piecewise-linear trend with evenly spaced
  changepoints and a ridge penalty on the slope changes (the trend part of
  Taylor & Letham, "Forecasting at Scale", 2018), fitted per series with
  NumPy inside ``applyInPandas``.  The lookback bounds the rows of one group.

Both return one row per input timestamp plus one per future step, with
``yhat`` and an 80% band (``yhat -/+ z * s``, z = 1.2815516, s the residual
standard deviation).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import bucket_floor, epoch_seconds, floor_at_zero, utc_ts
from fleetlens.operators.timeseries import SERIES, series_keys

# Two-sided 80% normal band: the 90th percentile of the standard normal.
Z_80 = 1.2815516

BAND_COLUMNS = ["metric", "instance", "series", "ts", "is_future", "yhat", "yhat_lower", "yhat_upper"]


def trailing(df: DataFrame, as_of: str, lookback_seconds: int) -> DataFrame:
    """Rows with ``ts`` in ``(as_of - lookback, as_of]``; literal bounds reach the Parquet scan."""
    import datetime as dt

    end = dt.datetime.fromisoformat(as_of)
    start = end - dt.timedelta(seconds=lookback_seconds)
    return df.filter((F.col("ts") > utc_ts(start.isoformat(sep=" "))) & (F.col("ts") <= utc_ts(end.isoformat(sep=" "))))


def _line_fit(df: DataFrame, w: Window, fit: F.Column | None = None) -> DataFrame:
    """Attach ``n_fit, tbar, vbar, b, s`` of the least-squares line over the fit rows of each series."""
    t = F.col("_t")
    sel = (lambda c: F.when(fit, c)) if fit is not None else (lambda c: c)
    out = (df.withColumn("n_fit", F.count(sel(F.col("value"))).over(w))
             .withColumn("tbar", F.avg(sel(t)).over(w))
             .withColumn("vbar", F.avg(sel(F.col("value"))).over(w)))
    dt = t - F.col("tbar")
    out = out.withColumn("b", F.try_divide(F.sum(sel(dt * (F.col("value") - F.col("vbar")))).over(w),
                                           F.sum(sel(dt * dt)).over(w)))
    resid = F.col("value") - (F.col("vbar") + F.col("b") * (t - F.col("tbar")))
    out = out.withColumn("ssr", F.sum(sel(resid * resid)).over(w))
    return out.withColumn("s", F.sqrt(F.try_divide(F.col("ssr"), F.col("n_fit") - 2)))


def _band(yhat: F.Column, z: float) -> list[F.Column]:
    return [yhat.alias("yhat"), (yhat - F.lit(z) * F.col("s")).alias("yhat_lower"),
            (yhat + F.lit(z) * F.col("s")).alias("yhat_upper")]


def linear_band(clean: DataFrame, horizon_steps: int = 30, step_seconds: int = 1,
                min_points: int = 3, z: float = Z_80) -> DataFrame:
    """Straight-line fit per series: fitted value and band for history and future steps.

    ``clean`` holds the series' readings over the lookback.  Series with fewer
    than ``min_points`` readings give no rows.  The line is evaluated in
    centred form ``vbar + b (t - tbar)``, the same line as ``a + b t``
    without the cancellation of a large intercept.
    """
    w = Window.partitionBy(*series_keys(clean))
    fitted = (_line_fit(clean.withColumn("_t", epoch_seconds("ts")), w)
              .filter(F.col("n_fit") >= min_points)
              .withColumn("_last", F.max("ts").over(w)))

    def line(t):
        return F.col("vbar") + F.col("b") * (t - F.col("tbar"))

    # Every reading yields its own row (step 0); the last one also yields the
    # future steps, so history and horizon come out of one pass.
    steps = F.when(F.col("ts") == F.col("_last"), F.sequence(F.lit(0), F.lit(horizon_steps))).otherwise(
        F.array(F.lit(0)))
    out = (fitted.select("*", F.explode(steps).alias("_k"))
           .withColumn("_ft", F.col("_t") + F.col("_k") * step_seconds))
    return out.select(*SERIES, F.timestamp_micros(F.unix_micros("ts") + F.col("_k") * (step_seconds * 1_000_000))
                      .alias("ts"), (F.col("_k") > 0).alias("is_future"), *_band(line(F.col("_ft")), z))


def band_breaches(clean: DataFrame, min_points: int = 5, fit_share: float = 0.8,
                  z: float = Z_80) -> DataFrame:
    """Flag the latest readings of each series that lie outside the band fitted on
    the earlier ones: the first ``floor(fit_share * n)`` readings form the fit set,
    the rest are checked."""
    keys = series_keys(clean)
    w_all = Window.partitionBy(*keys)
    w_ord = Window.partitionBy(*keys).orderBy("ts")
    df = (clean.withColumn("_t", epoch_seconds("ts"))
          .withColumn("_n", F.count("*").over(w_all))
          .withColumn("_rn", F.row_number().over(w_ord))
          .filter(F.col("_n") >= min_points))
    is_fit = F.col("_rn") <= F.floor(F.col("_n") * fit_share)
    fitted = _line_fit(df, w_all, is_fit)
    yhat = F.col("vbar") + F.col("b") * (F.col("_t") - F.col("tbar"))
    checked = fitted.filter(~is_fit).select(*SERIES, "ts", "value", *_band(yhat, z))
    return checked.withColumn("breach", (F.col("value") < F.col("yhat_lower")) |
                              (F.col("value") > F.col("yhat_upper")))


def latest_band(band: DataFrame) -> DataFrame:
    """The final (largest ts) point of each series' band."""
    last = band.groupBy(*SERIES).agg(F.max_by(F.struct("ts", "yhat", "yhat_lower", "yhat_upper"), "ts").alias("p"))
    return last.select(*SERIES, "p.*")


def band_to_gauges(final_points: DataFrame) -> DataFrame:
    """Three gauges per series -- ``<metric>_yhat``, ``_yhat_lower``, ``_yhat_upper`` --
    floored at zero with no upper clamp; a missing value stays missing."""
    pairs = F.array(*[F.struct(F.concat(F.col("metric"), F.lit(suffix)).alias("gauge"),
                               floor_at_zero(c).alias("value"))
                      for suffix, c in (("_yhat", "yhat"), ("_yhat_lower", "yhat_lower"),
                                        ("_yhat_upper", "yhat_upper"))])
    return (final_points.select("instance", "series", "ts", F.explode(pairs).alias("g"))
            .select("g.gauge", "instance", "series", "ts", "g.value")
            .filter(F.col("value").isNotNull()))


# ------------------------------------------------------------------ changepoint trend

def _changepoint_design(s: np.ndarray, knots: np.ndarray, t: np.ndarray | None = None,
                        fourier_order: int = 0, period_seconds: float = 86400.0) -> np.ndarray:
    cols = [np.ones_like(s), s]
    cols.extend(np.maximum(0.0, s - k) for k in knots)
    for k in range(1, fourier_order + 1):
        phase = 2.0 * np.pi * k * t / period_seconds
        cols.extend([np.sin(phase), np.cos(phase)])
    return np.column_stack(cols)


def fit_changepoint_trend(t: np.ndarray, y: np.ndarray, n_changepoints: int = 25,
                          changepoint_range: float = 0.8, flexibility: float = 1.0,
                          fourier_order: int = 0, period_seconds: float = 86400.0):
    """Fit a piecewise-linear trend; returns a predictor ``f(t) -> yhat`` and the residual sd.

    Changepoints sit at evenly spaced readings of the first ``changepoint_range``
    of the history.  Slope changes carry a ridge penalty ``1e-3 / flexibility``
    (scaled time, so the penalty does not depend on units); with no
    changepoints the fit is the ordinary least-squares line.  ``fourier_order``
    adds that many sine/cosine pairs of ``period_seconds`` (seasonality, phase
    taken from absolute time so it extrapolates); it needs history covering
    more than one period to be meaningful, so it is off by default.
    """
    t0, t1 = float(t.min()), float(t.max())
    span = (t1 - t0) or 1.0
    s = (t - t0) / span
    n = len(s)
    k = min(n_changepoints, max(0, int(np.floor(changepoint_range * n)) - 1))
    if k > 0:
        idx = np.linspace(0, np.floor(changepoint_range * n) - 1, k + 1).round().astype(int)[1:]
        knots = np.unique(s[idx])
    else:
        knots = np.array([])
    x = _changepoint_design(s, knots, t, fourier_order, period_seconds)
    penalty = np.zeros(x.shape[1])
    penalty[2:2 + len(knots)] = 1e-3 / max(flexibility, 1e-12)
    y_scale = float(np.abs(y).max()) or 1.0
    a = x.T @ x + np.diag(penalty) * n
    beta = np.linalg.solve(a + np.eye(len(a)) * 1e-12, x.T @ (y / y_scale)) * y_scale
    resid = y - x @ beta
    sd = float(np.sqrt((resid @ resid) / max(n - 2, 1)))

    def predict(tq: np.ndarray) -> np.ndarray:
        return _changepoint_design((tq - t0) / span, knots, tq, fourier_order, period_seconds) @ beta

    return predict, sd


def changepoint_band(clean: DataFrame, horizon_steps: int = 30, step_seconds: int = 1,
                     min_points: int = 3, n_changepoints: int = 25, changepoint_range: float = 0.8,
                     flexibility: float = 1.0, z: float = Z_80, fourier_order: int = 0,
                     period_seconds: float = 86400.0) -> DataFrame:
    """Changepoint trend fit per series (``applyInPandas``): band for history and future."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_points:
            return pd.DataFrame(columns=BAND_COLUMNS)
        pdf = pdf.sort_values("ts")
        ts = pd.to_datetime(pdf["ts"], utc=True)
        t = (ts.astype("int64") // 1000).to_numpy() / 1e6
        predict, sd = fit_changepoint_trend(t, pdf["value"].to_numpy(float), n_changepoints,
                                            changepoint_range, flexibility, fourier_order, period_seconds)
        future_ts = ts.iloc[-1] + pd.to_timedelta(np.arange(1, horizon_steps + 1) * step_seconds, unit="s")
        all_ts = pd.concat([ts, pd.Series(future_ts)], ignore_index=True)
        t_all = np.concatenate([t, t[-1] + np.arange(1, horizon_steps + 1) * step_seconds])
        yhat = predict(t_all)
        first = pdf.iloc[0]
        return pd.DataFrame({
            "metric": first["metric"], "instance": first["instance"], "series": first["series"],
            "ts": all_ts, "is_future": np.arange(len(t_all)) >= len(t),
            "yhat": yhat, "yhat_lower": yhat - z * sd, "yhat_upper": yhat + z * sd})

    schema = ("metric string, instance string, series string, ts timestamp, is_future boolean, "
              "yhat double, yhat_lower double, yhat_upper double")
    from fleetlens.session import ship_library_to_workers

    ship_library_to_workers()
    keys = series_keys(clean)
    return (clean.select(*keys, "ts", "value")
            .groupBy(*keys).applyInPandas(fit, schema))


HOUR = 3600


def hourly_trailing_fits(clean: DataFrame, lookback_hours: int = 24, min_points: int = 30) -> DataFrame:
    """The straight line through each series' readings of the ``lookback_hours`` before
    every clock hour: value at the hour's start, slope per hour and residual deviation.

    Readings are summed up once per hour; each hour's sums then count for the hours
    that look back on it, shifted to their start.
    """
    keys = [*series_keys(clean), "hour"]
    x, y = (F.unix_micros("ts") - F.unix_micros("hour")) / (HOUR * 1e6), F.col("value")
    sums = clean.withColumn("hour", bucket_floor("ts", HOUR)).groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"),
        F.sum(x * y).alias("xy"), F.sum(y * y).alias("yy"))
    k, n = F.col("k"), F.col("n")
    fits = (sums.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(lookback_hours))))
            .withColumn("hour", F.timestamp_seconds(F.unix_seconds("hour") + k * HOUR)).groupBy(*keys)
            .agg(F.sum(n).alias("n"), F.sum(F.col("x") - k * n).alias("x"), F.sum("y").alias("y"),
                 F.sum(F.col("xx") - 2 * k * F.col("x") + k * k * n).alias("xx"),
                 F.sum(F.col("xy") - k * F.col("y")).alias("xy"), F.sum("yy").alias("yy"))
            .filter(n >= min_points))
    cross = F.col("xy") - F.col("x") * F.col("y") / n
    slope = F.try_divide(cross, F.col("xx") - F.col("x") * F.col("x") / n)
    residual = F.greatest(F.lit(0.0), F.col("yy") - F.col("y") * F.col("y") / n - slope * cross)
    return fits.select(*keys, ((F.col("y") - slope * F.col("x")) / n).alias("at_start"), slope.alias("slope"),
                       F.sqrt(residual / (n - 2)).alias("s"))


def anomaly_episodes(clean: DataFrame, min_run: int = 5, z: float = Z_80) -> DataFrame:
    """Runs of at least ``min_run`` successive readings of a series on one side of the
    band forecast from the day before their hour."""
    keys = series_keys(clean)
    on = [c for c in keys if c != "series" or len(keys) == len(SERIES)] + ["hour"]
    hours = (F.unix_micros("ts") - F.unix_micros("hour")) / (HOUR * 1e6)
    off = F.col("value") - (F.col("at_start") + F.col("slope") * hours)
    fits = hourly_trailing_fits(clean).select(*on, "at_start", "slope", "s")
    excess = F.abs(off) - z * F.col("s")
    judged = (clean.withColumn("hour", bucket_floor("ts", HOUR)).join(fits, on, "left")
              .select(*keys, "ts", "value", excess.alias("excess"),
                      F.when(excess > 0, F.when(off > 0, "high").otherwise("low")).alias("side")))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("ts"))
    same_side = F.row_number().over(Window.partitionBy(*keys, "side").orderBy("ts"))
    runs = judged.withColumn("place", place).filter(F.col("side").isNotNull()).withColumn("run", F.col("place") - same_side)
    return runs.groupBy(*keys, "side", "run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("n_samples"),
        F.when(F.col("side") == "high", F.max("value")).otherwise(F.min("value")).alias("peak_value"),
        F.max("excess").alias("max_excess")).filter(F.col("n_samples") >= min_run).select(
        *SERIES, "start_ts", "end_ts", "side", "n_samples", "peak_value", "max_excess")
