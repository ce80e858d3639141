"""CPU forecast reports: per-series bands over the trailing day, the gauges the
forecast publishes, and the readings that break the band.

The forecast time ``as_of`` is the end of the fleet week; the lookback is one
day and the horizon 30 one-second steps, as the publishing job uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import forecast as fc
from fleetlens.operators import timeseries as ts_ops
from fleetlens.plans.ingest import VALID
from fleetlens.plans.metrics import CPU_METRIC, clean_samples_sql
from fleetlens.sources.tables import read_table

AS_OF = "2026-02-09 00:00:00"
LOOKBACK_SECONDS = 86400
HORIZON_STEPS = 30


def _trailing_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = fc.trailing(read_table(spark, data_dir, "samples"), AS_OF, LOOKBACK_SECONDS)
    return ts_ops.clean_samples(raw, [CPU_METRIC], valid=VALID)


def forecast_linear_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line fit of each CPU series over the trailing day: fitted value and
    80% band for every reading and for 30 one-second steps ahead."""
    return fc.linear_band(_trailing_cpu(spark, data_dir), HORIZON_STEPS, 1).select(*fc.BAND_COLUMNS)


def forecast_band_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final point of each series' linear band as three gauges floored at zero."""
    band = fc.linear_band(_trailing_cpu(spark, data_dir), HORIZON_STEPS, 1)
    return fc.band_to_gauges(fc.latest_band(band)).select("gauge", "instance", "series", "value")


def band_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest CPU readings of each series outside the band fitted on its earlier readings."""
    return fc.band_breaches(_trailing_cpu(spark, data_dir)).select(
        "metric", "instance", "series", "ts", "value", "yhat", "yhat_lower", "yhat_upper", "breach")


def forecast_band_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasting job: fit a changepoint trend per CPU series over the trailing
    day and publish floored ``yhat`` and 80% band gauges for 30 seconds ahead.

    Returns one row per gauge, instance and series with the forecast time.
    """
    band = fc.changepoint_band(_trailing_cpu(spark, data_dir), HORIZON_STEPS, 1)
    return fc.band_to_gauges(fc.latest_band(band)).select("gauge", "instance", "series", "ts", "value")


def workload_anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a server's CPU stays outside the band forecast from its preceding day."""
    return fc.anomaly_episodes(ts_ops.clean_samples(read_table(spark, data_dir, "samples"), [CPU_METRIC], valid=VALID))


WORKLOAD_ANOMALY_EPISODES_SQL = f"""
WITH c AS (SELECT metric, instance, series, ts, value, epoch_us(ts) // 3600000000 AS h
           FROM ({clean_samples_sql("metric = 'db_cpu_process_percent'")})),
f AS (SELECT a.metric, a.instance, a.series, a.h, regr_slope(c.value, epoch_us(c.ts) / 1e6 - a.h * 3600) AS b,
             regr_intercept(c.value, epoch_us(c.ts) / 1e6 - a.h * 3600) AS a,
             sqrt((regr_syy(c.value, epoch_us(c.ts) / 1e6 - a.h * 3600) - regr_sxy(c.value, epoch_us(c.ts) / 1e6 - a.h * 3600) ** 2
                   / regr_sxx(c.value, epoch_us(c.ts) / 1e6 - a.h * 3600)) / (count(*) - 2)) AS s
      FROM (SELECT DISTINCT metric, instance, series, h FROM c) a
      JOIN c ON c.metric = a.metric AND c.instance = a.instance AND c.series = a.series AND c.h >= a.h - 24 AND c.h < a.h
      GROUP BY ALL HAVING count(*) >= 30),
d AS (SELECT c.*, value - (a + b * (epoch_us(ts) / 1e6 - c.h * 3600)) AS off, abs(off) - 1.2815516 * s AS excess,
             CASE WHEN excess > 0 THEN CASE WHEN off > 0 THEN 'high' ELSE 'low' END ELSE '' END AS side
      FROM c LEFT JOIN f USING (metric, instance, series, h)),
r AS (SELECT *, row_number() OVER (PARTITION BY metric, instance, series ORDER BY ts)
                - row_number() OVER (PARTITION BY metric, instance, series, side ORDER BY ts) AS run FROM d)
SELECT metric, instance, series, min(ts) AS start_ts, max(ts) AS end_ts, side, count(*) AS n_samples,
       CASE side WHEN 'high' THEN max(value) ELSE min(value) END AS peak_value, max(excess) AS max_excess
FROM r WHERE side <> '' GROUP BY metric, instance, series, side, run HAVING count(*) >= 5
"""

_CPU_DAY = clean_samples_sql(
    "metric = 'db_cpu_process_percent' AND ts > TIMESTAMPTZ '2026-02-08 00:00:00+00' "
    "AND ts <= TIMESTAMPTZ '2026-02-09 00:00:00+00'")

FORECAST_LINEAR_BAND_SQL = f"""
WITH x AS (SELECT metric, instance, series, ts, value, epoch_us(ts) / 1e6 AS t FROM ({_CPU_DAY})),
st AS (SELECT metric, instance, series, count(*) AS n, avg(t) AS tbar, avg(value) AS vbar, max(ts) AS last_ts,
              max(t) AS last_t
       FROM x GROUP BY ALL HAVING count(*) >= 3),
sl AS (SELECT metric, instance, series, sum((t - tbar) * (value - vbar)) / sum((t - tbar) * (t - tbar)) AS b
       FROM x JOIN st USING (metric, instance, series) GROUP BY ALL),
fit AS (SELECT st.*, sl.b FROM st JOIN sl USING (metric, instance, series)),
sd AS (SELECT metric, instance, series,
              sqrt(sum(pow(value - (vbar + b * (t - tbar)), 2)) / (any_value(n) - 2)) AS s
       FROM x JOIN fit USING (metric, instance, series) GROUP BY ALL),
pts AS (SELECT metric, instance, series, ts, false AS is_future, t FROM x
        UNION ALL
        SELECT metric, instance, series, last_ts + k * INTERVAL 1 SECOND, true, last_t + k
        FROM st, range(1, 31) r(k))
SELECT metric, instance, series, ts, is_future,
       vbar + b * (t - tbar) AS yhat,
       vbar + b * (t - tbar) - 1.2815516 * s AS yhat_lower,
       vbar + b * (t - tbar) + 1.2815516 * s AS yhat_upper
FROM pts JOIN fit USING (metric, instance, series) JOIN sd USING (metric, instance, series)
"""

FORECAST_BAND_GAUGES_SQL = f"""
WITH band AS ({FORECAST_LINEAR_BAND_SQL}),
last AS (SELECT metric, instance, series, arg_max(yhat, ts) AS yhat, arg_max(yhat_lower, ts) AS lo,
                arg_max(yhat_upper, ts) AS hi FROM band GROUP BY ALL)
SELECT metric || '_yhat' AS gauge, instance, series, greatest(0, yhat) AS value FROM last
UNION ALL SELECT metric || '_yhat_lower', instance, series, greatest(0, lo) FROM last
UNION ALL SELECT metric || '_yhat_upper', instance, series, greatest(0, hi) FROM last
"""

BAND_BREACHES_SQL = f"""
WITH x AS (SELECT metric, instance, series, ts, value, epoch_us(ts) / 1e6 AS t,
                  row_number() OVER (PARTITION BY metric, instance, series ORDER BY ts) AS rn,
                  count(*) OVER (PARTITION BY metric, instance, series) AS n
           FROM ({_CPU_DAY})),
f AS (SELECT * FROM x WHERE n >= 5 AND rn <= floor(0.8 * n)),
st AS (SELECT metric, instance, series, count(*) AS nf, avg(t) AS tbar, avg(value) AS vbar FROM f GROUP BY ALL),
sl AS (SELECT metric, instance, series, any_value(nf) AS nf, any_value(tbar) AS tbar, any_value(vbar) AS vbar,
              sum((t - tbar) * (value - vbar)) / sum((t - tbar) * (t - tbar)) AS b
       FROM f JOIN st USING (metric, instance, series) GROUP BY ALL),
sd AS (SELECT metric, instance, series, sqrt(sum(pow(value - (vbar + b * (t - tbar)), 2)) / (any_value(nf) - 2)) AS s
       FROM f JOIN sl USING (metric, instance, series) GROUP BY ALL),
c AS (SELECT x.metric, x.instance, x.series, x.ts, x.value, vbar + b * (t - tbar) AS yhat, s
      FROM x JOIN sl USING (metric, instance, series) JOIN sd USING (metric, instance, series)
      WHERE x.n >= 5 AND x.rn > floor(0.8 * x.n))
SELECT metric, instance, series, ts, value, yhat, yhat - 1.2815516 * s AS yhat_lower,
       yhat + 1.2815516 * s AS yhat_upper,
       value < yhat - 1.2815516 * s OR value > yhat + 1.2815516 * s AS breach
FROM c
"""

__all__ = ["band_breaches", "forecast_band_gauges", "forecast_band_publish", "forecast_linear_band"]
