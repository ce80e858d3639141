"""Metric reports over the scraped ``samples`` table: dashboard panels, counter
rates, grids, rollups and data-quality findings.

Each report is a function of ``(spark, data_dir)`` reading the fleet tables
under ``data_dir``.  Beside each report sits a reference SQL statement (DuckDB
dialect, tables registered as views under their names) stating the same
result; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import label, label_entries, series_from_entries, utc_ts
from fleetlens.operators import timeseries as ts_ops
from fleetlens.operators.sliding import sliding_rates
from fleetlens.plans.ingest import VALID
from fleetlens.sources.tables import read_table

READ_BYTES_METRIC = "db_read_bytes_total"
WRITE_BYTES_METRIC = "db_write_bytes_total"
WAIT_METRICS = ["db_wait_signal_ms_total", "db_wait_resource_ms_total"]
CPU_METRIC = "db_cpu_process_percent"

# Fleet week the reports cover (UTC).
WEEK_START = "2026-02-02 00:00:00"
WEEK_END = "2026-02-09 00:00:00"

# ------------------------------------------------------------------ SQL pieces

_SERIES_SQL = ("array_to_string(list_transform(list_sort(map_entries(labels)), "
               "lambda e: e.key || '=' || e.value), ',')")


def clean_samples_sql(metric_filter: str = "TRUE") -> str:
    """Reference SQL for the clean samples: valid rows, finite values, one row per series and ts."""
    return f"""
    SELECT metric, instance, {_SERIES_SQL} AS series, any_value(labels) AS labels, ts,
           max(value) AS value
    FROM samples
    WHERE ({metric_filter})
      AND metric IS NOT NULL AND trim(metric) <> '' AND instance IS NOT NULL AND trim(instance) <> ''
      AND ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'
      AND value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
    GROUP BY metric, instance, {_SERIES_SQL}, ts"""


def _bucket_sql(seconds: int, expr: str = "ts") -> str:
    width = seconds * 1_000_000
    return f"to_timestamp((epoch_us({expr}) // {width}) * {seconds})"


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "samples")


# ------------------------------------------------------------------ read rate panel

def rate_by_database(samples: DataFrame, metric: str, column: str, window_seconds: int = 300,
                     database: Column | None = None) -> DataFrame:
    """Reset-corrected per-second rate of a counter per series and window, summed
    over the series of each instance and ``database`` (by default the label of that name)."""
    clean = ts_ops.clean_samples(samples, [metric], chunk=ts_ops.by_bucket(window_seconds), valid=VALID)
    rates = ts_ops.window_rate(clean)
    return (rates.groupBy(F.col("chunk").alias("window_start"), "instance",
                          (label("database") if database is None else database).alias("database"))
            .agg(F.sum("rate").alias(column)))


def read_rate_by_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes read per second per instance and database in five-minute windows.

    Dashboard panel: reset-corrected rate of ``db_read_bytes_total`` per series
    and window, summed over the series of each instance and ``database`` label.
    """
    return rate_by_database(_samples(spark, data_dir), READ_BYTES_METRIC, "read_bytes_per_sec")


def write_rate_by_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes written per second per instance and database in five-minute windows
    (the write side of the read-rate panel)."""
    return rate_by_database(_samples(spark, data_dir), WRITE_BYTES_METRIC, "write_bytes_per_sec")


def _rate_by_database_sql(metric: str, column: str) -> str:
    return f"""
WITH clean AS ({clean_samples_sql(f"metric = '{metric}'")}),
b AS (SELECT *, {_bucket_sql(300)} AS window_start FROM clean),
p AS (SELECT *, lag(value) OVER (PARTITION BY metric, instance, series, window_start ORDER BY ts) AS pv
      FROM b),
r AS (SELECT metric, instance, series, window_start, any_value(labels['database']) AS database,
             sum(CASE WHEN pv IS NULL THEN 0 WHEN value >= pv THEN value - pv ELSE value END) AS inc,
             count(*) AS n, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS secs
      FROM p GROUP BY metric, instance, series, window_start)
SELECT window_start, instance, database, sum(inc / secs) AS {column}
FROM r WHERE n >= 2 GROUP BY window_start, instance, database
"""


WRITE_RATE_BY_DATABASE_SQL = _rate_by_database_sql(WRITE_BYTES_METRIC, "write_bytes_per_sec")

READ_RATE_BY_DATABASE_SQL = f"""
WITH clean AS ({clean_samples_sql("metric = 'db_read_bytes_total'")}),
b AS (SELECT *, {_bucket_sql(300)} AS window_start FROM clean),
p AS (SELECT *, lag(value) OVER (PARTITION BY metric, instance, series, window_start ORDER BY ts) AS pv
      FROM b),
r AS (SELECT metric, instance, series, window_start, any_value(labels['database']) AS database,
             sum(CASE WHEN pv IS NULL THEN 0 WHEN value >= pv THEN value - pv ELSE value END) AS inc,
             count(*) AS n, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS secs
      FROM p GROUP BY metric, instance, series, window_start)
SELECT window_start, instance, database, sum(inc / secs) AS read_bytes_per_sec
FROM r WHERE n >= 2 GROUP BY window_start, instance, database
"""


# ------------------------------------------------------------------ wait irate panel

def wait_irate_by_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average instant per-second wait-time rate per instance in 15-minute steps.

    Dashboard panel: for signal and resource waits, the rate from the last two
    readings of each series in ``(t - 15 min, t]``, averaged over the series of
    each instance and metric.
    """
    return wait_irates(_samples(spark, data_dir))


def wait_irates(samples: DataFrame) -> DataFrame:
    """The instant wait-time rates of :func:`wait_irate_by_instance` over given samples."""
    clean = ts_ops.clean_samples(samples, WAIT_METRICS, chunk=ts_ops.by_step(900), valid=VALID)
    irates = ts_ops.instant_rate(clean)
    return irates.groupBy("step", "instance", "metric").agg(F.avg("irate").alias("per_sec"))


WAIT_IRATE_BY_INSTANCE_SQL = f"""
WITH clean AS ({clean_samples_sql("metric IN ('db_wait_signal_ms_total', 'db_wait_resource_ms_total')")}),
s AS (SELECT *, to_timestamp(((epoch_us(ts) + 899999999) // 900000000) * 900) AS step FROM clean),
o AS (SELECT *, row_number() OVER w AS rn, lead(value) OVER w AS pv, lead(ts) OVER w AS pts
      FROM s WINDOW w AS (PARTITION BY metric, instance, series, step ORDER BY ts DESC))
SELECT step, instance, metric,
       avg((CASE WHEN value >= pv THEN value - pv ELSE value END) / ((epoch_us(ts) - epoch_us(pts)) / 1e6)) AS per_sec
FROM o WHERE rn = 1 AND pts IS NOT NULL
GROUP BY step, instance, metric
"""


# ------------------------------------------------------------------ CPU rollup

def cpu_avg_by_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average CPU percent per instance in five-minute buckets, with the sample count."""
    return cpu_averages(_samples(spark, data_dir))


def cpu_averages(samples: DataFrame) -> DataFrame:
    """The CPU averages of :func:`cpu_avg_by_instance` over given samples."""
    clean = ts_ops.clean_samples(samples, [CPU_METRIC], chunk=ts_ops.by_bucket(300), valid=VALID)
    return (ts_ops.bucket_mean_by(clean, ["instance"])
            .select("bucket_start", "instance", F.col("avg_value").alias("avg_cpu"), "n_samples"))


CPU_AVG_BY_INSTANCE_SQL = f"""
WITH clean AS ({clean_samples_sql("metric = 'db_cpu_process_percent'")})
SELECT {_bucket_sql(300)} AS bucket_start, instance, avg(value) AS avg_cpu, count(*) AS n_samples
FROM clean GROUP BY ALL
"""


# ------------------------------------------------------------------ instant values

def instant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CPU series sampled on a one-minute grid over the fleet week, with a
    five-minute lookback: the latest reading at or before each step."""
    clean = ts_ops.clean_samples(_samples(spark, data_dir), [CPU_METRIC], valid=VALID)
    return ts_ops.instant_values(clean, "2026-02-02 00:01:00", WEEK_END, 60, 300)


INSTANT_VALUES_SQL = f"""
WITH clean AS ({clean_samples_sql("metric = 'db_cpu_process_percent'")}),
steps AS (SELECT unnest(range(TIMESTAMPTZ '2026-02-02 00:01:00+00', TIMESTAMPTZ '2026-02-09 00:00:01+00',
                              INTERVAL 1 MINUTE)) AS step),
series AS (SELECT DISTINCT metric, instance, series FROM clean),
j AS (SELECT c.metric, c.instance, c.series, s.step, c.value, c.ts AS sample_ts,
             row_number() OVER (PARTITION BY c.metric, c.instance, c.series, s.step ORDER BY c.ts DESC) AS rn
      FROM clean c JOIN steps s ON c.ts <= s.step AND c.ts > s.step - INTERVAL 5 MINUTE)
SELECT metric, instance, series, step, value, sample_ts FROM j WHERE rn = 1
"""


# ------------------------------------------------------------------ downsample, summary

def downsample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series downsampled to 30-minute buckets: mean value and sample count."""
    clean = ts_ops.clean_samples(_samples(spark, data_dir), chunk=ts_ops.by_bucket(1800), valid=VALID)
    return ts_ops.downsample(clean).select(*ts_ops.SERIES, "bucket_start", "avg_value", "n")


DOWNSAMPLE_SERIES_SQL = f"""
WITH clean AS ({clean_samples_sql()})
SELECT metric, instance, series, {_bucket_sql(1800)} AS bucket_start, avg(value) AS avg_value, count(*) AS n
FROM clean GROUP BY ALL
"""


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series over the whole table: count, mean, max and last value, time range."""
    clean = ts_ops.clean_samples(_samples(spark, data_dir), chunk=ts_ops.by_day, valid=VALID)
    return ts_ops.series_summary(clean).select(
        *ts_ops.SERIES, "n", "mean_value", "max_value", "last_value", "first_ts", "last_ts")


SERIES_SUMMARY_SQL = f"""
WITH clean AS ({clean_samples_sql()})
SELECT metric, instance, series, count(*) AS n, avg(value) AS mean_value, max(value) AS max_value,
       arg_max(value, ts) AS last_value, min(ts) AS first_ts, max(ts) AS last_ts
FROM clean GROUP BY ALL
"""


def label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``database`` label values of the read-bytes counter, as a dashboard
    variable lists them, with how many series carry each."""
    return ts_ops.label_values(_samples(spark, data_dir), READ_BYTES_METRIC, "database")


LABEL_VALUES_SQL = """
SELECT value, count(*) AS n_series FROM (
  SELECT DISTINCT metric, instance, list_sort(map_entries(labels)) AS series, labels['database'] AS value
  FROM samples WHERE metric = 'db_read_bytes_total' AND labels['database'] IS NOT NULL)
GROUP BY value
"""


# ------------------------------------------------------------------ counters

def _counters(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = _samples(spark, data_dir).filter(F.col("metric").endswith("_total"))
    return ts_ops.clean_samples(samples, valid=VALID)


def counter_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second increase between consecutive readings of every counter series
    (metrics ending ``_total``), with resets marked instead of negative rates."""
    return ts_ops.counter_delta(_counters(spark, data_dir))


COUNTER_DELTA_SQL = f"""
WITH clean AS ({clean_samples_sql("metric LIKE '%\\_total' ESCAPE '\\'")}),
p AS (SELECT *, lag(ts) OVER w AS prev_ts, lag(value) OVER w AS pv FROM clean
      WINDOW w AS (PARTITION BY metric, instance, series ORDER BY ts))
SELECT metric, instance, series, ts, prev_ts,
       CASE WHEN value < pv THEN NULL ELSE value - pv END AS delta,
       CASE WHEN value < pv THEN NULL ELSE (value - pv) / ((epoch_us(ts) - epoch_us(prev_ts)) / 1e6) END AS per_sec,
       value < pv AS reset
FROM p WHERE prev_ts IS NOT NULL
"""


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counter reading lower than the one before it in its series: a restart."""
    return ts_ops.counter_resets(_counters(spark, data_dir))


COUNTER_RESETS_SQL = f"""
WITH clean AS ({clean_samples_sql("metric LIKE '%\\_total' ESCAPE '\\'")}),
p AS (SELECT *, lag(ts) OVER w AS prev_ts, lag(value) OVER w AS prev_value FROM clean
      WINDOW w AS (PARTITION BY metric, instance, series ORDER BY ts))
SELECT metric, instance, series, ts, prev_ts, prev_value, value FROM p WHERE value < prev_value
"""


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in every series: consecutive readings (any value) more than 90 s apart."""
    shuffle_keys = ["metric", "instance", ts_ops.ENTRIES]
    samples = _samples(spark, data_dir)
    readings = samples.select("metric", "instance", "ts", label_entries("labels").alias(ts_ops.ENTRIES))
    keyed = (ts_ops.spread_readings(readings, shuffle_keys, samples.count())
             .groupBy(*shuffle_keys, "ts").agg(F.count("*").alias("_n"))
             .withColumn("series", series_from_entries(ts_ops.ENTRIES)))
    return ts_ops.scrape_gaps(keyed, 90.0)


SCRAPE_GAPS_SQL = f"""
WITH k AS (SELECT DISTINCT metric, instance, {_SERIES_SQL} AS series, ts FROM samples),
p AS (SELECT *, lag(ts) OVER (PARTITION BY metric, instance, series ORDER BY ts) AS prev_ts FROM k)
SELECT metric, instance, series, prev_ts AS gap_start, ts AS gap_end,
       (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS gap_seconds
FROM p WHERE prev_ts IS NOT NULL AND (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 > 90
"""


# ------------------------------------------------------------------ zoomed-in rates

def sliding_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minute, each counter's rate and instant rate over the last 15 minutes, summed per
    instance and database."""
    week = ts_ops.Span(WEEK_START, WEEK_END)
    samples = _samples(spark, data_dir).filter(F.col("metric").endswith("_total") & (F.col("ts") <= utc_ts(week.end)))
    rates = sliding_rates(ts_ops.clean_samples(samples, valid=VALID), range_seconds=900, step_seconds=60)
    in_week = (F.col("step") > utc_ts(week.start)) & (F.col("step") <= utc_ts(week.end))
    database = F.coalesce(label("database"), F.lit(""))
    return (rates.filter(in_week).groupBy("step", "metric", "instance", database.alias("database"))
            .agg(F.sum("rate").alias("rate_per_sec"), F.sum("irate").alias("irate_per_sec")))


SLIDING_COUNTER_RATES_SQL = f"""
WITH clean AS ({clean_samples_sql("metric LIKE '%\\_total' ESCAPE '\\'")}),
pairs AS (SELECT *, lag(ts) OVER w AS prev_ts, lag(value) OVER w AS prev FROM clean
          WINDOW w AS (PARTITION BY metric, instance, series ORDER BY ts)),
increases AS (SELECT *, CASE WHEN value < prev THEN value ELSE value - prev END AS increase,
                     (epoch_us(ts) + 59999999) // 60000000 AS first_step,
                     (epoch_us(prev_ts) + 899999999) // 60000000 AS last_step FROM pairs WHERE prev_ts IS NOT NULL),
ranges AS (SELECT metric, instance, series, any_value(labels) AS labels, k.step AS step,
                  sum(increase) / ((epoch_us(max(ts)) - epoch_us(min(prev_ts))) / 1e6) AS rate,
                  max_by(increase / ((epoch_us(ts) - epoch_us(prev_ts)) / 1e6), ts) AS irate
           FROM increases, unnest(range(first_step, last_step + 1)) k(step) GROUP BY ALL)
SELECT to_timestamp(step * 60) AS step, metric, instance, coalesce(labels['database'], '') AS database,
       sum(rate) AS rate_per_sec, sum(irate) AS irate_per_sec
FROM ranges WHERE to_timestamp(step * 60) > TIMESTAMPTZ '{WEEK_START}+00' AND to_timestamp(step * 60) <= TIMESTAMPTZ '{WEEK_END}+00'
GROUP BY ALL
"""
