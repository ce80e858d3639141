"""Time-series operators over the long ``samples`` table.

A series is a metric plus its whole label map; ``series`` is the canonical
text of the label map (see :func:`fleetlens.functions.series_key`).

Partitioning strategy
---------------------
Clean samples are hash-partitioned once on ``(metric, instance, sorted label
entries)``, and on a time bucket (*chunk*) as well where the operator works per
bucket.  De-duplication, ordered windows and aggregates all reuse that
partitioning, so a report costs one shuffle of the raw rows.  Operators that
compare neighbouring readings (:func:`with_neighbor`) hold one series in a
window, which the scrape interval bounds.

The number of partitions follows the number of readings (:func:`spread_readings`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    bucket_ceil, bucket_floor, epoch_seconds, is_finite, label, label_entries, seconds_between, series_from_entries,
    utc_date, utc_ts)

SERIES = ["metric", "instance", "series"]
# Sorted label entries: the exact identity of a series' label set.
ENTRIES = "_entries"
# Grouping and partitioning keys of series-level work.  Clean samples are
# hash-partitioned on (metric, instance, entries[, chunk]); ``series`` is a
# function of the entries, so grouping on all four keys needs no new shuffle.
KEYS = SERIES + [ENTRIES]


def series_keys(df: DataFrame) -> list[str]:
    """The series keys present in ``df`` (with the entries when it carries them)."""
    return KEYS if ENTRIES in df.columns else list(SERIES)


DAY_SECONDS = 86400

class Span(NamedTuple):
    """UTC times that readings can have, the end excluded; others are clock errors."""

    start: str
    end: str


def _ts(text: str) -> Column:
    return utc_ts(text)


# ---------------------------------------------------------------- validation

def bad_row_reason(valid: Span) -> Column:
    """Why a raw sample is unusable (null when it is fine): empty names or a clock error."""
    return (F.when(F.col("metric").isNull() | (F.trim("metric") == ""), F.lit("empty metric"))
            .when(F.col("instance").isNull() | (F.trim("instance") == ""), F.lit("empty instance"))
            .when(F.col("ts").isNull(), F.lit("missing ts"))
            .when((F.col("ts") < _ts(valid.start)) | (F.col("ts") >= _ts(valid.end)),
                  F.lit("ts out of range")))


def label_filter(samples: DataFrame, metric: str | None = None,
                 matchers: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Samples of one metric whose labels satisfy every matcher, as a dashboard
    selector does: ``(label, op, value)`` with op ``=``, ``!=``, ``=~`` or ``!~``.

    Regexes match the whole label value; a missing label counts as the empty
    string.  The metric test reaches the Parquet scan; label tests are map
    lookups evaluated per row.
    """
    df = samples if metric is None else samples.filter(F.col("metric") == metric)
    for name, op, value in matchers:
        v = F.coalesce(label(name), F.lit(""))
        if op == "=":
            cond = v == value
        elif op == "!=":
            cond = v != value
        elif op == "=~":
            cond = v.rlike(f"\\A(?:{value})\\z")
        elif op == "!~":
            cond = ~v.rlike(f"\\A(?:{value})\\z")
        else:
            raise ValueError(f"unknown matcher {op!r}")
        df = df.filter(cond)
    return df


# Readings that one task takes.  Label sets compress so well in a shuffle that its bytes, by which
# adaptive execution sizes tasks, say little about their memory: 64 MB can hold millions of readings.
READINGS_PER_TASK = 250_000


def spread_readings(readings: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """``readings``, of which there are up to ``n_rows``, hash-partitioned on ``keys`` so that a task's
    memory stays the same however many there are."""
    tasks = -(-n_rows // READINGS_PER_TASK)
    return readings.repartition(tasks, *keys) if tasks > 1 else readings.repartition(*keys)


def keyed_samples(samples: DataFrame, metrics: Sequence[str] | None = None, *, valid: Span) -> DataFrame:
    """Valid raw rows (any value) with their sorted label entries attached; bad rows removed."""
    df = samples
    if metrics is not None:
        df = df.filter(F.col("metric").isin(list(metrics)))
    return (df.filter(bad_row_reason(valid).isNull())
              .withColumn(ENTRIES, label_entries("labels")))


def clean_samples(samples: DataFrame, metrics: Sequence[str] | None = None, *,
                  chunk: Callable[[Column], Column] | None = None, valid: Span) -> DataFrame:
    """One reading per series and ts: bad rows and null, NaN or infinite values dropped,
    conflicting readings resolved to the largest value.

    ``chunk`` maps ``ts`` to the time bucket the caller works in; the result is
    hash-partitioned on metric, instance and the sorted label entries plus that
    bucket (column ``chunk``), which is what the caller's windows and aggregates
    (keyed on :data:`KEYS`) need, so no further shuffle follows.  Without
    ``chunk`` the partitioning is the series alone.  The raw rows are counted first.
    """
    n_rows = (samples if metrics is None else samples.filter(F.col("metric").isin(list(metrics)))).count()
    df = keyed_samples(samples, metrics, valid=valid).filter(is_finite("value"))
    keys = ["metric", "instance", ENTRIES]
    if chunk is not None:
        df = df.withColumn("chunk", chunk(F.col("ts")))
        keys.append("chunk")
    # The shuffle key uses the sorted entries (no per-row lambda before the
    # shuffle); the series text and the sorted label map are built after the
    # de-duplication, once per kept reading, in the parallel post-shuffle tasks.
    df = spread_readings(df, keys, n_rows)
    return (df.groupBy(*keys, "ts").agg(F.max("value").alias("value"))
              .withColumn("series", series_from_entries(ENTRIES))
              .withColumn("labels", F.map_from_entries(ENTRIES)))


def from_clean_table(clean_table: DataFrame, metrics: Sequence[str] | None = None, *,
                     chunk: Callable[[Column], Column] | None = None) -> DataFrame:
    """Prepare rows of the clean samples table (written by the ingest) for the
    series operators, in place of :func:`clean_samples` over raw samples.

    The table already holds one reading per series and ts, so there is no
    de-duplication; the metric filter reaches the scan and a ``day`` filter
    applied by the caller prunes whole partitions.  The rows are partitioned
    the same way as clean samples, so every operator works unchanged.
    """
    df = clean_table if metrics is None else clean_table.filter(F.col("metric").isin(list(metrics)))
    n_rows = df.count()
    df = df.withColumn(ENTRIES, label_entries("labels"))
    keys = ["metric", "instance", ENTRIES]
    if chunk is not None:
        df = df.withColumn("chunk", chunk(F.col("ts")))
        keys.append("chunk")
    return spread_readings(df, keys, n_rows).select(*keys, "ts", "value", "series", "labels")


def by_day(ts: Column) -> Column:
    return utc_date(ts)


def by_bucket(seconds: int) -> Callable[[Column], Column]:
    return lambda ts: bucket_floor(ts, seconds)


def by_step(seconds: int) -> Callable[[Column], Column]:
    return lambda ts: bucket_ceil(ts, seconds)


# ---------------------------------------------------------------- neighbours

def with_neighbor(df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str],
                  direction: str = "prev") -> DataFrame:
    """Attach the previous (or next) row's ``order_col`` and ``cols`` within each key group,
    as ``prev_...`` or ``next_...``.

    One window per group, which the scrape interval bounds: it reuses the
    partitioning of clean samples, so the data is scanned and shuffled once.
    """
    w = Window.partitionBy(*keys).orderBy(order_col)
    shift = F.lag if direction == "prev" else F.lead
    return df.select("*", *[shift(c).over(w).alias(f"{direction}_{c}") for c in [order_col, *cols]])


# ---------------------------------------------------------------- consecutive readings

def counter_delta(clean: DataFrame, *kept: str) -> DataFrame:
    """Per-second increase between consecutive readings of each series; resets are
    marked (``reset``) and give null delta and rate instead of a negative rate.
    Columns of ``clean`` named in ``kept`` come last."""
    d = with_neighbor(clean, series_keys(clean), "ts", ["value"]).filter(F.col("prev_ts").isNotNull())
    reset = F.col("value") < F.col("prev_value")
    delta = F.when(reset, F.lit(None).cast("double")).otherwise(F.col("value") - F.col("prev_value"))
    return d.select(*SERIES, "ts", "prev_ts", delta.alias("delta"),
                    (delta / seconds_between("ts", "prev_ts")).alias("per_sec"),
                    reset.alias("reset"), *kept)


def counter_resets(clean: DataFrame) -> DataFrame:
    """Every reading lower than the one before it in the same series (a restart)."""
    d = with_neighbor(clean, series_keys(clean), "ts", ["value"])
    return (d.filter(F.col("value") < F.col("prev_value"))
             .select(*SERIES, "ts", "prev_ts", "prev_value", "value"))


def scrape_gaps(series_ts: DataFrame, max_gap_seconds: float = 90.0) -> DataFrame:
    """Consecutive readings of a series more than ``max_gap_seconds`` apart."""
    d = with_neighbor(series_ts, series_keys(series_ts), "ts", [])
    gap = seconds_between("ts", "prev_ts")
    return (d.filter(F.col("prev_ts").isNotNull() & (gap > max_gap_seconds))
             .select(*SERIES, F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                     gap.alias("gap_seconds")))


# ---------------------------------------------------------------- windowed rates

def _reset_corrected_increase(prev: Column, cur: Column) -> Column:
    return F.when(prev.isNull(), F.lit(0.0)).when(cur >= prev, cur - prev).otherwise(cur)


def window_rate(clean_bucketed: DataFrame) -> DataFrame:
    """Reset-corrected increase per second of each series in each bucket.

    Input is :func:`clean_samples` chunked by the rate window.  Only pairs of
    readings inside the same bucket count; the increase is divided by the time
    between the bucket's first and last reading (no extrapolation).  Buckets
    with fewer than two readings give no row.
    """
    keys = series_keys(clean_bucketed)
    w = Window.partitionBy(*keys, "chunk").orderBy("ts")
    inc = _reset_corrected_increase(F.lag("value").over(w), F.col("value"))
    per = (clean_bucketed.withColumn("_inc", inc)
           .groupBy(*keys, "chunk")
           .agg(F.sum("_inc").alias("increase"), F.count("*").alias("n"),
                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                F.any_value("labels").alias("labels")))
    return (per.filter(F.col("n") >= 2)
               .withColumn("rate", F.col("increase") / seconds_between("last_ts", "first_ts")))


def instant_rate(clean_stepped: DataFrame) -> DataFrame:
    """Per-second rate from the last two readings in each step's range ``(t - w, t]``.

    Input is :func:`clean_samples` chunked by :func:`by_step`.  A drop between the
    two readings counts the last value alone as the increase.
    """
    w = Window.partitionBy(*series_keys(clean_stepped), "chunk").orderBy(F.col("ts").desc())
    d = (clean_stepped.withColumn("_rn", F.row_number().over(w))
         .withColumn("_prev_v", F.lead("value").over(w))
         .withColumn("_prev_ts", F.lead("ts").over(w))
         .filter((F.col("_rn") == 1) & F.col("_prev_ts").isNotNull()))
    inc = _reset_corrected_increase(F.col("_prev_v"), F.col("value"))
    return d.select(*SERIES, "labels", F.col("chunk").alias("step"),
                    (inc / seconds_between("ts", "_prev_ts")).alias("irate"))


# ---------------------------------------------------------------- grids and rollups

def instant_values(clean: DataFrame, grid_start: str, grid_end: str,
                   step_seconds: int = 60, lookback_seconds: int = 300) -> DataFrame:
    """The latest reading at or before each grid step within the lookback.

    A reading at ``ts`` is the answer for every step ``t`` with
    ``ts <= t < min(next ts, ts + lookback)``; each reading expands to the few
    steps it covers, so no step grid is ever joined against the samples.
    """
    d = with_neighbor(clean, series_keys(clean), "ts", [], direction="next")
    step_us = step_seconds * 1_000_000
    ts_us = F.unix_micros("ts")
    end_us = F.least(F.coalesce(F.unix_micros("next_ts"), ts_us + lookback_seconds * 1_000_000),
                     ts_us + lookback_seconds * 1_000_000)
    first_k = F.greatest(F.ceil(ts_us / F.lit(float(step_us))).cast("long"),
                         F.lit(_ts_micros(grid_start) // step_us))
    last_k = F.least(F.floor((end_us - 1) / F.lit(float(step_us))).cast("long"),
                     F.lit(_ts_micros(grid_end) // step_us))
    steps = F.when(last_k >= first_k, F.sequence(first_k, last_k))
    return (d.select(*SERIES, "ts", "value", F.explode(steps).alias("_k"))
             .select(*SERIES, F.timestamp_micros(F.col("_k") * step_us).alias("step"),
                     "value", F.col("ts").alias("sample_ts")))


def _ts_micros(text: str) -> int:
    import datetime as _dt

    t = _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def downsample(clean_bucketed: DataFrame) -> DataFrame:
    """Mean value and sample count of each series per bucket (input chunked by the bucket)."""
    return (clean_bucketed.groupBy(*series_keys(clean_bucketed), "chunk")
            .agg(F.avg("value").alias("avg_value"), F.count("*").alias("n"))
            .withColumnRenamed("chunk", "bucket_start"))


def series_summary(clean_daily: DataFrame) -> DataFrame:
    """Count, mean, max, last value and time range of each series.

    Summarised per day first (no shuffle: the input is partitioned by series
    and day), then merged per series, so a long or hot series never meets
    its full history in one task.
    """
    keys = series_keys(clean_daily)
    daily = clean_daily.groupBy(*keys, "chunk").agg(
        F.count("*").alias("n"), F.sum("value").alias("s"), F.max("value").alias("mx"),
        F.max_by("value", "ts").alias("last_value"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
    return daily.groupBy(*keys).agg(
        F.sum("n").alias("n"), (F.sum("s") / F.sum("n")).alias("mean_value"),
        F.max("mx").alias("max_value"), F.max_by("last_value", "last_ts").alias("last_value"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def label_values(samples: DataFrame, metric: str, label_name: str) -> DataFrame:
    """Distinct values of one label for a metric, with the number of series carrying each."""
    keyed = (samples.filter(F.col("metric") == metric)
             .select("metric", "instance", label(label_name).alias("value"), label_entries("labels").alias(ENTRIES))
             .filter(F.col("value").isNotNull()).distinct())
    return keyed.groupBy("value").agg(F.count("*").alias("n_series"))


def bucket_mean_by(clean_bucketed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean of all readings per bucket across the series of each ``by`` group.

    Partial sums per series and bucket come first (no shuffle), then only
    those partials are shuffled to the group.
    """
    partial = clean_bucketed.groupBy(*series_keys(clean_bucketed), "chunk").agg(
        F.sum("value").alias("s"), F.count("*").alias("n"))
    return (partial.groupBy("chunk", *by)
            .agg((F.sum("s") / F.sum("n")).alias("avg_value"), F.sum("n").alias("n_samples"))
            .withColumnRenamed("chunk", "bucket_start"))


__all__ = [
    "ENTRIES", "KEYS", "SERIES", "bad_row_reason", "series_keys", "bucket_mean_by", "by_bucket", "by_day", "by_step",
    "clean_samples", "counter_delta", "counter_resets", "downsample", "epoch_seconds",
    "instant_rate", "instant_values", "keyed_samples", "label_values", "scrape_gaps",
    "series_summary", "spread_readings", "window_rate", "with_neighbor",
]


# ---------------------------------------------------------------- as-of alignment

def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
              right_cols: Sequence[str], tolerance_seconds: float | None = None,
              prefix: str = "") -> DataFrame:
    """Pair each left row with the latest right row of the same keys at or before it.

    Both sides are tagged and unioned, partitioned by the keys plus the UTC day
    (so a hot key is split by day), and ordered by time with right rows first
    at equal times; ``last(..., ignorenulls)`` over the running frame finds the
    match.  A left row whose match lies in an earlier day takes it from a
    one-row-per-day summary.  Matches older than ``tolerance_seconds`` are
    dropped (left columns kept, right columns null).
    """
    keys = list(keys)
    rcols = list(right_cols)
    lcols = [c for c in left.columns]
    l_side = left.select(*[F.col(k) for k in keys], F.col(left_ts).alias("_t"), F.lit(1).alias("_side"),
                         F.struct(*[F.col(c) for c in lcols]).alias("_l"),
                         F.lit(None).cast(right.select(F.struct(F.col(right_ts).alias("_rt"),
                                                                *[F.col(c) for c in rcols])).schema[0].dataType)
                         .alias("_r"))
    r_side = right.select(*[F.col(k) for k in keys], F.col(right_ts).alias("_t"), F.lit(0).alias("_side"),
                          F.lit(None).cast(l_side.schema["_l"].dataType).alias("_l"),
                          F.struct(F.col(right_ts).alias("_rt"), *[F.col(c) for c in rcols]).alias("_r"))
    both = l_side.unionByName(r_side).withColumn("_day", utc_date(F.col("_t")))
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    both = both.filter(not_null & F.col("_t").isNotNull())
    w = (Window.partitionBy(*keys, "_day").orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = both.withColumn("_m", F.last("_r", ignorenulls=True).over(w)).filter(F.col("_side") == 1)

    per_day = both.groupBy(*keys, "_day").agg(F.max_by("_r", F.when(F.col("_side") == 0, F.col("_t"))).alias("_e"))
    wd = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select(*keys, "_day", F.last("_e", ignorenulls=True).over(wd).alias("_carry"))
    out = matched.join(carry, keys + ["_day"], "left")
    m = F.coalesce(F.col("_m"), F.col("_carry"))
    if tolerance_seconds is not None:
        age = (F.unix_micros("_t") - F.unix_micros(m["_rt"])) / 1e6
        m = F.when(age <= tolerance_seconds, m)
    return out.select(*[F.col("_l")[c].alias(c) for c in lcols],
                      m["_rt"].alias(prefix + right_ts), *[m[c].alias(prefix + c) for c in rcols])
