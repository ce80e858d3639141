"""Structured Streaming jobs over arriving fleet data.

Every job keeps its progress in a checkpoint folder, so it can be stopped at
any point and restarted without losing or repeating rows:

* sinks are either Spark's exactly-once file sink, or ``foreachBatch``
  writers that replace exactly their own batch's rows, so a batch replayed
  after a failure overwrites what it wrote before (:mod:`fleetlens.streaming.batches`,
  which also merges old batches into few files);
* state carried between micro-batches (the watermark of the ingest, the
  previous reading of a counter) lives in the checkpoint or in the job's own
  output, never on the driver.

``run_available`` runs a job over everything available and returns when done;
on a cluster the same writers run with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from fleetlens.functions.columns import is_finite, label_entries, series_key, utc_date
from fleetlens.operators import diagnostics as diag
from fleetlens.operators import forecast as fc
from fleetlens.operators import replication as rep
from fleetlens.operators.ingest import (CLEAN_SCHEMA, clean_for_table, ingest_counts, quarantine_rows, read_clean,
                                        write_clean)
from fleetlens.operators.timeseries import (ENTRIES, SERIES, Span, bad_row_reason, bucket_floor, clean_samples,
                                            counter_delta, spread_readings)
from fleetlens.session import path_exists, ship_library_to_workers
from fleetlens.sources.tables import SCHEMAS
from fleetlens.streaming.batches import BATCH, read_batches, write_batch


# ------------------------------------------------------------------ plumbing

def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """A file stream of one fleet table: Parquet files under ``folder`` with the table's schema.

    With ``file_glob``, only the files of that name, or those in it if it names a folder."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob and _is_folder(spark, f"{folder}/{file_glob}"):
        folder = f"{folder}/{file_glob}"
    elif file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_available(*writers) -> None:
    """Start stream writers with an available-now trigger (all at once, so they
    run side by side) and wait until each has processed everything that was
    there at start."""
    queries = [w.trigger(availableNow=True).start() for w in writers]
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def _is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(p) and files.getFileStatus(p).isDirectory()


def _last_batch(spark: SparkSession, path: str) -> int:
    return read_batches(spark, path, PROGRESS_SCHEMA).agg(F.coalesce(F.max(BATCH), F.lit(-1))).first()[0]


# ------------------------------------------------------------------ sample ingest

PROGRESS_SCHEMA = "max_ts timestamp"


def _watermark(spark: SparkSession, out_dir: str, before: int | None, seconds: int) -> dt.datetime | None:
    """The largest ts of the batches before ``before``, less ``seconds``; null before the first reading."""
    seen = read_batches(spark, os.path.join(out_dir, "progress"), PROGRESS_SCHEMA, before)
    return seen.agg((F.max("max_ts") - F.make_dt_interval(secs=F.lit(seconds))).alias("mark")).first().mark


def ingest_batch_writer(out_dir: str, watermark_seconds: int = 60, *, valid: Span) -> Callable[[DataFrame, int], None]:
    """The per-batch step of the streaming sample ingest.

    Each batch adds its clean readings to ``accepted/`` (by day), its bad rows to
    ``quarantine/``, its counts of dropped values to ``counts/`` and its largest
    ts to ``progress/``.  The batch is read anew for each of them: its rows take far more room in a cache
    than in their files.  Readings older than the watermark -- the largest ts of
    earlier batches less ``watermark_seconds`` -- are listed in ``late/`` as well.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        for name, rows in (("quarantine", quarantine_rows(batch, valid)),
                           ("counts", ingest_counts(batch, valid))):
            write_batch(rows, os.path.join(out_dir, name), batch_id)
        good = batch.filter(bad_row_reason(valid).isNull() & is_finite("value"))
        mark = _watermark(batch.sparkSession, out_dir, batch_id, watermark_seconds)
        if mark is not None:
            write_batch(good.filter(F.col("ts") < F.lit(mark)), os.path.join(out_dir, "late"), batch_id)
        write_batch(clean_for_table(batch, valid), os.path.join(out_dir, "accepted"), batch_id, ("day",))
        write_batch(good.agg(F.max("ts").alias("max_ts")), os.path.join(out_dir, "progress"), batch_id)

    return step


def publish_clean(spark: SparkSession, out_dir: str, valid: Span) -> DataFrame:
    """Bring the table ``clean/`` up to date: the days that batches since the last call
    reached are rebuilt from ``accepted/`` with one reading per series and ts, the largest.

    Only then is the last batch noted in ``published/``, so a call that fails is made good by the next.
    """
    accepted = read_batches(spark, os.path.join(out_dir, "accepted"), CLEAN_SCHEMA)
    published, last = os.path.join(out_dir, "published"), _last_batch(spark, os.path.join(out_dir, "progress"))
    new = accepted.filter((F.col(BATCH) > _last_batch(spark, published)) & (F.col(BATCH) <= last))
    days = [r.day for r in new.select("day").distinct().collect()]
    clean = os.path.join(out_dir, "clean")
    if days:
        write_clean(clean_for_table(accepted.filter(F.col("day").isin(days)), valid), clean)
        write_batch(spark.sql("SELECT CAST(NULL AS TIMESTAMP) AS max_ts"), published, last)
    return read_clean(spark, clean) if path_exists(spark, clean) else spark.createDataFrame([], CLEAN_SCHEMA)


def stream_ingest(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint: str,
                  watermark_seconds: int = 60, *, valid: Span) -> DataFrame:
    """Run the streaming ingest over what is available; returns the clean table, which
    does not depend on how the input was cut into batches."""
    step = ingest_batch_writer(out_dir, watermark_seconds, valid=valid)
    run_available(source.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint))
    return publish_clean(spark, out_dir, valid)


# ------------------------------------------------------------------ rollups

# Window sizes and their widths in seconds; every window starts on a multiple of five minutes.
ROLLUP_STEP = 300
ROLLUP_WIDTHS = {"tumbling_5m": 300, "sliding_15m": 900}
ROLLUP_KEY = ["size", "window_start", "window_end", "instance"]
ROLLUP_SCHEMA = ("size string, window_start timestamp, window_end timestamp, instance string, "
                 "avg_cpu double, n bigint")


def in_windows(readings: DataFrame) -> DataFrame:
    """Each reading once for every window that holds it."""
    first = F.unix_seconds(bucket_floor("ts", ROLLUP_STEP))
    windows = F.array(*[F.struct(F.lit(size).alias("size"), F.timestamp_seconds(first - back).alias("window_start"),
                                 F.timestamp_seconds(first - back + width).alias("window_end"))
                        for size, width in ROLLUP_WIDTHS.items() for back in range(0, width, ROLLUP_STEP)])
    return readings.select("*", F.inline(windows))


def rollup_windows(accepted: DataFrame) -> DataFrame:
    """Mean and count of the accepted readings per window and instance; a reading that
    several batches brought counts once, with its largest value."""
    keys = ["metric", "instance", ENTRIES, "day"]
    readings = spread_readings(accepted.withColumn(ENTRIES, label_entries("labels")), keys, accepted.count())
    once = readings.groupBy(*keys, "ts").agg(F.max("value").alias("value"))
    return in_windows(once).groupBy(*ROLLUP_KEY).agg(F.avg("value").alias("avg_cpu"), F.count("*").alias("n"))


def rollup_batch_writer(out_dir: str, metric: str, watermark_seconds: int) -> Callable[[DataFrame, int], None]:
    """Per batch, after its ingest: publish the windows whose end the watermark has passed
    since the last batch, and again those that late readings of this batch changed.

    Only the days that these windows touch are read again.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mark = _watermark(spark, out_dir, batch_id + 1, watermark_seconds)
        if mark is None:
            return
        before = _watermark(spark, out_dir, batch_id, watermark_seconds)
        accepted = read_batches(spark, os.path.join(out_dir, "accepted"), CLEAN_SCHEMA, batch_id + 1).filter(
            F.col("metric") == metric)
        since = F.lit(before) if before is not None else F.lit(None).cast("timestamp")
        changed = (in_windows(accepted.filter(F.col(BATCH) == batch_id)).filter(F.col("window_end") <= since)
                   .select(*ROLLUP_KEY).distinct().withColumn("changed", F.lit(True)))
        if before is not None:
            longest = F.make_dt_interval(secs=F.lit(max(ROLLUP_WIDTHS.values())))
            passed = spark.range(1).select((since - longest).alias("window_start"), F.lit(mark).alias("window_end"))
            spans = changed.select("window_start", "window_end").unionByName(passed)
            days = spans.select(F.explode(F.sequence(utc_date("window_start"), utc_date("window_end"))).alias("day"))
            accepted = accepted.filter(F.col("day").isin([r.day for r in days.distinct().collect()]))
        windows = rollup_windows(accepted).join(changed, ROLLUP_KEY, "left")
        newly = (F.col("window_end") <= F.lit(mark)) & (since.isNull() | (F.col("window_end") > since))
        write_batch(windows.filter(newly | F.col("changed")).drop("changed"), os.path.join(out_dir, "windows"), batch_id)

    return step


def stream_rollup(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint: str,
                  metric: str = "db_cpu_process_percent", watermark_seconds: int = 60, *, valid: Span) -> DataFrame:
    """Per-instance averages in tumbling 5-minute and sliding 15-minute windows over the
    sample stream, which is ingested on the way.

    ``windows/`` receives every window once the watermark passes its end, and a
    corrected row when late readings change it.  The result is the latest row of
    each published window and the windows still open.
    """
    ingest = ingest_batch_writer(out_dir, watermark_seconds, valid=valid)
    publish = rollup_batch_writer(out_dir, metric, watermark_seconds)

    def step(batch: DataFrame, batch_id: int) -> None:
        ingest(batch, batch_id)
        publish(batch, batch_id)

    run_available(source.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint))
    published = (read_batches(spark, os.path.join(out_dir, "windows"), ROLLUP_SCHEMA).groupBy(*ROLLUP_KEY)
                 .agg(F.max_by(F.struct("avg_cpu", "n"), BATCH).alias("v")).select(*ROLLUP_KEY, "v.*"))
    mark = _watermark(spark, out_dir, None, watermark_seconds)
    if mark is None:
        return published
    since = F.lit(mark) - F.make_dt_interval(secs=F.lit(max(ROLLUP_WIDTHS.values())))
    recent = read_batches(spark, os.path.join(out_dir, "accepted"), CLEAN_SCHEMA).filter(
        (F.col("metric") == metric) & (F.col("day") >= utc_date(since)) & (F.col("ts") >= since))
    return published.unionByName(rollup_windows(recent).filter(F.col("window_end") > F.lit(mark)))


# ------------------------------------------------------------------ counter rates

# Readings that a series keeps in its state, in time before its latest one.
KEPT_SECONDS = 3 * 3600
STATE_SCHEMA = "us array<long>, value array<double>, cut boolean, revision long"
RATE_SCHEMA = ("metric string, instance string, series string, labels_id string, ts timestamp, prev_ts timestamp, "
               "delta double, per_sec double, reset boolean, late boolean, revision long")


def _compared(us: np.ndarray, value: np.ndarray, rows: np.ndarray) -> pd.DataFrame:
    """Rate rows of the readings at ``rows``, each compared with the one before it."""
    drop = value[rows] < value[rows - 1]
    delta = pd.Series(value[rows] - value[rows - 1], dtype="Float64").mask(drop)
    return pd.DataFrame({"ts": pd.to_datetime(us[rows], unit="us", utc=True), "prev_ts": pd.to_datetime(us[rows - 1], unit="us", utc=True),
                         "delta": delta, "per_sec": delta / ((us[rows] - us[rows - 1]) / 1e6), "reset": pd.array(drop, "boolean"),
                         "late": False})


def _counter_state_fn(kept_seconds: int):
    """Keeps a series' recent readings in order, so that a late one takes its place among them.

    It gives a row for each new reading and, again, for the reading after it.  ``revision`` orders
    the rows of one reading.  A reading older than the kept ones is only noted as ``late``.
    """
    columns = [field.split()[0] for field in RATE_SCHEMA.split(", ")]

    def fn(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        frames = [f for f in pdfs if len(f)]
        if not frames:
            return
        own_us, own_value, cut, revision = state.get if state.exists else ([], [], False, 0)
        known = pd.Series(own_value, np.array(own_us, np.int64), dtype=float)
        new = pd.concat(frames, ignore_index=True)
        new = new["value"].groupby(pd.to_datetime(new["ts"], utc=True).dt.as_unit("us").astype("int64")).max()
        names = dict(zip(("metric", "instance", "series", "labels_id"), key))
        new = new[~(new <= known.reindex(new.index))]
        if cut:
            late = new.index[new.index <= known.index[0]]
            if len(late):
                yield pd.DataFrame({**names, "ts": pd.to_datetime(late, unit="us", utc=True), "late": True, "revision": revision}).reindex(
                    columns=columns)
            new = new[new.index >= known.index[0]]
        if new.empty:
            return
        known = pd.concat([known.drop(new.index, errors="ignore"), new]).sort_index()
        us, value = known.index.to_numpy(), known.to_numpy()
        at = np.searchsorted(us, new.index)
        rows = np.unique(np.concatenate([at, at + 1]))
        rows = rows[(rows > 0) & (rows < len(us))]
        if len(rows):
            yield _compared(us, value, rows).assign(**names, revision=revision)
        first = max(int(np.searchsorted(us, us[-1] - kept_seconds * 1_000_000)) - 1, 0)
        state.update((us[first:].tolist(), value[first:].tolist(), bool(cut or first), revision + 1))
    return fn


def stream_counter_rate(spark: SparkSession, raw_stream: DataFrame, readings: DataFrame, out_dir: str,
                        checkpoint: str, valid: Span, kept_seconds: int = KEPT_SECONDS) -> DataFrame:
    """Per-second counter rates; each series keeps its readings of the last ``kept_seconds`` as state,
    and its latest one however long it pauses.  Rows go to an exactly-once file sink.

    A late reading is put in its place there, which corrects the row of its successor.  Only one
    older than the kept readings is left to the end: its series is then compared again from
    ``readings``, the stream's source read as a table.
    """
    counters = F.col("metric").endswith("_total")
    identity = F.to_json(label_entries("labels")).alias("labels_id")
    keys = [*SERIES, "labels_id"]
    src = (raw_stream.filter(counters & bad_row_reason(valid).isNull() & is_finite("value"))
           .select("metric", "instance", series_key("labels").alias("series"), identity, "ts", "value"))
    ship_library_to_workers()
    rates = src.groupBy(*keys).applyInPandasWithState(
        _counter_state_fn(kept_seconds), RATE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    run_available(rates.writeStream.format("parquet").option("path", out_dir)
                  .option("checkpointLocation", checkpoint).outputMode("append"))
    rows = spark.read.schema(RATE_SCHEMA).parquet(out_dir)
    columns = ["prev_ts", "delta", "per_sec", "reset"]
    latest = (rows.filter(~F.col("late")).groupBy(*keys, "ts").agg(F.max_by(F.struct(*columns), "revision").alias("r"))
              .select(*keys, "ts", "r.*"))
    late = rows.filter("late").select(*keys, "ts").distinct()
    result = [*SERIES, "ts", *columns]
    if late.isEmpty():
        return latest.select(*result)
    affected = readings.filter(counters).select("*", identity).join(
        late.select("metric", "instance", "labels_id").distinct(), ["metric", "instance", "labels_id"], "left_semi")
    again = counter_delta(clean_samples(affected, valid=valid), ENTRIES).withColumn("labels_id", F.to_json(ENTRIES)).select(*keys, "ts", *columns)
    own = again.join(late, [*keys, "ts"], "left_semi")
    successor = again.join(late.withColumnRenamed("ts", "prev_ts"), [*keys, "prev_ts"], "left_semi").select(own.columns)
    corrected = own.unionByName(successor).dropDuplicates([*keys, "ts"])
    return latest.join(corrected, [*keys, "ts"], "left_anti").unionByName(corrected).select(*result)


# ------------------------------------------------------------------ replica latency

LATENCY_SCHEMA = ("instance string, ts timestamp, replica_id string, group_database_id string, replica_server_name string, "
                  "database_name string, is_primary_replica boolean, log_send_queue_size bigint, send_latency_sec decimal(10,2), "
                  "redo_queue_size bigint, redo_latency_sec decimal(10,2)")


def stream_replica_latency(spark: SparkSession, states_stream: DataFrame, replicas: DataFrame, out_dir: str,
                           checkpoint: str) -> DataFrame:
    """Latency rows of each replica-state snapshot, written as it arrives, in whatever order that is.

    A snapshot row that several batches brought is read once.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(rep.latency_rows(rep.distinct_snapshots(batch), replicas), out_dir, batch_id)

    run_available(states_stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint))
    return rep.distinct_snapshots(read_batches(spark, out_dir, LATENCY_SCHEMA)).select(*rep.LATENCY_COLUMNS)


# ------------------------------------------------------------------ memory events

MEMORY_EVENT_SCHEMA = (
    "instance string, ticks bigint, event_time timestamp, notification string, indicators_system int, "
    "memory_utilization_pct bigint, reserved_kb bigint, committed_kb bigint, total_physical_kb bigint, "
    "available_physical_kb bigint, total_page_file_kb bigint, available_page_file_kb bigint")


def memory_events_batch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Per batch: malformed records to ``malformed/`` and their counts to ``malformed_counts/``;
    each event of the batch, from its earliest collection, to ``events/``."""
    def step(batch: DataFrame, batch_id: int) -> None:
        parsed = diag.parse_records(batch, diag.RESOURCE_MONITOR, diag.RESOURCE_RECORD_SCHEMA).persist()
        bad = parsed.filter(~F.col("well_formed")).select("instance", "collected_at", "ticks", "record")
        write_batch(bad, os.path.join(out_dir, "malformed"), batch_id)
        write_batch(bad.groupBy("instance").agg(F.count("*").alias("n_malformed")),
                    os.path.join(out_dir, "malformed_counts"), batch_id)
        events = diag.first_sighting(parsed).select("collected_at", *diag.memory_event_columns())
        write_batch(events, os.path.join(out_dir, "events"), batch_id)
        parsed.unpersist()

    return step


def stream_memory_events(spark: SparkSession, ring_stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Memory-pressure events from ring-buffer collections, each once: of the batches that
    collected an event, the earliest collection counts, in whatever order they came."""
    run_available(ring_stream.writeStream.foreachBatch(memory_events_batch_writer(out_dir))
                  .option("checkpointLocation", checkpoint))
    seen = read_batches(spark, os.path.join(out_dir, "events"), "collected_at timestamp, " + MEMORY_EVENT_SCHEMA)
    columns = [f.name for f in StructType.fromDDL(MEMORY_EVENT_SCHEMA)]
    return (seen.groupBy("instance", "ticks").agg(F.min_by(F.struct(*columns), "collected_at").alias("e"))
            .select("e.*"))


# ------------------------------------------------------------------ forecast

HISTORY_SCHEMA = "metric string, instance string, series string, ts timestamp, value double, day date"
GAUGE_SCHEMA = "gauge string, instance string, series string, ts timestamp, value double"


def forecast_batch_writer(out_dir: str, metric: str = "db_cpu_process_percent", lookback_seconds: int = 86400,
                          horizon_steps: int = 30, *, valid: Span) -> Callable[[DataFrame, int], None]:
    """Per batch: append the batch's readings to ``history/`` and its largest ts to
    ``progress/``; refit the series seen
    in the batch on their trailing day (ending at the latest reading so far) and
    write their current gauges to ``gauges/`` for this batch."""
    history_path, gauges_path = os.path.join(out_dir, "history"), os.path.join(out_dir, "gauges")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.filter((F.col("metric") == metric) & bad_row_reason(valid).isNull() & is_finite("value"))
                .withColumn("series", series_key("labels")).select(*SERIES, "ts", "value"))
        write_batch(rows.withColumn("day", utc_date(F.col("ts"))), history_path, batch_id, ("day",))
        write_batch(rows.agg(F.max("ts").alias("max_ts")), os.path.join(out_dir, "progress"), batch_id)
        history = read_batches(spark, history_path, HISTORY_SCHEMA, batch_id + 1)
        end = _watermark(spark, out_dir, batch_id + 1, 0)
        if end is None:
            return
        touched = rows.select(*SERIES).distinct()
        start = F.lit(end) - F.expr(f"INTERVAL {lookback_seconds} SECONDS")
        window = history.filter((F.col("day") >= utc_date(start)) & (F.col("ts") > start)
                                & (F.col("ts") <= F.lit(end)))
        clean = (window.join(touched, SERIES, "left_semi").groupBy(*SERIES, "ts").agg(F.max("value").alias("value")))
        gauges = fc.band_to_gauges(fc.latest_band(fc.changepoint_band(clean, horizon_steps, 1)))
        write_batch(gauges, gauges_path, batch_id)

    return step


def stream_forecast(spark: SparkSession, raw_stream: DataFrame, out_dir: str, checkpoint: str, valid: Span) -> DataFrame:
    """Refit each CPU series on its trailing day at every micro-batch; returns the
    current gauges (each series' latest publication)."""
    run_available(raw_stream.writeStream.foreachBatch(forecast_batch_writer(out_dir, valid=valid))
                  .option("checkpointLocation", checkpoint))
    g = read_batches(spark, os.path.join(out_dir, "gauges"), GAUGE_SCHEMA)
    latest = g.groupBy("gauge", "instance", "series").agg(F.max_by(F.struct("ts", "value"), BATCH).alias("v"))
    return latest.select("gauge", "instance", "series", "v.ts", "v.value")


__all__ = ["bucket_floor", "read_stream", "run_available", "stream_counter_rate", "stream_forecast",
           "stream_ingest", "stream_memory_events", "stream_replica_latency", "stream_rollup"]
