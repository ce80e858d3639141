"""Resource diagnostics: file I/O latency, counter deltas between snapshots,
buffer-pool use and ring-buffer event shredding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.timeseries import with_neighbor

FILE_KEY = ["instance", "database_id", "file_id"]
IO_COUNTERS = ["num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms", "io_stall",
               "num_of_bytes_read", "num_of_bytes_written"]

# ------------------------------------------------------------------ file I/O


def latest_file_stats(file_stats: DataFrame) -> DataFrame:
    """The latest cumulative counter row of every file.

    A partial aggregate (``max_by``) per file runs before the shuffle, so each
    task ships one row per file, whatever the number of snapshots.
    """
    latest = file_stats.groupBy(*FILE_KEY).agg(
        F.max_by(F.struct("ts", *IO_COUNTERS), "ts").alias("s"))
    return latest.select(*FILE_KEY, "s.*")


def io_latency(file_stats: DataFrame, files: DataFrame, drive_chars: int = 2) -> DataFrame:
    """Read, write and overall latency (ms) and bytes per operation per instance and drive.

    Counters come from each file's latest snapshot, joined to the file list
    (unknown files drop).  The drive is the first ``drive_chars`` characters of
    the physical path.  Divisions are integer and truncate; a zero write stall
    reports zero for the write figures, and zero writes with a non-zero stall
    gives null instead of a division by zero.
    """
    f = files.select(*FILE_KEY, F.substring("physical_name", 1, drive_chars).alias("drive")).dropDuplicates(FILE_KEY)
    sums = (latest_file_stats(file_stats).join(f, FILE_KEY, "inner")
            .groupBy("instance", "drive")
            .agg(*[F.sum(c).alias(c) for c in IO_COUNTERS]))
    reads, writes = F.col("num_of_reads"), F.col("num_of_writes")
    ops = reads + writes
    write_guard = F.when(F.col("io_stall_write_ms") == 0, F.lit(0).cast("bigint")).when(writes == 0, F.lit(None))
    return sums.select(
        "instance", "drive",
        F.when(reads == 0, F.lit(0).cast("bigint")).otherwise(F.expr("io_stall_read_ms div num_of_reads"))
        .alias("read_latency_ms"),
        write_guard.otherwise(F.expr("io_stall_write_ms div num_of_writes")).alias("write_latency_ms"),
        F.when(ops == 0, F.lit(0).cast("bigint")).otherwise(F.expr("io_stall div (num_of_reads + num_of_writes)"))
        .alias("overall_latency_ms"),
        F.when(reads == 0, F.lit(0).cast("bigint")).otherwise(F.expr("num_of_bytes_read div num_of_reads"))
        .alias("bytes_per_read"),
        write_guard.otherwise(F.expr("num_of_bytes_written div num_of_writes")).alias("bytes_per_write"),
        F.when(ops == 0, F.lit(0).cast("bigint"))
        .otherwise(F.expr("(num_of_bytes_read + num_of_bytes_written) div (num_of_reads + num_of_writes)"))
        .alias("bytes_per_transfer"))


def io_delta(file_stats: DataFrame) -> DataFrame:
    """Per file and snapshot interval: reads, writes and stall added since the previous
    snapshot, with per-interval latency.  A counter that went down marks a restart:
    ``reset`` is true and the deltas and latencies are null."""
    # One shuffle by file serves both the de-duplication and the ordered window.
    snaps = file_stats.repartition(*FILE_KEY).dropDuplicates(FILE_KEY + ["ts"])
    d = with_neighbor(snaps, FILE_KEY, "ts", IO_COUNTERS).filter(F.col("prev_ts").isNotNull())
    reset = F.lit(False)
    for c in IO_COUNTERS:
        reset = reset | (F.col(c) < F.col("prev_" + c))

    def delta(c: str) -> Column:
        return F.when(reset, F.lit(None).cast("bigint")).otherwise(F.col(c) - F.col("prev_" + c))

    d = d.select(*FILE_KEY, "ts", "prev_ts", delta("num_of_reads").alias("d_reads"),
                 delta("num_of_writes").alias("d_writes"),
                 delta("io_stall_read_ms").alias("d_stall_read_ms"),
                 delta("io_stall_write_ms").alias("d_stall_write_ms"), reset.alias("reset"))
    return d.select(
        "*",
        F.when(F.col("d_reads") == 0, F.lit(None)).otherwise(F.col("d_stall_read_ms") / F.col("d_reads"))
        .alias("read_latency_ms"),
        F.when(F.col("d_writes") == 0, F.lit(None)).otherwise(F.col("d_stall_write_ms") / F.col("d_writes"))
        .alias("write_latency_ms")).select(
        *FILE_KEY, "ts", "prev_ts", "d_reads", "d_writes", "d_stall_read_ms", "d_stall_write_ms",
        "read_latency_ms", "write_latency_ms", "reset")


def buffer_pool_usage(buffer_pages: DataFrame, by: tuple[str, ...] = ("instance", "database_id")) -> DataFrame:
    """Cached MB per database from buffer descriptors: page count * 8, integer-divided by 1024."""
    return (buffer_pages.groupBy(*by).agg(F.count("*").alias("cached_pages"))
            .withColumn("cached_mb", F.expr("cached_pages * 8 div 1024")))


# ------------------------------------------------------------------ ring buffer

RESOURCE_MONITOR = "RING_BUFFER_RESOURCE_MONITOR"
SCHEDULER_MONITOR = "RING_BUFFER_SCHEDULER_MONITOR"

RESOURCE_RECORD_SCHEMA = (
    "ResourceMonitor struct<Notification: string, IndicatorsSystem: int>, "
    "MemoryNode struct<ReservedMemory: bigint, CommittedMemory: bigint>, "
    "MemoryRecord struct<MemoryUtilization: bigint, TotalPhysicalMemory: bigint, "
    "AvailablePhysicalMemory: bigint, TotalPageFile: bigint, AvailablePageFile: bigint>, "
    "_corrupt_record string")

SCHEDULER_RECORD_SCHEMA = (
    "SchedulerMonitorEvent struct<SystemHealth: struct<ProcessUtilization: int, SystemIdle: int>>, "
    "_corrupt_record string")

_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def parse_records(ring: DataFrame, ring_type: str, schema: str) -> DataFrame:
    """Rows of one ring-buffer type with the XML record parsed once into a struct ``x``
    and ``well_formed`` telling whether the record parsed."""
    return (ring.filter(F.col("ring_buffer_type") == ring_type)
            .withColumn("x", F.from_xml("record", schema, _XML_OPTIONS))
            .withColumn("well_formed", F.col("x._corrupt_record").isNull() & F.col("record").isNotNull()))


def event_time(collected_at: str = "collected_at", ticks: str = "ticks", ms_ticks: str = "ms_ticks") -> Column:
    """Wall-clock time of an event: collection time plus (event ticks - collection ticks) ms."""
    return F.timestamp_micros(F.unix_micros(collected_at) + (F.col(ticks) - F.col(ms_ticks)) * 1000)


def first_sighting(parsed: DataFrame) -> DataFrame:
    """One row per event (instance, ticks) from its earliest collection.

    Overlapping collections repeat an event; ``min_by`` keeps the earliest copy
    and combines map-side before the shuffle.
    """
    ok = parsed.filter(F.col("well_formed"))
    first = ok.groupBy("instance", "ticks").agg(
        F.min_by(F.struct("collected_at", "ms_ticks", "x"), "collected_at").alias("e"))
    return first.select("instance", "ticks", "e.collected_at", "e.ms_ticks", "e.x")


def memory_pressure_events(ring: DataFrame) -> DataFrame:
    """Typed resource-monitor events with wall-clock times, once per event."""
    return first_sighting(parse_records(ring, RESOURCE_MONITOR, RESOURCE_RECORD_SCHEMA)).select(*memory_event_columns())


def memory_event_columns() -> list[str | Column]:
    """The columns of a memory event, from the row that :func:`first_sighting` gives."""
    return [
        "instance", "ticks", event_time().alias("event_time"),
        F.col("x.ResourceMonitor.Notification").alias("notification"),
        F.col("x.ResourceMonitor.IndicatorsSystem").alias("indicators_system"),
        F.col("x.MemoryRecord.MemoryUtilization").alias("memory_utilization_pct"),
        F.col("x.MemoryNode.ReservedMemory").alias("reserved_kb"),
        F.col("x.MemoryNode.CommittedMemory").alias("committed_kb"),
        F.col("x.MemoryRecord.TotalPhysicalMemory").alias("total_physical_kb"),
        F.col("x.MemoryRecord.AvailablePhysicalMemory").alias("available_physical_kb"),
        F.col("x.MemoryRecord.TotalPageFile").alias("total_page_file_kb"),
        F.col("x.MemoryRecord.AvailablePageFile").alias("available_page_file_kb")]


def scheduler_cpu_history(ring: DataFrame) -> DataFrame:
    """CPU use of the database process, other processes and idle per scheduler event."""
    ev = first_sighting(parse_records(ring, SCHEDULER_MONITOR, SCHEDULER_RECORD_SCHEMA))
    proc = F.col("x.SchedulerMonitorEvent.SystemHealth.ProcessUtilization")
    idle = F.col("x.SchedulerMonitorEvent.SystemHealth.SystemIdle")
    other = F.when(proc.isNull() | idle.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(0), 100 - proc - idle))
    return ev.select("instance", "ticks", event_time().alias("event_time"), proc.alias("process_pct"),
                     idle.alias("idle_pct"), other.cast("int").alias("other_pct"))


def malformed_records(ring: DataFrame) -> DataFrame:
    """Count of ring-buffer records that are not well-formed XML, per instance and type."""
    parsed = ring.withColumn("x", F.from_xml("record", "_corrupt_record string", _XML_OPTIONS))
    bad = F.col("record").isNull() | F.col("x._corrupt_record").isNotNull()
    return (ring.groupBy("instance", "ring_buffer_type").agg(F.count("*").alias("n_records"))
            .join(parsed.filter(bad).groupBy("instance", "ring_buffer_type")
                  .agg(F.count("*").alias("n_malformed")), ["instance", "ring_buffer_type"], "left")
            .fillna(0, ["n_malformed"]))
