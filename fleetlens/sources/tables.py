"""Declared schemas of the fleet tables and a typed Parquet reader.

Every job reads its inputs through :func:`read_table`, so the columns and
types a job sees are fixed here rather than inferred from whatever files
happen to be present.  Parquet scans keep filter pushdown and column pruning:
Catalyst only reads the columns a job's plan needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B, _TS = (T.StringType(), T.LongType(), T.IntegerType(),
                           T.DoubleType(), T.BooleanType(), T.TimestampType())
_LSN = T.DecimalType(25, 0)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "samples": _schema(("metric", _S), ("instance", _S),
                       ("labels", T.MapType(_S, _S, True)), ("ts", _TS), ("value", _D)),
    "replicas": _schema(("replica_id", _S), ("group_id", _S), ("group_name", _S),
                        ("replica_server_name", _S), ("availability_mode_desc", _S),
                        ("failover_mode_desc", _S), ("endpoint_url", _S),
                        ("session_timeout", _I)),
    "replica_states": _schema(
        ("instance", _S), ("ts", _TS), ("group_id", _S), ("replica_id", _S),
        ("group_database_id", _S), ("database_name", _S), ("is_local", _B),
        ("is_primary_replica", _B), ("is_commit_participant", _B),
        ("synchronization_state_desc", _S), ("synchronization_health_desc", _S),
        ("last_sent_time", _TS), ("last_received_time", _TS), ("last_hardened_time", _TS),
        ("last_redone_time", _TS), ("last_commit_time", _TS), ("last_commit_lsn", _LSN),
        ("log_send_queue_size", _L), ("log_send_rate", _L), ("redo_queue_size", _L),
        ("redo_rate", _L)),
    "db_files": _schema(("instance", _S), ("database_id", _I), ("database_name", _S),
                        ("file_id", _I), ("physical_name", _S), ("type", _I),
                        ("size", _L), ("growth", _I)),
    "file_stats": _schema(("instance", _S), ("ts", _TS), ("database_id", _I), ("file_id", _I),
                          ("num_of_reads", _L), ("num_of_writes", _L),
                          ("io_stall_read_ms", _L), ("io_stall_write_ms", _L),
                          ("io_stall", _L), ("num_of_bytes_read", _L),
                          ("num_of_bytes_written", _L)),
    "ring_buffer": _schema(("instance", _S), ("collected_at", _TS), ("ms_ticks", _L),
                           ("ring_buffer_type", _S), ("ticks", _L), ("record", _S)),
    "volumes": _schema(
        ("id", _S), ("name", _S), ("created", _TS), ("provisioned", _L), ("destroyed", _B),
        ("space", _schema(("total_physical", _L), ("data_reduction", _D),
                          ("snapshots", _L), ("unique", _L))),
        ("tags", T.ArrayType(_schema(("namespace", _S), ("key", _S), ("value", _S)), True))),
    "volume_perf": _schema(("id", _S), ("name", _S), ("ts", _TS), ("reads_per_sec", _L),
                           ("writes_per_sec", _L), ("bytes_per_read", _L),
                           ("bytes_per_write", _L), ("read_bytes_per_sec", _L),
                           ("write_bytes_per_sec", _L), ("usec_per_read_op", _L),
                           ("usec_per_write_op", _L)),
    "snapshots": _schema(("id", _S), ("name", _S), ("source_id", _S), ("source_name", _S),
                         ("suffix", _S), ("created", _TS), ("space_bytes", _L),
                         ("destroyed", _B)),
    "index_stats": _schema(
        ("instance", _S), ("database_name", _S), ("schema_name", _S), ("object_name", _S),
        ("index_id", _I), ("index_name", _S), ("index_type", _I), ("partition_number", _I),
        ("alloc_unit_type", _S), ("index_level", _I), ("fragmentation", _D),
        ("page_count", _L), ("allow_page_locks", _B), ("is_read_only", _B),
        ("resumable_paused", _B), ("statistics_name", _S), ("row_count", _L),
        ("modification_counter", _L), ("stats_last_updated", _TS), ("collected_at", _TS)),
    "backup_history": _schema(
        ("backup_set_id", _L), ("instance", _S), ("database_name", _S), ("type", _S),
        ("backup_start_date", _TS), ("backup_finish_date", _TS), ("first_lsn", _LSN),
        ("last_lsn", _LSN), ("checkpoint_lsn", _LSN), ("database_backup_lsn", _LSN),
        ("is_snapshot", _B), ("is_damaged", _B), ("is_copy_only", _B),
        ("backup_size", _L), ("physical_device_name", _S)),
    "command_log": _schema(
        ("id", _L), ("instance", _S), ("database_name", _S), ("schema_name", _S),
        ("object_name", _S), ("object_type", _S), ("index_name", _S),
        ("index_type", T.ShortType()), ("statistics_name", _S), ("partition_number", _I),
        ("extended_info", _S), ("command", _S), ("command_type", _S), ("start_time", _TS),
        ("end_time", _TS), ("error_number", _I), ("error_message", _S)),
    "server_settings": _schema(("instance", _S), ("name", _S), ("configured", _S), ("running", _S), ("recommended", _S),
                               ("collected_at", _TS)),
    "databases": _schema(
        ("instance", _S), ("database_id", _I), ("database_name", _S), ("recovery_model", _S), ("differential_base_lsn", _LSN),
        ("last_log_backup_lsn", _LSN), ("last_log_backup_time", _TS), ("log_since_last_backup_mb", _D), ("allocated_pages", _L),
        ("modified_pages", _L)),
    "buffer_pages": _schema(("instance", _S), ("database_id", _I), ("file_id", _I), ("page_id", _L),
                            ("page_type", _S), ("is_modified", _B)),
    "host_logs": _schema(("host", _S), ("collected_at", _TS), ("tool", _S), ("line_no", _I), ("line", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one fleet table under a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Typed read of one fleet table with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
