"""Maintenance audit log: outcomes, last successes, freshness of required jobs,
purging, quoted object names and XML detail."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import duration_text, remove_path_unsafe, utc_ts


def _ts(text: str) -> Column:
    return utc_ts(text)


def outcome() -> Column:
    """Succeeded, Failed, Not Executed (a dry run: finished with no error number) or Unfinished."""
    return (F.when(F.col("end_time").isNull(), F.lit("Unfinished"))
            .when(F.col("error_number").isNull(), F.lit("Not Executed"))
            .when(F.col("error_number") == 0, F.lit("Succeeded"))
            .otherwise(F.lit("Failed")))


def command_outcomes(log: DataFrame) -> DataFrame:
    """Every command labelled with its outcome and duration (whole seconds and ``[d.]hh:mm:ss``)."""
    secs = F.when(F.col("end_time").isNull(), F.lit(None)).otherwise(
        F.unix_seconds("end_time") - F.unix_seconds("start_time"))
    return log.select("id", "instance", "command_type", outcome().alias("outcome"),
                      secs.cast("bigint").alias("duration_sec"), duration_text(secs).alias("duration_text"))


def last_success(log: DataFrame) -> DataFrame:
    """Latest successful start and number of successes per instance, database and command type."""
    return (log.filter(F.col("error_number") == 0)
            .groupBy("instance", "database_name", "command_type")
            .agg(F.max("start_time").alias("last_success_start"), F.count("*").alias("n_success")))


def job_freshness(log: DataFrame, required: Sequence[str], as_of: str, window_days: int = 7) -> DataFrame:
    """Whether each required command type succeeded on every instance within the window.

    Instances are those in the log; each gets one row per required type (the
    list is expanded on the instance rows), so an instance that never ran a
    job still gets a failing row.
    """
    grid = (log.select("instance").distinct()
            .select("instance", F.explode(F.array(*[F.lit(r) for r in required])).alias("command_type")))
    last = (log.filter((F.col("error_number") == 0) & F.col("command_type").isin(list(required)))
            .groupBy("instance", "command_type").agg(F.max("start_time").alias("last_success")))
    since = _ts((dt.datetime.fromisoformat(as_of) - dt.timedelta(days=window_days)).isoformat(sep=" "))
    ok = F.coalesce((F.col("last_success") > since) & (F.col("last_success") <= _ts(as_of)), F.lit(False))
    return grid.join(last, ["instance", "command_type"], "left").select(
        "instance", "command_type", "last_success", ok.alias("ok"))


def purge_before(log: DataFrame, as_of: str, days: int) -> DataFrame:
    """Rows of the last ``days`` days (start at or after ``as_of - days``)."""
    cutoff = (dt.datetime.fromisoformat(as_of) - dt.timedelta(days=days)).isoformat(sep=" ")
    return log.filter(F.col("start_time") >= _ts(cutoff))


def bracket_quote(c: str) -> Column:
    return F.concat(F.lit("["), F.replace(F.col(c), F.lit("]"), F.lit("]]")), F.lit("]"))


def qualified_names(log: DataFrame) -> DataFrame:
    """Bracket-quoted three-part name and a path-safe file name part of each logged object."""
    quoted = F.concat_ws(".", bracket_quote("database_name"), bracket_quote("schema_name"),
                         bracket_quote("object_name"))
    any_null = F.col("database_name").isNull() | F.col("schema_name").isNull() | F.col("object_name").isNull()
    safe = remove_path_unsafe(F.concat(F.col("database_name"), F.lit("_"), F.col("schema_name"), F.lit("_"),
                                       F.col("object_name")))
    return log.filter(F.col("object_name").isNotNull()).select(
        "id", F.when(any_null, F.lit(None)).otherwise(quoted).alias("quoted"), safe.alias("path_safe"))


AUDIT_DETAIL_FIELDS = ["database_name", "schema_name", "object_name", "object_type", "index_name", "index_type",
                       "statistics_name", "partition_number", "command_type", "start_time", "end_time",
                       "error_number"]


def xml_audit_detail(log: DataFrame) -> DataFrame:
    """Element-style XML detail of each audit row: one ``<Command>`` element with a
    child element per field (missing values leave the element out)."""
    payload = F.struct(*[F.col(c) for c in AUDIT_DETAIL_FIELDS])
    return log.select("id", "instance", F.to_xml(payload, {"rowTag": "Command", "timestampFormat":
                                                            "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("detail"))
