"""Configuration compliance over observed settings, and backup striping.

Rules are a small parameter list (name, operator, expected value); each rule
becomes a column expression over the settings rows, so no rule table is
joined and no instance-by-rule product is formed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import utc_ts

OPERATORS = ("equals", "at_least", "at_most", "pattern", "contains", "in_set", "equals_recommended")


@dataclass(frozen=True)
class Rule:
    """One compliance rule: the setting, how it is compared, and the expected value."""
    name: str
    setting: str
    op: str
    expected: str | Sequence[str] | None = None


def _check(rule: Rule, running: Column, recommended: Column) -> Column:
    num = running.try_cast("double")
    if rule.op == "equals":
        return running == F.lit(str(rule.expected))
    if rule.op == "at_least":
        return num >= F.lit(float(rule.expected))
    if rule.op == "at_most":
        return num <= F.lit(float(rule.expected))
    if rule.op == "pattern":
        return running.rlike(f"^(?:{rule.expected})$")
    if rule.op == "contains":
        return F.lower(running).contains(str(rule.expected).lower())
    if rule.op == "in_set":
        return running.isin(list(rule.expected))
    if rule.op == "equals_recommended":
        return running == recommended
    raise ValueError(f"unknown operator {rule.op!r}")


def compliance_check(settings: DataFrame, rules: Sequence[Rule], instances: DataFrame | None = None) -> DataFrame:
    """Pass or fail per instance and rule; a setting missing on an instance fails.

    ``settings`` has ``instance, name, running`` and optionally ``recommended``.
    Each rule's setting is pivoted out per instance (one aggregation), then
    every rule is evaluated as a column of that one row per instance.
    """
    if "recommended" not in settings.columns:
        settings = settings.withColumn("recommended", F.lit(None).cast("string"))
    wanted = sorted({r.setting for r in rules})
    per_instance = settings.filter(F.col("name").isin(wanted)).groupBy("instance").agg(
        *[F.max(F.when(F.col("name") == s, F.col("running"))).alias(f"run__{s}") for s in wanted],
        *[F.max(F.when(F.col("name") == s, F.col("recommended"))).alias(f"rec__{s}") for s in wanted])
    base = instances.select("instance").distinct() if instances is not None else settings.select("instance").distinct()
    wide = base.join(per_instance, "instance", "left")
    results = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.setting).alias("setting"), F.lit(r.op).alias("operator"),
                 F.lit(None if r.expected is None else ",".join(r.expected) if not isinstance(r.expected, str)
                       else r.expected).cast("string").alias("expected"),
                 F.col(f"run__{r.setting}").alias("running"),
                 F.coalesce(_check(r, F.col(f"run__{r.setting}"), F.col(f"rec__{r.setting}")), F.lit(False))
                 .alias("passed"))
        for r in rules])
    return wide.select("instance", F.inline(results))


def latest_settings(reported: DataFrame) -> DataFrame:
    """The last reported value of each setting as ``instance, name, running, recommended``; a value
    that is not known to run counts as configured."""
    value = F.struct(F.coalesce("running", "configured").alias("running"), "recommended")
    return (reported.groupBy("instance", "name").agg(F.max_by(value, F.struct("collected_at", value)).alias("s"))
            .select("instance", "name", "s.*"))


OBSERVED = ("tempdb_data_files", "tempdb_uniform", "max_file_growth", "files_on_system_drive", "hours_since_full_backup",
            "hours_since_integrity_check")


def observed_settings(files: DataFrame, history: DataFrame, log: DataFrame, as_of: str) -> DataFrame:
    """Configuration facts observed per instance from the fleet tables, as
    ``instance, name, running, recommended`` rows.

    tempdb data file count, whether they are uniform, the largest file growth,
    hours since the last good full backup and since the last successful
    integrity check, and whether any database file lies on the system drive.
    """
    a = utc_ts(as_of)
    tempdb = (files.filter((F.col("database_name") == "tempdb") & (F.col("type") == 0)).groupBy("instance")
              .agg(F.count("*").cast("string").alias("tempdb_data_files"),
                   ((F.count_distinct("size") == 1) & (F.count_distinct("growth") == 1)).cast("string")
                   .alias("tempdb_uniform")))
    growth = files.groupBy("instance").agg(
        F.max("growth").cast("string").alias("max_file_growth"),
        F.bool_or(F.upper(F.substring("physical_name", 1, 2)) == "C:").cast("string").alias("files_on_system_drive"))
    full = (history.filter((F.col("type") == "D") & ~F.col("is_damaged") & F.col("backup_finish_date").isNotNull())
            .groupBy("instance").agg(F.round((F.unix_seconds(a) - F.unix_seconds(F.max("backup_start_date"))) / 3600.0, 1)
                                     .cast("string").alias("hours_since_full_backup")))
    check = (log.filter((F.col("command_type") == "DBCC_CHECKDB") & (F.col("error_number") == 0))
             .groupBy("instance").agg(F.round((F.unix_seconds(a) - F.unix_seconds(F.max("start_time"))) / 3600.0, 1)
                                      .cast("string").alias("hours_since_integrity_check")))
    wide = (files.select("instance").distinct().join(tempdb, "instance", "left").join(growth, "instance", "left")
            .join(full, "instance", "left").join(check, "instance", "left"))
    recommended = {"tempdb_uniform": "true", "files_on_system_drive": "false"}
    rows = F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("running"),
                              F.lit(recommended.get(n)).cast("string").alias("recommended")) for n in OBSERVED])
    return wide.select("instance", F.inline(rows)).filter(F.col("running").isNotNull())


# Where the directories of each copy of a backup are configured: the first, and its mirror.
DIRECTORY_SETTINGS = ("backup_directories", "mirror_directories")


def backup_targets(settings: DataFrame, n_files: int) -> DataFrame:
    """The configured backup directories of each instance, in ``targets`` (mirror, target_number, directory),
    and why they can't be used, in ``rejected`` (null if they can).

    The latest value of each setting counts.  Lists are separated by commas; blanks around a directory and
    empty items are ignored.  All directories must differ, a mirror needs as many as the first copy, and
    ``n_files`` must divide evenly over them.
    """
    latest = (settings.filter(F.col("name").isin(*DIRECTORY_SETTINGS)).groupBy("instance", "name")
              .agg(F.max_by("configured", "collected_at").alias("value")))
    lists = latest.groupBy("instance").agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in DIRECTORY_SETTINGS])

    def directories(name: str) -> Column:
        items = F.transform(F.split(F.coalesce(name, F.lit("")), ","), lambda d: F.trim(d))
        return F.filter(items, lambda d: d != "")

    first, mirror = F.col("first"), F.col("mirror")
    every = F.concat(first, mirror)
    rejected = (F.when(F.size(first) == 0, F.lit("no directories"))
                .when(F.size(F.array_distinct(every)) < F.size(every), F.lit("a directory is listed twice"))
                .when((F.size(mirror) > 0) & (F.size(mirror) != F.size(first)), F.lit("mirrors differ in their number of directories"))
                .when(F.lit(n_files) % F.size(first) != 0, F.lit("files do not divide evenly over the directories")))

    def numbered(items: Column, copy: int) -> Column:
        return F.transform(items, lambda d, i: F.struct(F.lit(copy).alias("mirror"), (i + 1).alias("target_number"), d.alias("directory")))

    return (settings.select("instance").distinct().join(lists, "instance", "left")
            .select("instance", *[directories(n).alias(a) for n, a in zip(DIRECTORY_SETTINGS, ("first", "mirror"))])
            .select("instance", F.concat(numbered(first, 0), numbered(mirror, 1)).alias("targets"), F.size(first).alias("n_targets"),
                    rejected.alias("rejected")))


def stripe_targets(settings: DataFrame, n_files: int) -> DataFrame:
    """One row per backup directory of the instances whose :func:`backup_targets` can be used, with its
    equal, contiguous range of the ``n_files`` files of a backup."""
    share = (F.lit(n_files) / F.col("n_targets")).cast("int")
    return (backup_targets(settings, n_files).filter("rejected is null")
            .select("instance", share.alias("share"), F.inline("targets"))
            .select("instance", "mirror", "target_number", "directory", ((F.col("target_number") - 1) * F.col("share") + 1).alias("first_file"),
                    (F.col("target_number") * F.col("share")).alias("last_file")))
