"""Backup-history policy: retention, restore chains, log-chain breaks, last good
backups, next-backup type and backup file names.

A database is ``(instance, database_name)``, compared exactly.  Backup types are
``D`` full, ``I`` differential and ``L`` log; log sequence numbers (LSN) link
the sets.  Per-database windows are bounded by that database's history.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import remove_path_unsafe, seconds_between, utc_date, utc_ts
from fleetlens.operators.relational import top_k_per_group

DB = ["instance", "database_name"]
LSN = "decimal(25,0)"


def _ts(text: str) -> Column:
    return utc_ts(text)


def _minus_hours(as_of: str, hours: float) -> str:
    return (dt.datetime.fromisoformat(as_of) - dt.timedelta(hours=hours)).isoformat(sep=" ")


def with_database_size(history: DataFrame, files: DataFrame) -> DataFrame:
    """Every backup set with the current size (MB) of its database, summed over its files."""
    sizes = files.groupBy(*DB).agg(F.expr("sum(size) * 8 div 1024").alias("database_size_mb"))
    return history.join(sizes, DB, "left")


def retention_plan(history: DataFrame, as_of: str, hours: float) -> DataFrame:
    """Which backup sets have expired under an hours-based retention.

    Full and differential sets expire before ``as_of - hours``.  Logs expire
    before the earlier of that cutoff and the last undamaged full or
    differential (the anchor), so logs needed after the anchor stay; a
    database with no anchor expires no logs.
    """
    cutoff = _ts(_minus_hours(as_of, hours))
    anchors = (history.filter(F.col("type").isin("D", "I") & ~F.col("is_damaged"))
               .groupBy(*DB).agg(F.max("backup_start_date").alias("anchor")))
    h = history.join(anchors, DB, "left")
    log_cutoff = F.when(F.col("anchor").isNull(), F.lit(None).cast("timestamp")).otherwise(
        F.least(cutoff, F.col("anchor")))
    eff = F.when(F.col("type") == "L", log_cutoff).otherwise(cutoff)
    return h.select("backup_set_id", *DB, "type", "backup_start_date", eff.alias("effective_cutoff"),
                    F.coalesce(F.col("backup_start_date") < eff, F.lit(False)).alias("expire"))


def usable(history: DataFrame) -> DataFrame:
    """Sets a restore can use: finished, undamaged, not copy-only."""
    return history.filter(~F.col("is_damaged") & ~F.col("is_copy_only") & F.col("backup_finish_date").isNotNull())


def restore_chain(history: DataFrame, target: str) -> DataFrame:
    """Ordered backups needed to restore each database to ``target``.

    Step 1 is the latest usable full started at or before the target, step 2
    its latest differential (same base LSN) if any, then the logs: the first
    covering the base's last LSN, each next one starting at the previous
    one's last LSN, up to and including the first starting at or after the
    target.  An LSN gap ends the chain; ``complete`` says the target was reached.
    """
    t = _ts(target)
    u = usable(history).filter(F.col("backup_start_date") <= t)
    cols = ["backup_set_id", "type", "first_lsn", "last_lsn", "checkpoint_lsn", "backup_start_date"]
    full = (u.filter(F.col("type") == "D").groupBy(*DB)
            .agg(F.max_by(F.struct(*cols), F.struct("backup_start_date", "backup_set_id")).alias("full")))
    diffs = u.filter(F.col("type") == "I").select(*DB, "database_backup_lsn", F.struct(*cols).alias("d"))
    diff = (full.join(diffs, DB).filter(F.col("database_backup_lsn") == F.col("full.checkpoint_lsn"))
            .groupBy(*DB).agg(F.max_by("d", F.struct("d.backup_start_date", "d.backup_set_id")).alias("diff")))
    base = (full.join(diff, DB, "left")
            .withColumn("base_last_lsn", F.coalesce(F.col("diff.last_lsn"), F.col("full.last_lsn"))))

    logs = (usable(history).filter(F.col("type") == "L")
            .join(base.select(*DB, "base_last_lsn"), DB)
            .filter(F.col("last_lsn") > F.col("base_last_lsn")))
    log_steps = linked_logs(logs.withColumn("_late", (F.col("backup_start_date") >= t).cast("int")))
    reached = log_steps.groupBy(*DB).agg(F.max("_late").alias("_reached"))

    offset = F.when(F.col("diff").isNull(), F.lit(1)).otherwise(F.lit(2))
    heads = base.select(*DB, F.inline(F.array(
        F.struct(F.lit(1).alias("step"), F.col("full.backup_set_id").alias("backup_set_id"),
                 F.col("full.type").alias("type"), F.col("full.first_lsn").alias("first_lsn"),
                 F.col("full.last_lsn").alias("last_lsn")),
        F.struct(F.lit(2).alias("step"), F.col("diff.backup_set_id"), F.col("diff.type"),
                 F.col("diff.first_lsn"), F.col("diff.last_lsn")))), offset.alias("_offset"))
    heads = heads.filter(F.col("backup_set_id").isNotNull())
    tails = (log_steps.join(base.select(*DB, offset.alias("_offset")), DB)
             .select(*DB, (F.col("_n") + F.col("_offset")).alias("step"), "backup_set_id", "type", "first_lsn",
                     "last_lsn", "_offset"))
    steps = heads.unionByName(tails).join(reached, DB, "left")
    return steps.select(*DB, F.col("step").cast("int"), "backup_set_id", "type", "first_lsn", "last_lsn",
                        F.coalesce(F.col("_reached") == 1, F.lit(False)).alias("complete"))


def linked_logs(logs: DataFrame) -> DataFrame:
    """The chain of each database's ``logs`` from its ``base_last_lsn``, numbered ``_n``.

    One pass over a database's logs in LSN order keeps each log that starts where
    the chain ends, so logs that overlap the chain are stepped over.  The chain
    stops after its first ``_late`` log.
    """
    row = F.struct("first_lsn", "backup_set_id", "last_lsn", "type", "_late")
    per_db = logs.groupBy(*DB, "base_last_lsn").agg(F.array_sort(F.collect_list(row)).alias("logs"))
    row_type = per_db.schema["logs"].dataType.simpleString()
    start = F.struct(F.col("base_last_lsn").alias("end"), F.lit(0).alias("late"), F.array().cast(row_type).alias("chain"))

    def follow(state: Column, log: Column) -> Column:
        fits = F.when(F.size(state["chain"]) == 0, log["first_lsn"] <= state["end"]).otherwise(
            log["first_lsn"] == state["end"])
        longer = F.struct(log["last_lsn"].alias("end"), log["_late"].alias("late"),
                          F.concat(state["chain"], F.array(log)).alias("chain"))
        return F.when(fits & (state["late"] == 0), longer).otherwise(state)

    chain = per_db.select(*DB, F.posexplode(F.aggregate("logs", start, follow)["chain"]).alias("_i", "log"))
    return chain.select(*DB, (F.col("_i") + 1).alias("_n"), "log.*")


def log_chain_breaks(history: DataFrame) -> DataFrame:
    """Log backups that do not start where the previous log of the database ended
    (ordered by first LSN); damaged sets still count as links."""
    logs = history.filter((F.col("type") == "L") & ~F.col("is_copy_only"))
    w = Window.partitionBy(*DB).orderBy("first_lsn", "backup_set_id")
    d = (logs.withColumn("prev_backup_set_id", F.lag("backup_set_id").over(w))
         .withColumn("prev_last_lsn", F.lag("last_lsn").over(w)))
    return (d.filter(F.col("prev_last_lsn").isNotNull() & (F.col("first_lsn") != F.col("prev_last_lsn")))
            .select(*DB, "backup_set_id", "prev_backup_set_id", "prev_last_lsn", "first_lsn",
                    (F.col("first_lsn") - F.col("prev_last_lsn")).cast("decimal(26,0)").alias("gap")))


def last_good_by_type(history: DataFrame, as_of: str, window_days: int = 7) -> DataFrame:
    """Per database and type: last good start, hours since it, good sets in the window."""
    a = _ts(as_of)
    since = _ts(_minus_hours(as_of, 24 * window_days))
    good = history.filter(F.col("backup_finish_date").isNotNull() & ~F.col("is_damaged"))
    agg = good.groupBy(*DB, "type").agg(
        F.max("backup_start_date").alias("last_start"),
        F.count_if((F.col("backup_start_date") > since) & (F.col("backup_start_date") <= a)).alias("n_last_7d"))
    return agg.select(*DB, "type", "last_start", (seconds_between(a, "last_start") / 3600.0).alias("hours_since"),
                      "n_last_7d")


def throughput(history: DataFrame) -> DataFrame:
    """Duration and MB/s of every finished backup set."""
    dur = seconds_between("backup_finish_date", "backup_start_date")
    return (history.filter(F.col("backup_finish_date").isNotNull())
            .select("backup_set_id", *DB, "type", dur.alias("duration_sec"),
                    F.when(dur == 0, F.lit(None)).otherwise(F.col("backup_size") / 1048576.0 / dur).alias("mb_per_sec")))


def backup_type_plan(databases: DataFrame, history: DataFrame, requested: str, as_of: str, changed_level_pct: float = 50.0,
                     small_log_mb: float = 64.0, recent_hours: float = 1.0) -> DataFrame:
    """What a backup run that asks for ``requested`` (FULL, DIFF or LOG) does with each database.

    A log backup becomes a differential while the database has no log chain, and is then judged as
    one; a differential becomes full for ``master``, without a full base, on a snapshot base, or once
    ``changed_level_pct`` of the pages changed since (if that is known).  ``reason`` says why.

    ``skipped`` is null for the databases to back up.  The others are ``tempdb``, databases in simple
    recovery when a log is asked for, and logs that are both smaller than ``small_log_mb`` and backed
    up less than ``recent_hours`` ago.
    """
    if requested not in BACKUP_TYPE_NAMES.values():
        raise ValueError(f"unknown backup type {requested!r}")
    snapshots = (history.filter((F.col("type") == "D") & F.col("is_snapshot"))
                 .select(*DB, F.col("checkpoint_lsn").alias("differential_base_lsn"), F.lit(True).alias("on_snapshot")).distinct())
    state = databases.dropDuplicates(["instance", "database_id"]).join(snapshots, [*DB, "differential_base_lsn"], "left")
    logged = F.col("recovery_model") != "SIMPLE"
    no_chain = logged & F.col("last_log_backup_lsn").isNull()
    changed = F.try_divide(F.col("modified_pages") * 100.0, F.col("allocated_pages"))
    no_diff = (F.when(F.lower("database_name") == "master", F.lit("master"))
               .when(F.col("differential_base_lsn").isNull(), F.lit("no full base"))
               .when(F.col("on_snapshot"), F.lit("snapshot base"))
               .when(changed >= changed_level_pct, F.lit("many changed pages")))
    as_diff = F.when(no_diff.isNull(), F.lit("DIFF")).otherwise(F.lit("FULL"))
    planned, reason = {
        "FULL": (F.lit("FULL"), F.lit(None).cast("string")), "DIFF": (as_diff, no_diff),
        "LOG": (F.when(no_chain, as_diff).otherwise(F.lit("LOG")), F.when(no_chain, F.concat_ws(", ", F.lit("no log chain"), no_diff)))}[requested]
    is_log = F.col("backup_type") == "LOG"
    age = seconds_between(_ts(as_of), "last_log_backup_time") / 3600
    skipped = (F.when(F.lower("database_name") == "tempdb", F.lit("tempdb"))
               .when(is_log & ~logged, F.lit("simple recovery"))
               .when(is_log & (F.col("log_since_last_backup_mb") < small_log_mb) & (age < recent_hours), F.lit("small and recent log")))
    return (state.withColumn("backup_type", planned)
            .select("instance", "database_id", "database_name", F.lit(requested).alias("requested"), "backup_type",
                    reason.alias("reason"), skipped.alias("skipped"), F.round(changed, 2).alias("changed_pct")))


# Parts of a backup's file name, joined by PART_SEPARATOR; a part with a token that does not apply is left out.
FILE_NAME_PARTS = ("{database}", "{type}", "{copy_only}", "{date}T{time}Z", "{server}", "{instance}")
PART_SEPARATOR = "--"
# Longest path a backup device may have, and the hash digits that keep a shortened name unique.
MAX_BACKUP_PATH = 259
HASH_DIGITS = 16
# Backup type names and file extensions by type code.
BACKUP_TYPE_NAMES = {"D": "FULL", "I": "DIFF", "L": "LOG"}
BACKUP_EXTENSIONS = {"D": "bak", "I": "bak", "L": "trn"}


def _pad2(c: Column) -> Column:
    return F.lpad(c.cast("bigint").cast("string"), 2, "0")


def _map(d: dict, c: Column) -> Column:
    out = F.lit(None).cast("string")
    for k, v in d.items():
        out = F.when(c == k, F.lit(v)).otherwise(out)
    return out


def _file_name(directory: Column, separator: Column, number: Column | None = None, parts: Sequence[str] = FILE_NAME_PARTS) -> Column:
    """File name of a backup (instance, database_name, type, is_copy_only, backup_start_date) that goes to ``directory``.

    Dates are zero-padded and in UTC.  A part whose token does not apply (an unnamed
    instance, a backup that is not copy-only) goes with its separator; names
    themselves are never altered.  A name too long for the device's limit keeps
    its beginning and ends in a hash of the whole.  ``number`` goes before the extension.
    """
    inst, day = F.col("instance"), utc_date("backup_start_date")
    secs = F.pmod(F.unix_seconds("backup_start_date"), F.lit(86400))
    tokens = {
        "{database}": F.trim(remove_path_unsafe("database_name")), "{server}": F.substring_index(inst, "\\", 1),
        "{instance}": F.when(inst.contains("\\"), F.substring_index(inst, "\\", -1)),
        "{type}": _map(BACKUP_TYPE_NAMES, F.col("type")), "{copy_only}": F.when(F.col("is_copy_only"), F.lit("copy")),
        "{date}": F.concat(F.year(day).cast("string"), _pad2(F.month(day)), _pad2(F.dayofmonth(day))),
        "{time}": F.concat(_pad2(F.floor(secs / 3600)), _pad2(F.floor(secs % 3600 / 60)), _pad2(secs % 60)),
    }

    def filled(part: str) -> Column:
        pieces = re.split(r"(\{\w+\})", part)
        return F.concat(*[tokens[x] if x in tokens else F.lit(x) for x in pieces if x])

    extension = F.concat(F.lit("."), _map(BACKUP_EXTENSIONS, F.col("type")))
    if number is not None:
        extension = F.concat(F.lit("_"), number.cast("string"), extension)
    name = F.concat_ws(PART_SEPARATOR, *map(filled, parts))
    room = F.lit(MAX_BACKUP_PATH) - F.length(separator) - F.length(directory) - F.length(extension)
    digits = F.substring(F.sha2(name, 256), 1, HASH_DIGITS)
    short = F.concat(F.substring(name, F.lit(1), F.greatest(room - HASH_DIGITS, F.lit(0))), digits)
    return F.concat(F.when(F.length(name) > room, short).otherwise(name), extension)


def render_backup_path(history: DataFrame, parts: Sequence[str] = FILE_NAME_PARTS,
                       separator: str = "/") -> DataFrame:
    """File name by the template ``parts``, and full path in the set's own directory, of every backup set."""
    directory = F.regexp_extract("physical_device_name", r"^(.*)[/\\][^/\\]*$", 1)
    file_name = _file_name(directory, F.lit(separator), parts=parts)
    path = F.concat(directory, F.lit(separator), file_name)
    return history.select("backup_set_id", *DB, "type", "backup_start_date", directory.alias("directory"),
                          file_name.alias("file_name"), path.alias("path"), F.length(path).alias("path_length"))


def recovery_point_gaps(history: DataFrame, as_of: str, window_days: int = 7,
                        objective_hours: float = 1.0) -> DataFrame:
    """Per database: the longest gap between consecutive good backups (any type,
    by finish time) in the window, the time since the last one, and whether
    either exceeds the recovery point objective.

    The window per database holds one database's backups of the window, so no
    group grows with the fleet.
    """
    a = _ts(as_of)
    since = _ts(_minus_hours(as_of, 24 * window_days))
    good = history.filter(F.col("backup_finish_date").isNotNull() & ~F.col("is_damaged") & ~F.col("is_copy_only")
                          & (F.col("backup_finish_date") > since) & (F.col("backup_finish_date") <= a))
    w = Window.partitionBy(*DB).orderBy("backup_finish_date", "backup_set_id")
    gaps = good.withColumn("_gap", seconds_between("backup_finish_date", F.lag("backup_finish_date").over(w)) / 3600.0)
    per_db = gaps.groupBy(*DB).agg(F.count("*").alias("n_backups"), F.max("_gap").alias("max_gap_hours"),
                                   F.max("backup_finish_date").alias("last_finish"))
    exposure = seconds_between(a, "last_finish") / 3600.0
    return per_db.select(*DB, "n_backups", "max_gap_hours", "last_finish", exposure.alias("hours_since_last"),
                         ((F.coalesce(F.col("max_gap_hours"), F.lit(0.0)) > objective_hours)
                          | (exposure > objective_hours)).alias("breach"))


def recent_backups(databases: DataFrame, history: DataFrame, k: int) -> DataFrame:
    """Each database with its ``k`` latest finished, undamaged backups, ranked from 1; a database
    without any keeps one row, with rank 0 and no backup.

    Details are cut to ``k`` per database before the join, map-side first, so a database that is
    backed up every minute sends few rows.
    """
    good = history.filter(F.col("backup_finish_date").isNotNull() & ~F.col("is_damaged"))
    latest = top_k_per_group(good, DB, [F.desc("backup_start_date"), F.desc("backup_set_id")], k)
    return (databases.join(latest, DB, "left")
            .select("instance", "database_id", "database_name", F.coalesce("rank", F.lit(0)).alias("rank"), "backup_set_id", "type",
                    "backup_start_date", "backup_size", "physical_device_name"))


def backup_run_files(due: DataFrame, stripes: DataFrame, at: str) -> DataFrame:
    """The files of a backup run: each database of ``due`` (instance, database_id, database_name,
    backup_type) on every mirror of its instance in ``stripes``.

    Each target holds a few files, so they are spread out from its range without a range join.
    """
    codes = {name: code for code, name in BACKUP_TYPE_NAMES.items()}
    files = (due.join(stripes, "instance")
             .select("instance", "database_id", "database_name", "backup_type", "mirror", "target_number", "directory",
                     _map(codes, F.col("backup_type")).alias("type"), F.lit(False).alias("is_copy_only"), _ts(at).alias("backup_start_date"),
                     F.explode(F.sequence("first_file", "last_file")).alias("file_number")))
    separator = F.when(F.col("directory").startswith("\\"), F.lit("\\")).otherwise(F.lit("/"))
    path = F.concat("directory", separator, _file_name(F.col("directory"), separator, F.col("file_number")))
    return files.select("instance", "database_id", "mirror", "file_number", "backup_type", "target_number", path.alias("path"))


def restore_script(chain: DataFrame, history: DataFrame, target: str) -> DataFrame:
    """The ordered restore commands of each database in ``chain`` (from :func:`restore_chain`), and one that opens it.

    Only a complete chain stops at ``target``; another is scripted as far as it reaches.
    """
    name = F.concat(F.lit("["), F.replace("database_name", F.lit("]"), F.lit("]]")), F.lit("]"))
    device = F.concat(F.when(F.lower("physical_device_name").startswith("https://"), F.lit("URL")).otherwise(F.lit("DISK")),
                      F.lit(" = N'"), F.replace("physical_device_name", F.lit("'"), F.lit("''")), F.lit("'"))
    is_full, is_log = F.col("type") == "D", F.col("type") == "L"
    last_step = F.max("step").over(Window.partitionBy(*DB))
    options = F.concat_ws(", ", F.when(is_full & F.col("is_snapshot"), F.lit("METADATA_ONLY")), F.when(is_full, F.lit("REPLACE")),
                          F.lit("NORECOVERY"), F.when(is_log & F.col("complete") & (F.col("step") == last_step),
                                                      F.lit(f"STOPAT = N'{target.replace(' ', 'T')}'")))
    command = F.concat(F.when(is_log, F.lit("RESTORE LOG ")).otherwise(F.lit("RESTORE DATABASE ")), name, F.lit(" FROM "), device,
                       F.lit(" WITH "), options)
    sets = history.select("backup_set_id", "physical_device_name", "is_snapshot")
    steps = chain.join(sets, "backup_set_id").select(*DB, F.col("step").alias("position"), "backup_set_id", command.alias("command"), "complete")
    opening = chain.groupBy(*DB).agg((F.max("step") + 1).alias("position"), F.bool_and("complete").alias("complete")).select(
        *DB, "position", F.lit(None).cast("bigint").alias("backup_set_id"),
        F.concat(F.lit("RESTORE DATABASE "), name, F.lit(" WITH RECOVERY")).alias("command"), "complete")
    return steps.unionByName(opening)
