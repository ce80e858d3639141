"""Backup rules worked by hand on made-up rows: the type to run, targets and mirrors, file names, and restore chains."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import backups as bk
from fleetlens.operators.policy import backup_targets, stripe_targets
from fleetlens.plans import backups, governance
from fleetlens.sources.tables import SCHEMAS
from tests.conftest import assert_frames_match

T = dt.datetime(2026, 2, 3)


def _set(number, database, kind, hour, first=None, last=None, checkpoint=None, snapshot=False, copy_only=False):
    at = T + dt.timedelta(hours=hour)
    return (number, "s", database, kind, at, at, first, last, checkpoint, None, snapshot, False, copy_only, 10, "/b/x")


def _database(number, name, model="FULL", base=7, log=9, minutes=600, log_mb=500.0, changed=10):
    lsn = [None if x is None else Decimal(x) for x in (base, log)]
    return ("s", number, name, model, *lsn, T - dt.timedelta(minutes=minutes), log_mb, 100, changed)


@pytest.mark.parametrize("requested,want", [
    ("LOG", {"plain": ("LOG", None, None), "master": ("FULL", "no log chain, master", None), "tempdb": ("LOG", None, "tempdb"),
             "simple": ("LOG", None, "simple recovery"), "new": ("FULL", "no log chain, no full base", None),
             "unlogged": ("DIFF", "no log chain", None), "snap": ("FULL", "no log chain, snapshot base", None),
             "quiet": ("LOG", None, "small and recent log"), "small": ("LOG", None, None), "recent": ("LOG", None, None),
             "busy": ("LOG", None, None), "unknown": ("LOG", None, None)}),
    ("DIFF", {"plain": ("DIFF", None, None), "master": ("FULL", "master", None), "tempdb": ("DIFF", None, "tempdb"),
              "simple": ("DIFF", None, None), "new": ("FULL", "no full base", None), "unlogged": ("DIFF", None, None),
              "snap": ("FULL", "snapshot base", None), "quiet": ("DIFF", None, None), "small": ("DIFF", None, None),
              "recent": ("DIFF", None, None), "busy": ("FULL", "many changed pages", None), "unknown": ("DIFF", None, None)})])
def test_backup_type_of_each_database(spark, requested, want):
    rows = [_database(1, "plain"), _database(2, "master", log=None), _database(3, "tempdb"), _database(4, "simple", "SIMPLE", log=None),
            _database(5, "new", base=None, log=None), _database(6, "unlogged", log=None), _database(7, "snap", base=8, log=None),
            _database(8, "quiet", minutes=59, log_mb=1.0), _database(9, "small", log_mb=1.0), _database(10, "recent", minutes=1),
            _database(11, "busy", changed=50), _database(12, "unknown", minutes=1, log_mb=None, changed=None)]
    databases = spark.createDataFrame(rows + rows[:1], SCHEMAS["databases"])
    history = spark.createDataFrame([_set(1, "snap", "D", 0, checkpoint=Decimal(8), snapshot=True),
                                     _set(2, "unlogged", "D", 0, checkpoint=Decimal(8), snapshot=True)] * 2, SCHEMAS["backup_history"])
    plan = bk.backup_type_plan(databases, history, requested, "2026-02-03 00:00:00").collect()
    assert {r.database_name: (r.backup_type, r.reason, r.skipped) for r in plan} == want and len(plan) == len(want)


def test_targets_and_mirrors(spark):
    lists = {"two": ("/a, /b", "\\\\n\\c,/d"), "one": ("/a", ""), "twice": ("/a,/a", None), "both": ("/a", "/a"), "uneven": ("/a,/b", "/c"),
             "three": ("/a,/b,/c", ""), "none": (" , ", ""), "unset": (None, None)}
    rows = [(i, n, v, v, None, T) for i, values in lists.items()
            for n, v in zip(("backup_directories", "mirror_directories"), values) if v is not None]
    rows += [("one", "backup_directories", "/old,/older,/oldest", None, None, T - dt.timedelta(days=1)), ("unset", "max_dop", "8", "8", None, T)]
    settings = spark.createDataFrame(rows, SCHEMAS["server_settings"])
    assert {r.instance: r.rejected for r in backup_targets(settings, 8).collect()} == {
        "two": None, "one": None, "twice": "a directory is listed twice", "both": "a directory is listed twice",
        "uneven": "mirrors differ in their number of directories", "three": "files do not divide evenly over the directories",
        "none": "no directories", "unset": "no directories"}
    assert {tuple(r) for r in stripe_targets(settings, 8).collect()} == {
        ("two", 0, 1, "/a", 1, 4), ("two", 0, 2, "/b", 5, 8), ("two", 1, 1, "\\\\n\\c", 1, 4), ("two", 1, 2, "/d", 5, 8), ("one", 0, 1, "/a", 1, 8)}


def test_files_of_a_run(spark):
    due = spark.createDataFrame([("s\\X", 5, "a/b", "FULL"), ("s\\X", 6, "d" * 300, "LOG")],
                                "instance string, database_id int, database_name string, backup_type string")
    stripes = spark.createDataFrame([("s\\X", 0, 1, "/a", 1, 2), ("s\\X", 1, 1, "\\\\n\\c", 1, 1), ("s\\X", 1, 2, "/d", 2, 2)],
                                    "instance string, mirror int, target_number int, directory string, first_file int, last_file int")
    found = {(r.database_id, r.mirror, r.file_number): (r.target_number, r.path)
             for r in bk.backup_run_files(due, stripes, "2026-02-09 00:00:00").collect()}
    assert len(found) == 8
    assert found[5, 0, 2] == (1, "/a/ab--FULL--20260209T000000Z--s--X_2.bak")
    assert found[5, 1, 1] == (1, "\\\\n\\c\\ab--FULL--20260209T000000Z--s--X_1.bak") and found[5, 1, 2][0] == 2
    assert {len(found[6, m, f][1]) for m in (0, 1) for f in (1, 2)} == {259} and found[6, 0, 2][1].endswith("_2.trn")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_run_keeps_its_promises(spark, sf_dir, odd_dir, folder, tmp_path):
    d = sf_dir if folder == "sf0.01" else odd_dir
    run = backups.backup_run_files(spark, d, str(tmp_path)).cache()
    key = ["instance", "database_id", "mirror", "file_number"]
    assert run.count() == run.select(key).distinct().count() == run.select("instance", "path").distinct().count() > 0
    assert run.filter(F.length("path") > 259).count() == 0
    per = run.groupBy("instance", "database_id", "mirror").agg(F.count("*").alias("n")).select("n").distinct().collect()
    assert [r.n for r in per] == [8]
    rejected = spark.read.parquet(str(tmp_path / "rejected_targets"))
    assert run.join(rejected, "instance").count() == 0
    due = backups.backup_type_plan(spark, d).filter("skipped is null").select("instance", "database_id")
    clashes = spark.read.parquet(str(tmp_path / "name_clashes")).select("instance", "database_id")
    planned = run.select("instance", "database_id").distinct()
    assert due.subtract(clashes).join(rejected, "instance", "left_anti").exceptAll(planned).count() == 0


@pytest.mark.parametrize("job,sql", [(governance.stripe_assign, governance.STRIPE_ASSIGN_SQL),
                                     (backups.restore_script, backups.RESTORE_SCRIPT_SQL),
                                     (backups.recent_backups_per_database, backups.RECENT_BACKUPS_PER_DATABASE_SQL)])
def test_reports_match_reference_sql(spark, sf_dir, odd_dir, duck, duck_odd, job, sql):
    assert_frames_match(job(spark, sf_dir), duck, sql)
    assert_frames_match(job(spark, odd_dir), duck_odd, sql)


def test_restore_chain_steps_over_overlapping_logs(spark):
    rows = [_set(1, "d", "D", 0, 5, 10, 5), _set(2, "d", "L", 1, 8, 20), _set(3, "d", "L", 2, 8, 25),
            _set(4, "d", "L", 3, 20, 30), _set(5, "d", "L", 4, 30, 40), _set(6, "d", "L", 5, 40, 50)]
    chain = bk.restore_chain(spark.createDataFrame(
        [tuple(x if i not in (6, 7, 8) or x is None else Decimal(x) for i, x in enumerate(r))
         for r in rows], SCHEMAS["backup_history"]), "2026-02-03 04:00:00").orderBy("step").collect()
    assert [r.backup_set_id for r in chain] == [1, 2, 4, 5] and all(r.complete for r in chain)


def test_restore_commands_quote_names_and_devices(spark, tmp_path):
    rows = [(1, "s", "a]b", "D", T, T, 5, 10, 5, None, True, False, False, 1, "HTTPS://x/it's.bak"),
            (2, "s", "a]b", "L", T, T, 8, 20, None, None, False, False, False, 1, "/b/1.trn")]
    history = spark.createDataFrame([tuple(Decimal(x) if i in (6, 7, 8) and x is not None else x for i, x in enumerate(r)) for r in rows],
                                    SCHEMAS["backup_history"])
    for target, stop in (("2026-02-03 00:00:00", ", STOPAT = N'2026-02-03T00:00:00'"), ("2026-02-04 00:00:00", "")):
        found = bk.restore_script(bk.restore_chain(history, target), history, target).orderBy("position").collect()
        assert [r.command for r in found] == [
            "RESTORE DATABASE [a]]b] FROM URL = N'HTTPS://x/it''s.bak' WITH METADATA_ONLY, REPLACE, NORECOVERY",
            "RESTORE LOG [a]]b] FROM DISK = N'/b/1.trn' WITH NORECOVERY" + stop, "RESTORE DATABASE [a]]b] WITH RECOVERY"]
