"""Micro-batch tables: merged batches keep their rows, also when a merge breaks off."""

import datetime as dt
import glob
import os

import pytest

from fleetlens.streaming import batches

SCHEMA = "k bigint, day date"


@pytest.fixture
def folder(tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "SPAN", 4)
    return str(tmp_path / "rows")


def _write(spark, folder, batch, keys):
    rows = [(k, dt.date(2026, 2, 1 + k % 2)) for k in keys]
    batches.write_batch(spark.createDataFrame(rows, SCHEMA).repartition(3), folder, batch, ("day",))


def _read(spark, folder, before=None):
    return sorted((r.batch_id, r.k, r.day.day) for r in batches.read_batches(spark, folder, SCHEMA, before).collect())


def test_merged_batches_keep_their_rows_in_few_files(spark, folder):
    assert _read(spark, folder) == []
    want = []
    for b in range(10):
        _write(spark, folder, b, range(b, b + 4))
        want += [(b, k, 1 + k % 2) for k in range(b, b + 4)]
    assert _read(spark, folder) == want
    assert _read(spark, folder, before=6) == [r for r in want if r[0] < 6]
    files = batches.read_batches(spark, folder, SCHEMA).inputFiles()
    merged = [f for f in files if "/_merged/" in f]
    assert len(merged) == 4  # two spans of two days each
    assert all("span=2" in f for f in set(files) - set(merged))


def test_replayed_batch_replaces_its_rows(spark, folder):
    for b in range(5):
        _write(spark, folder, b, [b])
    _write(spark, folder, 4, [4])
    assert [r[:2] for r in _read(spark, folder)] == [(b, b) for b in range(5)]


def test_broken_merge_loses_and_doubles_nothing(spark, folder):
    for b in range(4):
        _write(spark, folder, b, [b, b + 1])
    want = _read(spark, folder)
    # A merge that ended before its last step: some rows are there, the mark of success is not.
    spark.createDataFrame([(99, 0)], "k bigint, batch_id bigint").write.parquet(f"{folder}/_merged/span=0-broken/day=2026-02-01")
    assert "_SUCCESS" not in os.listdir(f"{folder}/_merged/span=0-broken")
    assert _read(spark, folder) == want
    _write(spark, folder, 4, [7])
    assert _read(spark, folder) == want + [(4, 7, 2)]
    # A second complete merge of the same span, as after a crash between merge and batch, counts once.
    done = glob.glob(f"{folder}/_merged/span=0-*/_SUCCESS")
    assert len(done) == 1
    spark.read.parquet(os.path.dirname(done[0])).write.partitionBy("day").parquet(f"{folder}/_merged/span=0-zz")
    assert _read(spark, folder) == want + [(4, 7, 2)]
