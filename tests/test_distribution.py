"""The distributed building blocks against brute force: global numbering over
range partitions, and neighbour lookup across empty days and a
hot series spread over many tasks."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import timeseries as ts_ops
from fleetlens.operators.ingest import IngestPaths, ingest_samples
from fleetlens.operators.quality import sample_integrity
from fleetlens.operators.relational import number_globally, top_k, top_k_per_group
from fleetlens.plans import metrics
from fleetlens.plans.ingest import VALID
from fleetlens.streaming import jobs


def test_global_numbering_spans_partitions(spark):
    rng = random.Random(11)
    t0 = dt.datetime(2026, 1, 1)
    rows = [(f"id{i:05d}", t0 + dt.timedelta(hours=rng.randint(0, 500))) for i in range(2000)]
    df = spark.createDataFrame(rows, "id string, created timestamp").repartition(7)
    got = {r.id: r.order for r in number_globally(df, ["created", "id"], "order").collect()}
    want = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want


def test_numbering_within_a_hot_group_spans_partitions(spark):
    from fleetlens.operators.relational import number_within_groups

    rng = random.Random(4)
    rows = [("hot" if i % 3 else rng.choice(["a", "b", "c"]), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, size int, i int").repartition(9)
    out = number_within_groups(df, ["g"], [F.col("size").desc(), F.col("i")], "n")
    got = {r.i: r.n for r in out.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for k, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))):
            want[r[2]] = k + 1
    assert got == want
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        spread = (number_within_groups(df, ["g"], [F.col("size").desc(), F.col("i")], "n")
                  .filter("g = 'hot'").select(F.spark_partition_id()).distinct().count())
    finally:
        spark.conf.set(key, before)
    assert spread > 1


def test_top_k_and_top_k_per_group(spark):
    rows = [(g, i, float((i * 37) % 11)) for g in "abc" for i in range(50)]
    df = spark.createDataFrame(rows, "g string, i int, v double")
    got = [(r.rank, r.i) for r in top_k(df.filter("g = 'a'"), [F.col("v").desc(), F.col("i")], 3).collect()]
    want = sorted([r for r in rows if r[0] == "a"], key=lambda r: (-r[2], r[1]))[:3]
    assert sorted(got) == [(k + 1, r[1]) for k, r in enumerate(want)]
    per = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("i")], 2).collect()
    assert sorted((r.g, r.rank) for r in per) == [(g, k) for g in "abc" for k in (1, 2)]


def _series_rows(n_hot, seed=3):
    """A hot series over many days with multi-day gaps, plus a sparse one."""
    rng = random.Random(seed)
    t0 = dt.datetime(2026, 2, 1)
    rows = []
    for i in range(n_hot):
        day = rng.choice([0, 1, 4, 5, 9])  # days 2, 3, 6-8 are empty
        rows.append(("m", "hot", "s=1", t0 + dt.timedelta(days=day, seconds=rng.randint(0, 86399),
                                                         microseconds=i), float(i % 97)))
    for d in (0, 7):
        rows.append(("m", "cold", "s=2", t0 + dt.timedelta(days=d, hours=3), 1.0 + d))
    return rows


def test_neighbours_cross_empty_days(spark):
    rows = _series_rows(3000)
    df = (spark.createDataFrame(rows, "metric string, instance string, series string, ts timestamp, value double")
          .repartition(16, "metric", "instance", "series"))
    prev = {(r.instance, r.ts): (r.prev_ts, r.prev_value)
            for r in ts_ops.with_neighbor(df, ts_ops.SERIES, "ts", ["value"]).collect()}
    nxt = {(r.instance, r.ts): r.next_ts
           for r in ts_ops.with_neighbor(df, ts_ops.SERIES, "ts", ["value"], direction="next").collect()}
    by_series = {}
    for r in rows:
        by_series.setdefault(r[1], []).append(r)
    for inst, rs in by_series.items():
        rs.sort(key=lambda r: r[3])
        for i, r in enumerate(rs):
            want_prev = (rs[i - 1][3], rs[i - 1][4]) if i else (None, None)
            want_next = rs[i + 1][3] if i + 1 < len(rs) else None
            assert prev[(inst, r[3])] == want_prev
            assert nxt[(inst, r[3])] == want_next


def test_hot_series_is_spread_over_day_partitions(spark):
    rows = _series_rows(3000)
    df = spark.createDataFrame([(m, i, {"s": s[2:]}, t, v) for m, i, s, t, v in rows],
                               "metric string, instance string, labels map<string,string>, ts timestamp, "
                               "value double")
    # Small test data would otherwise be coalesced into one partition by AQE;
    # the check is about where the hash layout puts each day of the hot series.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        clean = ts_ops.clean_samples(df, chunk=ts_ops.by_day, valid=VALID)
        per_task = (clean.filter(F.col("instance") == "hot")
                    .select(F.spark_partition_id().alias("p"), "chunk").distinct()
                    .groupBy().agg(F.countDistinct("p").alias("tasks"), F.countDistinct("chunk").alias("days"))
                    .collect()[0])
    finally:
        spark.conf.set(key, before)
    assert per_task.days == 5 and per_task.tasks > 1


@pytest.fixture
def readings(spark, monkeypatch):
    """2,000 readings, of which a task takes 100, however few bytes they have in a shuffle."""
    monkeypatch.setattr(ts_ops, "READINGS_PER_TASK", 100, raising=False)
    t0 = dt.datetime(2026, 2, 1)
    return spark.createDataFrame([("m_total", f"i{k % 50}", {"s": "1"}, t0 + dt.timedelta(seconds=k), float(k)) for k in range(2000)],
                                 "metric string, instance string, labels map<string,string>, ts timestamp, value double")


def test_tasks_follow_the_number_of_readings(readings):
    for rows in (ts_ops.clean_samples(readings, valid=VALID),
                 ts_ops.clean_samples(readings, ["m_total"], chunk=ts_ops.by_day, valid=VALID)):
        per_task = rows.groupBy(F.spark_partition_id().alias("task")).count().collect()
        assert len(per_task) > 10 and sum(r["count"] for r in per_task) == 2000


def test_final_write_of_the_ingest_is_spread(readings, tmp_path):
    paths = IngestPaths(*(str(tmp_path / name) for name in ("clean", "quarantine", "counts")))
    assert ingest_samples(readings, paths, VALID).count() == 2000
    assert len(list((tmp_path / "clean").glob("day=*/*.parquet"))) > 10


def test_integrity_counts_are_spread(readings):
    found = sample_integrity(readings)
    assert found.first().n_rows == 2000
    assert ", 20), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_search_for_gaps_is_spread(spark, readings, tmp_path):
    readings.write.parquet(str(tmp_path / "samples.parquet"))
    found = metrics.scrape_gaps(spark, str(tmp_path))
    assert ", 20), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_rollups_are_spread(readings):
    found = jobs.rollup_windows(readings.withColumn("day", ts_ops.by_day(F.col("ts"))))
    assert found.filter("size = 'tumbling_5m'").agg(F.sum("n")).first()[0] == 2000
    assert ", 20), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_ingested_batches_are_not_cached(readings, tmp_path, monkeypatch):
    cached = []
    monkeypatch.setattr(type(readings), "persist", lambda df, *level: cached.append(df) or df)
    jobs.ingest_batch_writer(str(tmp_path), valid=VALID)(readings, 0)
    assert not cached
