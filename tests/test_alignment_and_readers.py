"""As-of alignment against a brute-force search, label matchers, JSON inventory
reads and sampled column statistics."""

import datetime as dt
import os
import random
import tempfile

from fleetlens.operators import quality
from fleetlens.operators import timeseries as ts_ops
from fleetlens.sources.tables import SCHEMAS, read_table


def test_asof_join_matches_brute_force_across_days(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2026, 2, 3, 20, 0, 0)
    left = [(k, t0 + dt.timedelta(minutes=rng.randint(0, 3000)), i) for i, k in
            enumerate(rng.choice(["a", "b", "c", None]) for _ in range(300))]
    right = [(k, t0 + dt.timedelta(minutes=rng.randint(-200, 3000)), float(i)) for i, k in
             enumerate(rng.choice(["a", "b", "d"]) for _ in range(120))]
    right.append(("a", left[0][1], -1.0))  # an exact tie in time matches
    ldf = spark.createDataFrame(left, "k string, ts timestamp, lid int")
    rdf = spark.createDataFrame(right, "k string, rts timestamp, v double")
    got = {r.lid: (r.rts, r.v) for r in ts_ops.asof_join(ldf, rdf, ["k"], "ts", "rts", ["v"], 7200).collect()}

    def best(k, ts):
        cands = [r for r in right if r[0] == k and k is not None and r[1] <= ts]
        if not cands:
            return (None, None)
        top = max(cands, key=lambda r: (r[1], r[2]))
        return (top[1], top[2]) if (ts - top[1]).total_seconds() <= 7200 else (None, None)

    want = {lid: best(k, ts) for k, ts, lid in left if k is not None}
    assert set(got) == set(want)
    for lid, (rts, v) in want.items():
        assert got[lid][0] == rts
        if rts is not None and sum(1 for r in right if r[0] == left[lid][0] and r[1] == rts) == 1:
            assert got[lid][1] == v


def test_label_matchers(spark):
    t = dt.datetime(2026, 2, 3)
    rows = [("m", "i", {"env": "prod", "db": "a_1"}, t, 1.0), ("m", "i", {"env": "prod ", "db": "b"}, t, 2.0),
            ("m", "i", {"db": "c"}, t, 3.0), ("x", "i", {"env": "prod"}, t, 4.0)]
    df = spark.createDataFrame(rows, SCHEMAS["samples"])

    def values(d):
        return sorted(r.value for r in d.collect())

    assert values(ts_ops.label_filter(df, "m", [("env", "=", "prod")])) == [1.0]
    assert values(ts_ops.label_filter(df, "m", [("env", "!=", "prod")])) == [2.0, 3.0]
    assert values(ts_ops.label_filter(df, "m", [("db", "=~", "a_.|b")])) == [1.0, 2.0]
    assert values(ts_ops.label_filter(df, "m", [("env", "!~", "prod.*")])) == [3.0]
    assert values(ts_ops.label_filter(df, "m", [("db", "=~", "a")])) == []


def test_sampled_column_statistics_describe_a_subset(spark, sf_dir):
    perf = read_table(spark, sf_dir, "volume_perf")
    full = {r.column: r for r in quality.column_statistics(perf, ["reads_per_sec"]).collect()}
    part = {r.column: r for r in quality.column_statistics(perf, ["reads_per_sec"], 0.2).collect()}
    assert 0 < part["reads_per_sec"].n < full["reads_per_sec"].n
    assert part["reads_per_sec"].min_value >= full["reads_per_sec"].min_value
    assert part["reads_per_sec"].max_value <= full["reads_per_sec"].max_value
