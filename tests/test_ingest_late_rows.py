"""Late rows join the days that earlier ingest runs wrote."""

from __future__ import annotations

import datetime as dt

from fleetlens.operators.ingest import IngestPaths, ingest_samples
from fleetlens.plans.ingest import VALID

SCHEMA = "metric string, instance string, labels map<string,string>, ts timestamp, value double"


def samples(spark, *rows):
    day = dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(m, "srv", {"job": "x"}, day + dt.timedelta(hours=h), v) for m, h, v in rows], SCHEMA)


def test_late_rows_are_merged_and_reruns_change_nothing(spark, tmp_path):
    paths = IngestPaths(*(str(tmp_path / n) for n in ("clean", "quarantine", "counts")))
    first = samples(spark, *[("m", h, float(h)) for h in range(20)], ("", 1, 1.0))
    late = samples(spark, ("m", 19, 7.0), ("m", 23, 5.0), ("m", 25, 6.0))
    ingest_samples(first, paths, VALID)
    for _ in range(2):
        got = ingest_samples(late, paths, VALID)
        assert sorted(r.value for r in got.collect()) == sorted([*map(float, range(20)), 5.0, 6.0])
    assert spark.read.parquet(paths.quarantine).count() == 1
    assert spark.read.parquet(paths.counts).select("run").distinct().count() == 2
