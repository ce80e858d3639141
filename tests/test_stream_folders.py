"""Streams read tables that are stored as folders of part files."""

from __future__ import annotations

from fleetlens.plans import replication, streams
from fleetlens.sources.tables import read_table


def test_replica_latency_stream_reads_a_folder_table(spark, sf_dir, tmp_path):
    for name in ("replica_states", "replicas"):
        read_table(spark, sf_dir, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = streams.stream_replica_latency(spark, str(tmp_path)).count()
    assert got == replication.replica_latency_report(spark, sf_dir).count() > 0
