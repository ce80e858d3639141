"""Ingest jobs: raw scraped samples into the clean, day-partitioned table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import ingest
from fleetlens.operators.timeseries import Span
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_table

# The times that the fleet's readings can have.
VALID = Span("2026-01-01 00:00:00", "2026-03-01 00:00:00")


def samples_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw samples, quarantine bad rows, drop and count unusable values,
    de-duplicate readings and write the clean table partitioned by day.

    Output goes under ``out_dir`` (by default a new folder in the shared
    checkpoint location): ``clean/``, ``quarantine/`` and ``counts/``.
    Returns the clean table as read back from storage.
    """
    out = out_dir or scratch_path(spark, "samples-ingest")
    paths = ingest.IngestPaths(os.path.join(out, "clean"), os.path.join(out, "quarantine"),
                               os.path.join(out, "counts"))
    return ingest.ingest_samples(read_table(spark, data_dir, "samples"), paths, VALID)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric: raw rows, rows the ingest quarantines, and null, NaN and
    infinite values it drops (the ingest's data-loss report)."""
    return ingest.ingest_counts(read_table(spark, data_dir, "samples"), VALID)


INGEST_COUNTS_SQL = """
SELECT metric, count(*) AS n_raw,
       count(*) FILTER (WHERE bad) AS n_quarantined,
       count(*) FILTER (WHERE NOT bad AND value IS NULL) AS n_null,
       count(*) FILTER (WHERE NOT bad AND isnan(value)) AS n_nan,
       count(*) FILTER (WHERE NOT bad AND isinf(value)) AS n_infinite
FROM (SELECT *, (metric IS NULL OR trim(metric) = '' OR instance IS NULL OR trim(instance) = '' OR ts IS NULL
                 OR ts < TIMESTAMPTZ '2026-01-01 00:00:00+00' OR ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00') AS bad
      FROM samples)
GROUP BY metric
"""
