"""fleetlens: operational analytics for a fleet of database servers, on Spark.

The package turns the history of a fleet -- scraped metric samples, replica
state snapshots, file I/O counters, ring-buffer diagnostics, storage-array
inventories, index statistics, backup history and the maintenance audit log --
into reports, plans and forecasts expressed as DataFrame jobs.

Layout:

* ``sources``   -- typed readers and writers (Parquet tables, CSV external
  tables, JSON range responses, exposition text, process logs, file listings).
* ``functions`` -- column expressions shared by the operators (series keys,
  time buckets, name handling, XML shredding, durations).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks grouped by domain.
* ``plans``     -- the named reports: functions of ``(spark, data_dir)`` that
  read the fleet tables and compose operators with the report's parameters.
* ``streaming`` -- Structured Streaming versions of the ingest and rollup jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
