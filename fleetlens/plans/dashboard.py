"""The server dashboard: all panels for the servers that a label pattern picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import label
from fleetlens.operators.timeseries import label_filter
from fleetlens.plans import metrics
from fleetlens.sources.tables import read_table

SERVERS = "sqlhub-.*|sqln0[0-9]+.REPORTING"


def dashboard_for_selection(spark: SparkSession, data_dir: str, servers: str = SERVERS,
                            matchers: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """CPU, waits, and bytes read and written per database, one row per point, of the
    servers whose ``sql_instance`` label matches ``servers`` as a whole.

    ``matchers`` narrow the selection by further labels.  Each panel scans only its
    own metrics, and the selection applies before any shuffle.
    """
    chosen = label_filter(read_table(spark, data_dir, "samples").filter(label("sql_instance").isNotNull()),
                          matchers=[("sql_instance", "=~", servers), *matchers])

    def panel(name: str, rows: DataFrame, ts: str, item: Column, value: str) -> DataFrame:
        return rows.select(F.lit(name).alias("panel"), F.col(ts).alias("ts"), "instance", item.alias("item"),
                           F.col(value).alias("value"))

    database = F.coalesce(label("database"), F.lit(""))
    panels = [panel("cpu", metrics.cpu_averages(chosen), "bucket_start", F.lit(""), "avg_cpu"),
              panel("waits", metrics.wait_irates(chosen), "step", F.col("metric"), "per_sec")]
    for name, metric in (("reads", metrics.READ_BYTES_METRIC), ("writes", metrics.WRITE_BYTES_METRIC)):
        rates = metrics.rate_by_database(chosen, metric, "per_sec", database=database)
        panels.append(panel(name, rates, "window_start", F.col("database"), "per_sec"))
    cpu, waits, reads, writes = panels
    return cpu.unionByName(waits).unionByName(reads).unionByName(writes)


# The panels' own reference SQL over the selected samples.
DASHBOARD_FOR_SELECTION_SQL = f"""
WITH samples AS (SELECT * FROM samples WHERE regexp_full_match(labels['sql_instance'], '{SERVERS}'))
SELECT 'cpu' AS panel, bucket_start AS ts, instance, '' AS item, avg_cpu AS value FROM ({metrics.CPU_AVG_BY_INSTANCE_SQL})
UNION ALL SELECT 'waits', step, instance, metric, per_sec FROM ({metrics.WAIT_IRATE_BY_INSTANCE_SQL})
UNION ALL SELECT 'reads', window_start, instance, coalesce(database, ''), read_bytes_per_sec
          FROM ({metrics.READ_RATE_BY_DATABASE_SQL})
UNION ALL SELECT 'writes', window_start, instance, coalesce(database, ''), write_bytes_per_sec
          FROM ({metrics.WRITE_RATE_BY_DATABASE_SQL})
"""
