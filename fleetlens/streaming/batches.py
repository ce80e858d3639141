"""Tables that micro-batches add to: a replayed batch replaces its own rows, and many small
batches are merged into few files.

Batches are filed in spans of ``SPAN`` under the table's folder::

    span=<n>/[day=.../]batch_id=<b>/   the rows of one batch
    _merged/span=<n>-<unique>/         all rows of a finished span, in few files

A merge writes a new folder and changes nothing else.  The folder counts from the moment
Spark's ``_SUCCESS`` file appears in it, which is one atomic step; from then on it is read
in place of its span.  A merge that breaks off leaves a folder that is never read, and the
next batch merges the span anew.  The batches of merged spans stay where they are, as other
readers may still be at them; a clean-up rule of the storage may remove them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch_id"

# Batches that are merged together.  A table's folders keep their meaning only while this stays the same.
SPAN = 100

# Rows of a merged file at most.
MERGED_FILE_ROWS = 5_000_000


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if there is no such folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(p)) if files.exists(p) else []


def _spans(spark: SparkSession, path: str) -> set[int]:
    return {int(n.removeprefix("span=")) for n in _names(spark, path) if n.startswith("span=")}


def _merged(spark: SparkSession, path: str) -> dict[int, str]:
    """Folder of each merged span; of two complete merges of a span, which hold the same rows, the first."""
    found = {}
    for name in _names(spark, f"{path}/_merged"):
        span = int(name.removeprefix("span=").split("-")[0])
        if span not in found and "_SUCCESS" in _names(spark, f"{path}/_merged/{name}"):
            found[span] = f"{path}/_merged/{name}"
    return found


def _with_batch(schema: str | StructType) -> StructType:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType([f for f in fields if f.name != BATCH]).add(BATCH, "long")


def merge_spans(spark: SparkSession, path: str, schema: StructType, before: int, partition_by: tuple[str, ...] = ()) -> None:
    """Merge each span below ``before`` that is not merged yet."""
    done = _merged(spark, path)
    for span in sorted(s for s in _spans(spark, path) if s < before and s not in done):
        rows = spark.read.schema(_with_batch(schema)).option("basePath", f"{path}/span={span}").parquet(f"{path}/span={span}")
        # Rows of one partition folder meet in one task; adaptive execution splits those that are large.
        rows = rows.hint("rebalance", *[F.col(c) for c in partition_by])
        (rows.write.option("maxRecordsPerFile", MERGED_FILE_ROWS).partitionBy(*partition_by)
         .parquet(f"{path}/_merged/span={span}-{uuid.uuid4().hex}"))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows so that a replay of the batch replaces them.

    Spans before the batch's own are finished, as a stream replays its last batch at most,
    and are merged first.
    """
    span = batch_id // SPAN
    merge_spans(df.sparkSession, path, df.schema, span, partition_by)
    (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, BATCH).parquet(f"{path}/span={span}"))


def read_batches(spark: SparkSession, path: str, schema: str | StructType, before: int | None = None) -> DataFrame:
    """Rows written by earlier batches (all batches when ``before`` is None), with their
    ``batch_id``; none if there is no output yet."""
    schema = _with_batch(schema)
    merged = _merged(spark, path)
    single = [f"{path}/span={s}" for s in sorted(_spans(spark, path) - set(merged))]
    tables = [spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names)
              for base, paths in ((f"{path}/_merged", list(merged.values())), (path, single)) if paths]
    df = reduce(DataFrame.unionByName, tables) if tables else spark.createDataFrame([], schema)
    return df if before is None else df.filter(F.col(BATCH) < before)
