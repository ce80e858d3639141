"""Storage-array inventory: volume capacity, hot volumes, tags, snapshots and
per-volume performance rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import bucket_floor, utc_ts
from fleetlens.operators.relational import top_k, top_k_per_group

GIB = float(2 ** 30)


def distinct_perf(perf: DataFrame) -> DataFrame:
    """Volume performance with repeated rows collapsed (rows equal in id and ts are copies)."""
    return perf.dropDuplicates(["id", "ts"])


def bucketed_perf(perf: DataFrame, bucket_seconds: int) -> DataFrame:
    """Distinct volume performance with its time ``bucket``, partitioned by volume and
    bucket, so that aggregates per volume and bucket need no further shuffle."""
    return (perf.withColumn("bucket", bucket_floor("ts", bucket_seconds)).repartition("id", "bucket")
            .dropDuplicates(["id", "bucket", "ts"]))


def host_of(name: str | Column = "name") -> Column:
    """Host part of a volume name: the name without its last ``-`` and what follows."""
    n = F.col(name) if isinstance(name, str) else name
    return F.when(n.contains("-"), F.regexp_extract(n, r"^(.*)-[^-]*$", 1)).otherwise(n)


def capacity_report(volumes: DataFrame) -> DataFrame:
    """Volumes with the nested space fields flattened beside them, sizes in GiB."""
    return volumes.select(
        "id", "name", "destroyed",
        (F.col("provisioned") / GIB).alias("provisioned_gib"),
        (F.col("space.total_physical") / GIB).alias("total_physical_gib"),
        F.col("space.data_reduction").alias("data_reduction"),
        (F.col("space.snapshots") / GIB).alias("snapshots_gib"),
        F.when((F.col("provisioned") == 0) | F.col("provisioned").isNull(), F.lit(None))
        .otherwise(F.col("space.total_physical") / F.col("provisioned")).alias("used_share"),
        F.coalesce(F.size("tags"), F.lit(0)).cast("int").alias("n_tags"))


def top_by_space(volumes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` live volumes using the most physical space."""
    live = volumes.filter(~F.col("destroyed")).select("id", "name", F.col("space.total_physical").alias("total_physical"))
    return top_k(live, [F.col("total_physical").desc_nulls_last(), F.col("id").asc()], k).select(
        F.col("rank").cast("int"), "id", "name", "total_physical")


def hot_resources(perf: DataFrame, start: str, end: str, bucket_seconds: int = 1800, k: int = 10,
                  name_like: str | None = None) -> DataFrame:
    """Top ``k`` (volume, bucket) pairs by mean total IOPS within ``(start, end]``."""
    p = perf.filter((F.col("ts") > utc_ts(start)) & (F.col("ts") <= utc_ts(end)))
    if name_like is not None:
        p = p.filter(F.col("name").ilike(name_like))
    per = (bucketed_perf(p, bucket_seconds).groupBy("id", F.col("bucket").alias("bucket_start"))
           .agg(F.max("name").alias("name"), F.avg("reads_per_sec").alias("avg_reads"),
                F.avg("writes_per_sec").alias("avg_writes"))
           .withColumn("iops", F.col("avg_reads") + F.col("avg_writes")))
    return top_k(per, [F.col("iops").desc(), F.col("id").asc(), F.col("bucket_start").asc()], k).select(
        F.col("rank").cast("int"), "id", "name", "bucket_start", "avg_reads", "avg_writes", "iops")


def has_tag(namespace: str, key: str, value: str) -> Column:
    """True when some tag entry has this namespace and key and the value, ignoring case and blanks."""
    return F.exists("tags", lambda t: (t["namespace"] == namespace) & (t["key"] == key)
                    & (F.lower(F.trim(t["value"])) == value.strip().lower()))


def tagged_perf(volumes: DataFrame, perf: DataFrame, namespace: str, key: str, value: str) -> DataFrame:
    """Performance rows of the volumes that carry a tag (semi-join: a volume matching
    twice does not double its rows)."""
    ids = volumes.filter(has_tag(namespace, key, value)).select("id")
    return distinct_perf(perf).join(ids, "id", "left_semi")


def low_reduction(volumes: DataFrame, snapshots: DataFrame, max_reduction: float = 4.0) -> DataFrame:
    """Volumes whose data reduction is at most ``max_reduction``, with their live
    snapshots counted (source name equal to the volume name) and those whose suffix
    starts with ``auto-``."""
    vols = (volumes.filter(F.col("space.data_reduction").isNotNull()
                           & (F.col("space.data_reduction") <= max_reduction))
            .select("id", "name", F.col("space.data_reduction").alias("data_reduction")))
    snaps = (snapshots.filter(~F.col("destroyed"))
             .groupBy(F.col("source_name").alias("name"))
             .agg(F.count("*").alias("n_snapshots"),
                  F.count_if(F.coalesce(F.col("suffix").startswith("auto-"), F.lit(False))).alias("n_auto")))
    return (vols.join(snaps, "name", "left")
            .select("id", "name", "data_reduction",
                    F.coalesce("n_snapshots", F.lit(0)).cast("bigint").alias("n_snapshots"),
                    F.coalesce("n_auto", F.lit(0)).cast("bigint").alias("n_auto")))


def top_volumes_per_host(perf: DataFrame, k: int = 3) -> DataFrame:
    """For each host, its ``k`` volumes with the highest mean read rate."""
    per = (perf.repartition("id").dropDuplicates(["id", "ts"]).groupBy("id")
           .agg(F.max("name").alias("name"), F.avg("reads_per_sec").alias("avg_reads"))
           .withColumn("host", host_of("name")))
    return top_k_per_group(per, ["host"], [F.col("avg_reads").desc(), F.col("id").asc()], k).select(
        "host", F.col("rank").cast("int"), "id", "name", "avg_reads")


PERF_RATES = ["reads_per_sec", "writes_per_sec", "read_bytes_per_sec", "write_bytes_per_sec"]


def host_rollup(perf: DataFrame, bucket_seconds: int = 1800) -> DataFrame:
    """Sum of per-volume bucket means to hosts: reads, writes and bytes per second."""
    per = (bucketed_perf(perf, bucket_seconds).groupBy("id", F.col("bucket").alias("bucket_start"))
           .agg(F.max("name").alias("name"), *[F.avg(c).alias(c) for c in PERF_RATES]))
    return (per.groupBy(host_of("name").alias("host"), "bucket_start")
            .agg(*[F.sum(c).alias(c) for c in PERF_RATES]))


def latency_quantiles(perf: DataFrame, bucket_seconds: int = 3600, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile read latency per volume and bucket.

    ``percentile_approx`` summarises a volume's bucket as a sketch, in the shuffle
    that removes repeated rows.  The returned quantiles are values present in the bucket, with a
    rank error of at most ``n / accuracy``.
    """
    p = bucketed_perf(perf.filter(F.col("usec_per_read_op").isNotNull()), bucket_seconds)
    agg = (p.groupBy("id", F.col("bucket").alias("hour"))
           .agg(F.count("*").alias("n"),
                F.percentile_approx("usec_per_read_op", [0.5, 0.99], accuracy).alias("q")))
    return agg.select("id", "hour", "n", F.col("q")[0].cast("bigint").alias("p50_usec"),
                      F.col("q")[1].cast("bigint").alias("p99_usec"))


def old_snapshot_candidates(snapshots: DataFrame, as_of: str, age_days: int) -> DataFrame:
    """Live snapshots created strictly before ``as_of - age_days``, with whole days of age."""
    cutoff = F.timestamp_micros(F.unix_micros(utc_ts(as_of)) - F.lit(age_days * 86400 * 1_000_000))
    age = F.floor((F.unix_micros(utc_ts(as_of)) - F.unix_micros("created"))
                  / F.lit(86400 * 1_000_000.0)).cast("int")
    return (snapshots.filter(~F.col("destroyed") & (F.col("created") < cutoff))
            .select("id", "name", "source_name", "created", age.alias("age_days")))
