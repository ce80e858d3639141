"""Storage reports against reference SQL, plus rank checks for the approximate
quantiles and the pair-sum identity on hand-made values."""

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.columns import bucket_floor
from fleetlens.operators import quality, storage
from fleetlens.plans import storage as plans
from fleetlens.sources.tables import read_table
from tests.conftest import assert_frames_match

CASES = [
    (plans.volume_capacity_report, plans.VOLUME_CAPACITY_REPORT_SQL),
    (plans.top_volumes_by_space, plans.TOP_VOLUMES_BY_SPACE_SQL),
    (plans.hot_volumes, plans.HOT_VOLUMES_SQL),
    (plans.volume_name_search, plans.VOLUME_NAME_SEARCH_SQL),
    (plans.tagged_volume_perf, plans.TAGGED_VOLUME_PERF_SQL),
    (plans.old_snapshots, plans.OLD_SNAPSHOTS_SQL),
    (plans.low_reduction_volumes, plans.LOW_REDUCTION_VOLUMES_SQL),
    (plans.top_volumes_per_host, plans.TOP_VOLUMES_PER_HOST_SQL),
    (plans.host_iops_rollup, plans.HOST_IOPS_ROLLUP_SQL),
    (plans.inequality_pair_sum, plans.INEQUALITY_PAIR_SUM_SQL),
    (plans.column_statistics, plans.COLUMN_STATISTICS_SQL),
    (plans.volume_latency_vs_cpu, plans.VOLUME_LATENCY_VS_CPU_SQL),
    (plans.hot_hosts, plans.HOT_HOSTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_frames_match(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_frames_match(job(spark, odd_dir), duck_odd, sql)


def test_pair_sum_identity_on_small_values(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (5,)], "v long")
    r = quality.inequality_pair_sum(df, "v").collect()[0]
    assert (int(r.pair_sum), int(r.n_pairs)) == (26, 5)
    empty = quality.inequality_pair_sum(df.filter("v > 100"), "v").collect()[0]
    assert (int(empty.pair_sum), int(empty.n_pairs)) == (0, 0)


def test_wildcard_search_treats_underscore_and_percent_literally(spark):
    from fleetlens.operators.relational import wildcard_filter

    df = spark.createDataFrame([("a_b",), ("axb",), ("a%b",), ("A_B-x",)], "name string")
    assert sorted(r.name for r in wildcard_filter(df, "name", "*a_b*").collect()) == ["A_B-x", "a_b"]
    assert [r.name for r in wildcard_filter(df, "name", "a%b").collect()] == ["a%b"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_quantiles_are_present_values_near_exact_ranks(spark, folder):
    import os

    from tests.conftest import data_root

    d = os.path.join(data_root(), folder)
    q = plans.volume_latency_quantiles(spark, d)
    p = (storage.distinct_perf(read_table(spark, d, "volume_perf"))
         .filter(F.col("usec_per_read_op").isNotNull())
         .withColumn("hour", bucket_floor("ts", 3600)))
    ranks = p.join(q, ["id", "hour"]).groupBy("id", "hour", "n", "p50_usec", "p99_usec").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("usec_per_read_op") < F.col("p50_usec")).alias("lo50"),
        F.count_if(F.col("usec_per_read_op") <= F.col("p50_usec")).alias("hi50"),
        F.count_if(F.col("usec_per_read_op") == F.col("p50_usec")).alias("eq50"),
        F.count_if(F.col("usec_per_read_op") < F.col("p99_usec")).alias("lo99"),
        F.count_if(F.col("usec_per_read_op") <= F.col("p99_usec")).alias("hi99"),
        F.count_if(F.col("usec_per_read_op") == F.col("p99_usec")).alias("eq99")).collect()
    assert ranks and len(ranks) == q.count()
    for r in ranks:
        assert r.rows == r.n and r.eq50 > 0 and r.eq99 > 0
        tol = 0.01 * r.n + 1
        assert r.lo50 - tol <= 0.5 * r.n <= r.hi50 + tol
        assert r.lo99 - tol <= 0.99 * r.n <= r.hi99 + tol
