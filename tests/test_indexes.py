"""Index maintenance reports against reference SQL and the hand-worked thresholds."""

import datetime as dt

import pytest

from fleetlens.operators import indexes as ix
from fleetlens.plans import indexes as plans
from fleetlens.sources.tables import SCHEMAS
from tests.conftest import assert_frames_match

CASES = [
    (plans.index_maintenance_plan, plans.INDEX_MAINTENANCE_PLAN_SQL),
    (plans.stale_statistics, plans.STALE_STATISTICS_SQL),
    (plans.fragmentation_rollup, plans.FRAGMENTATION_ROLLUP_SQL),
    (plans.index_catalog, plans.INDEX_CATALOG_SQL),
    (plans.maintenance_priority, plans.MAINTENANCE_PRIORITY_SQL),
    (plans.maintenance_candidates, plans.MAINTENANCE_CANDIDATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_frames_match(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_frames_match(job(spark, odd_dir), duck_odd, sql)


def _index_rows(spark, specs):
    t = dt.datetime(2026, 2, 8)
    rows = []
    for i, (frag, pages, locks, resumable, rows_, mods) in enumerate(specs):
        rows.append(("s", "db", "dbo", f"t{i}", 1, f"ix{i}", 2, 1, "IN_ROW_DATA", 0, frag, pages, locks, False,
                     resumable, f"st{i}", rows_, mods, t, t))
    return spark.createDataFrame(rows, SCHEMAS["index_stats"])


def test_levels_and_actions_at_the_thresholds(spark):
    df = _index_rows(spark, [(4.9, 1000, True, False, 1, 0), (5.0, 1000, True, False, 1, 0),
                             (30.0, 1000, True, False, 1, 0), (30.0, 999, True, False, 1, 0),
                             (10.0, 1000, False, False, 1, 0), (1.0, 10, True, True, 1, 0)])
    got = {r.object_name: r.action for r in ix.maintenance_plan(df).collect()}
    assert got == {"t0": None, "t1": "REORGANIZE", "t2": "REBUILD_ONLINE", "t3": None,
                   "t4": "REBUILD_ONLINE", "t5": "REBUILD_ONLINE"}


def test_square_root_rule(spark):
    df = _index_rows(spark, [(None, 10, True, False, 1_000_000, 31_622), (None, 10, True, False, 1_000_000, 31_623),
                             (None, 10, True, False, 0, 0)])
    got = {r.statistics_name: r.stale for r in ix.stale_statistics(df).collect()}
    assert got == {"st0": False, "st1": True, "st2": False}
