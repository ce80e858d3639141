"""Reports that join several findings: outages, busiest processes, maintenance commands, dashboard."""

import pytest

from fleetlens.plans import dashboard, diagnostics, forecasting, host_logs, indexes, replication
from fleetlens.sources import text_formats
from tests.conftest import assert_frames_match

CASES = [
    (forecasting.workload_anomaly_episodes, forecasting.WORKLOAD_ANOMALY_EPISODES_SQL),
    (replication.replica_outage_report, replication.REPLICA_OUTAGE_REPORT_SQL),
    (host_logs.top_processes_by_host, host_logs.TOP_PROCESSES_BY_HOST_SQL),
    (indexes.maintenance_script, indexes.MAINTENANCE_SCRIPT_SQL),
    (dashboard.dashboard_for_selection, dashboard.DASHBOARD_FOR_SELECTION_SQL),
    (diagnostics.buffer_pool_usage, diagnostics.BUFFER_POOL_USAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_frames_match(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_frames_match(job(spark, odd_dir), duck_odd, sql)


def test_log_lines_keep_fields_that_do_not_fit_and_count_cut_lines(spark):
    # Made-up tool output for the test: a header, a dash for a figure, a line cut short.
    rows = [("h", " r  b   swpd   free   buff  cache   si   so    bi    bo   in   cs us sy id wa st"),
            ("h", " 2  0      0 812340  10240 204800    0    0     -    12  100  200  7  3 90  0  0"), ("h", " 2  0   0")]
    lines = spark.createDataFrame(rows, "host string, value string")
    got = text_formats.parse_process_log(lines, "vmstat").collect()
    assert [(r.r, r.bi, r.bo) for r in got] == [(2, None, 12)]
    assert text_formats.count_cut_lines(lines, "vmstat").collect()[0].n_lines == 1
