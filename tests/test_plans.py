"""Plan checks over the reports: no Cartesian products or nested-loop joins, no
Python evaluation outside the per-series forecast model, and no unpartitioned
window over unbounded input."""

import pytest

from fleetlens.plans import (backups, diagnostics, forecasting, governance, indexes, maintenance, metrics,
                             replication, storage)

REPORTS = [
    metrics.read_rate_by_database, metrics.write_rate_by_database, metrics.wait_irate_by_instance,
    metrics.cpu_avg_by_instance, metrics.instant_values, metrics.downsample_series, metrics.series_summary,
    metrics.label_values, metrics.counter_delta, metrics.counter_resets, metrics.scrape_gaps,
    forecasting.forecast_linear_band, forecasting.forecast_band_gauges, forecasting.band_breaches,
    forecasting.forecast_band_publish,
    replication.replica_status, replication.replica_latency_report, replication.replica_lag_report,
    diagnostics.io_latency_by_drive, diagnostics.io_delta_by_file, diagnostics.memory_pressure_events,
    diagnostics.scheduler_cpu_history, diagnostics.ring_buffer_quality,
    storage.volume_capacity_report, storage.top_volumes_by_space, storage.hot_volumes, storage.volume_name_search,
    storage.tagged_volume_perf, storage.low_reduction_volumes, storage.top_volumes_per_host,
    storage.host_iops_rollup, storage.volume_latency_quantiles, storage.inequality_pair_sum,
    storage.column_statistics, storage.volume_latency_vs_cpu, storage.hot_hosts,
    indexes.index_maintenance_plan, indexes.stale_statistics, indexes.fragmentation_rollup, indexes.index_catalog,
    indexes.maintenance_priority, indexes.maintenance_candidates,
    backups.backup_with_database_size, backups.backup_retention_plan, backups.restore_chain,
    backups.log_chain_breaks, backups.last_backup_by_type, backups.backup_type_plan, backups.backup_throughput,
    backups.render_backup_path, backups.recovery_point_gaps,
    maintenance.command_outcomes, maintenance.last_success, maintenance.maintenance_freshness,
    maintenance.qualified_object_name, maintenance.xml_audit_detail, maintenance.database_inventory,
    maintenance.select_by_patterns, maintenance.unmatched_requests, maintenance.name_collisions,
    maintenance.database_list_per_instance, maintenance.tempdb_file_uniformity, maintenance.missing_on_replica,
    maintenance.split_instance_name,
    governance.compliance_check, governance.integrity_check, governance.table_diff, governance.table_as_of,
    governance.apply_tags, governance.stripe_assign,
]

# The per-series changepoint model is the one place Python runs on rows.
PYTHON_ALLOWED = {"forecast_band_publish"}
# Windows without a partition run only over a top-k result (at most k rows).
GLOBAL_WINDOW_ALLOWED = {"top_volumes_by_space", "hot_volumes", "hot_hosts"}


def _plan(spark, job, data_dir):
    return job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan):
    found = []
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        # The node prints ``[exprs], [partition], [order]``; with no partition
        # only the order group (with ASC/DESC) follows the expressions.
        tail = line[line.rfind(" AS "):]
        groups = tail.split("], [")[1:]
        if len(groups) == 1 and (" ASC" in groups[0] or " DESC" in groups[0]):
            found.append(line.strip())
    return found


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_plan_shape(spark, sf_dir, job):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    plan = _plan(spark, job, sf_dir)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if job.__name__ not in PYTHON_ALLOWED:
        assert "Python" not in plan and "ArrowEval" not in plan and "InPandas" not in plan
    if job.__name__ not in GLOBAL_WINDOW_ALLOWED:
        assert not _unpartitioned_windows(plan)
    else:
        assert "TakeOrderedAndProject" in plan


def test_detector_sees_an_unpartitioned_window(spark, sf_dir):
    assert _unpartitioned_windows(_plan(spark, storage.top_volumes_by_space, sf_dir))
    assert not _unpartitioned_windows(_plan(spark, metrics.counter_delta, sf_dir))


def test_sample_reports_read_only_needed_columns(spark, sf_dir):
    plan = _plan(spark, metrics.cpu_avg_by_instance, sf_dir)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line][0]
    assert "EqualTo(metric,db_cpu_process_percent)" in scan
