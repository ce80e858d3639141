"""Reports give the same rows whatever the session time zone is."""

import pytest

from fleetlens.plans import backups, forecasting, governance, maintenance, metrics, storage
from tests.conftest import rows_of_spark

ZONE_SENSITIVE = [storage.old_snapshots, storage.hot_volumes, backups.last_backup_by_type,
                  backups.backup_retention_plan, backups.restore_chain, backups.render_backup_path,
                  maintenance.maintenance_freshness, maintenance.purge_history, forecasting.forecast_linear_band,
                  governance.table_as_of, metrics.instant_values, metrics.cpu_avg_by_instance]


def _rows(df):
    return sorted(rows_of_spark(df), key=lambda r: tuple(str(x) for x in r))


@pytest.mark.parametrize("job", ZONE_SENSITIVE, ids=[j.__name__ for j in ZONE_SENSITIVE])
def test_same_rows_in_another_session_zone(spark, sf_dir, job):
    utc = _rows(job(spark, sf_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = _rows(job(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
