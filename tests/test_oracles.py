"""Each analysis against a plain-SQL statement of the same result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from auditlens.operators import access, exports, logins

from audit_tables import duck, norm_rows, spark_rows


@pytest.mark.parametrize("threshold", [1, 2])
def test_failed_then_success_thresholds(spark, threshold):
    from audit_tables import data_root
    import os

    from auditlens.sources import tables

    data_dir = os.path.join(data_root(), "sf0.01")
    got = logins.failed_then_success(tables.audit_events(spark, data_dir), min_failures=threshold)
    want = duck(data_dir).execute(logins.FAILED_THEN_SUCCESS_SQL.replace(">= 3", f">= {threshold}")).fetchall()
    assert norm_rows(spark_rows(got)) == norm_rows(want)
    if threshold == 1:
        assert want


@pytest.mark.parametrize("window_s,threshold", [(600, 1), (600, 2), (259_200, 2)])
def test_burst_then_breach_thresholds(spark, window_s, threshold):
    from audit_tables import data_root
    import os

    from auditlens.sources import tables

    data_dir = os.path.join(data_root(), "sf0.01")
    got = logins.burst_then_breach(tables.audit_events(spark, data_dir), window_s=window_s, min_failures=threshold)
    sql = (logins.BURST_THEN_BREACH_SQL.replace("count(*) >= 5", f"count(*) >= {threshold}")
           .replace("INTERVAL 600 SECOND", f"INTERVAL {window_s} SECOND"))
    want = duck(data_dir).execute(sql).fetchall()
    assert norm_rows(spark_rows(got)) == norm_rows(want)
    if window_s > 600:
        assert want


@pytest.mark.parametrize("days", [1, 3])
def test_new_address_after_absence_thresholds(spark, days):
    from audit_tables import data_root
    import os

    from auditlens.sources import tables

    data_dir = os.path.join(data_root(), "sf0.01")
    got = access.new_address_after_absence(tables.audit_events(spark, data_dir), min_absence_days=days)
    want = duck(data_dir).execute(access.NEW_ADDRESS_AFTER_ABSENCE_SQL.replace(">= 14", f">= {days}")).fetchall()
    assert want and norm_rows(spark_rows(got)) == norm_rows(want)
