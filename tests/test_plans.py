"""Physical plan checks: no Python evaluation or pair-producing joins, filters and columns pushed to the scan."""

from __future__ import annotations

import inspect
import os

import pytest

from auditlens.plans import jobs

from audit_tables import data_root

# Iterative jobs checkpoint between rounds; their plans read checkpointed data.
SKIP = {"shared_ip_account_groups"}

NAMES = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
         if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in SKIP]


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_or_cartesian(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = plan_text(df)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    # The heavy-hitter sketch runs in Python, but once: its merged summaries are stored before they are used.
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    df = jobs.failed_login_bursts(spark, os.path.join(data_root(), "sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(action), IsNotNull(result), EqualTo(action,LOGIN), EqualTo(result,FAILURE)]" in plan
    assert "ReadSchema: struct<event_id:string,timestamp_utc:timestamp,user_ip:string,action:string,result:string>" in plan


def test_scope_pushes_time_and_system_filters(spark):
    from auditlens.plans import dashboard
    from auditlens.sources import tables

    ev = tables.audit_events(spark, os.path.join(data_root(), "sf0.001"))
    plan = plan_text(dashboard.top_users(dashboard.scope(ev, systems=["DC-CORE-01"])))
    assert "GreaterThanOrEqual(timestamp_utc," in plan and "LessThanOrEqual(timestamp_utc," in plan
    assert "EqualTo(source_system,DC-CORE-01)" in plan or "In(source_system, [DC-CORE-01])" in plan


def test_small_networks_do_not_shuffle_events(spark):
    df = jobs.classify_ips(spark, os.path.join(data_root(), "sf0.001"))
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "Exchange hashpartitioning" not in plan


def test_findings_read_the_events_a_few_times(spark):
    plan = plan_text(jobs.findings(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("FileScan parquet") <= 4


def test_a_load_reads_the_batch_once_and_writes_few_files_per_date(spark, tmp_path):
    from auditlens.operators import ingest
    from auditlens.sources import tables

    folder = os.path.join(data_root(), "sf0.01")
    raw = tables.audit_raw(spark, folder).repartition(16)
    reads = spark.sparkContext.accumulator(0)
    counted = spark.createDataFrame(raw.rdd.map(lambda r: (reads.add(1), r)[1]), raw.schema)  # counts the rows as they are read
    target = tmp_path / "events"
    report = ingest.load_batch(counted, tables.audit_events(spark, folder), str(target), str(tmp_path / "rejected"))
    assert reads.value == report.records_read == raw.count()
    assert report.asDict() == ingest.load_reconciliation(raw, tables.audit_events(spark, folder)).first().asDict()
    dates = list(target.glob("event_date=*"))
    assert len(dates) > 10 and all(len(list(d.glob("*.parquet"))) <= 2 for d in dates)


def test_the_snapshot_reads_the_events_once(spark):
    plan = plan_text(jobs.dashboard_snapshot(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("FileScan parquet") == 2  # events and log lines
