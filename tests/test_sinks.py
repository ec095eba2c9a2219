"""Round trips through the library's sinks and readers."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from auditlens.operators import ingest
from auditlens.plans import dashboard, jobs
from auditlens.sources import tables

from audit_tables import data_root, norm_rows, spark_rows


def test_log_streams_round_trip_and_order(spark, tmp_path):
    path = os.path.join(data_root(), "sf0.01")
    ev = tables.audit_events(spark, path)
    logs = ingest.to_log_lines(ev)
    out = str(tmp_path / "streams")
    ingest.write_log_streams(logs, out)
    back = spark.read.parquet(out)
    cols = ["source_system", "source_type", "job", "ts", "ts_ns", "line"]
    assert norm_rows(spark_rows(back.select(*cols))) == norm_rows(spark_rows(logs.select(*cols)))
    streams = {(r.source_system, r.source_type) for r in back.select("source_system", "source_type").distinct().collect()}
    assert streams == {(r.source_system, r.source_type) for r in ev.select("source_system", "source_type").distinct().collect()}
    for stream_dir in (tmp_path / "streams").glob("source_system=*/source_type=*"):
        for f in stream_dir.glob("*.parquet"):
            ns = [r.ts_ns for r in spark.read.parquet(str(f)).select("ts_ns").collect()]
            assert ns == sorted(ns)


def test_stored_table_round_trip_prunes_dates(spark, tmp_path):
    path = os.path.join(data_root(), "sf0.01")
    ev = tables.audit_events(spark, path)
    out = str(tmp_path / "events")
    ingest.write_events(ev, out)
    back = ingest.read_stored(spark, out)
    assert norm_rows(spark_rows(back)) == norm_rows(spark_rows(ev))
    dated = ingest.read_stored(spark, out, with_date=True)
    scoped = dashboard.scope(dated, start=dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc),
                             end=dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc))
    plan = scoped._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    want = dashboard.scope(ev, start=dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc),
                           end=dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc))
    assert scoped.count() == want.count() > 0


def test_refresh_dashboard_writes_every_panel(spark, tmp_path):
    path = os.path.join(data_root(), "sf0.01")
    ev, logs = tables.audit_events(spark, path), tables.log_lines(spark, path)
    written = dashboard.refresh_dashboard(ev, logs, str(tmp_path / "dash"))
    counts = {r.dataset: r.rows for r in jobs.dashboard_snapshot(spark, path).collect()}
    assert set(written) == set(counts)
    for name, p in written.items():
        assert spark.read.parquet(p).count() == counts[name], name


def test_json_lines_and_array_files_read_alike(spark, tmp_path):
    # Made-up source records.
    records = [{"event_id": f"E{i}", "timestamp_utc": "2026-03-01T00:00:0%dZ" % i, "timestamp_raw": "x",
                "timezone": "UTC", "source_system": "s", "source_type": "authentication", "user_id": "u",
                "action": "LOGIN", "result": "SUCCESS", "details": {"n": i}} for i in range(3)]
    (tmp_path / "a.json").write_text(json.dumps(records))
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "a.json").write_text("\n".join(json.dumps(r) for r in records))
    arr = tables.read_event_files(spark, str(tmp_path / "a.json"))
    lines = tables.read_event_files(spark, str(tmp_path / "lines"), lines=True)
    assert norm_rows(spark_rows(arr)) == norm_rows(spark_rows(lines))
    got = arr.orderBy("record_no").collect()
    assert [r.record_no for r in got] == [0, 1, 2] and json.loads(got[2].details) == {"n": 2}
