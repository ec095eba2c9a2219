"""Seals, the daily summary, leavers' managers, case lookups and array files, against plain versions; rows are made up for the tests."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from auditlens.operators import cases, daily, ingest, leavers, seals
from auditlens.sources import tables

from audit_tables import data_root, duck, norm_rows, spark_rows


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_seals(rows):
    """Every digest computed in one process; ``rows`` carry their time as microseconds."""
    minutes = defaultdict(list)
    for r in rows:
        values = [None if r[c] is None else str(r[c]) for c in tables.EVENT_COLUMNS]
        minutes[r["timestamp_utc"] // 60_000_000].append(sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values)))
    level = {minute: sha("".join(sorted(v))) for minute, v in minutes.items()}
    for width in (60, 24):
        wider = defaultdict(str)
        for at in sorted(level):
            wider[at // width] += level[at]
        level = {at: sha(text) for at, text in wider.items()}
    seal, found = "", {}
    for day in sorted(level):
        seal = found[day] = sha(seal + level[day])
    return found


def test_seals_match_a_plain_chain_and_show_changes(spark, tmp_path):
    for name in ("sf0.001", "odd"):
        ev = tables.audit_events(spark, os.path.join(data_root(), name))
        rows = [r.asDict() for r in ev.withColumn("timestamp_utc", F.unix_micros("timestamp_utc")).collect()]
        got = seals.daily_seals(ev.repartition(5)).select(F.unix_date("day").alias("day"), "events", "seal").collect()
        assert {r.day: r.seal for r in got} == plain_seals(rows)
        assert sum(r.events for r in got) == len(rows)
    seals.write_seals(ev, str(tmp_path / "seals"))
    written = spark.read.parquet(str(tmp_path / "seals"))
    days = [r.day for r in written.orderBy("day").collect()]
    in_day = F.to_date("timestamp_utc") == F.lit(days[1])
    assert seals.first_changed_day(ev, written) is None
    assert seals.first_changed_day(ev.withColumn("result", F.when(in_day, "x").otherwise(F.col("result"))), written) == days[1]
    assert seals.first_changed_day(ev.where(~in_day), written) == days[1]
    later = ev.limit(1).withColumn("timestamp_utc", F.lit("2090-01-01 00:00:00").cast("timestamp"))
    assert seals.first_changed_day(ev.unionByName(later), written) is None
    assert seals.daily_seals(ev.limit(0)).count() == 0


def test_summary_follows_loads_and_leaves_other_days_alone(spark, sf0001, tmp_path):
    path, added = str(tmp_path / "summary"), str(tmp_path / "events")
    stored, raw = tables.audit_events(spark, sf0001), tables.audit_raw(spark, sf0001)
    assert norm_rows(spark_rows(daily.daily_summary(stored))) == norm_rows(duck(sf0001).execute(daily.DAILY_SUMMARY_SQL).fetchall())
    first = daily.refresh_summary(stored, path)
    files = {day: sorted(os.listdir(f"{path}/day={day}")) for day in first}
    ingest.load_batch(raw, stored, added, str(tmp_path / "rejected"))
    new = ingest.read_stored(spark, added)
    written = daily.refresh_summary(stored.unionByName(new), path)
    assert written == sorted(r.day for r in new.select(F.to_date("timestamp_utc").alias("day")).distinct().collect())
    assert all(sorted(os.listdir(f"{path}/day={day}")) == files[day] for day in first if day not in written)
    want = norm_rows(spark_rows(daily.daily_summary(stored.unionByName(new))))
    assert norm_rows(spark_rows(daily.read_summary(spark, path))) == want
    assert daily.refresh_summary(stored.unionByName(new), path) == []


def test_first_employed_manager_matches_a_walk_up_the_line(spark):
    rng = random.Random(4)
    manager = {f"u{i}": f"u{i + 1}" for i in range(70)}  # one long line
    manager |= {f"c{i}": f"c{(i + 1) % 5}" for i in range(5)} | {"d0": "c1", "d1": None, "d2": "d1", "d3": "nobody", "d4": "d4"}
    manager |= {f"r{i}": f"r{rng.randrange(40)}" for i in range(40)}
    employed = {"u70", "u30", "r3", "r17", "someone"}

    def walk(user):
        at, levels, passed = manager.get(user), 1, {user}
        while at is not None and at not in employed:
            if at in passed:
                return None
            passed.add(at)
            at, levels = manager.get(at), levels + 1
        return at and (at, levels)

    got = leavers.first_employed_manager(spark.createDataFrame(list(manager.items()), "user_id string, manager_id string"),
                                         spark.createDataFrame([(u,) for u in employed], "user_id string")).collect()
    assert len(got) == len({r.user_id for r in got})
    assert {r.user_id: (r.responsible, r.levels) for r in got} == {u: walk(u) for u in manager if walk(u)}


def test_one_case_is_looked_up_in_one_folder(spark, sf0001, tmp_path):
    history = cases.case_access_history(tables.audit_events(spark, sf0001), tables.staff_directory(spark, sf0001))
    cases.write_history(history, str(tmp_path / "history"))
    case_no = history.first().case_no
    found = cases.read_history(spark, str(tmp_path / "history"), case_no)
    assert norm_rows(spark_rows(found)) == norm_rows(spark_rows(history.where(F.col("case_no") == case_no)))
    assert len({os.path.dirname(f) for f in found.select("_metadata.file_path").distinct().toPandas().file_path}) == 1 if found.count() else False


def test_case_numbers_are_told_from_other_resources(spark, sf0001):
    resources = ["/cases/12", "/cases/012/files/3", "/cases/12?x=1", "/cases/12a", "/cases", "/cases/", "/Cases/12", "x/cases/12", "/cases/12\n", None]
    one = tables.audit_events(spark, sf0001).limit(1).drop("resource")
    ev = one.crossJoin(spark.createDataFrame([(r,) for r in resources], "resource string"))
    got = cases.case_access_history(ev, tables.staff_directory(spark, sf0001)).collect()
    assert sorted((r.case_no, r.events) for r in got) == [("012", 1), ("12", 2)]


def test_large_array_files_are_cut_at_records(spark, tmp_path):
    rng = random.Random(1)
    odd = ['br{ace "quoted" \\', "}]", "[{", "line\nbreak", "ā漢", ""]
    records = [{"event_id": f"E{i}", "user_id": rng.choice(odd), "details": {"n": i, "in": [{"x": rng.choice(odd)}] * rng.randrange(3)}} for i in range(900)]
    (tmp_path / "wide.json").write_text(json.dumps(records, indent=2, ensure_ascii=False))
    (tmp_path / "rows.json").write_text("[\n" + ",\n".join(json.dumps(r) for r in records) + "\n]\n")
    (tmp_path / "flat.json").write_text(json.dumps(records))
    (tmp_path / "none.json").write_text("[ ]")
    (tmp_path / "one.json").write_text(json.dumps(records[0], indent=1))
    (tmp_path / "cut.json").write_text(json.dumps(records[:3], indent=1)[:-30])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        read = tables.read_event_files(spark, str(tmp_path))
        splits = spark.read.text(str(tmp_path / "wide.json")).rdd.getNumPartitions()
        found = defaultdict(dict)
        for r in read.collect():
            found[r.batch_file][r.record_no] = r
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert splits > 5
    for name, want in (("wide.json", records), ("rows.json", records), ("flat.json", records), ("one.json", records[:1])):
        got = [found[name][i] for i in range(len(want))]
        assert len(found[name]) == len(want)
        assert [(r.event_id, r.user_id, json.loads(r.details)) for r in got] == [(w["event_id"], w["user_id"], w["details"]) for w in want]
    assert "none.json" not in found
    assert [found["cut.json"][i].event_id for i in range(3)] == ["E0", "E1", None]
