"""The live list of open login failures against a plain one; events are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from auditlens.sources.tables import EVENT_SCHEMA
from auditlens.streaming import lockouts


def plain_list(rows):
    found = {}
    for user in {r[0] for r in rows}:
        last = max((at for u, at, _, result in rows if u == user and result == "SUCCESS"), default=None)
        still = [(at, ip) for u, at, ip, result in rows if u == user and result == "FAILURE" and (last is None or at > last)]
        if still:
            found[user] = (last, len(still), sorted({ip for _, ip in still if ip}), min(still)[0], max(at for at, _ in still))
    return found


def test_list_follows_late_logins_and_restarts(spark, tmp_path):
    rng = random.Random(6)
    rows = [(f"u{rng.randrange(25)}", 1_772_000_000 + rng.randrange(300), rng.choice(["a", "b", "", None]), rng.choice(["FAILURE"] * 5 + ["SUCCESS", "ERROR"]))
            for _ in range(400)]
    rows = [(u, at, ip or None, result) for u, at, ip, result in rows]

    def store(part, name):
        df = spark.createDataFrame(part, "user_id string, at long, user_ip string, result string")
        kept = {"user_id": F.col("user_id"), "user_ip": F.col("user_ip"), "result": F.col("result"), "action": F.lit("LOGIN"),
                "timestamp_utc": F.timestamp_seconds("at")}
        df.select(*[kept.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA]).coalesce(1).write.mode("append").parquet(str(tmp_path / name))

    def follow():
        lockouts.start_open_failures(spark, [str(tmp_path / "old"), str(tmp_path / "new")], str(tmp_path / "out"), str(tmp_path / "progress"),
                                     available_now=True).awaitTermination()
        got = lockouts.read_open_failures(spark, str(tmp_path / "out"))
        times = [F.unix_seconds(c).alias(c) for c in ("last_success", "first_failure", "last_failure")]
        return {r.user_id: (r.last_success, r.failures, r.addresses, r.first_failure, r.last_failure)
                for r in got.select("user_id", times[0], "failures", "addresses", *times[1:]).collect()}

    store(rows[:150], "old")
    store(rows[150:260], "new")
    assert follow() == plain_list(rows[:260])
    store(rows[260:], "new")
    assert follow() == plain_list(rows)
    assert follow() == plain_list(rows)


def test_accounts_never_on_the_list_give_no_row(spark, tmp_path):
    made_up = [("calm", 10, "SUCCESS"), ("attacked", 10, "SUCCESS"), ("attacked", 20, "FAILURE")]
    columns = {"user_id": F.col("user_id"), "result": F.col("result"), "action": F.lit("LOGIN"), "timestamp_utc": F.timestamp_seconds("at")}
    table, out = str(tmp_path / "events"), str(tmp_path / "out")
    for rows, written in ((made_up, ["attacked"]), ([("attacked", 30, "SUCCESS"), ("calm", 40, "SUCCESS")], ["attacked", "attacked"])):
        df = spark.createDataFrame(rows, "user_id string, at long, result string")
        df.select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA]).write.mode("append").parquet(table)
        lockouts.start_open_failures(spark, [table], out, str(tmp_path / "progress"), available_now=True).awaitTermination()
        assert [r.user_id for r in spark.read.parquet(out).collect()] == written
    assert lockouts.read_open_failures(spark, out).count() == 0
