"""A key holding a third of all rows is split over many partitions and still gives exact results.

The events are made up for the tests: a brute-forced address and a monitoring
account that never pauses, next to ordinary traffic.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from auditlens.operators import logins, network, sessions
from auditlens.sources.tables import EVENT_SCHEMA

from audit_tables import norm_rows, spark_rows

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
HOT_IP = "203.0.113.66"


def make_events(n=30_000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        if hot:
            ts = START + dt.timedelta(seconds=i * 7)
            ip, user, action, result = HOT_IP, f"victim{rng.randrange(50)}", "LOGIN", "FAILURE"
        else:
            ts = START + dt.timedelta(seconds=rng.randrange(30 * 86_400))
            ip = f"10.0.{rng.randrange(4)}.{rng.randrange(1, 200)}"
            user = "svc_monitor" if i % 3 == 1 else f"user{rng.randrange(200)}"
            action, result = "LOGIN", rng.choice(["FAILURE", "SUCCESS"])
        rows.append((f"E{i:07d}", ts, ts.isoformat(), "UTC", "auth-0", "authentication", user, ip, action, None,
                     result, "{}", ts.hour, ts.isoweekday()))
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    rows = make_events()
    return rows, spark.createDataFrame(rows, EVENT_SCHEMA)


def brute_bursts(rows, window_s=600, k=5):
    by_ip = defaultdict(list)
    for r in rows:
        if r[8] == "LOGIN" and r[10] == "FAILURE":
            by_ip[r[7]].append((r[1], r[0]))
    out = []
    for ip, items in by_ip.items():
        items.sort()
        times = [t for t, _ in items]
        lo = 0
        for j, (t, eid) in enumerate(items):
            while times[lo] < t - dt.timedelta(seconds=window_s):
                lo += 1
            hi = j
            while hi + 1 < len(times) and times[hi + 1] == t:
                hi += 1
            if hi - lo + 1 >= k:
                out.append((eid, ip, t, hi - lo + 1))
    return out


def test_hot_address_is_spread_and_exact(spark, skewed):
    rows, ev = skewed
    spread = logins.spread_failures(logins.failed_logins(ev))
    sizes = spread.where(F.col("user_ip") == HOT_IP).groupBy("_bucket").count().collect()
    hot_rows = sum(1 for r in rows if r[7] == HOT_IP)
    assert len(sizes) > 50
    assert max(s["count"] for s in sizes) < hot_rows / 20
    assert norm_rows(spark_rows(logins.failed_login_bursts(ev))) == norm_rows(brute_bursts(rows))


def test_hot_account_pairs_and_sessions_are_exact(spark, skewed):
    rows, ev = skewed
    by_user = defaultdict(list)
    for r in rows:
        by_user[r[6]].append(r)
    want_pairs, want_sessions = [], []
    for user, items in by_user.items():
        items.sort(key=lambda r: (r[1], r[0]))
        for a, b in zip(items, items[1:]):
            gap = (b[1] - a[1]).total_seconds()
            if a[7] != b[7] and gap < 3600:
                want_pairs.append((user, a[0], a[1], a[7], b[0], b[1], b[7], int(gap)))
        start = items[0]
        prev = items[0]
        count, ips = 0, set()
        for r in items:
            if (r[1] - prev[1]).total_seconds() > 1800:
                want_sessions.append((user, start[1], prev[1], count))
                start, count, ips = r, 0, set()
            count += 1
            prev = r
        want_sessions.append((user, start[1], prev[1], count))
    assert norm_rows(spark_rows(network.rapid_ip_changes(ev))) == norm_rows(want_pairs)
    got = sessions.account_sessions(ev, bucket_s=3600).select("user_id", "session_start", "session_end", "events")
    assert norm_rows(spark_rows(got)) == norm_rows(want_sessions)


def test_breach_after_burst_on_hot_address_is_exact(spark, skewed):
    rows, _ = skewed
    # Made-up sign-ins from the attacked address: some by accounts it targeted,
    # some by an account it never tried, and one with no account.
    rng = random.Random(11)
    extra = []
    for i in range(400):
        ts = START + dt.timedelta(seconds=rng.randrange(10_000 * 7))
        user = None if i == 0 else ("bystander" if i % 5 == 0 else f"victim{rng.randrange(50)}")
        extra.append((f"S{i:07d}", ts, ts.isoformat(), "UTC", "auth-0", "authentication", user, HOT_IP, "LOGIN",
                      None, "SUCCESS", "{}", ts.hour, ts.isoweekday()))
    all_rows = rows + extra
    ev = spark.createDataFrame(all_rows, EVENT_SCHEMA)
    fails = [(r[1], r[6]) for r in rows if r[7] == HOT_IP and r[8] == "LOGIN" and r[10] == "FAILURE"]
    want = []
    for r in extra:
        if r[6] is None:
            continue
        window = [u for t, u in fails if r[1] - dt.timedelta(seconds=600) <= t <= r[1]]
        mine = sum(1 for u in window if u == r[6])
        if len(window) >= 5 and mine >= 1:
            want.append((r[0], r[6], HOT_IP, r[1], len(window), mine))
    assert want and any(r[1] != "bystander" for r in want)
    got = logins.burst_then_breach(ev)
    assert norm_rows(spark_rows(got)) == norm_rows(want)


def test_values_that_most_accounts_share_can_be_split(spark, tmp_path):
    """Nearly all account-days have the same few systems and hours; the join on them must stay open to splitting."""
    from auditlens.operators import habits

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    events = (spark.range(0, 60_000, 1, 8).selectExpr(
        "concat('u', id % 15000) AS user_id", "concat('10.0.', id % 250, '.', id % 199) AS user_ip", "'S' AS source_system", "'LOGIN' AS action",
        "cast(null AS string) AS resource", "9 AS hour_utc", "timestamp_seconds(1772000000 + 86400 * (id % 2)) AS timestamp_utc"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        scored = habits.unlike_own_habits(events, events)
        scored.collect()
        plan = scored._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan
