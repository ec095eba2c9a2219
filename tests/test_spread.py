"""Chains of reached events against a plain search over all pairs; rows are made up for the tests."""

from __future__ import annotations

import random

from auditlens.operators import spread

SCHEMA = ("event_id string, at long, user_id string, user_ip string, action string, resource string, result string, source_system string")


def plain_spread(rows, gap):
    rows = [r for r in rows if r[6] == "SUCCESS" and r[3] and not r[3].startswith("10.")]
    hops = {r[0]: 0 for r in rows if r[3].startswith("203.0.113.")}
    step = 0
    while True:
        last = [r for r in rows if hops.get(r[0]) == step]
        new = {r[0] for r in rows if r[0] not in hops and any(0 < r[1] - f[1] <= gap and (f[2] == r[2] or f[3] == r[3]) for f in last)}
        if not new:
            return hops
        step += 1
        hops |= dict.fromkeys(new, step)


def test_spread_matches_a_plain_search(spark):
    rng = random.Random(8)
    rows = []
    for i in range(700):
        ip = rng.choice(["203.0.113.7", "10.0.0.4", None]) if rng.random() < 0.1 else f"198.51.100.{rng.randrange(60)}"
        rows.append((f"E{i}", 1_772_000_000 + rng.randrange(4000) * 60, f"u{rng.randrange(50)}", ip, "VIEW", None,
                     "FAILURE" if i % 9 == 0 else "SUCCESS", "app"))
    ev = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "timestamp_seconds(at) AS timestamp_utc")
    ranges = spark.createDataFrame([("203.0.113.0/24", "suspicious", None), ("198.51.100.0/24", "partner", "x")], "cidr string, category string, location string")
    before = {}
    for gap in (600, 3600, 14_400):
        got = spread.intrusion_spread(ev, ranges, gap).collect()
        hops = {r.event_id: r.hops for r in got}
        assert len(hops) == len(got) and hops == plain_spread(rows, gap)
        assert all(hops.get(e, 10**6) <= h for e, h in before.items())  # a larger gap reaches no event later
        before = hops
    assert max(before.values()) > 2
    assert spread.intrusion_spread(ev.limit(0), ranges).count() == 0
