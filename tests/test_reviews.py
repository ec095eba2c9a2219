"""Packets, restored events, dated networks and gaps in the trail, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import ipaddress
import json

import pytest

from auditlens.operators import ingest, network, packets, trail
from auditlens.session import scratch_path
from auditlens.sources import tables as T

UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_packets_hold_every_event_once_in_order(spark, request, folder):
    ev = T.audit_events(spark, request.getfixturevalue(folder))
    secret = b"made up for the test"
    path = scratch_path(spark, "packets")
    packets.write_packets(packets.review_packets(ev, secret, size=70), path)
    got = sorted(packets.read_packets(spark, path).collect(), key=lambda r: (r.packet_no, r.seq))
    want = sorted(ev.collect(), key=lambda r: (r.timestamp_utc, r.event_id))
    assert len(got) == len(want)
    token = lambda text: None if text is None else hmac.new(secret, text.encode(), hashlib.sha256).hexdigest()
    for i, (g, w) in enumerate(zip(got, want)):
        assert (g.packet_no, g.seq) == (i // 70 + 1, i % 70 + 1)
        assert (g.event_id, g.timestamp_utc) == (w.event_id, w.timestamp_utc)
        assert (g.user_token, g.ip_token) == (token(w.user_id), token(w.user_ip))
        if w.resource is not None:
            parts = w.resource.split("?")[0].split("/")
            assert g.resource == "/".join("*" if p.isascii() and p.isdigit() else p for p in parts)


def test_tokens_are_made_after_the_last_shuffle(spark, sf0001):
    made = packets.review_packets(T.audit_events(spark, sf0001), b"made up for this test")
    made_there, below = made._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression", 1)
    assert "sha2(" in made_there and "sha2(" not in below


def test_published_events_can_be_restored(spark, sf0001):
    ev = T.audit_events(spark, sf0001)
    lines = ingest.to_log_lines(ev)
    repeated = lines.unionByName(lines.limit(50)).unionByName(
        lines.limit(3).selectExpr("source_system", "source_type", "job", "ts", "ts_ns", "concat(line, ' x') AS line"))
    folder = scratch_path(spark, "restored")
    got = {r.event_id: r for r in trail.restore_events(repeated, folder).collect()}
    want = {r.event_id: r for r in ev.collect()}
    assert got.keys() == want.keys()
    for key, w in want.items():
        g = got[key].asDict()
        assert {k: v for k, v in g.items() if k != "details"} == {k: v for k, v in w.asDict().items() if k != "details"}
        assert json.loads(g["details"]) == json.loads(w.details)
    assert [r.reason for r in spark.read.parquet(f"{folder}/rejected").collect()] == ["not_json_object"] * 3


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_networks_at_event_time(spark, request, folder):
    data = request.getfixturevalue(folder)
    ev, assigned = T.audit_events(spark, data), T.ip_assignments(spark, data)
    nets = []
    for a in assigned.collect():
        try:
            nets.append((ipaddress.ip_network(a.cidr, strict=False), a))
        except ValueError:
            pass
    days = {r.event_id: r.timestamp_utc.astimezone(UTC).date() for r in ev.select("event_id", "timestamp_utc").collect()}
    for g in network.network_at_event_time(ev, assigned).collect():
        day, best = days.pop(g.event_id), None
        try:
            address = ipaddress.ip_address(g.user_ip)
        except ValueError:
            address = None
        fits = [(-n.prefixlen, -a.valid_from.toordinal(), a.cidr, a) for n, a in nets
                if address is not None and address.version == n.version and address in n
                and a.valid_from <= day and (a.valid_to is None or day <= a.valid_to)]
        best = min(fits, key=lambda f: f[:3])[3] if fits else None
        assert (g.cidr, g.valid_from) == ((best.cidr, best.valid_from) if best else (None, None))
    assert not days


def test_gaps_across_blocks(spark):
    ids = ["EVT-3", "EVT-0004", "EVT-4", "EVT-7", "EVT-9", "EVT-1000001", "EVT-999999999999999999", "EVT-", "evt-5",
           "EVT-5\n", "EVT-1000000000000000000", None]
    rows = spark.createDataFrame([(i,) for i in ids], "event_id string")
    got = sorted(tuple(r) for r in trail.audit_trail_gaps(rows, rows.limit(0)).collect())
    assert got == [(5, 6, 2), (8, 8, 1), (10, 1000000, 999991), (1000002, 999999999999999998, 999999999998999997)]
