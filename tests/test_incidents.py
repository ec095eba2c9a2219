"""Incidents against a plain comparison of all pairs of flagged events."""

from __future__ import annotations

import itertools

import pytest

from auditlens.operators import incidents, network
from auditlens.plans import jobs
from auditlens.session import checkpointed
from auditlens.sources import tables as T


@pytest.mark.parametrize("max_gap_s", [600, 3600])
def test_incidents_connect_what_belongs_together(spark, sf0001, max_gap_s):
    ev = T.audit_events(spark, sf0001)
    found = checkpointed(jobs.findings(spark, sf0001))
    rules = {}
    for r in found.collect():
        rules.setdefault(r.event_id, set()).add(r.rule)
    outside = {r.event_id: r.user_ip for r in network.external_ip_events(ev).collect()}
    events = sorted((r for r in ev.collect() if r.event_id in rules), key=lambda r: r.timestamp_utc)
    parent = {r.event_id: r.event_id for r in events}

    def root(e):
        while parent[e] != e:
            e = parent[e]
        return e

    for i, a in enumerate(events):
        for b in itertools.islice(events, i + 1, None):
            if (b.timestamp_utc - a.timestamp_utc).total_seconds() >= max_gap_s:
                break
            ip = outside.get(a.event_id)
            if a.user_id == b.user_id or (ip is not None and ip == outside.get(b.event_id)):
                parent[root(a.event_id)] = root(b.event_id)
    groups = {}
    for r in events:
        groups.setdefault(root(r.event_id), []).append(r)
    want = sorted((min(r.event_id for r in g), g[0].timestamp_utc, g[-1].timestamp_utc, len(g),
                   sorted({r.user_id for r in g}), sorted(set().union(*(rules[r.event_id] for r in g))))
                  for g in groups.values())
    got = incidents.incidents(found, ev, max_gap_s)
    assert got.columns == ["incident_id", "first_event", "last_event", "n_events", "users", "rules"]
    assert sorted(tuple(r) for r in got.collect()) == want
