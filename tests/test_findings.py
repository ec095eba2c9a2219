"""The evidence table agrees with each detector run on its own, and persons of interest agree with it."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from auditlens.functions import predicates as P
from auditlens.operators import access, accounts, exports, investigate, logins, network
from auditlens.sources import tables

from audit_tables import data_root


@pytest.fixture(scope="module")
def found(spark):
    path = os.path.join(data_root(), "sf0.01")
    ev = tables.audit_events(spark, path)
    wl = tables.ip_watchlist(spark, path)
    rows = investigate.findings(ev, wl).collect()
    return ev, wl, rows


def ids(df):
    return {r[0] for r in df.select("event_id").collect()}


def test_each_rule_matches_its_detector(spark, found):
    ev, wl, rows = found
    by_rule = defaultdict(list)
    for r in rows:
        by_rule[r.rule].append(r.event_id)
    for rule, events in by_rule.items():
        assert len(events) == len(set(events)), f"{rule} lists an event twice"
    day = F.to_date("timestamp_utc")
    expected = {
        "failed_login_burst": ids(logins.failed_login_bursts(ev)),
        "off_hours_login": ids(logins.off_hours_logins(ev)),
        "weekend_activity": ids(ev.where(P.weekend() & P.human_account())),
        "leaver_activity": ids(accounts.ex_employee_events(ev)),
        "service_misuse": ids(accounts.service_account_misuse(ev)),
        "external_watchlist": ids(network.watchlist_events(ev, wl)),
        "no_ticket": ids(exports.privileged_without_ticket(ev)),
        "large_export": {r.event_id for r in exports.exports(ev).collect()
                         if r.rows_exported_n is not None and r.rows_exported_n > 1000},
    }
    pairs = network.rapid_ip_changes(ev).collect()
    expected["rapid_ip_change"] = {p.event_id1 for p in pairs} | {p.event_id2 for p in pairs}
    flagged = {(r.user_id, r.day) for r in access.db_without_auth(ev).collect()}
    expected["db_without_auth"] = {r.event_id for r in ev.where(F.col("source_type") == "database")
                                   .select("event_id", "user_id", day.alias("d")).collect() if (r.user_id, r.d) in flagged}
    spikes = {(r.user_id, r.day) for r in access.dormant_then_active(ev).collect()}
    expected["dormant_spike"] = {r.event_id for r in ev.select("event_id", "user_id", day.alias("d")).collect()
                                 if (r.user_id, r.d) in spikes}
    runs = exports.export_runs(ev).collect()
    exp = exports.exports(ev).select("event_id", "user_id", "hour_utc", "day").collect()
    expected["recurring_export"] = {e.event_id for e in exp for r in runs if r.user_id == e.user_id
                                    and r.hour_utc == e.hour_utc and r.first_day <= e.day <= r.last_day}
    for rule, want in expected.items():
        assert set(by_rule.get(rule, [])) == want, rule
    assert set(by_rule) <= set(investigate.RULE_RISK)
    assert {r.risk for r in rows} <= {"high", "medium", "low"}
    assert len(by_rule) >= 8


def test_persons_of_interest_follow_the_findings(spark, found):
    ev, wl, rows = found
    rules, events = defaultdict(set), defaultdict(set)
    for r in rows:
        rules[r.user_id].add(r.rule)
        events[r.user_id].add(r.event_id)
    want = {u: (sorted(rs), len(rs), len(events[u])) for u, rs in rules.items() if len(rs) >= 2}
    found_df = spark.createDataFrame(rows)
    got = {r.user_id: (list(r.rules), r.n_rules, r.n_events)
           for r in investigate.persons_of_interest(found_df).collect()}
    assert got == want and got
