"""Boundary cases of the detection rules on small hand-built events (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from auditlens.functions import ipaddr, numeric
from auditlens.operators import access, accounts, exports, ingest, investigate, logins, network, profile
from auditlens.plans import dashboard
from auditlens.sources.tables import EVENT_SCHEMA, LOG_SCHEMA, RAW_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 12, 10, 0, 0, tzinfo=UTC)


def at(seconds=0, base=T0):
    return base + dt.timedelta(seconds=seconds)


def events(spark, rows):
    """Events from partial dicts; unspecified fields get plain defaults."""
    full = []
    for i, r in enumerate(rows):
        ts = r.get("timestamp_utc", T0)
        d = {"event_id": f"E{i:04d}", "timestamp_utc": ts, "timestamp_raw": ts.strftime("%Y-%m-%dT%H:%M:%SZ"),
             "timezone": "UTC", "source_system": "auth-0", "source_type": "authentication", "user_id": "u1",
             "user_ip": "10.0.0.1", "action": "LOGIN", "resource": None, "result": "SUCCESS", "details": "{}",
             "hour_utc": ts.astimezone(UTC).hour, "dow_utc": ts.astimezone(UTC).isoweekday()}
        d.update(r)
        full.append(tuple(d[f.name] for f in EVENT_SCHEMA.fields))
    return spark.createDataFrame(full, EVENT_SCHEMA)


def ids(df, col="event_id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_off_hours_edges(spark):
    ev = events(spark, [{"timestamp_utc": dt.datetime(2026, 3, 12, h, m, s, tzinfo=UTC)}
                        for h, m, s in [(5, 59, 59), (6, 0, 0), (18, 59, 59), (19, 0, 0)]])
    assert ids(logins.off_hours_logins(ev)) == ["E0000", "E0003"]


@pytest.mark.parametrize("span,expected", [(600, 1), (601, 0), (0, 5)])
def test_burst_window_edges(spark, span, expected):
    times = [at(0), at(span // 4), at(span // 2), at(3 * span // 4), at(span)] if span else [at(0)] * 5
    ev = events(spark, [{"timestamp_utc": t, "result": "FAILURE", "user_ip": "203.0.113.9"} for t in times])
    assert logins.failed_login_bursts(ev).count() == expected


def test_burst_null_addresses_form_one_group_and_buckets_carry(spark):
    # Five failures straddling an hour boundary, from no address.
    times = [T0 - dt.timedelta(seconds=s) for s in (299, 200, 100, 1)] + [T0 + dt.timedelta(seconds=250)]
    ev = events(spark, [{"timestamp_utc": t, "result": "FAILURE", "user_ip": None} for t in times])
    got = logins.failed_login_bursts(ev, bucket_s=3600).collect()
    assert [(r.user_ip, r.window_failures) for r in got] == [(None, 5)]
    small = logins.failed_login_bursts(ev, bucket_s=120).collect()
    assert [(r.event_id, r.window_failures) for r in small] == [(got[0].event_id, 5)]


def test_rapid_ip_change_edges(spark):
    ev = events(spark, [
        {"user_id": "a", "timestamp_utc": at(0), "user_ip": "10.0.0.1"},
        {"user_id": "a", "timestamp_utc": at(3599), "user_ip": "10.0.0.2"},
        {"user_id": "b", "timestamp_utc": at(0), "user_ip": "10.0.0.1"},
        {"user_id": "b", "timestamp_utc": at(3600), "user_ip": "10.0.0.2"},
        {"user_id": "c", "timestamp_utc": at(0), "user_ip": "10.0.0.1"},
        {"user_id": "c", "timestamp_utc": at(10), "user_ip": None},
        {"user_id": "c", "timestamp_utc": at(20), "user_ip": "10.0.0.3"},
    ])
    got = [(r.user_id, r.ip1, r.ip2, r.gap_seconds) for r in network.rapid_ip_changes(ev).collect()]
    assert sorted(got) == [("a", "10.0.0.1", "10.0.0.2", 3599), ("c", "10.0.0.1", "10.0.0.3", 20)]
    tiny = network.rapid_ip_changes(ev, bucket_s=5)
    assert sorted((r.user_id, r.gap_seconds) for r in tiny.collect()) == [("a", 3599), ("c", 20)]


def test_db_login_same_day_versus_recent(spark):
    day = dt.datetime(2026, 3, 12, tzinfo=UTC)
    ev = events(spark, [
        {"user_id": "a", "timestamp_utc": day.replace(hour=9), "source_type": "database", "action": "DELETE"},
        {"user_id": "a", "timestamp_utc": day.replace(hour=17), "action": "LOGIN"},
        {"user_id": "b", "timestamp_utc": day.replace(hour=9), "source_type": "database", "action": "DELETE"},
        {"user_id": "b", "timestamp_utc": day.replace(hour=8), "action": "LOGIN", "result": "FAILURE"},
        {"user_id": "c", "timestamp_utc": day.replace(hour=9), "source_type": "database", "action": "SELECT"},
        {"user_id": "c", "timestamp_utc": day.replace(hour=7), "action": "LOGIN"},
        {"user_id": "d", "timestamp_utc": day.replace(hour=9), "source_type": "database", "action": "SELECT"},
        {"user_id": "d", "timestamp_utc": day.replace(hour=9), "action": "LOGIN"},
    ])
    assert sorted(r.user_id for r in access.db_without_auth(ev).collect()) == ["b"]
    assert sorted(r.user_id for r in access.deletes_without_auth(ev).collect()) == ["b"]
    recent = {r.user_id: r.last_login for r in access.db_without_recent_auth(ev).collect()}
    assert set(recent) == {"a", "b"}
    assert recent["a"] is None
    exactly = events(spark, [
        {"user_id": "e", "timestamp_utc": day.replace(hour=12), "source_type": "database"},
        {"user_id": "e", "timestamp_utc": day.replace(hour=10), "action": "LOGIN"},
        {"user_id": "f", "timestamp_utc": day.replace(hour=12), "source_type": "database"},
        {"user_id": "f", "timestamp_utc": day.replace(hour=9, minute=59, second=59), "action": "LOGIN"},
        # Last login two days earlier, in another time bucket.
        {"user_id": "g", "timestamp_utc": day.replace(hour=12), "source_type": "database"},
        {"user_id": "g", "timestamp_utc": day.replace(day=10, hour=8), "action": "LOGIN"},
    ])
    got = {r.user_id: r.last_login for r in access.db_without_recent_auth(exactly).collect()}
    assert set(got) == {"f", "g"}
    assert got["g"].replace(tzinfo=UTC) == day.replace(day=10, hour=8)


def test_dormant_spike_rules(spark):
    d = lambda n: dt.datetime(2026, 2, 1, 12, tzinfo=UTC) + dt.timedelta(days=n)
    rows = []
    rows += [{"user_id": "a", "timestamp_utc": d(0)}] + [{"user_id": "a", "timestamp_utc": d(1)}] * 5
    rows += [{"user_id": "b", "timestamp_utc": d(0)}] + [{"user_id": "b", "timestamp_utc": d(30)}] * 6
    rows += [{"user_id": "c", "timestamp_utc": d(3)}] * 100
    got = [(r.user_id, r.events, r.baseline_7d, r.spike_ratio) for r in access.dormant_then_active(events(spark, rows)).collect()]
    assert got == [("b", 6, 1.0, 6.0)]


def test_rows_exported_values(spark):
    ev = events(spark, [{"details": '{"rows_exported": null}'}, {"details": "{}"},
                        {"details": '{"rows_exported": "7"}'}, {"details": '{"rows_exported": 12}'}])
    got = [(r.event_id, r.rows_exported) for r in exports.top_exports(ev).collect()]
    assert got == [("E0003", 12), ("E0002", 7), ("E0000", None)]
    bad = events(spark, [{"details": '{"rows_exported": "x"}'}])
    with pytest.raises(Exception, match="not a whole number"):
        exports.top_exports(bad).collect()


def test_internal_external_classes(spark):
    df = spark.createDataFrame([(x,) for x in ["10.255.255.255", "11.0.0.0", "172.16.0.1", "2001:db8::1", None,
                                                 "10.0.0.256", "192.168.1.1", "192.169.0.1"]], "ip string")
    got = [(r[0], r[1], r[2]) for r in df.select("ip", ipaddr.is_internal("ip"), ipaddr.is_external("ip")).collect()]
    assert got == [("10.255.255.255", True, False), ("11.0.0.0", False, True), ("172.16.0.1", False, True),
                   ("2001:db8::1", False, True), (None, False, False), ("10.0.0.256", False, True),
                   ("192.168.1.1", True, False), ("192.169.0.1", False, True)]
    unaligned = df.select(ipaddr.in_ipv4_networks("ip", ["172.16.0.0/12"])).collect()
    assert [r[0] for r in unaligned] == [False, False, True, False, False, False, False, False]


def test_exact_rounding(spark):
    row = spark.range(1).select(numeric.rounded_ratio(F.lit(41), F.lit(40)), numeric.percent(F.lit(41), F.lit(4000)),
                                numeric.percent(F.lit(1), F.lit(3)), numeric.percent(F.lit(2), F.lit(3)),
                                numeric.percent(F.lit(0), F.lit(0))).first()
    assert tuple(row) == (1.03, 1.03, 33.33, 66.67, None)


def test_weekend_names_and_ip_lists(spark):
    sunday = dt.datetime(2026, 3, 1, 23, 30, tzinfo=UTC)
    ev = events(spark, [{"timestamp_utc": sunday, "user_ip": "10.0.0.1"}, {"timestamp_utc": at(0), "user_ip": "10.0.0.2"}])
    assert [r.day_name for r in logins.weekend_events(ev).collect()] == ["Sunday"]
    assert sunday.isoweekday() == 7
    got = network.multi_ip_users(ev).collect()
    assert [(r.user_id, sorted(r.ips)) for r in got] == [("u1", ["10.0.0.1", "10.0.0.2"])]


def test_service_account_names(spark):
    ev = events(spark, [{"user_id": u, "source_type": "web_app", "action": "GET"} for u in ["svc_a", "svcXa", "SYSTEM", "SVC_A"]]
                + [{"user_id": "svc_b", "source_type": "database", "action": "SELECT", "resource": "export_jobs"}])
    assert sorted(r.user_id for r in accounts.service_account_misuse(ev).collect()) == ["svc_a", "svc_b"]
    assert sorted(r.user_id for r in accounts.service_account_hours(ev).collect()) == ["svc_a", "svc_b"]


def log_df(spark, rows):
    return spark.createDataFrame([(s, "database", "regaudit-loader", ts, int(ts.timestamp()) * 10**9, line)
                                  for s, ts, line in rows], LOG_SCHEMA)


def test_scope_narrows_panels_but_not_logs(spark):
    ev = events(spark, [{"source_system": "auth-0"}, {"source_system": "auth-1"},
                        {"source_system": "auth-1", "timestamp_utc": dt.datetime(2026, 4, 1, tzinfo=UTC)},
                        {"source_system": "auth-1", "timestamp_utc": dt.datetime(2026, 4, 1, 0, 0, 1, tzinfo=UTC)}])
    assert dashboard.scope(ev, systems=["auth-1"]).count() == 2
    assert dashboard.scope(ev, systems=[]).count() == 0
    assert tuple(dashboard.result_breakdown(dashboard.scope(ev, systems=[])).first()) == (0, 0, 0)
    lines = log_df(spark, [("auth-0", T0, "a"), ("auth-1", T0, "b")])
    panels = dashboard.panels(ev, lines, systems=["auth-1"])
    assert panels["latest_logs"].count() == 2
    assert panels["source_share"].count() == 1


def raw_df(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = {"batch_file": "b1.json", "record_no": i, "event_id": f"E{i}", "timestamp_utc": "2026-03-12T10:00:00Z",
             "timestamp_raw": "2026-03-12T10:00:00Z", "timezone": "UTC", "source_system": "auth-0",
             "source_type": "authentication", "user_id": "u1", "user_ip": "10.0.0.1", "action": "LOGIN",
             "resource": None, "result": "SUCCESS", "details": None}
        d.update(r)
        full.append(tuple(d[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_validation_reasons(spark):
    raw = raw_df(spark, [{"user_id": None}, {"event_id": None, "user_id": None}, {"timestamp_utc": "2026-03-12 10:00:00"},
                         {"user_ip": ""}, {"user_ip": "10.0.0.256"}, {"user_ip": "2001:db8::1"},
                         {"timestamp_utc": "2026-03-12T10:00:00.123+00:00"}, {"resource": ""}])
    got = {r.record_no: r.reason for r in ingest.reject_invalid_records(raw).collect()}
    assert got == {0: "missing_user_id", 1: "missing_event_id", 2: "bad_timestamp_utc", 3: "bad_user_ip",
                   4: "bad_user_ip"}


def test_first_record_wins_and_reload_adds_nothing(spark, tmp_path):
    raw = raw_df(spark, [{"event_id": "A", "result": "FAILURE", "record_no": 5},
                         {"event_id": "A", "result": "SUCCESS", "record_no": 2},
                         {"event_id": "B", "details": None}, {"event_id": "S"}])
    stored = events(spark, [{"event_id": "S", "result": "ERROR"}])
    added = {r.event_id: r for r in ingest.new_events(raw, stored).collect()}
    assert set(added) == {"A", "B"}
    assert added["A"].result == "SUCCESS" and added["B"].details == "{}"
    table, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")
    report = ingest.load_batch(raw, stored, table, quarantine)
    assert (report.records_read, report.records_repeated, report.records_already_stored, report.rows_added) == (4, 1, 1, 2)
    again = stored.unionByName(ingest.read_stored(spark, table))
    report2 = ingest.load_batch(raw, again, table, quarantine)
    assert report2.rows_added == 0
    assert ingest.read_stored(spark, table).count() == 2


def test_missing_fields_load_as_nulls(spark, tmp_path):
    path = tmp_path / "batch.json"
    # A made-up source file: one record without address, resource or details, one without an account.
    path.write_text('[{"event_id": "E1", "timestamp_utc": "2026-03-01T00:00:00Z", "timestamp_raw": "x",'
                    ' "timezone": "UTC", "source_system": "s", "source_type": "authentication", "user_id": "u",'
                    ' "action": "LOGIN", "result": "SUCCESS", "extra": 1},'
                    ' {"event_id": "E2", "timestamp_utc": "2026-03-01T00:00:00Z", "timestamp_raw": "x",'
                    ' "timezone": "UTC", "source_system": "s", "source_type": "authentication",'
                    ' "action": "LOGIN", "result": "SUCCESS", "details": {"a": 1}}]')
    from auditlens.sources.tables import read_event_files
    raw = read_event_files(spark, str(path))
    rows = ingest.new_events(raw).collect()
    assert [(r.event_id, r.user_ip, r.resource, r.details, r.dow_utc) for r in rows] == [("E1", None, None, "{}", 7)]
    assert [r.reason for r in ingest.reject_invalid_records(raw).collect()] == ["missing_user_id"]


def test_empty_inputs(spark):
    ev = spark.createDataFrame([], EVENT_SCHEMA)
    assert tuple(profile.time_range(ev).first()) == (None, None, None)
    assert profile.distinct_users(ev).first()[0] == 0
    assert tuple(dashboard.result_breakdown(ev).first()) == (0, 0, 0)
    assert profile.events_by_source(ev).count() == 0
    assert investigate.anomaly_counters(ev).first().failure_pct_24h is None
    assert investigate.count_matching(ev).count() == 3


def test_top_k_ties_keep_lower_key(spark):
    ev = events(spark, [{"user_id": u} for u in ["b", "a", "c", "a", "b", "c"]])
    assert [r.user_id for r in dashboard.top_users(ev, limit=2).collect()] == ["a", "b"]


def test_watchlist_compares_addresses(spark):
    ev = events(spark, [{"user_ip": "2001:DB8:BAD:0:0:0:0:1"}, {"user_ip": "2001:db8:bad::2"}, {"user_ip": "unknown"},
                        {"user_ip": None}, {"user_ip": "192.0.2.45"}])
    wl = spark.createDataFrame([("2001:db8:bad::1",), ("unknown",), ("192.0.2.45",), ("192.0.2.45",)], "user_ip string")
    assert ids(network.watchlist_events(ev, wl)) == ["E0000", "E0002", "E0004"]


def test_classify_longest_prefix_and_families(spark):
    ev = events(spark, [{"user_ip": ip} for ip in ["10.0.0.5", "10.0.0.16", "2001:db8::1", "8.8.8.8", "unknown", None]])
    ranges = spark.createDataFrame([("10.0.0.0/8", "internal", "HQ"), ("10.0.0.0/28", "server", None),
                                    ("2001:db8::/32", "test6", None), ("0.0.0.0/0", "any4", "world")],
                                   "cidr string, category string, location string")
    inline = {r.user_ip: r.cidr for r in network.classify_ips(ev, ranges).collect()}
    joined = {r.user_ip: r.cidr for r in network.with_network(ev, ranges, max_broadcast_rows=1).collect()}
    want = {"10.0.0.5": "10.0.0.0/28", "10.0.0.16": "10.0.0.0/8", "2001:db8::1": "2001:db8::/32",
            "8.8.8.8": "0.0.0.0/0", "unknown": None, None: None}
    assert inline == want and joined == want


def test_conform_and_strict_validation(spark, tmp_path):
    raw = raw_df(spark, [{"event_id": "A"}, {"event_id": "B", "user_ip": "unknown"}])
    conformed = ingest.conform_events(raw.drop("resource"))
    assert "resource" in conformed.columns and conformed.where(F.col("resource").isNotNull()).count() == 0
    assert [r.reason for r in ingest.validate_events(raw).collect()] == ["bad_user_ip"]
    with pytest.raises(ingest.InvalidRecords, match="bad_user_ip"):
        ingest.validate_events(raw, strict=True)
    ev = events(spark, [{"event_id": "S"}])
    target = str(tmp_path / "t")
    assert ingest.write_events(ev, target, if_empty=True)
    assert not ingest.write_events(ev, target, if_empty=True)
    assert ingest.read_stored(spark, target).count() == 1


def test_admin_actions_by_non_admins_edges(spark):
    from auditlens.sources.tables import DIRECTORY_SCHEMA

    ev = events(spark, [
        {"user_id": "boss", "resource": "/admin/users", "action": "UPDATE"},
        {"user_id": "clerk", "resource": "/admin/users", "action": "UPDATE"},
        {"user_id": "twice", "resource": "/admin/roles", "action": "READ"},
        {"user_id": "svc_backup", "resource": "/admin/backup", "action": "EXPORT"},
        {"user_id": "stranger", "resource": "/admin/keys", "action": "READ"},
        {"user_id": "clerk", "resource": "/administrator", "action": "READ"},
        {"user_id": "clerk", "resource": None, "action": "READ"},
        {"user_id": "clerk", "resource": "/api/admin/", "action": "READ"},
    ])
    directory = spark.createDataFrame([
        ("boss", "B", "employee", "IT", "admin", None),
        ("clerk", "C", "employee", "Registry", "standard", None),
        # Listed twice: the least entry (admin before standard) decides.
        ("twice", "T", "employee", "IT", "standard", None),
        ("twice", "T", "employee", "IT", "admin", None),
        ("svc_backup", "S", "service", None, None, None),
    ], DIRECTORY_SCHEMA)
    got = {(r.event_id, r.user_id, r.category, r.role)
           for r in accounts.admin_actions_by_non_admins(ev, directory).collect()}
    assert got == {("E0001", "clerk", "employee", "standard"), ("E0003", "svc_backup", "service", None),
                   ("E0004", "stranger", "unknown", None)}


def test_networks_by_number_of_ranges(spark):
    """Labels do not depend on how many networks are known; text that is no network matches nothing."""
    ev = spark.createDataFrame([("a", "10.0.0.5"), ("b", "10.9.0.1"), ("c", "10.0.0.5\n"), ("d", None), ("e", "2001:db8::1")],
                               "event_id string, user_ip string")
    known = [("10.0.0.0/8", "internal"), ("10.0.0.0/24", "server"), ("10.0.0.5/x", "bad"), ("10.0.0.0/255.0.0.0", "bad"),
             ("2001:db8::/32", "v6")]
    for more in (0, 600, 5000):
        rows = [(c, k, None) for c, k in known] + [(f"172.{i // 256}.{i % 256}.0/24", "other", None) for i in range(more)]
        ranges = spark.createDataFrame(rows, "cidr string, category string, location string")
        found = {r.event_id: r.category for r in network.classify_ips(ev, ranges).collect()}
        assert found == {"a": "server", "b": "internal", "c": None, "d": None, "e": "v6"}


# Made-up text behind a complete object, which JSON readers would ignore.
LEFTOVERS = ["]", "}", "] x", " x", ',"w":2', "]]", ",0] x", "}]", '"', ",", " {}"]


def test_ranges_do_not_overlap_and_carry_all_their_networks(spark):
    import ipaddress
    import random

    rng = random.Random(8)
    nets = {ipaddress.ip_network((rng.choice([10 << 24, 10 << 24 | 5 << 16, rng.getrandbits(32)]) | rng.getrandbits(9), n), strict=False)
            for n in [0, 3, 8, 12, 15, 16, 17, 24, 25, 30, 31, 32] for _ in range(6)}
    known = spark.createDataFrame([(str(n), "c", None) for n in nets], "cidr string, category string, location string")
    prepared = network.prepared_ranges(known)
    cut = network.ipv4_ranges(prepared, network.prefix_lengths(prepared)["v4"])
    ranges = sorted((r._first, r._last, r._block, [n.cidr for n in r._nets]) for r in cut.collect())
    assert ranges[0][0] == 0 and ranges[-1][1] == 2 ** 32 - 1 and all(a[1] + 1 == b[0] for a, b in zip(ranges, ranges[1:]))
    for first, last, block, held in rng.sample(ranges, 300) + [r for r in ranges if len(r[3]) > 2]:
        own = sorted((n for n in nets if int(n[0]) <= first <= int(n[-1])), key=lambda n: -n.prefixlen)
        assert held == [str(n) for n in own] and all(last <= int(n[-1]) for n in own) and first >> 16 == last >> 16 == block
