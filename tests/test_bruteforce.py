"""Analyses without a SQL statement, checked against brute-force Python over the same tables."""

from __future__ import annotations

import datetime as dt
import ipaddress
import json
import os
import re
from collections import defaultdict
from zoneinfo import ZoneInfo

import pandas as pd
import pytest

from auditlens.plans import jobs

from audit_tables import data_root, norm_rows, spark_rows

FOLDERS = ["sf0.01", "odd"]


def folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def table(path, name):
    df = pd.read_parquet(os.path.join(path, f"{name}.parquet"))
    return df.astype(object).where(pd.notna(df), None)


def as_ip(text):
    if text is None:
        return None
    if re.fullmatch(r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}", text):
        return ipaddress.IPv4Address(text)
    if ":" in text:
        try:
            return ipaddress.IPv6Address(text)
        except ValueError:
            return None
    return None


@pytest.mark.parametrize("name", FOLDERS)
def test_classify_ips(spark, name):
    path = folder(name)
    ev, ranges = table(path, "audit_events"), table(path, "ip_ranges")
    nets = []
    for r in ranges.itertuples():
        try:
            nets.append((ipaddress.ip_network(r.cidr, strict=False), r.cidr, r.category, r.location))
        except ValueError:
            pass
    want = []
    for e in ev.itertuples():
        addr = as_ip(e.user_ip)
        best = None
        if addr is not None:
            hits = [n for n in nets if n[0].version == addr.version and addr in n[0]]
            if hits:
                best = min(hits, key=lambda n: (-n[0].prefixlen, n[1]))
        want.append((e.event_id, e.user_ip, *(best[1:] if best else (None, None, None))))
    assert norm_rows(spark_rows(jobs.classify_ips(spark, path))) == norm_rows(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_watchlist_events(spark, name):
    path = folder(name)
    ev, wl = table(path, "audit_events"), table(path, "ip_watchlist")

    def key(t):
        a = as_ip(t)
        return ("ip", a) if a is not None else ("text", t)

    listed = {key(t) for t in wl.user_ip if t is not None}
    want = [(e.event_id, e.timestamp_utc.to_pydatetime(), e.user_id, e.user_ip, e.action, e.result, e.resource)
            for e in ev.itertuples() if e.user_ip is not None and key(e.user_ip) in listed]
    assert norm_rows(spark_rows(jobs.watchlist_events(spark, path))) == norm_rows(want)


RIGA = ZoneInfo("Europe/Riga")


def parse_raw(text):
    if text is None:
        return None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})", text):
        try:
            return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        except ValueError:
            return None
    if re.fullmatch(r"\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}", text):
        try:
            wall = dt.datetime.strptime(text, "%d.%m.%Y %H:%M:%S")
        except ValueError:
            return None
        local = wall.replace(tzinfo=RIGA)
        # A wall time in the skipped spring hour reads with the winter offset.
        if local.astimezone(dt.timezone.utc).astimezone(RIGA).replace(tzinfo=None) != wall:
            return wall.replace(tzinfo=dt.timezone(dt.timedelta(hours=2)))
        return local
    return None


@pytest.mark.parametrize("name", FOLDERS)
def test_normalize_timestamps(spark, name):
    path = folder(name)
    raw = table(path, "audit_raw")
    want = [(r.batch_file, r.record_no, r.event_id, r.timestamp_raw, parse_raw(r.timestamp_raw)) for r in raw.itertuples()]
    assert norm_rows(spark_rows(jobs.normalize_timestamps(spark, path))) == norm_rows(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_timestamp_mismatches(spark, name):
    path = folder(name)
    ev = table(path, "audit_events")
    want = []
    for e in ev.itertuples():
        ts = e.timestamp_utc.to_pydatetime()
        p = parse_raw(e.timestamp_raw)
        if p is None or p != ts:
            skew = None if p is None else int((p - ts).total_seconds())
            want.append((e.event_id, e.timestamp_raw, ts, p, skew))
    got = spark_rows(jobs.timestamp_mismatches(spark, path))
    assert norm_rows(got) == norm_rows(want)
    assert want, "the tables plant mismatching raw times"


REQUIRED = ["event_id", "timestamp_raw", "timestamp_utc", "timezone", "source_system", "source_type", "user_id",
            "action", "result"]
ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})"


def reason(r):
    for f in REQUIRED:
        if r[f] is None:
            return f"missing_{f}"
    if not re.fullmatch(ISO, r["timestamp_utc"]) or parse_raw(r["timestamp_utc"]) is None:
        return "bad_timestamp_utc"
    if r["user_ip"] is not None and as_ip(r["user_ip"]) is None:
        return "bad_user_ip"
    return None


@pytest.mark.parametrize("name", FOLDERS)
def test_reject_invalid_records(spark, name):
    path = folder(name)
    raw = table(path, "audit_raw")
    want = [(r["batch_file"], r["record_no"], r["event_id"], reason(r)) for r in raw.to_dict("records") if reason(r)]
    assert norm_rows(spark_rows(jobs.reject_invalid_records(spark, path))) == norm_rows(want)
    assert want


def expected_load(path):
    raw, ev = table(path, "audit_raw"), table(path, "audit_events")
    stored = set(ev.event_id)
    firsts = {}
    stats = dict(read=0, rejected=0, repeated=0, stored=0, added=0)
    for r in sorted(raw.to_dict("records"), key=lambda r: (r["batch_file"], r["record_no"])):
        stats["read"] += 1
        if reason(r):
            stats["rejected"] += 1
        elif r["event_id"] in firsts:
            stats["repeated"] += 1
        else:
            firsts[r["event_id"]] = r
            stats["stored" if r["event_id"] in stored else "added"] += 1
    rows = []
    for eid, r in firsts.items():
        if eid in stored:
            continue
        ts = parse_raw(r["timestamp_utc"]).astimezone(dt.timezone.utc)
        rows.append((eid, ts, r["timestamp_raw"], r["timezone"], r["source_system"], r["source_type"], r["user_id"],
                     r["user_ip"], r["action"], r["resource"], r["result"],
                     "{}" if r["details"] is None else r["details"], ts.hour, ts.isoweekday()))
    return rows, stats, len(ev)


@pytest.mark.parametrize("name", FOLDERS)
def test_load_audit_batch(spark, name):
    path = folder(name)
    rows, _, _ = expected_load(path)
    assert norm_rows(spark_rows(jobs.load_audit_batch(spark, path))) == norm_rows(rows)


@pytest.mark.parametrize("name", FOLDERS)
def test_load_reconciliation(spark, name):
    path = folder(name)
    _, s, n_stored = expected_load(path)
    got = jobs.load_reconciliation(spark, path).collect()
    assert len(got) == 1
    assert tuple(got[0]) == (s["read"], s["rejected"], s["repeated"], s["stored"], s["added"], n_stored + s["added"])


def json_kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def load_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


@pytest.mark.parametrize("name", FOLDERS)
def test_details_key_census(spark, name):
    path = folder(name)
    ev = table(path, "audit_events")
    acc = {}
    for e in ev.itertuples():
        obj = load_object(e.details)
        if obj is None:
            continue
        ts = e.timestamp_utc.to_pydatetime()
        for k, v in obj.items():
            a = acc.setdefault(k, [0, set(), ts, ts])
            a[0] += 1
            a[1].add(json_kind(v))
            a[2], a[3] = min(a[2], ts), max(a[3], ts)
    want = [(k, a[0], sorted(a[1]), a[2], a[3]) for k, a in acc.items()]
    assert norm_rows(spark_rows(jobs.details_key_census(spark, path))) == norm_rows(want)


def whole(v):
    if v is None:
        return None
    if isinstance(v, bool):
        raise ValueError
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"-?\d+", v):
        return int(v)
    raise ValueError(v)


@pytest.mark.parametrize("name", FOLDERS)
def test_flatten_details(spark, name):
    path = folder(name)
    ev = table(path, "audit_events")
    want = []
    for e in ev.itertuples():
        obj = load_object(e.details) or {}
        t = obj.get("ticket_id")
        want.append((e.event_id, whole(obj.get("rows_exported")), whole(obj.get("rows_affected")),
                     whole(obj.get("duration_ms")), t if isinstance(t, str) else None))
    assert norm_rows(spark_rows(jobs.flatten_details(spark, path))) == norm_rows(want)


def line_fields(line):
    obj = load_object(line)
    if obj is None:
        return None

    def text(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else json.dumps(v)

    out = {k: text(v) for k, v in obj.items()}
    d = obj.get("details")
    if isinstance(d, dict):
        for k, v in d.items():
            out.setdefault(f"details_{k}", text(v))
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_extract_fields(spark, name):
    path = folder(name)
    logs = table(path, "log_lines")
    names = ["event_id", "user_id", "user_ip", "action", "resource", "result", "details_rows_affected",
             "details_rows_exported", "details_duration_ms"]
    want = []
    for r in logs.itertuples():
        f = line_fields(r.line)
        want.append((r.source_system, r.source_type, r.ts.to_pydatetime(),
                     *[(f or {}).get(n) for n in names], f is None))
    assert norm_rows(spark_rows(jobs.extract_fields(spark, path))) == norm_rows(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_where_fields_and_number(spark, name):
    path = folder(name)
    logs = table(path, "log_lines")
    rows = [(r.source_system, r.source_type, r.job, r.ts.to_pydatetime(), r.ts_ns, r.line) for r in logs.itertuples()]
    fails, big = [], []
    for row in rows:
        f = line_fields(row[-1])
        if f and f.get("action") == "LOGIN" and f.get("result") == "FAILURE":
            fails.append(row)
        v = (f or {}).get("details_rows_affected")
        if v is not None and re.fullmatch(r"-?\d+(\.\d+)?([eE][+-]?\d+)?", v) and float(v) > 100:
            big.append(row)
    assert norm_rows(spark_rows(jobs.where_fields(spark, path))) == norm_rows(fails)
    assert norm_rows(spark_rows(jobs.where_number(spark, path))) == norm_rows(big)
    assert fails and big


@pytest.mark.parametrize("name", FOLDERS)
def test_login_outcome_series(spark, name):
    path = folder(name)
    logs = table(path, "log_lines")
    counts = defaultdict(int)
    for r in logs.itertuples():
        if r.source_system in ("DC-CORE-01", "REGAUTH-SSO") and "LOGIN" in r.line:
            obj = load_object(r.line)
            res = obj.get("result") if obj else None
            res = None if res is None else (res if isinstance(res, str) else json.dumps(res))
            us = r.ts_ns // 1000
            t = ((us - 1) // 300_000_000 + 1) * 300
            counts[(t, res)] += 1
    want = [(dt.datetime.fromtimestamp(t, dt.timezone.utc), res, n) for (t, res), n in counts.items()]
    assert norm_rows(spark_rows(jobs.login_outcome_series(spark, path))) == norm_rows(want)


def next_pairs(df, value, max_gap_s=3600):
    out = []
    for user, g in df.groupby("user_id", sort=False):
        g = g.sort_values(["timestamp_utc", "event_id"])
        recs = g.to_dict("records")
        for a, b in zip(recs, recs[1:]):
            gap = (b["timestamp_utc"] - a["timestamp_utc"]).total_seconds()
            if a[value] != b[value] and gap < max_gap_s:
                out.append((user, a["event_id"], a["timestamp_utc"].to_pydatetime(), a[value], b["event_id"],
                            b["timestamp_utc"].to_pydatetime(), b[value], int(gap)))
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_location_changes_and_activity(spark, name):
    path = folder(name)
    ev = table(path, "audit_events")
    cls = {r[0]: r for r in spark_rows(jobs.classify_ips(spark, path))}
    ev["location"] = [cls[e][4] for e in ev.event_id]
    located = ev[ev.location.notna()]
    want = next_pairs(located, "location")
    assert norm_rows(spark_rows(jobs.location_changes(spark, path))) == norm_rows(want)
    acts = defaultdict(lambda: [0, set()])
    for e in ev.itertuples():
        a = acts[(e.location, e.user_id)]
        a[0] += 1
        if e.user_ip is not None:
            a[1].add(e.user_ip)
    want = [(loc, u, a[0], len(a[1])) for (loc, u), a in acts.items()]
    assert norm_rows(spark_rows(jobs.activity_by_location(spark, path))) == norm_rows(want)


def is_internal(t):
    a = as_ip(t)
    return isinstance(a, ipaddress.IPv4Address) and (a in ipaddress.ip_network("10.0.0.0/8")
                                                      or a in ipaddress.ip_network("192.168.0.0/16"))


@pytest.mark.parametrize("name", FOLDERS)
def test_shared_ip_account_groups(spark, name):
    path = folder(name)
    ev = table(path, "audit_events")
    edges = {(e.user_id, e.user_ip) for e in ev.itertuples() if e.user_ip is not None and not is_internal(e.user_ip)}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, ip in edges:
        ru, ri = find(("u", u)), find(("ip", ip))
        if ru != ri:
            parent[ru] = ri
    members = defaultdict(set)
    for u, _ in edges:
        members[find(("u", u))].add(u)
    ip_users = defaultdict(set)
    for u, ip in edges:
        ip_users[ip].add(u)
    shared = defaultdict(int)
    for ip, us in ip_users.items():
        if len(us) >= 2:
            shared[find(("ip", ip))] += 1
    want = []
    for root, us in members.items():
        if len(us) >= 2:
            for u in us:
                want.append((u, min(us), len(us), shared[root]))
    got = spark_rows(jobs.shared_ip_account_groups(spark, path))
    assert norm_rows(got) == norm_rows(want)
    assert want


@pytest.mark.parametrize("name", FOLDERS)
def test_user_profile(spark, name):
    path = folder(name)
    ev = table(path, "audit_events")
    want = []
    for user, g in ev.groupby("user_id"):
        counts = g.action.value_counts()
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        off = int(((g.hour_utc < 6) | (g.hour_utc > 18)).sum())
        wk = int(g.dow_utc.isin([6, 7]).sum())
        want.append((user, len(g), [a for a, _ in top], off, wk))
    assert norm_rows(spark_rows(jobs.user_profile(spark, path))) == norm_rows(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_count_matching_and_crosstab(spark, name):
    path = folder(name)
    ev = table(path, "audit_events")
    n = len(ev)
    conds = {"failure": ev.result == "FAILURE",
             "service_account": ev.user_id.map(lambda u: u is not None and u.startswith("svc_")),
             "failures_from_ip": (ev.result == "FAILURE") & (ev.user_ip == "203.0.113.13")}

    def pct(m):
        return None if n == 0 else (20000 * m + n) // (2 * n) / 100

    want = [(c, n, int(m.sum()), pct(int(m.sum()))) for c, m in conds.items()]
    assert norm_rows(spark_rows(jobs.count_matching(spark, path))) == norm_rows(want)
    got = jobs.crosstab_counts(spark, path)
    systems = sorted(set(ev.source_system))
    assert got.columns == ["user_id", *systems]
    want = [(u, *[int((g.source_system == s).sum()) for s in systems]) for u, g in ev.groupby("user_id")]
    assert norm_rows(spark_rows(got)) == norm_rows(want)


@pytest.mark.parametrize("name", FOLDERS)
def test_estimates_within_bounds(spark, name):
    path = folder(name)
    ev = table(path, "audit_events")
    ev["day"] = ev.timestamp_utc.map(lambda t: t.date())
    exact = ev.groupby(["day", "source_system"]).user_id.nunique().to_dict()
    got = {(r[0], r[1]): r[2] for r in spark_rows(jobs.approx_distinct_users_daily(spark, path))}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v
    values = defaultdict(list)
    for e in ev.itertuples():
        obj = load_object(e.details)
        if obj is not None and isinstance(obj.get("duration_ms"), (int, float)) and not isinstance(obj.get("duration_ms"), bool):
            values[e.source_system].append(obj["duration_ms"])
    got = {r[0]: r[1:] for r in spark_rows(jobs.duration_percentiles(spark, path))}
    assert set(got) == set(values)
    for system, vs in values.items():
        vs = sorted(vs)
        n = len(vs)
        assert got[system][0] == n
        for q, est in zip([0.5, 0.95, 0.99], got[system][1:]):
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("name", FOLDERS)
def test_heavy_hitter_guarantees(spark, name):
    path = folder(name)
    ev = table(path, "audit_events")
    fails = ev[(ev.action == "LOGIN") & (ev.result == "FAILURE") & ev.user_ip.notna()]
    true = fails.user_ip.value_counts().to_dict()
    n, s = len(fails), 0.001
    got = {r[0]: r[1] for r in spark_rows(jobs.heavy_hitter_ips(spark, path))}
    for ip, c in true.items():
        if c > s * n:
            assert ip in got
        if c <= s * n / 2:
            assert ip not in got
    for ip, est in got.items():
        assert true[ip] - s * n / 2 <= est <= true[ip]


@pytest.mark.parametrize("name", FOLDERS)
def test_publish_log_streams_round_trip(spark, name):
    path = folder(name)
    ev = table(path, "audit_events")
    got = jobs.publish_log_streams(spark, path).collect()
    assert len(got) == len(ev)
    by_id = {}
    for r in got:
        obj = json.loads(r["line"])
        by_id[obj["event_id"]] = (r, obj)
    for e in ev.itertuples():
        r, obj = by_id[e.event_id]
        ts = e.timestamp_utc.to_pydatetime()
        assert r["job"] == "regaudit-loader" and r["source_system"] == e.source_system
        assert r["ts_ns"] == int(ts.timestamp() * 1_000_000) * 1000
        assert dt.datetime.fromisoformat(obj["timestamp_utc"].replace("Z", "+00:00")) == ts
        for f in ["timestamp_raw", "timezone", "source_system", "source_type", "user_id", "action", "result"]:
            assert obj[f] == getattr(e, f)
        assert obj.get("user_ip") == e.user_ip and obj.get("resource") == e.resource
        if e.details is None:
            assert obj["details"] is None
        else:
            try:
                assert obj["details"] == json.loads(e.details)
            except ValueError:
                assert obj["details"] == e.details


def sessions_brute(ev, gap_s=1800):
    out = []
    for user, g in ev.groupby("user_id", sort=False):
        recs = g.sort_values(["timestamp_utc", "event_id"]).to_dict("records")
        current = []
        for r in recs:
            if current and (r["timestamp_utc"] - current[-1]["timestamp_utc"]).total_seconds() > gap_s:
                out.append((user, current))
                current = []
            current.append(r)
        if current:
            out.append((user, current))
    rows = []
    for user, recs in out:
        start, end = recs[0]["timestamp_utc"].to_pydatetime(), recs[-1]["timestamp_utc"].to_pydatetime()
        rows.append((user, start, end, int((end - start).total_seconds()), len(recs),
                     len({r["user_ip"] for r in recs if r["user_ip"] is not None}),
                     sum(1 for r in recs if r["hour_utc"] < 6 or r["hour_utc"] > 18)))
    return rows


@pytest.mark.parametrize("name", FOLDERS)
def test_account_sessions(spark, name):
    from auditlens.operators import sessions
    from auditlens.sources import tables

    path = folder(name)
    want = norm_rows(sessions_brute(table(path, "audit_events")))
    ev = tables.audit_events(spark, path)
    for bucket_s in (86_400, 900):
        assert norm_rows(spark_rows(sessions.account_sessions(ev, bucket_s=bucket_s))) == want


@pytest.mark.parametrize("name", FOLDERS)
def test_off_hours_sessions_by_role(spark, name):
    from auditlens.operators import sessions
    from auditlens.sources import tables

    path = folder(name)
    directory = {}
    for r in table(path, "staff_directory").to_dict("records"):
        entry = (r["category"], r["department"], r["role"])
        key = tuple((x is not None, x) for x in entry)
        if r["user_id"] not in directory or key < directory[r["user_id"]][0]:
            directory[r["user_id"]] = (key, entry)
    want = []
    for user, start, end, secs, n, ips, night in sessions_brute(table(path, "audit_events")):
        if night > 0:
            category, department, role = directory.get(user, (None, (None, None, None)))[1]
            want.append((user, category or "unknown", department, role, start, end, secs, n, night))
    ev = tables.audit_events(spark, path)
    got = sessions.off_hours_sessions_by_role(ev, tables.staff_directory(spark, path))
    assert got.columns == ["user_id", "category", "department", "role", "session_start", "session_end",
                           "duration_seconds", "events", "off_hours_events"]
    assert want and norm_rows(spark_rows(got)) == norm_rows(want)
