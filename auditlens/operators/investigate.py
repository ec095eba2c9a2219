"""Investigation: one evidence table across detectors, persons of interest, timelines, pivots, counters."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import ipaddr, jsonvals, numeric, timecols
from auditlens.functions import predicates as P
from auditlens.operators import access, accounts, exports, joins, logins, network, ordering
from auditlens.session import checkpointed

# Risk grade of each detection rule in the evidence table.
RULE_RISK = {
    "failed_login_burst": "high",
    "off_hours_login": "low",
    "weekend_activity": "low",
    "leaver_activity": "high",
    "large_export": "high",
    "rapid_ip_change": "medium",
    "service_misuse": "medium",
    "external_watchlist": "high",
    "no_ticket": "medium",
    "db_without_auth": "medium",
    "dormant_spike": "medium",
    "recurring_export": "high",
}
LARGE_EXPORT_ROWS = 1000


def _flagged_days(ev: DataFrame, wanted: set[str]) -> DataFrame:
    """Account-days that rules on whole days flag: ``user_id, _day, _without_auth, _spike, _hours``.

    ``_hours`` lists the hours whose exports belong to a recurring run.
    """
    none = {"_without_auth": F.lit(False), "_spike": F.lit(False), "_hour": F.lit(None).cast("int")}
    parts = []
    if wanted & {"db_without_auth", "dormant_spike"}:
        days = access.flagged_days(ev)
        parts.append(days.select("user_id", F.col("day").alias("_day"), F.col("without_auth").alias("_without_auth"),
                                 F.col("spike").alias("_spike"), none["_hour"].alias("_hour")))
    if "recurring_export" in wanted:
        parts.append(exports.export_runs(ev).select(
            "user_id", F.explode(F.sequence("first_day", "last_day")).alias("_day"), none["_without_auth"].alias("_without_auth"),
            none["_spike"].alias("_spike"), F.col("hour_utc").cast("int").alias("_hour")))
    return (reduce(DataFrame.unionByName, parts).groupBy("user_id", "_day")
            .agg(F.bool_or("_without_auth").alias("_without_auth"), F.bool_or("_spike").alias("_spike"),
                 F.collect_set("_hour").alias("_hours")))


def findings(ev: DataFrame, watchlist: DataFrame, rules=None) -> DataFrame:
    """One row per detection rule and flagged event, with the rule's risk grade.

    Group-level rules contribute the events of their flagged groups: the
    database events of each user-day without login, all events of each spike
    day, and the exports of each recurring run's hour and days. The flagged
    user-days are computed once and stored. All rules but bursts and address
    changes then label the events in a single scan, to which the flagged days
    and the watchlist are broadcast when their counts are proven small; beyond
    the bound they meet in shuffle joins. ``rules`` limits the table to some
    rules (default: all of ``RULE_RISK``).
    """
    wanted = set(RULE_RISK) if rules is None else set(rules)
    unknown = wanted - set(RULE_RISK)
    if unknown:
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    has_export = jsonvals.has_key(exports.ROWS_EXPORTED)
    labels = {
        "off_hours_login": (F.col("action") == "LOGIN") & P.off_hours(),
        "weekend_activity": P.weekend() & P.human_account(),
        "leaver_activity": P.leaver_account(),
        "large_export": has_export & (jsonvals.whole_number(exports.ROWS_EXPORTED) > LARGE_EXPORT_ROWS),
        "service_misuse": accounts.misuse_condition(),
        "no_ticket": exports.privileged_without_ticket_condition(),
        "external_watchlist": F.col("_listed"),
        "db_without_auth": F.col("_without_auth") & (F.col("source_type") == access.DATABASE),
        "dormant_spike": F.col("_spike"),
        "recurring_export": F.array_contains("_hours", F.col("hour_utc").cast("int")) & has_export,
    }
    labels = {rule: cond for rule, cond in labels.items() if rule in wanted}
    columns = ["rule", "event_id", "user_id", "timestamp_utc"]
    parts = []
    if labels:
        events = ev
        if "external_watchlist" in wanted:
            listed = checkpointed(network.listed_keys(watchlist)).withColumn("_listed", F.lit(True))
            events = events.withColumn("_ip_key", network.listed_key()).join(joins.bounded_broadcast(listed), "_ip_key", "left")
        if wanted & {"db_without_auth", "dormant_spike", "recurring_export"}:
            days = joins.bounded_broadcast(checkpointed(_flagged_days(ev, wanted)))
            events = events.withColumn("_day", timecols.utc_date("timestamp_utc")).join(days, ["user_id", "_day"], "left")
        met = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in labels.items()])
        parts.append(events.select("event_id", "user_id", "timestamp_utc", F.explode(F.array_compact(met)).alias("rule")))
    if "failed_login_burst" in wanted:
        parts.append(logins.failed_login_bursts(ev, keep=("user_id",)).withColumn("rule", F.lit("failed_login_burst")))
    if "rapid_ip_change" in wanted:
        event = lambda n: F.struct(F.col(f"event_id{n}").alias("event_id"), F.col(f"t{n}").alias("timestamp_utc"))
        parts.append(network.rapid_ip_changes(ev).select("user_id", F.explode(F.array(event(1), event(2))).alias("e"))
                     .select(F.lit("rapid_ip_change").alias("rule"), "user_id", "e.*").dropDuplicates(["event_id"]))
    if not parts:
        return ev.sparkSession.createDataFrame(
            [], "rule string, risk string, event_id string, user_id string, timestamp_utc timestamp")
    risk = F.element_at(F.create_map(*[F.lit(x) for kv in RULE_RISK.items() for x in kv]), F.col("rule"))
    return (reduce(DataFrame.unionByName, [p.select(*columns) for p in parts])
            .select("rule", risk.alias("risk"), "event_id", "user_id", "timestamp_utc"))


def persons_of_interest(found: DataFrame, min_rules: int = 2) -> DataFrame:
    """Accounts flagged by at least ``min_rules`` distinct rules, with the rules and evidence size.

    One aggregation per account: the rule set is bounded by the number of
    rules, and distinct events are counted exactly.
    """
    agg = found.groupBy("user_id").agg(F.sort_array(F.collect_set("rule")).alias("rules"),
                                       F.countDistinct("event_id").alias("n_events"))
    return (agg.withColumn("n_rules", F.size("rules").cast("long")).where(F.col("n_rules") >= min_rules)
            .select("user_id", "rules", "n_rules", "n_events").orderBy(F.desc("n_rules"), "user_id"))


def timeline(ev: DataFrame, start=dt.datetime(2026, 3, 12, 10, 0, tzinfo=dt.timezone.utc),
             end=dt.datetime(2026, 3, 12, 11, 0, tzinfo=dt.timezone.utc), user_id: str | None = None,
             bucket_s: int = 60) -> DataFrame:
    """Events in ``[start, end)``, optionally of one account, numbered in time order (ties by id).

    The numbering never gathers the window in one task: rows are numbered
    within fixed time buckets, and each bucket's offset is the running total of
    the per-bucket counts, a table whose size is bounded by the window length.
    """
    cond = (F.col("timestamp_utc") >= F.lit(start)) & (F.col("timestamp_utc") < F.lit(end))
    if user_id is not None:
        cond = cond & (F.col("user_id") == user_id)
    cols = ["event_id", "timestamp_utc", "user_id", "user_ip", "source_system", "action", "resource", "result"]
    picked = ev.where(cond).select(*cols).withColumn(
        "_bucket", F.floor(F.unix_micros("timestamp_utc") / F.lit(bucket_s * timecols.MICROS_PER_SECOND)))
    return ordering.number_rows(picked, "_bucket", ["timestamp_utc", "event_id"], "seq").select("seq", *cols)


TIMELINE_SQL = """
SELECT row_number() OVER (ORDER BY timestamp_utc, event_id) AS seq, event_id, timestamp_utc, user_id, user_ip,
       source_system, action, resource, result
FROM audit_events
WHERE timestamp_utc >= TIMESTAMPTZ '2026-03-12 10:00:00+00' AND timestamp_utc < TIMESTAMPTZ '2026-03-12 11:00:00+00'
"""


def crosstab(ev: DataFrame, rows: str = "user_id", cols: str = "source_system", values: list | None = None) -> DataFrame:
    """Event counts of ``rows`` against ``cols``, one column per value, zeros filled.

    Pass ``values`` when known; otherwise the distinct values are found first.
    """
    counted = ev.groupBy(rows, cols).agg(F.count(F.lit(1)).alias("_n"))
    pivoted = counted.groupBy(rows).pivot(cols, values).agg(F.sum("_n"))
    value_cols = [c for c in pivoted.columns if c != rows]
    return pivoted.select(rows, *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(c) for c in value_cols])


def user_result_crosstab(ev: DataFrame) -> DataFrame:
    """Per account: SUCCESS, FAILURE and ERROR counts, and all other results together."""
    agg = ev.groupBy("user_id").agg(
        F.count_if(F.col("result") == "SUCCESS").alias("SUCCESS"),
        F.count_if(F.col("result") == "FAILURE").alias("FAILURE"),
        F.count_if(F.col("result") == "ERROR").alias("ERROR"),
        F.count(F.lit(1)).alias("_all"))
    return agg.select("user_id", "SUCCESS", "FAILURE", "ERROR",
                      (F.col("_all") - F.col("SUCCESS") - F.col("FAILURE") - F.col("ERROR")).alias("other_results"))


USER_RESULT_CROSSTAB_SQL = """
SELECT user_id, count(*) FILTER (WHERE result = 'SUCCESS') AS "SUCCESS",
       count(*) FILTER (WHERE result = 'FAILURE') AS "FAILURE", count(*) FILTER (WHERE result = 'ERROR') AS "ERROR",
       count(*) FILTER (WHERE result IS NULL OR result NOT IN ('SUCCESS', 'FAILURE', 'ERROR')) AS other_results
FROM audit_events GROUP BY user_id
"""


def anomaly_counters(ev: DataFrame, as_of=None) -> DataFrame:
    """One row: active leaver accounts, FAILURE percent in the last 24 h, audit_log deletes, large exports.

    ``as_of`` defaults to the latest event time, found by a scalar subquery.
    """
    as_of_col = F.lit(as_of) if as_of is not None else ev.agg(F.max("timestamp_utc")).scalar()
    recent = ((F.col("timestamp_utc") > as_of_col - F.expr("INTERVAL 24 HOURS"))
              & (F.col("timestamp_utc") <= as_of_col))
    large = jsonvals.has_key(exports.ROWS_EXPORTED) & (jsonvals.whole_number(exports.ROWS_EXPORTED) > LARGE_EXPORT_ROWS)
    agg = ev.agg(
        F.countDistinct(F.when(P.leaver_account(), F.col("user_id"))).alias("active_leavers"),
        F.count_if(recent).alias("_recent"),
        F.count_if(recent & (F.col("result") == "FAILURE")).alias("_recent_fail"),
        F.count_if((F.col("action") == "DELETE") & (F.col("resource") == "audit_log")).alias("audit_log_deletes"),
        F.count_if(F.coalesce(large, F.lit(False))).alias("large_exports"))
    return agg.select("active_leavers", numeric.percent("_recent_fail", "_recent").alias("failure_pct_24h"),
                      "audit_log_deletes", "large_exports")


ANOMALY_COUNTERS_SQL = """
WITH m AS (SELECT max(timestamp_utc) AS as_of FROM audit_events)
SELECT count(DISTINCT user_id) FILTER (WHERE ends_with(user_id, '_old') OR ends_with(user_id, '_ex')) AS active_leavers,
       ((20000 * count(*) FILTER (WHERE timestamp_utc > as_of - INTERVAL 24 HOUR AND timestamp_utc <= as_of AND result = 'FAILURE')
         + count(*) FILTER (WHERE timestamp_utc > as_of - INTERVAL 24 HOUR AND timestamp_utc <= as_of))
        // nullif(2 * count(*) FILTER (WHERE timestamp_utc > as_of - INTERVAL 24 HOUR AND timestamp_utc <= as_of), 0)) / 100.0
         AS failure_pct_24h,
       count(*) FILTER (WHERE action = 'DELETE' AND resource = 'audit_log') AS audit_log_deletes,
       count(*) FILTER (WHERE json_valid(details) AND json_type(details) = 'OBJECT'
                        AND CAST(json_extract_string(details, '$.rows_exported') AS BIGINT) > 1000) AS large_exports
FROM audit_events, m
"""


def default_conditions(ip: str = "203.0.113.13") -> dict:
    """The standard counters: overall failures, service-account rows, failures from one address."""
    return {
        "failure": F.col("result") == "FAILURE",
        "service_account": P.service_account(),
        "failures_from_ip": (F.col("result") == "FAILURE") & (F.col("user_ip") == ip),
    }


def count_matching(ev: DataFrame, ip: str = "203.0.113.13", conditions: dict | None = None) -> DataFrame:
    """Total, matching count and percent of all events for each named condition, in one pass."""
    conditions = conditions or default_conditions(ip)
    agg = ev.agg(F.count(F.lit(1)).alias("total"),
                 *[F.count_if(F.coalesce(c, F.lit(False))).alias(f"_c{i}") for i, c in enumerate(conditions.values())])
    long = agg.select("total", F.explode(F.array(
        *[F.struct(F.lit(name).alias("condition"), F.col(f"_c{i}").alias("matching"))
          for i, name in enumerate(conditions)])).alias("c"))
    return long.select(F.col("c.condition").alias("condition"), "total", F.col("c.matching").alias("matching"),
                       numeric.percent("c.matching", "total").alias("percent"))


def flag_events(ev: DataFrame) -> DataFrame:
    """Every event with failure, off-hours and repeated-address flags.

    An address is repeated unless it was seen once, so the counts keep the one
    event of every such address, and events are matched by id. Ids are unique:
    an address that dominates the table never gathers in one task.
    """
    single = (ev.where(F.col("user_ip").isNotNull()).groupBy("user_ip")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("event_id").alias("event_id"))
              .where(F.col("_n") == 1).select("event_id", F.lit(True).alias("_once")))
    joined = ev.select("event_id", "result", "hour_utc", "user_ip").join(single, "event_id", "left")
    return joined.select("event_id", F.coalesce(F.col("result") == "FAILURE", F.lit(False)).alias("is_failure"),
                         F.coalesce(P.off_hours(), F.lit(False)).alias("is_off_hours"),
                         (F.col("user_ip").isNotNull() & F.col("_once").isNull()).alias("is_repeated_ip"))


FLAG_EVENTS_SQL = """
WITH c AS (SELECT user_ip, count(*) AS n FROM audit_events WHERE user_ip IS NOT NULL GROUP BY user_ip)
SELECT e.event_id, coalesce(e.result = 'FAILURE', false) AS is_failure,
       coalesce(e.hour_utc < 6 OR e.hour_utc > 18, false) AS is_off_hours, coalesce(c.n >= 2, false) AS is_repeated_ip
FROM audit_events e LEFT JOIN c ON e.user_ip = c.user_ip
"""

FILTERABLE_COLUMNS = ("source_system", "source_type", "user_id", "user_ip", "action", "resource", "result")


def filter_events(ev: DataFrame, **equals) -> DataFrame:
    """Drill-down: events whose named fields equal the given values exactly (default: all DELETE events)."""
    if not equals:
        equals = {"action": "DELETE"}
    cond = F.lit(True)
    for name, value in equals.items():
        if name not in FILTERABLE_COLUMNS:
            raise ValueError(f"cannot filter on {name!r}; allowed: {', '.join(FILTERABLE_COLUMNS)}")
        cond = cond & F.coalesce(F.col(name) == F.lit(value), F.lit(False))
    return ev.where(cond).select("event_id", "timestamp_utc", "user_id", "source_system", "action", "resource", "result")


FILTER_EVENTS_SQL = """
SELECT event_id, timestamp_utc, user_id, source_system, action, resource, result FROM audit_events
WHERE action = 'DELETE'
"""
