"""Datasets behind the audit dashboard, all computed for one scope.

A scope is a time range with both ends included and a list of source systems
(``None`` for every system; an empty list selects nothing). Apply
:func:`scope` once and derive each panel from its result. The log panel is the
exception: it reads the log streams and ignores the system list.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import ipaddr, jsonvals, timecols
from auditlens.functions import predicates as P
from auditlens.operators import exports, logins, logs as logsearch, network

MARCH_START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
APRIL_START = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

# Rows of the panels that show only the first ones.
TOP_USERS, TOP_MOVEMENTS = 15, 25


def scope(ev: DataFrame, start=MARCH_START, end=APRIL_START, systems=None) -> DataFrame:
    """Events with ``start <= timestamp_utc <= end`` from the selected systems.

    On a table partitioned by ``event_date`` (as the library writes it) the
    matching date range is added too, so whole date folders are pruned;
    Spark cannot infer that predicate from the timestamp on its own.
    """
    cond = F.col("timestamp_utc").between(F.lit(start), F.lit(end))
    if "event_date" in ev.columns:
        first_day = F.to_date(F.lit(start.astimezone(dt.timezone.utc).date().isoformat()))
        last_day = F.to_date(F.lit(end.astimezone(dt.timezone.utc).date().isoformat()))
        cond = cond & F.col("event_date").between(first_day, last_day)
    if systems is not None:
        systems = list(systems)
        cond = cond & (F.col("source_system").isin(*systems) if systems else F.lit(False))
    return ev.where(cond)


def scoped_events(ev: DataFrame, start=MARCH_START, end=APRIL_START, systems=None) -> DataFrame:
    return scope(ev, start, end, systems)


SCOPED_EVENTS_SQL = """
SELECT * FROM audit_events
WHERE timestamp_utc BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""


def source_share(scoped: DataFrame) -> DataFrame:
    """Pie: events per system with its unrounded share of the scope in percent."""
    counts = scoped.groupBy(F.col("source_system").alias("metric")).agg(F.count(F.lit(1)).alias("value"))
    total = F.sum("value").over(Window.partitionBy())
    return counts.select("metric", "value", (F.col("value") * F.lit(100.0) / total).alias("percent")).orderBy(
        F.desc("value"), "metric")


SOURCE_SHARE_SQL = """
WITH s AS (SELECT source_system AS metric, count(*) AS value FROM audit_events
           WHERE timestamp_utc BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
           GROUP BY 1)
SELECT metric, value, value * 100.0 / sum(value) OVER () AS percent FROM s
"""


def hourly_volume(scoped: DataFrame) -> DataFrame:
    """Time series: events per UTC hour (bucket start) and system, no gap filling."""
    return (scoped.groupBy(timecols.floor_to_seconds("timestamp_utc", 3600).alias("time"),
                           F.col("source_system").alias("metric"))
            .agg(F.count(F.lit(1)).alias("value")).orderBy("time", "metric"))


HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', timestamp_utc AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS time, source_system AS metric,
       count(*) AS value
FROM audit_events
WHERE timestamp_utc BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY 1, 2
"""


def result_breakdown(scoped: DataFrame) -> DataFrame:
    """One row of SUCCESS, FAILURE and ERROR counts; zeros on an empty scope."""
    return scoped.agg(*[F.count_if(F.col("result") == r).alias(r) for r in ("SUCCESS", "FAILURE", "ERROR")])


RESULT_BREAKDOWN_SQL = """
SELECT count(*) FILTER (WHERE result = 'SUCCESS') AS "SUCCESS", count(*) FILTER (WHERE result = 'FAILURE') AS "FAILURE",
       count(*) FILTER (WHERE result = 'ERROR') AS "ERROR"
FROM audit_events
WHERE timestamp_utc BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""


def top_users(scoped: DataFrame, limit: int = TOP_USERS) -> DataFrame:
    """The busiest accounts in scope; ties by account name."""
    return (scoped.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.desc("events"), "user_id").limit(limit))


TOP_USERS_SQL = """
SELECT user_id, count(*) AS events FROM audit_events
WHERE timestamp_utc BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY user_id ORDER BY events DESC, user_id LIMIT 15
"""


def _off_hours_login() -> Column:
    return (F.col("action") == "LOGIN") & P.off_hours()


def off_hours_panel(scoped: DataFrame) -> DataFrame:
    """Login attempts outside business hours, any result."""
    return (scoped.where(_off_hours_login())
            .select("event_id", "timestamp_utc", "user_id", "user_ip", "source_system", "action", "result"))


OFF_HOURS_PANEL_SQL = """
SELECT event_id, timestamp_utc, user_id, user_ip, source_system, action, result FROM audit_events
WHERE timestamp_utc BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND action = 'LOGIN' AND (hour_utc < 6 OR hour_utc > 18)
"""


def _moves_rows() -> Column:
    return jsonvals.has_key(exports.ROWS_EXPORTED) | jsonvals.has_key(exports.ROWS_AFFECTED)


def top_data_movements(scoped: DataFrame, limit: int = TOP_MOVEMENTS) -> DataFrame:
    """Largest exports or row-changing operations: ``rows_exported``, else ``rows_affected``."""
    rows = F.coalesce(jsonvals.whole_number(exports.ROWS_EXPORTED), jsonvals.whole_number(exports.ROWS_AFFECTED))
    return (scoped.where(_moves_rows()).withColumn("rows", rows)
            .orderBy(F.desc_nulls_last("rows"), "event_id").limit(limit)
            .select("event_id", "timestamp_utc", "user_id", "source_system", "action", "resource", "rows"))


TOP_DATA_MOVEMENTS_SQL = """
SELECT event_id, timestamp_utc, user_id, source_system, action, resource,
       coalesce(CAST(json_extract_string(details, '$.rows_exported') AS BIGINT),
                CAST(json_extract_string(details, '$.rows_affected') AS BIGINT)) AS rows
FROM audit_events
WHERE timestamp_utc BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND json_valid(details) AND json_type(details) = 'OBJECT'
  AND (list_contains(json_keys(details), 'rows_exported') OR list_contains(json_keys(details), 'rows_affected'))
ORDER BY rows DESC NULLS LAST, event_id LIMIT 25
"""


def external_ip_panel(scoped: DataFrame, internal_networks=ipaddr.DEFAULT_INTERNAL_NETWORKS) -> DataFrame:
    """Events from external addresses in scope."""
    return network.external_ip_events(scoped, internal_networks).drop("resource")


EXTERNAL_IP_PANEL_SQL = """
SELECT event_id, timestamp_utc, user_id, user_ip, source_system, action, result FROM audit_events
WHERE timestamp_utc BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND user_ip IS NOT NULL
  AND NOT coalesce(regexp_full_match(user_ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
                   AND (starts_with(user_ip, '10.') OR starts_with(user_ip, '192.168.')), false)
"""


def failed_login_panel(scoped: DataFrame) -> DataFrame:
    """Failed logins per source address in scope, every group, null addresses as one row."""
    return (scoped.where(P.failed_login()).groupBy("user_ip").agg(
        F.count(F.lit(1)).alias("failed_logins"), F.countDistinct("user_id").alias("distinct_users"),
        F.min("timestamp_utc").alias("first_seen"), F.max("timestamp_utc").alias("last_seen"))
        .orderBy(F.desc("failed_logins"), F.asc_nulls_last("user_ip")))


FAILED_LOGIN_PANEL_SQL = """
SELECT user_ip, count(*) AS failed_logins, count(DISTINCT user_id) AS distinct_users,
       min(timestamp_utc) AS first_seen, max(timestamp_utc) AS last_seen
FROM audit_events
WHERE timestamp_utc BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND action = 'LOGIN' AND result = 'FAILURE'
GROUP BY user_ip
"""


def panels(ev: DataFrame, logs: DataFrame, start=MARCH_START, end=APRIL_START, systems=None,
           job: str = logsearch.DEFAULT_JOB) -> dict[str, DataFrame]:
    """Every dashboard dataset for one scope, by panel name."""
    scoped = scope(ev, start, end, systems)
    return {
        "source_share": source_share(scoped),
        "hourly_volume": hourly_volume(scoped),
        "result_breakdown": result_breakdown(scoped),
        "top_users": top_users(scoped),
        "off_hours_panel": off_hours_panel(scoped),
        "top_data_movements": top_data_movements(scoped),
        "external_ip_panel": external_ip_panel(scoped),
        "failed_login_panel": failed_login_panel(scoped),
        "latest_logs": logsearch.latest_logs(logs, job, start, end),
    }


def dashboard_snapshot(ev: DataFrame, logs: DataFrame, start=MARCH_START, end=APRIL_START, systems=None) -> DataFrame:
    """Row counts of every dashboard dataset for one scope, as one small DataFrame.

    The events are read once: each names the groups and rows that it adds to
    the panels, and those are counted together.
    """
    system, one = F.col("source_system"), F.lit(1).cast("long")
    hour = timecols.floor_to_seconds("timestamp_utc", 3600).cast("string")
    address = F.coalesce(F.concat(F.lit("="), "user_ip"), F.lit(""))  # a null address is a group of its own
    # Panel, condition, what it groups by (none: a row per event), and its most rows.
    kinds = [("source_share", F.lit(True), system, None), ("hourly_volume", F.lit(True), F.concat(hour, system), None),
             ("top_users", F.lit(True), F.col("user_id"), TOP_USERS), ("off_hours_panel", _off_hours_login(), None, None),
             ("top_data_movements", _moves_rows(), None, TOP_MOVEMENTS), ("external_ip_panel", ipaddr.is_external(), None, None),
             ("failed_login_panel", P.failed_login(), address, None)]
    adds = F.array_compact(F.array(*[
        F.when(condition, F.struct(F.lit(name).alias("dataset"), F.lit(None).cast("string").alias("key") if key is None else key.alias("key")))
        for name, condition, key, _ in kinds]))
    groups = scope(ev, start, end, systems).select(F.inline(adds)).groupBy("dataset", "key").agg(F.count(F.lit(1)).alias("events"))
    by_event = F.col("dataset").isin([name for name, _, key, _ in kinds if key is None])
    counted = groups.groupBy("dataset").agg(F.sum(F.when(by_event, F.col("events")).otherwise(one)).alias("n"))
    names = ev.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("dataset"), F.lit(most).cast("long").alias("most")) for name, _, _, most in kinds])))
    rows = names.join(counted, "dataset", "left").select("dataset", F.least(F.coalesce("n", F.lit(0).cast("long")), "most").alias("rows"))
    shown = logsearch.latest_logs(logs, start=start, end=end).agg(F.lit("latest_logs").alias("dataset"), F.count(F.lit(1)).alias("rows"))
    results = ev.sparkSession.range(1).select(F.lit("result_breakdown").alias("dataset"), one.alias("rows"))  # always one row
    return rows.unionByName(results).unionByName(shown)


def refresh_dashboard(ev: DataFrame, logs: DataFrame, out_dir: str, start=MARCH_START, end=APRIL_START,
                      systems=None) -> dict[str, str]:
    """Write every dataset for one scope below ``out_dir`` (one Parquet folder per panel, replaced).

    The scoped events are checkpointed once to the shared checkpoint folder,
    so the event table is scanned once rather than once per panel.
    """
    from auditlens.session import checkpoint_root

    checkpoint_root(ev.sparkSession)
    needed = ["event_id", "timestamp_utc", "source_system", "user_id", "user_ip", "action", "resource", "result",
              "details", "hour_utc"]
    scoped = scope(ev, start, end, systems).select(*needed).checkpoint()
    datasets = panels(scoped, logs, start, end, None)
    written = {}
    for name, df in datasets.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        written[name] = path
    return written
