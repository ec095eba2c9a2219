"""Profiling of the stored event table: volumes, time span, accounts, zones, details keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions import jsonvals, numeric, timecols


def events_by_source(ev: DataFrame) -> DataFrame:
    """Events per source system, busiest first."""
    return (ev.groupBy("source_system").agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.desc("events"), "source_system"))


EVENTS_BY_SOURCE_SQL = """
SELECT source_system, count(*) AS events FROM audit_events GROUP BY source_system
"""


def time_range(ev: DataFrame) -> DataFrame:
    """One row: first and last event time and the whole seconds between them."""
    agg = ev.agg(F.min("timestamp_utc").alias("first_event"), F.max("timestamp_utc").alias("last_event"))
    return agg.select("first_event", "last_event",
                      timecols.seconds_between("last_event", "first_event").alias("span_seconds"))


TIME_RANGE_SQL = """
SELECT min(timestamp_utc) AS first_event, max(timestamp_utc) AS last_event,
       CAST(trunc(epoch(max(timestamp_utc)) - epoch(min(timestamp_utc))) AS BIGINT) AS span_seconds
FROM audit_events
"""


def distinct_users(ev: DataFrame) -> DataFrame:
    """Exact number of distinct account names (case and spaces count)."""
    return ev.agg(F.countDistinct("user_id").alias("distinct_users"))


DISTINCT_USERS_SQL = "SELECT count(DISTINCT user_id) AS distinct_users FROM audit_events"


def failure_rate_by_source(ev: DataFrame) -> DataFrame:
    """Share of FAILURE results per system, in percent rounded exactly to 2 decimals."""
    agg = ev.groupBy("source_system").agg(F.count(F.lit(1)).alias("total"),
                                          F.count_if(F.col("result") == "FAILURE").alias("failures"))
    return (agg.withColumn("failure_pct", numeric.percent("failures", "total"))
            .orderBy(F.desc("failure_pct"), "source_system"))


FAILURE_RATE_BY_SOURCE_SQL = """
SELECT source_system, count(*) AS total, count(*) FILTER (WHERE result = 'FAILURE') AS failures,
       ((20000 * count(*) FILTER (WHERE result = 'FAILURE') + count(*)) // (2 * count(*))) / 100.0 AS failure_pct
FROM audit_events GROUP BY source_system
"""


def hour_weekday_heatmap(ev: DataFrame) -> DataFrame:
    """Events per UTC hour and ISO weekday; empty cells are absent."""
    return ev.groupBy("hour_utc", "dow_utc").agg(F.count(F.lit(1)).alias("events"))


HOUR_WEEKDAY_HEATMAP_SQL = """
SELECT hour_utc, dow_utc, count(*) AS events FROM audit_events GROUP BY hour_utc, dow_utc
"""


def user_hour_heatmap(ev: DataFrame) -> DataFrame:
    """Events per account and UTC hour of day: individual working patterns."""
    return ev.groupBy("user_id", "hour_utc").agg(F.count(F.lit(1)).alias("events"))


USER_HOUR_HEATMAP_SQL = """
SELECT user_id, hour_utc, count(*) AS events FROM audit_events GROUP BY user_id, hour_utc
"""


def timezone_census(ev: DataFrame) -> DataFrame:
    """Events per source system and timezone label, to see whether sources share a zone."""
    return ev.groupBy("source_system", "timezone").agg(F.count(F.lit(1)).alias("events"))


TIMEZONE_CENSUS_SQL = """
SELECT source_system, timezone, count(*) AS events FROM audit_events GROUP BY source_system, timezone
"""


def source_systems(ev: DataFrame) -> DataFrame:
    """Distinct source systems, sorted, for a system selector."""
    return ev.select("source_system").distinct().orderBy("source_system")


SOURCE_SYSTEMS_SQL = "SELECT DISTINCT source_system FROM audit_events"


def details_key_census(ev: DataFrame) -> DataFrame:
    """Which top-level keys occur in ``details``, how often, with which JSON types, over what time.

    Each event's details object is exploded into (key, value) members once;
    the aggregation is partial per task, so a popular key is never gathered in one place.
    """
    members = ev.select("timestamp_utc", F.explode(jsonvals.members("details")).alias("key_name", "value"))
    typed = members.select("key_name", "timestamp_utc", jsonvals.variant_json_type(F.col("value")).alias("json_type"))
    return typed.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.sort_array(F.collect_set("json_type")).alias("value_types"),
        F.min("timestamp_utc").alias("first_seen"),
        F.max("timestamp_utc").alias("last_seen"),
    )
