"""The daily activity summary behind the dashboards, kept current as events are loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions import timecols
from auditlens.operators import ingest

KEY = ["day", "source_system", "user_id"]
SCHEMA = ("source_system string, user_id string, events long, failures long, off_hours long, addresses long, "
          "first_event timestamp, last_event timestamp, day date")


def daily_summary(ev: DataFrame) -> DataFrame:
    """Events, failures, events outside business hours, addresses and first and last time per day, system and account."""
    off_hours = (F.col("hour_utc") < 6) | (F.col("hour_utc") > 18)
    per_address = ev.groupBy(timecols.utc_date("timestamp_utc").alias("day"), "source_system", "user_id", "user_ip").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("result") == "FAILURE").alias("failures"),
        F.count_if(off_hours).alias("off_hours"), F.min("timestamp_utc").alias("first_event"), F.max("timestamp_utc").alias("last_event"))
    return per_address.groupBy(*KEY).agg(
        *[F.sum(c).alias(c) for c in ("events", "failures", "off_hours")], F.count("user_ip").alias("addresses"),
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"))


DAILY_SUMMARY_SQL = """
SELECT CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS day, source_system, user_id, count(*) AS events,
       count(*) FILTER (WHERE result = 'FAILURE') AS failures, count(*) FILTER (WHERE hour_utc < 6 OR hour_utc > 18) AS off_hours,
       count(DISTINCT user_ip) AS addresses, min(timestamp_utc) AS first_event, max(timestamp_utc) AS last_event
FROM audit_events GROUP BY ALL
"""


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary written at ``path``; days that a filter rules out are not read."""
    return spark.read.schema(SCHEMA).parquet(path).select(*KEY, "events", "failures", "off_hours", "addresses", "first_event", "last_event")


def outdated_days(ev: DataFrame, path: str) -> list[dt.date]:
    """The dates whose stored events are more than those the summary at ``path`` counts, in order.

    Events are only ever added, so equal counts mean that a date is up to date.
    This needs no note of what was loaded, so a stop between a load and its
    refresh leaves nothing out and counts nothing twice.
    """
    stored = ev.groupBy(timecols.utc_date("timestamp_utc").alias("day")).agg(F.count(F.lit(1)).alias("_stored"))
    if ingest.table_exists(ev.sparkSession, path):
        told = read_summary(ev.sparkSession, path).groupBy("day").agg(F.sum("events").alias("_told"))
        stored = stored.join(told, "day", "left").where(~F.col("_stored").eqNullSafe(F.col("_told")))
    return sorted(r.day for r in stored.select("day").collect())  # at most one per date


def on_days(days: list[dt.date]) -> Column:
    """Whether an event falls on one of the days; the range of times reaches the scan."""
    midnight = lambda day: F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    return (F.col("timestamp_utc").between(midnight(days[0]), midnight(days[-1] + dt.timedelta(days=1)))
            & timecols.utc_date("timestamp_utc").isin(days))


def refresh_summary(ev: DataFrame, path: str) -> list[dt.date]:
    """Bring the summary at ``path`` up to date with all stored events; returns the dates that were written.

    Only dates with new events are summed again, late events included, and
    each one's folder is replaced as a whole. The others stay as written.
    """
    days = outdated_days(ev, path)
    if days:
        (daily_summary(ev.where(on_days(days))).hint("rebalance", F.col("day"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return days
