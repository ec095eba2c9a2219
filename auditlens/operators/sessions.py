"""Account sessions: runs of activity separated by idle gaps, and how much of each falls off-hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import predicates as P
from auditlens.functions import timecols
from auditlens.operators import joins


def session_starts(ev: DataFrame, gap_s: int = 1800, bucket_s: int = 600) -> DataFrame:
    """Each event with ``session_start``: the time of the event that opened its session.

    An account's events are ordered by time, then id; a session opens at the
    first event and at every event more than ``gap_s`` after the previous one.
    Events with no account are left out.
    """
    return run_starts(ev, "user_id", gap_s * timecols.MICROS_PER_SECOND, bucket_s).withColumnRenamed("run_start", "session_start")


def run_starts(ev: DataFrame, key: str, gap_us: int, bucket_s: int = 600) -> DataFrame:
    """Each event with ``run_start``: runs of one ``key`` end where more than ``gap_us`` pass without an event.

    A monitoring account can be active without pause for its whole history, so
    nothing is ordered per key as a whole: one windowed pass over
    (key, time bucket) finds the starts inside each bucket, a
    small per-(key, bucket) table carries across buckets whether a
    bucket's first event opens a run and the latest start before it, and
    the two meet again on (key, bucket). Both branches read the same
    shuffle of the events. Events with a null key are left out.
    """
    step = F.lit(bucket_s * timecols.MICROS_PER_SECOND)
    gap = F.lit(gap_us)
    e = ev.withColumn("_bucket", F.floor(F.unix_micros("timestamp_utc") / step))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("timestamp_utc", "event_id")
    prev = F.lag("timestamp_utc").over(in_bucket)
    marked = (e.withColumn("_prev", prev)
              .withColumn("_internal", F.when(F.unix_micros("timestamp_utc") - F.unix_micros("_prev") > gap,
                                              F.col("timestamp_utc")))
              .withColumn("_latest", F.max("_internal").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    per_bucket = marked.groupBy(key, "_bucket").agg(F.min("timestamp_utc").alias("_first"),
                                                    F.max("timestamp_utc").alias("_last"),
                                                    F.max("_internal").alias("_last_internal"))
    prev_last = F.lag("_last").over(by_bucket)
    carry = (per_bucket
             .withColumn("_first_start", F.when(prev_last.isNull()
                                                | (F.unix_micros("_first") - F.unix_micros(prev_last) > gap),
                                                F.col("_first")))
             .withColumn("_bucket_start", F.greatest("_first_start", "_last_internal"))
             .withColumn("_earlier_start",
                         F.max("_bucket_start").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)))
             .select(key, "_bucket", "_first_start", "_earlier_start"))
    return (marked.join(carry, [key, "_bucket"])
            .withColumn("run_start", F.coalesce("_latest", "_first_start", "_earlier_start"))
            .drop("_bucket", "_prev", "_internal", "_latest", "_first_start", "_earlier_start"))


def account_sessions(ev: DataFrame, gap_s: int = 1800, bucket_s: int = 600) -> DataFrame:
    """One row per account session: start, end, length, events, distinct addresses and off-hours events.

    Answers whether sessions happen outside business hours: ``off_hours_events``
    counts the session's events before 06:00 or after 18:59:59 UTC.
    """
    cols = ev.select("user_id", "event_id", "timestamp_utc", "user_ip", "hour_utc")
    marked = session_starts(cols, gap_s, bucket_s)
    agg = marked.groupBy("user_id", "session_start").agg(
        F.max("timestamp_utc").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_ip").alias("distinct_ips"),
        F.count_if(P.off_hours()).alias("off_hours_events"))
    return agg.select("user_id", "session_start", "session_end",
                      timecols.seconds_between("session_end", "session_start").alias("duration_seconds"),
                      "events", "distinct_ips", "off_hours_events")


def off_hours_sessions_by_role(ev: DataFrame, directory: DataFrame, gap_s: int = 1800,
                               bucket_s: int = 600,
                               max_broadcast_rows: int = joins.DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Sessions with any off-hours event, with the account's directory category, department and role.

    An administrator working at night stands out next to service accounts
    doing their scheduled work. Accounts missing from the directory get the
    category ``unknown``; a name listed twice takes its least entry. The
    directory is broadcast only when its size has been checked.
    """
    night = account_sessions(ev, gap_s, bucket_s).where(F.col("off_hours_events") > 0)
    d = directory.groupBy("user_id").agg(F.min(F.struct("category", "department", "role")).alias("_d")).select(
        "user_id", "_d.category", "_d.department", "_d.role")
    joined = night.join(joins.bounded_broadcast(d, max_broadcast_rows), "user_id", "left")
    return joined.select("user_id", F.coalesce("category", F.lit("unknown")).alias("category"), "department",
                         "role", "session_start", "session_end", "duration_seconds", "events", "off_hours_events")
