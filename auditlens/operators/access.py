"""Access without authentication, and dormant accounts that suddenly wake up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import numeric, timecols
from auditlens.functions import predicates as P
from auditlens.operators import joins
from auditlens.session import checkpointed

DATABASE = "database"


def db_without_auth(ev: DataFrame) -> DataFrame:
    """Account-days with database events and no successful login by that account on the UTC day.

    One conditional aggregation per (account, day) replaces the anti-join, so
    the table is scanned once; a login at any time that day clears the day.
    """
    day = timecols.utc_date("timestamp_utc")
    relevant = ev.where((F.col("source_type") == DATABASE) | P.successful_login())
    agg = relevant.groupBy("user_id", day.alias("day")).agg(
        F.count_if(F.col("source_type") == DATABASE).alias("db_events_that_day"),
        F.bool_or(P.successful_login()).alias("_authed"))
    return (agg.where((F.col("db_events_that_day") > 0) & ~F.col("_authed"))
            .select("user_id", "day", "db_events_that_day")
            .orderBy(F.desc("db_events_that_day"), "user_id", "day"))


DB_WITHOUT_AUTH_SQL = """
WITH db AS (SELECT user_id, CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS db_events_that_day
            FROM audit_events WHERE source_type = 'database' GROUP BY 1, 2),
     auth AS (SELECT DISTINCT user_id, CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS day FROM audit_events
              WHERE source_type = 'authentication' AND action = 'LOGIN' AND result = 'SUCCESS')
SELECT db.user_id, db.day, db.db_events_that_day FROM db LEFT JOIN auth USING (user_id, day)
WHERE auth.user_id IS NULL
"""


def login_days(ev: DataFrame) -> DataFrame:
    """Distinct (account, UTC day) pairs with a successful login."""
    return ev.where(P.successful_login()).select("user_id", timecols.utc_date("timestamp_utc").alias("_day")).distinct()


def deletes_without_auth(ev: DataFrame) -> DataFrame:
    """Database DELETE events of accounts with no successful login on that UTC day."""
    deletes = (ev.where((F.col("source_type") == DATABASE) & (F.col("action") == "DELETE"))
               .withColumn("_day", timecols.utc_date("timestamp_utc")))
    return (deletes.join(login_days(ev), ["user_id", "_day"], "left_anti")
            .select("event_id", "timestamp_utc", "user_id", "resource", "result"))


DELETES_WITHOUT_AUTH_SQL = """
SELECT e.event_id, e.timestamp_utc, e.user_id, e.resource, e.result FROM audit_events e
WHERE e.source_type = 'database' AND e.action = 'DELETE' AND NOT EXISTS (
  SELECT 1 FROM audit_events a WHERE a.user_id = e.user_id AND a.source_type = 'authentication'
    AND a.action = 'LOGIN' AND a.result = 'SUCCESS'
    AND CAST(a.timestamp_utc AT TIME ZONE 'UTC' AS DATE) = CAST(e.timestamp_utc AT TIME ZONE 'UTC' AS DATE))
"""


def db_without_recent_auth(ev: DataFrame, lookback_s: int = 7200, bucket_s: int = 600) -> DataFrame:
    """Database events with no successful login by the account in ``[t - lookback_s, t]``, with the last login.

    An as-of lookup computed in two levels so that a very active account does
    not land in one task: within each (account, time bucket) a running maximum
    over logins and database events gives the latest login so far in the
    bucket; the latest login of all earlier buckets comes from a running
    maximum over the small per-(account, bucket) login table.
    """
    bucket = F.floor(F.unix_micros("timestamp_utc") / F.lit(bucket_s * timecols.MICROS_PER_SECOND))
    database = F.col("source_type") == DATABASE
    login = P.successful_login() & F.col("user_id").isNotNull()
    both = ev.where(database | login).select("event_id", "user_id", "timestamp_utc", "action", "resource", database.alias("_db"),
                                             F.when(login, F.col("timestamp_utc")).alias("_login"), bucket.alias("_bucket"))
    w = (Window.partitionBy("user_id", "_bucket").orderBy(F.unix_micros("timestamp_utc"))
         .rangeBetween(Window.unboundedPreceding, 0))
    in_bucket = both.withColumn("_last_in_bucket", F.max("_login").over(w))
    wb = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (both.groupBy("user_id", "_bucket").agg(F.max("_login").alias("_bucket_max"))
               .select("user_id", "_bucket", F.max("_bucket_max").over(wb).alias("_earlier_max")))
    rows = in_bucket.where("_db").join(earlier, ["user_id", "_bucket"], "left")
    last_login = F.greatest("_last_in_bucket", "_earlier_max")
    limit = F.unix_micros("timestamp_utc") - F.lit(lookback_s * timecols.MICROS_PER_SECOND)
    return (rows.withColumn("last_login", last_login)
            .where(F.col("last_login").isNull() | (F.unix_micros("last_login") < limit))
            .select("event_id", "timestamp_utc", "user_id", "action", "resource", "last_login"))


DB_WITHOUT_RECENT_AUTH_SQL = """
WITH db AS (SELECT event_id, timestamp_utc, user_id, action, resource FROM audit_events WHERE source_type = 'database'),
l AS (SELECT user_id, timestamp_utc AS lt FROM audit_events
      WHERE source_type = 'authentication' AND action = 'LOGIN' AND result = 'SUCCESS'),
j AS (SELECT db.*, (SELECT max(lt) FROM l WHERE l.user_id = db.user_id AND l.lt <= db.timestamp_utc) AS last_login FROM db)
SELECT event_id, timestamp_utc, user_id, action, resource, last_login FROM j
WHERE last_login IS NULL OR last_login < timestamp_utc - INTERVAL 7200 SECOND
"""


def daily_counts(ev: DataFrame) -> DataFrame:
    """Events per account and UTC day; only active days exist."""
    return ev.groupBy("user_id", timecols.utc_date("timestamp_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("events"))


def _with_baseline(daily: DataFrame, lookback: int) -> DataFrame:
    """``daily`` with number and total of the account's previous ``lookback`` active days in ``_n`` and ``_sum``."""
    w = Window.partitionBy("user_id").orderBy("day").rowsBetween(-lookback, -1)
    return (daily.withColumn("_n", F.count(F.lit(1)).over(w))
            .withColumn("_sum", F.coalesce(F.sum("events").over(w), F.lit(0)).cast("long")))


def _spike(factor: int) -> Column:
    return (F.col("_n") > 0) & (F.col("events") * F.col("_n") > F.lit(factor) * F.col("_sum"))


def flagged_days(ev: DataFrame, lookback: int = 7, factor: int = 5) -> DataFrame:
    """Account-days that ``db_without_auth`` or ``dormant_then_active`` reports: ``user_id, day, without_auth, spike``.

    Both tests read one aggregation of the events.
    """
    daily = ev.groupBy("user_id", timecols.utc_date("timestamp_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("source_type") == DATABASE).alias("_db"),
        F.count_if(P.successful_login()).alias("_logins"))
    return (_with_baseline(daily, lookback)
            .select("user_id", "day", ((F.col("_db") > 0) & (F.col("_logins") == 0)).alias("without_auth"),
                    _spike(factor).alias("spike"))
            .where("without_auth or spike"))


def dormant_then_active(ev: DataFrame, lookback: int = 7, factor: int = 5) -> DataFrame:
    """Days on which an account had more than ``factor`` times the mean of its previous ``lookback`` active days.

    The test is exact in integers, ``events * n > factor * sum``; a first active
    day never qualifies. The window runs over the per-day table, not raw events.
    """
    spikes = _with_baseline(daily_counts(ev), lookback).where(_spike(factor))
    return (spikes.select("user_id", "day", "events",
                          numeric.rounded_ratio("_sum", "_n").alias("baseline_7d"),
                          numeric.rounded_ratio(F.col("events") * F.col("_n"), F.col("_sum")).alias("spike_ratio"))
            .orderBy(F.desc("spike_ratio"), "user_id", "day"))


DORMANT_THEN_ACTIVE_SQL = """
WITH d AS (SELECT user_id, CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events
           FROM audit_events GROUP BY 1, 2),
w AS (SELECT *, count(*) OVER x AS n, sum(events) OVER x AS s FROM d
      WINDOW x AS (PARTITION BY user_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT user_id, day, events,
       ((200 * s + n) // (2 * n)) / 100.0 AS baseline_7d,
       ((200 * events * n + s) // (2 * s)) / 100.0 AS spike_ratio
FROM w WHERE n > 0 AND events * n > 5 * s
"""


def new_address_after_absence(ev: DataFrame, min_absence_days: int = 14,
                              max_broadcast_rows: int = joins.DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Events of an account, on its first UTC day back after an absence, from an address it never used before.

    A return day is an active day at least ``min_absence_days`` after the
    account's previous active day (``days_absent``). An event is from a new
    address when no earlier event of the account (strictly earlier timestamp)
    came from it; events with no address or account are left out. A dormant
    account that comes back from an unfamiliar place is a classic sign of a
    taken-over account.

    The events are reduced twice with partial aggregations - to active days
    per account and to the first use of each (account, address) pair - and
    the few first uses that fall on return days are stored and broadcast, after
    a row count proves them small, to pick the matching events where they are read.
    """
    acct = ev.where(F.col("user_id").isNotNull())
    days = acct.select("user_id", timecols.utc_date("timestamp_utc").alias("day")).distinct()
    prev_day = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    back = (days.withColumn("days_absent", F.datediff("day", prev_day))
            .where(F.col("days_absent") >= min_absence_days))
    first_use = (acct.where(F.col("user_ip").isNotNull())
                 .groupBy("user_id", "user_ip").agg(F.min("timestamp_utc").alias("timestamp_utc"))
                 .withColumn("day", timecols.utc_date("timestamp_utc")))
    hits = checkpointed(first_use.join(back, ["user_id", "day"]).select("user_id", "user_ip", "timestamp_utc", "days_absent"))
    matched = acct.join(joins.bounded_broadcast(hits, max_broadcast_rows), ["user_id", "user_ip", "timestamp_utc"])
    return matched.select("event_id", "user_id", "user_ip", "timestamp_utc", "action", "resource", "days_absent")


NEW_ADDRESS_AFTER_ABSENCE_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS day
              FROM audit_events WHERE user_id IS NOT NULL),
back AS (SELECT user_id, day, days_absent FROM (
           SELECT user_id, day,
                  CAST(date_diff('day', lag(day) OVER (PARTITION BY user_id ORDER BY day), day) AS INTEGER) AS days_absent
           FROM days) WHERE days_absent >= 14)
SELECT e.event_id, e.user_id, e.user_ip, e.timestamp_utc, e.action, e.resource, b.days_absent
FROM audit_events e JOIN back b
  ON e.user_id = b.user_id AND CAST(e.timestamp_utc AT TIME ZONE 'UTC' AS DATE) = b.day
WHERE e.user_ip IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM audit_events p WHERE p.user_id = e.user_id AND p.user_ip = e.user_ip AND p.timestamp_utc < e.timestamp_utc)
"""
