"""Sign-in analyses: failed logins, brute-force bursts, off-hours and weekend activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import predicates as P
from auditlens.functions import timecols
from auditlens.operators import ordering


def failed_logins_by_ip(ev: DataFrame, limit: int = 20) -> DataFrame:
    """Source addresses ranked by failed logins; null addresses form one group, ranked last on ties."""
    agg = (ev.where(P.failed_login()).groupBy("user_ip").agg(
        F.count(F.lit(1)).alias("failed_logins"),
        F.countDistinct("user_id").alias("distinct_users_attempted"),
        F.min("timestamp_utc").alias("first_seen"),
        F.max("timestamp_utc").alias("last_seen")))
    return agg.orderBy(F.desc("failed_logins"), F.asc_nulls_last("user_ip")).limit(limit)


FAILED_LOGINS_BY_IP_SQL = """
SELECT user_ip, count(*) AS failed_logins, count(DISTINCT user_id) AS distinct_users_attempted,
       min(timestamp_utc) AS first_seen, max(timestamp_utc) AS last_seen
FROM audit_events WHERE action = 'LOGIN' AND result = 'FAILURE'
GROUP BY user_ip ORDER BY failed_logins DESC, user_ip ASC NULLS LAST LIMIT 20
"""


def failed_logins_by_user(ev: DataFrame, limit: int = 20) -> DataFrame:
    """Accounts ranked by failed logins, with the number of non-null source addresses."""
    agg = (ev.where(P.failed_login()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("failed_logins"),
        F.countDistinct("user_ip").alias("distinct_source_ips")))
    return agg.orderBy(F.desc("failed_logins"), "user_id").limit(limit)


FAILED_LOGINS_BY_USER_SQL = """
SELECT user_id, count(*) AS failed_logins, count(DISTINCT user_ip) AS distinct_source_ips
FROM audit_events WHERE action = 'LOGIN' AND result = 'FAILURE'
GROUP BY user_id ORDER BY failed_logins DESC, user_id LIMIT 20
"""


def failed_logins(ev: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Failed logins with id, address and time, plus the ``keep`` columns."""
    return ev.where(P.failed_login()).select("event_id", "user_ip", "timestamp_utc", *keep)


def spread_failures(fails: DataFrame, window_s: int = 600, bucket_s: int = 3600) -> DataFrame:
    """Failures keyed by (address, time bucket), each bucket also holding the previous ``window_s``."""
    return ordering.with_time_buckets(fails, "timestamp_utc", bucket_s, carry_s=window_s, direction="forward")


def count_spread_failures(spread: DataFrame, window_s: int = 600, min_failures: int = 5,
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Window counts for the home rows of complete (address, bucket) partitions, plus the ``keep`` columns."""
    micros = timecols.epoch_micros("timestamp_utc")
    w = Window.partitionBy("user_ip", "_bucket").orderBy(micros)
    upto_t = F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, 0))
    before_window = F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding,
                                                          -(window_s * timecols.MICROS_PER_SECOND) - 1))
    counted = spread.withColumn("window_failures", (upto_t - before_window).cast("long"))
    return (counted.where(F.col("_home") & (F.col("window_failures") >= min_failures))
            .select("event_id", "user_ip", "timestamp_utc", "window_failures", *keep))


def failed_login_bursts(ev: DataFrame, window_s: int = 600, min_failures: int = 5,
                        bucket_s: int = 3600, keep: tuple[str, ...] = ()) -> DataFrame:
    """Failed logins with at least ``min_failures`` from the same address in ``[t - window_s, t]``.

    Both ends of the window count, as do all failures at exactly ``t``; null
    addresses form one group. One address under attack can hold a large share
    of all failures, so rows are spread over ``(address, time bucket)``
    partitions, each bucket also receiving the last ``window_s`` of the
    previous one. Within a partition the count is the difference of two
    growing frames, which Spark evaluates in one pass. ``keep`` names further
    event columns to carry to the output (such as the account), which saves
    joining the result back to the events.
    """
    spread = spread_failures(failed_logins(ev, keep), window_s, bucket_s)
    return count_spread_failures(spread, window_s, min_failures, keep)


def failed_then_success(ev: DataFrame, window_s: int = 600, min_failures: int = 3,
                        bucket_s: int = 3600) -> DataFrame:
    """Successful logins preceded by at least ``min_failures`` failed logins of the same account.

    Failures count when they fall in ``[t - window_s, t]`` of the success at
    ``t`` (both ends included), from any address: guessing that finally worked.
    Work is spread over (account, time bucket) as for bursts.
    """
    relevant = ev.where(P.failed_login() | P.successful_login()).select(
        "event_id", "user_id", "user_ip", "timestamp_utc", P.failed_login().alias("_failed"))
    spread = ordering.with_time_buckets(relevant, "timestamp_utc", bucket_s, carry_s=window_s, direction="forward")
    micros = timecols.epoch_micros("timestamp_utc")
    w = Window.partitionBy("user_id", "_bucket").orderBy(micros)
    fails = F.sum(F.col("_failed").cast("long"))
    upto_t = fails.over(w.rangeBetween(Window.unboundedPreceding, 0))
    before = F.coalesce(fails.over(w.rangeBetween(Window.unboundedPreceding,
                                                  -(window_s * timecols.MICROS_PER_SECOND) - 1)), F.lit(0))
    counted = spread.withColumn("failures_before", (upto_t - before).cast("long"))
    return (counted.where(F.col("_home") & ~F.col("_failed") & (F.col("failures_before") >= min_failures))
            .select("event_id", "user_id", "user_ip", "timestamp_utc", "failures_before"))


FAILED_THEN_SUCCESS_SQL = """
WITH f AS (SELECT user_id, timestamp_utc FROM audit_events WHERE action = 'LOGIN' AND result = 'FAILURE'),
s AS (SELECT event_id, user_id, user_ip, timestamp_utc FROM audit_events
      WHERE source_type = 'authentication' AND action = 'LOGIN' AND result = 'SUCCESS')
SELECT s.event_id, s.user_id, s.user_ip, s.timestamp_utc, count(*) AS failures_before
FROM s JOIN f ON f.user_id = s.user_id
 AND f.timestamp_utc BETWEEN s.timestamp_utc - INTERVAL 600 SECOND AND s.timestamp_utc
GROUP BY s.event_id, s.user_id, s.user_ip, s.timestamp_utc HAVING count(*) >= 3
"""


def burst_then_breach(ev: DataFrame, window_s: int = 600, min_failures: int = 5,
                      bucket_s: int = 3600) -> DataFrame:
    """Successful logins from an address under brute force, by one of the accounts it targeted.

    A success at ``t`` from address ``a`` by account ``u`` is reported when at
    least ``min_failures`` failed logins came from ``a`` in ``[t - window_s,
    t]`` (both ends included, as for bursts) and at least one of them was for
    ``u``: the attack reached an account that then signed in from the same
    place. Logins with no address, and successes with no account, are left
    out. Rows are spread over (address, time bucket) partitions; one
    repartition on that key serves both the per-address and the per-account
    window, so the data is shuffled once.
    """
    fail, ok = P.failed_login(), P.successful_login()
    relevant = (ev.where(F.col("user_ip").isNotNull() & (fail | (ok & F.col("user_id").isNotNull())))
                .select("event_id", "user_id", "user_ip", "timestamp_utc", fail.alias("_failed")))
    spread = (ordering.with_time_buckets(relevant, "timestamp_utc", bucket_s, carry_s=window_s,
                                         direction="forward")
              .where(F.col("_home") | F.col("_failed"))
              .repartition("user_ip", "_bucket"))
    micros = timecols.epoch_micros("timestamp_utc")
    lookback = -(window_s * timecols.MICROS_PER_SECOND) - 1
    fails = F.sum(F.col("_failed").cast("long"))

    def in_window(w):
        upto_t = fails.over(w.rangeBetween(Window.unboundedPreceding, 0))
        before = F.coalesce(fails.over(w.rangeBetween(Window.unboundedPreceding, lookback)), F.lit(0))
        return (upto_t - before).cast("long")

    by_ip = Window.partitionBy("user_ip", "_bucket").orderBy(micros)
    by_account = Window.partitionBy("user_ip", "_bucket", "user_id").orderBy(micros)
    counted = (spread.withColumn("window_failures", in_window(by_ip))
               .withColumn("account_failures", in_window(by_account)))
    return (counted.where(F.col("_home") & ~F.col("_failed") & (F.col("window_failures") >= min_failures)
                          & (F.col("account_failures") >= 1))
            .select("event_id", "user_id", "user_ip", "timestamp_utc", "window_failures", "account_failures"))


BURST_THEN_BREACH_SQL = """
WITH f AS (SELECT user_id, user_ip, timestamp_utc FROM audit_events
           WHERE action = 'LOGIN' AND result = 'FAILURE' AND user_ip IS NOT NULL),
s AS (SELECT event_id, user_id, user_ip, timestamp_utc FROM audit_events
      WHERE source_type = 'authentication' AND action = 'LOGIN' AND result = 'SUCCESS'
        AND user_ip IS NOT NULL AND user_id IS NOT NULL)
SELECT s.event_id, s.user_id, s.user_ip, s.timestamp_utc, count(*) AS window_failures,
       count(*) FILTER (WHERE f.user_id = s.user_id) AS account_failures
FROM s JOIN f ON f.user_ip = s.user_ip
 AND f.timestamp_utc BETWEEN s.timestamp_utc - INTERVAL 600 SECOND AND s.timestamp_utc
GROUP BY s.event_id, s.user_id, s.user_ip, s.timestamp_utc
HAVING count(*) >= 5 AND count(*) FILTER (WHERE f.user_id = s.user_id) >= 1
"""


FAILED_LOGIN_BURSTS_SQL = """
WITH f AS (SELECT event_id, user_ip, timestamp_utc FROM audit_events WHERE action = 'LOGIN' AND result = 'FAILURE')
SELECT a.event_id, a.user_ip, a.timestamp_utc, count(*) AS window_failures
FROM f a JOIN f b ON a.user_ip IS NOT DISTINCT FROM b.user_ip
 AND b.timestamp_utc BETWEEN a.timestamp_utc - INTERVAL 600 SECOND AND a.timestamp_utc
GROUP BY a.event_id, a.user_ip, a.timestamp_utc HAVING count(*) >= 5
"""


def off_hours_logins(ev: DataFrame, first_hour: int = P.FIRST_BUSINESS_HOUR,
                     last_hour: int = P.LAST_BUSINESS_HOUR) -> DataFrame:
    """Every LOGIN attempt, of any result, outside business hours."""
    return (ev.where((F.col("action") == "LOGIN") & P.off_hours(first_hour, last_hour))
            .select("event_id", "timestamp_utc", "hour_utc", "user_id", "user_ip", "source_system", "result"))


OFF_HOURS_LOGINS_SQL = """
SELECT event_id, timestamp_utc, hour_utc, user_id, user_ip, source_system, result
FROM audit_events WHERE action = 'LOGIN' AND (hour_utc < 6 OR hour_utc > 18)
"""


def off_hours_users(ev: DataFrame, limit: int = 15) -> DataFrame:
    """Accounts ranked by off-hours events, with the distinct actions they performed then."""
    per_action = ev.where(P.off_hours()).groupBy("user_id", "action").agg(F.count(F.lit(1)).alias("n"))
    agg = per_action.groupBy("user_id").agg(F.sum("n").cast("long").alias("off_hours_events"),
                                            F.sort_array(F.collect_list("action")).alias("actions"))
    return agg.orderBy(F.desc("off_hours_events"), "user_id").limit(limit)


OFF_HOURS_USERS_SQL = """
SELECT user_id, count(*) AS off_hours_events, list_sort(list(DISTINCT action)) AS actions
FROM audit_events WHERE hour_utc < 6 OR hour_utc > 18
GROUP BY user_id ORDER BY off_hours_events DESC, user_id LIMIT 15
"""


def weekend_events(ev: DataFrame) -> DataFrame:
    """All Saturday and Sunday (UTC) activity with the English day name."""
    day_name = F.date_format(timecols.utc_date("timestamp_utc"), "EEEE")
    return (ev.where(P.weekend())
            .select("event_id", "timestamp_utc", day_name.alias("day_name"), "user_id", "source_system",
                    "action", "resource", "result"))


WEEKEND_EVENTS_SQL = """
SELECT event_id, timestamp_utc, dayname(timestamp_utc AT TIME ZONE 'UTC') AS day_name, user_id, source_system,
       action, resource, result
FROM audit_events WHERE dow_utc IN (6, 7)
"""


def weekend_users(ev: DataFrame) -> DataFrame:
    """Weekend events per human account, split into SUCCESS and everything else."""
    agg = (ev.where(P.weekend() & P.human_account()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("weekend_events"),
        F.count_if(F.col("result") == "SUCCESS").alias("ok")))
    return (agg.withColumn("not_ok", F.col("weekend_events") - F.col("ok"))
            .orderBy(F.desc("weekend_events"), "user_id"))


WEEKEND_USERS_SQL = """
SELECT user_id, count(*) AS weekend_events, count(*) FILTER (WHERE result = 'SUCCESS') AS ok,
       count(*) FILTER (WHERE result IS DISTINCT FROM 'SUCCESS') AS not_ok
FROM audit_events WHERE dow_utc IN (6, 7) AND NOT starts_with(user_id, 'svc_') AND user_id <> 'SYSTEM'
GROUP BY user_id
"""
