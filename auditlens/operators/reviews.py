"""Periodic reviews: every account's state, and accounts far busier than their team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions import numeric, timecols
from auditlens.functions import predicates as P


def account_review(ev: DataFrame, directory: DataFrame) -> DataFrame:
    """Every account of the directory or the events, with its use and its ``status``.

    ``unknown`` accounts are in no directory; ``still_open`` ones had a
    successful event after their holder left; the rest have ``left``, are
    ``unused`` or ``in_use``. Events are reduced to one row per account before
    the directory joins them.
    """
    day = timecols.utc_date("timestamp_utc")
    used = ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.max("timestamp_utc").alias("last_event"),
        F.max(F.when(P.successful_login(), F.col("timestamp_utc"))).alias("last_login"),
        F.max(F.when(F.col("result") == "SUCCESS", day)).alias("_last_success"))
    known = directory.groupBy("user_id").agg(F.min(F.struct("category", "terminated_on")).alias("_entry"))
    status = (F.when(F.col("_entry").isNull(), "unknown")
              .when(F.col("_last_success") > F.col("_entry.terminated_on"), "still_open")
              .when(F.col("_entry.terminated_on").isNotNull(), "left")
              .when(F.col("events").isNull(), "unused").otherwise("in_use"))
    return used.join(known, "user_id", "full").select(
        "user_id", F.when(F.col("_entry").isNull(), "unknown").otherwise(F.col("_entry.category")).alias("category"),
        F.col("_entry.terminated_on").alias("terminated_on"), F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        "last_event", "last_login", status.alias("status"))


ACCOUNT_REVIEW_SQL = """
WITH e AS (SELECT user_id, count(*) AS events, max(timestamp_utc) AS last_event,
                  max(timestamp_utc) FILTER (WHERE source_type = 'authentication' AND action = 'LOGIN'
                                             AND result = 'SUCCESS') AS last_login,
                  max(CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE)) FILTER (WHERE result = 'SUCCESS') AS last_success
           FROM audit_events GROUP BY user_id)
SELECT coalesce(d.user_id, e.user_id) AS user_id,
       CASE WHEN d.user_id IS NULL THEN 'unknown' ELSE d.category END AS category, d.terminated_on,
       coalesce(e.events, 0) AS events, e.last_event, e.last_login,
       CASE WHEN d.user_id IS NULL THEN 'unknown' WHEN e.last_success > d.terminated_on THEN 'still_open'
            WHEN d.terminated_on IS NOT NULL THEN 'left' WHEN e.events IS NULL THEN 'unused' ELSE 'in_use' END AS status
FROM e FULL JOIN staff_directory d ON e.user_id = d.user_id
"""


def team_outliers(ev: DataFrame, teams: DataFrame, factor: int = 5) -> DataFrame:
    """Days on which an account had more than ``factor`` times the mean events of its active teammates.

    Only teammates with events on that day count. Events are reduced to one
    row per account and day first; teams are formed from those rows alone.
    """
    daily = ev.groupBy("user_id", timecols.utc_date("timestamp_utc").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    member = teams.groupBy("user_id").agg(F.min(F.struct("team", "manager_id")).alias("_m")).select("user_id", "_m.*")
    placed = daily.join(member, "user_id")
    whole_team = placed.groupBy("team", "day").agg(F.sum("events").alias("_total"), F.count(F.lit(1)).alias("_active"))
    compared = (placed.join(whole_team, ["team", "day"]).withColumn("peers", F.col("_active") - 1)
                .withColumn("_others", F.col("_total") - F.col("events")))
    busy = compared.where((F.col("peers") > 0) & (F.col("events") * F.col("peers") > F.lit(factor) * F.col("_others")))
    return busy.select("user_id", "day", "team", "manager_id", "events", "peers",
                       numeric.rounded_ratio("_others", "peers").alias("peer_mean"),
                       numeric.rounded_ratio(F.col("events") * F.col("peers"), "_others").alias("ratio"))


TEAM_OUTLIERS_SQL = """
WITH d AS (SELECT e.user_id, CAST(e.timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS day, t.team, t.manager_id,
                  count(*) AS events
           FROM audit_events e JOIN staff_teams t ON e.user_id = t.user_id GROUP BY ALL),
     p AS (SELECT d.*, count(*) OVER w - 1 AS peers, CAST(sum(events) OVER w AS BIGINT) - events AS others
           FROM d WINDOW w AS (PARTITION BY team, day))
SELECT user_id, day, team, manager_id, events, peers, ((200 * others + peers) // (2 * peers)) / 100.0 AS peer_mean,
       ((200 * events * peers + others) // (2 * others)) / 100.0 AS ratio
FROM p WHERE peers > 0 AND events * peers > 5 * others
"""
