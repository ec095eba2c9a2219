"""Account analyses: service accounts, former employees, directory enrichment, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import predicates as P
from auditlens.functions import timecols
from auditlens.operators import joins


def service_account_actions(ev: DataFrame) -> DataFrame:
    """What each service account does: events per source type and action."""
    return (ev.where(P.service_account()).groupBy("user_id", "source_type", "action")
            .agg(F.count(F.lit(1)).alias("events")).orderBy("user_id", F.desc("events"), "source_type", "action"))


SERVICE_ACCOUNT_ACTIONS_SQL = """
SELECT user_id, source_type, action, count(*) AS events FROM audit_events
WHERE starts_with(user_id, 'svc_') GROUP BY user_id, source_type, action
"""


def misuse_condition():
    """A service account browsing web pages (VIEW, SEARCH, GET), or touching admin or export resources.

    The two resource tests apply to every source type, so a database event on
    ``export_jobs`` qualifies too.
    """
    browsing = (F.col("source_type") == "web_app") & F.col("action").isin("VIEW", "SEARCH", "GET")
    admin = F.coalesce(F.col("resource").startswith("/admin/"), F.lit(False))
    export = F.coalesce(F.col("resource").contains("export"), F.lit(False))
    return P.service_account() & (browsing | admin | export)


def service_account_misuse(ev: DataFrame) -> DataFrame:
    """Service-account events that look like a person's work: browsing, admin pages or exports."""
    return (ev.where(misuse_condition())
            .select("event_id", "timestamp_utc", "user_id", "user_ip", "source_system", "action", "resource"))


SERVICE_ACCOUNT_MISUSE_SQL = """
SELECT event_id, timestamp_utc, user_id, user_ip, source_system, action, resource FROM audit_events
WHERE starts_with(user_id, 'svc_') AND ((source_type = 'web_app' AND action IN ('VIEW', 'SEARCH', 'GET'))
      OR coalesce(starts_with(resource, '/admin/'), false) OR coalesce(contains(resource, 'export'), false))
"""


def service_account_hours(ev: DataFrame) -> DataFrame:
    """Service-account events in business hours (06-18 inclusive) against off-hours."""
    return (ev.where(P.service_account()).groupBy("user_id").agg(
        F.count_if(P.business_hours()).alias("business_hours"),
        F.count_if(P.off_hours()).alias("off_hours")).orderBy("user_id"))


SERVICE_ACCOUNT_HOURS_SQL = """
SELECT user_id, count(*) FILTER (WHERE hour_utc BETWEEN 6 AND 18) AS business_hours,
       count(*) FILTER (WHERE hour_utc < 6 OR hour_utc > 18) AS off_hours
FROM audit_events WHERE starts_with(user_id, 'svc_') GROUP BY user_id
"""


def ex_employee_events(ev: DataFrame, suffixes=P.LEAVER_SUFFIXES) -> DataFrame:
    """All activity of accounts whose names mark a former employee (``_old``/``_ex``)."""
    return (ev.where(P.leaver_account(tuple(suffixes)))
            .select("event_id", "timestamp_utc", "user_id", "user_ip", "source_system", "action", "result"))


EX_EMPLOYEE_EVENTS_SQL = """
SELECT event_id, timestamp_utc, user_id, user_ip, source_system, action, result FROM audit_events
WHERE ends_with(user_id, '_old') OR ends_with(user_id, '_ex')
"""


def ex_employee_summary(ev: DataFrame, suffixes=P.LEAVER_SUFFIXES) -> DataFrame:
    """Per former-employee account: totals, successes, failures and active period."""
    return (ev.where(P.leaver_account(tuple(suffixes))).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("result") == "SUCCESS").alias("success"),
        F.count_if(F.col("result") == "FAILURE").alias("failure"),
        F.min("timestamp_utc").alias("first_event"),
        F.max("timestamp_utc").alias("last_event")).orderBy(F.desc("events"), "user_id"))


EX_EMPLOYEE_SUMMARY_SQL = """
SELECT user_id, count(*) AS events, count(*) FILTER (WHERE result = 'SUCCESS') AS success,
       count(*) FILTER (WHERE result = 'FAILURE') AS failure,
       min(timestamp_utc) AS first_event, max(timestamp_utc) AS last_event
FROM audit_events WHERE ends_with(user_id, '_old') OR ends_with(user_id, '_ex') GROUP BY user_id
"""


def _directory_by_user(directory: DataFrame, columns: list[str]) -> DataFrame:
    """One directory row per exact user_id (the least one if a name were listed twice)."""
    return directory.groupBy("user_id").agg(F.min(F.struct(*columns)).alias("_d")).select(
        "user_id", *[F.col(f"_d.{c}").alias(c) for c in columns])


def enrich_users(ev: DataFrame, directory: DataFrame,
                 max_broadcast_rows: int = joins.DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach category, department and role from the directory; unknown accounts get ``unknown``."""
    d = _directory_by_user(directory, ["category", "department", "role"])
    joined = ev.select("event_id", "user_id").join(joins.bounded_broadcast(d, max_broadcast_rows), "user_id", "left")
    return joined.select("event_id", "user_id", F.coalesce("category", F.lit("unknown")).alias("category"),
                         "department", "role")


ENRICH_USERS_SQL = """
SELECT e.event_id, e.user_id, coalesce(d.category, 'unknown') AS category, d.department, d.role
FROM audit_events e LEFT JOIN staff_directory d ON e.user_id = d.user_id
"""


def post_termination_activity(ev: DataFrame, directory: DataFrame,
                              max_broadcast_rows: int = joins.DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Events on a UTC day after the account holder's termination date, whatever the account is called."""
    leavers = _directory_by_user(directory.where(F.col("terminated_on").isNotNull()), ["terminated_on"])
    day = timecols.utc_date("timestamp_utc")
    joined = ev.join(joins.bounded_broadcast(leavers, max_broadcast_rows), "user_id")
    return (joined.where(day > F.col("terminated_on"))
            .select("event_id", "timestamp_utc", "user_id", "terminated_on",
                    F.datediff(day, F.col("terminated_on")).alias("days_after"), "action", "result"))


POST_TERMINATION_ACTIVITY_SQL = """
SELECT e.event_id, e.timestamp_utc, e.user_id, d.terminated_on,
       CAST(date_diff('day', d.terminated_on, CAST(e.timestamp_utc AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_after,
       e.action, e.result
FROM audit_events e JOIN staff_directory d ON e.user_id = d.user_id
WHERE d.terminated_on IS NOT NULL AND CAST(e.timestamp_utc AT TIME ZONE 'UTC' AS DATE) > d.terminated_on
"""


def admin_actions_by_non_admins(ev: DataFrame, directory: DataFrame, privileged_prefix: str = "/admin/",
                                admin_role: str = "admin",
                                max_broadcast_rows: int = joins.DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Administrative actions (resource under ``/admin/``) by accounts the directory does not list as admins.

    Privilege misuse or a stale grant: a standard employee, a leaver, a
    service account or an account missing from the directory working on
    administrative resources. Accounts missing from the directory get the
    category ``unknown`` and no role; a name listed twice takes its least
    entry. The directory is broadcast only when its size has been checked.
    """
    d = _directory_by_user(directory, ["category", "role"])
    admin = ev.where(F.col("resource").startswith(privileged_prefix)).select(
        "event_id", "timestamp_utc", "user_id", "action", "resource", "result")
    joined = admin.join(joins.bounded_broadcast(d, max_broadcast_rows), "user_id", "left")
    return (joined.where(F.col("role").isNull() | (F.col("role") != admin_role))
            .select("event_id", "timestamp_utc", "user_id", F.coalesce("category", F.lit("unknown")).alias("category"),
                    "role", "action", "resource", "result"))


ADMIN_ACTIONS_BY_NON_ADMINS_SQL = """
SELECT e.event_id, e.timestamp_utc, e.user_id, coalesce(d.category, 'unknown') AS category, d.role,
       e.action, e.resource, e.result
FROM audit_events e LEFT JOIN staff_directory d ON e.user_id = d.user_id
WHERE starts_with(e.resource, '/admin/') AND (d.role IS NULL OR d.role <> 'admin')
"""


def user_profile(ev: DataFrame, top: int = 3) -> DataFrame:
    """Per account: total events, the ``top`` most common actions, off-hours and weekend counts.

    One aggregation by (account, action) feeds everything; the ranking window
    then runs over that small table, never over raw events.
    """
    per_action = ev.groupBy("user_id", "action").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(P.off_hours()).alias("off"),
        F.count_if(P.weekend()).alias("wk"))
    w = Window.partitionBy("user_id").orderBy(F.desc("n"), "action")
    ranked = per_action.withColumn("_rank", F.row_number().over(w))
    top_item = F.when(F.col("_rank") <= top, F.struct("_rank", "action"))
    agg = ranked.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("events"),
        F.sort_array(F.collect_list(top_item)).alias("_top"),
        F.sum("off").cast("long").alias("off_hours_events"),
        F.sum("wk").cast("long").alias("weekend_events"))
    return agg.select("user_id", "events", F.col("_top.action").alias("top_actions"),
                      "off_hours_events", "weekend_events")
