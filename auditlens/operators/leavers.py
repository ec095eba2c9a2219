"""Leavers' accounts and the manager who must see to it that each one is closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions import timecols
from auditlens.session import checkpointed


def first_employed_manager(teams: DataFrame, employed: DataFrame) -> DataFrame:
    """For every account of ``teams`` the nearest manager up its line who is in ``employed``: ``user_id, responsible, levels``.

    Accounts whose line ends before, or leads back to an account already
    passed, are left out. Each round doubles how far an account sees along its
    line, so a line of a million managers takes twenty rounds.
    """
    own = teams.where("manager_id is not null").groupBy("user_id").agg(F.min("manager_id").alias("at"))
    staff = employed.select(F.col("user_id").alias("at"), F.lit(True).alias("_employed")).distinct()
    lines = checkpointed(own.join(staff, "at", "left").select(
        "user_id", "at", F.lit(1).cast("long").alias("levels"), F.col("_employed").isNotNull().alias("found")))
    accounts = open_lines = lines.where("not found").count()
    seen = 1
    while open_lines and seen <= accounts:  # a line that has passed more accounts than there are runs in a circle
        ahead = lines.select(F.col("user_id").alias("at"), F.col("at").alias("_at"), F.col("levels").alias("_levels"), F.col("found").alias("_found"))
        further = (lines.where("not found").join(ahead, "at")
                   .select("user_id", F.col("_at").alias("at"), (F.col("levels") + F.col("_levels")).alias("levels"), F.col("_found").alias("found")))
        lines = checkpointed(lines.where("found").unionByName(further))
        open_lines, seen = lines.where("not found").count(), 2 * seen
    return lines.where("found").select("user_id", F.col("at").alias("responsible"), "levels")


def accounts_to_close(directory: DataFrame, teams: DataFrame, ev: DataFrame) -> DataFrame:
    """Every account whose holder has a termination date, with the manager responsible for closing it.

    ``still_open`` accounts had a successful event after that date; the others
    have ``left``. ``levels`` is the number of steps up to the first manager
    without a termination date; managers who left or are unknown are passed over.
    """
    left = directory.where("terminated_on is not null").select("user_id", "terminated_on")
    used = (ev.where("result = 'SUCCESS'").groupBy("user_id").agg(F.max("timestamp_utc").alias("last_success")))
    managers = first_employed_manager(teams, directory.where("terminated_on is null"))
    late = timecols.utc_date("last_success") > F.col("terminated_on")
    return left.join(used, "user_id", "left").join(managers, "user_id", "left").select(
        "user_id", "terminated_on", F.when(late, "still_open").otherwise("left").alias("status"), "last_success", "responsible", "levels")


ACCOUNTS_TO_CLOSE_SQL = """
WITH RECURSIVE line AS (
    SELECT d.user_id, t.manager_id AS boss, 1 AS levels, [d.user_id] AS passed
    FROM staff_directory d JOIN staff_teams t ON d.user_id = t.user_id
    WHERE d.terminated_on IS NOT NULL AND t.manager_id IS NOT NULL
    UNION ALL
    SELECT l.user_id, t.manager_id, l.levels + 1, list_append(l.passed, l.boss)
    FROM line l JOIN staff_teams t ON l.boss = t.user_id
    WHERE t.manager_id IS NOT NULL AND NOT list_contains(l.passed, l.boss)
      AND l.boss NOT IN (SELECT user_id FROM staff_directory WHERE terminated_on IS NULL)),
     found AS (SELECT user_id, arg_min(boss, levels) AS responsible, min(levels) AS levels FROM line
               WHERE boss IN (SELECT user_id FROM staff_directory WHERE terminated_on IS NULL) GROUP BY user_id),
     used AS (SELECT user_id, max(timestamp_utc) AS last_success FROM audit_events WHERE result = 'SUCCESS' GROUP BY user_id)
SELECT d.user_id, d.terminated_on,
       CASE WHEN CAST(u.last_success AT TIME ZONE 'UTC' AS DATE) > d.terminated_on THEN 'still_open' ELSE 'left' END AS status,
       u.last_success, f.responsible, f.levels
FROM staff_directory d LEFT JOIN used u ON d.user_id = u.user_id LEFT JOIN found f ON d.user_id = f.user_id
WHERE d.terminated_on IS NOT NULL
"""
