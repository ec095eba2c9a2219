"""Data movement: exports, row-changing operations, recurring extraction, typed details."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import jsonvals, timecols

# Well-known keys of the details object.
ROWS_EXPORTED = "rows_exported"
ROWS_AFFECTED = "rows_affected"
DURATION_MS = "duration_ms"
TICKET_ID = "ticket_id"


def top_exports(ev: DataFrame, limit: int = 25) -> DataFrame:
    """Largest exports: events whose details have ``rows_exported`` (even null), nulls last."""
    has = ev.where(jsonvals.has_key(ROWS_EXPORTED))
    rows = has.withColumn("rows_exported", jsonvals.whole_number(ROWS_EXPORTED))
    return (rows.orderBy(F.desc_nulls_last("rows_exported"), "event_id").limit(limit)
            .select("event_id", "timestamp_utc", "user_id", "user_ip", "resource", "rows_exported", "details"))


TOP_EXPORTS_SQL = """
SELECT event_id, timestamp_utc, user_id, user_ip, resource,
       CAST(json_extract_string(details, '$.rows_exported') AS BIGINT) AS rows_exported, details
FROM audit_events
WHERE json_valid(details) AND json_type(details) = 'OBJECT' AND list_contains(json_keys(details), 'rows_exported')
ORDER BY rows_exported DESC NULLS LAST, event_id LIMIT 25
"""


def top_db_operations(ev: DataFrame, limit: int = 25) -> DataFrame:
    """Operations that touched the most rows: details with ``rows_affected``, any source type."""
    has = ev.where(jsonvals.has_key(ROWS_AFFECTED))
    rows = has.withColumn("rows_affected", jsonvals.whole_number(ROWS_AFFECTED))
    return (rows.orderBy(F.desc_nulls_last("rows_affected"), "event_id").limit(limit)
            .select("event_id", "timestamp_utc", "user_id", "source_system", "action", "resource", "rows_affected"))


TOP_DB_OPERATIONS_SQL = """
SELECT event_id, timestamp_utc, user_id, source_system, action, resource,
       CAST(json_extract_string(details, '$.rows_affected') AS BIGINT) AS rows_affected
FROM audit_events
WHERE json_valid(details) AND json_type(details) = 'OBJECT' AND list_contains(json_keys(details), 'rows_affected')
ORDER BY rows_affected DESC NULLS LAST, event_id LIMIT 25
"""


def exports(ev: DataFrame) -> DataFrame:
    """Events having ``rows_exported``, with the value as ``rows_exported_n`` and the UTC day."""
    return (ev.where(jsonvals.has_key(ROWS_EXPORTED))
            .withColumn("rows_exported_n", jsonvals.whole_number(ROWS_EXPORTED))
            .withColumn("day", timecols.utc_date("timestamp_utc")))


def export_from_new_address(ev: DataFrame) -> DataFrame:
    """Exports made from an address the account had never used in any earlier event.

    "Earlier" is a strictly earlier timestamp, over the whole table. An
    account's very first activity is not reported (there is no history for the
    address to be new against), nor are exports with no account or address.
    The whole table is reduced once to the first use of each (account,
    address) pair - a partial aggregation, so a busy account is combined
    before the shuffle - and each account's first activity is the least first
    use over its pairs, taken with a window over that small table so the
    events are scanned and aggregated only once.
    """
    first_use = (ev.where(F.col("user_id").isNotNull())
                 .groupBy("user_id", "user_ip").agg(F.min("timestamp_utc").alias("first_use"))
                 .withColumn("account_first_seen", F.min("first_use").over(Window.partitionBy("user_id"))))
    ex = (exports(ev).where(F.col("user_id").isNotNull() & F.col("user_ip").isNotNull())
          .select("event_id", "user_id", "user_ip", "timestamp_utc", "resource",
                  F.col("rows_exported_n").alias("rows_exported")))
    return (ex.join(first_use.where(F.col("user_ip").isNotNull()), ["user_id", "user_ip"])
            .where((F.col("timestamp_utc") == F.col("first_use"))
                   & (F.col("timestamp_utc") > F.col("account_first_seen")))
            .select("event_id", "user_id", "user_ip", "timestamp_utc", "resource", "rows_exported",
                    "account_first_seen"))


EXPORT_FROM_NEW_ADDRESS_SQL = """
WITH x AS (
  SELECT event_id, user_id, user_ip, timestamp_utc, resource,
         CAST(json_extract_string(details, '$.rows_exported') AS BIGINT) AS rows_exported
  FROM audit_events
  WHERE json_valid(details) AND json_type(details) = 'OBJECT' AND list_contains(json_keys(details), 'rows_exported')
    AND user_id IS NOT NULL AND user_ip IS NOT NULL)
SELECT x.*, (SELECT min(a.timestamp_utc) FROM audit_events a WHERE a.user_id = x.user_id) AS account_first_seen
FROM x
WHERE NOT EXISTS (SELECT 1 FROM audit_events p
                  WHERE p.user_id = x.user_id AND p.user_ip = x.user_ip AND p.timestamp_utc < x.timestamp_utc)
  AND EXISTS (SELECT 1 FROM audit_events p WHERE p.user_id = x.user_id AND p.timestamp_utc < x.timestamp_utc)
"""


def daily_exports(ev: DataFrame, limit: int = 20) -> DataFrame:
    """Exports per account and UTC day, by total rows (nulls last): repeated bulk extraction."""
    agg = exports(ev).groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("exports"),
                                                    F.sum("rows_exported_n").cast("long").alias("total_rows"))
    return agg.orderBy(F.desc_nulls_last("total_rows"), "user_id", "day").limit(limit)


DAILY_EXPORTS_SQL = """
SELECT user_id, CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS exports,
       CAST(sum(CAST(json_extract_string(details, '$.rows_exported') AS BIGINT)) AS BIGINT) AS total_rows
FROM audit_events
WHERE json_valid(details) AND json_type(details) = 'OBJECT' AND list_contains(json_keys(details), 'rows_exported')
GROUP BY 1, 2 ORDER BY total_rows DESC NULLS LAST, user_id, day LIMIT 20
"""


def export_runs(ev: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of consecutive UTC days on which an account exported in the same UTC hour.

    Gaps and islands over the pre-aggregated (account, hour, day) table: the day
    minus its rank within (account, hour) is constant along a run.
    """
    per_day = exports(ev).groupBy("user_id", "hour_utc", "day").agg(
        F.sum("rows_exported_n").cast("long").alias("rows"))
    w = Window.partitionBy("user_id", "hour_utc").orderBy("day")
    islands = per_day.withColumn("_island", F.date_sub("day", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("user_id", "hour_utc", "_island").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"), F.sum("rows").cast("long").alias("total_rows"))
    return runs.where(F.col("days") >= min_days).drop("_island")


def recurring_exports(ev: DataFrame, min_days: int = 3) -> DataFrame:
    """'Low and slow' extraction: exports in the same UTC hour on ``min_days`` or more consecutive days."""
    return export_runs(ev, min_days).select("user_id", "hour_utc", "first_day", "last_day", "days", "total_rows")


RECURRING_EXPORTS_SQL = """
WITH x AS (
  SELECT user_id, hour_utc, CAST(timestamp_utc AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(json_extract_string(details, '$.rows_exported') AS BIGINT) AS r
  FROM audit_events
  WHERE json_valid(details) AND json_type(details) = 'OBJECT' AND list_contains(json_keys(details), 'rows_exported')),
d AS (SELECT user_id, hour_utc, day, sum(r) AS rows FROM x GROUP BY 1, 2, 3),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id, hour_utc ORDER BY day) AS INTEGER) AS isl FROM d)
SELECT user_id, hour_utc, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       CAST(sum(rows) AS BIGINT) AS total_rows
FROM i GROUP BY user_id, hour_utc, isl HAVING count(*) >= 3
"""


def flatten_details(ev: DataFrame, number_keys=(ROWS_EXPORTED, ROWS_AFFECTED, DURATION_MS),
                    text_keys=(TICKET_ID,)) -> DataFrame:
    """Typed columns for details keys: whole numbers (a malformed one fails the job) and strings."""
    return ev.select(
        "event_id",
        *[jsonvals.whole_number(k).alias(k) for k in number_keys],
        *[jsonvals.string_value(k).alias(k) for k in text_keys],
    )


def privileged_without_ticket_condition(ticket_key: str = TICKET_ID, privileged_prefix: str = "/admin/"):
    """A resource under ``/admin/`` whose details lack a non-null top-level ticket key."""
    privileged = F.coalesce(F.col("resource").startswith(privileged_prefix), F.lit(False))
    return privileged & jsonvals.raw_value(ticket_key).isNull()


def privileged_without_ticket(ev: DataFrame, ticket_key: str = TICKET_ID,
                              privileged_prefix: str = "/admin/") -> DataFrame:
    """Administrative actions (resource under ``/admin/``) whose details carry no ticket reference."""
    return (ev.where(privileged_without_ticket_condition(ticket_key, privileged_prefix))
            .select("event_id", "timestamp_utc", "user_id", "action", "resource", "result"))


PRIVILEGED_WITHOUT_TICKET_SQL = """
SELECT event_id, timestamp_utc, user_id, action, resource, result
FROM audit_events
WHERE starts_with(resource, '/admin/')
  AND (details IS NULL OR NOT json_valid(details) OR json_type(details) <> 'OBJECT'
       OR json_type(details, '$.ticket_id') IS NULL OR json_type(details, '$.ticket_id') = 'NULL')
"""
