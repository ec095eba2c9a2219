"""Case files: who opened, changed or deleted each one, and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A case file, or anything that belongs to it, such as an attachment.
CASE_PATTERN = r"^/cases/([0-9]+)(?:[/?]|\z)"
FOLDERS = 64  # a lookup reads one of them


def case_access_history(ev: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per case and account with the account's events on it, refused ones, actions, and first and last time.

    Events are reduced to these rows before the directory joins them.
    """
    case_no = F.regexp_extract("resource", CASE_PATTERN, 1)
    used = (ev.withColumn("case_no", case_no).where("case_no <> ''").groupBy("case_no", "user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("result") != "SUCCESS").alias("refused"),
        F.sort_array(F.collect_set("action")).alias("actions"), F.min("timestamp_utc").alias("first_event"),
        F.max("timestamp_utc").alias("last_event")))
    staff = directory.groupBy("user_id").agg(F.min(F.struct("display_name", "department")).alias("_s")).select("user_id", "_s.*")
    return used.join(staff, "user_id", "left").select(
        "case_no", "user_id", "display_name", "department", "events", "refused", "actions", "first_event", "last_event")


CASE_ACCESS_HISTORY_SQL = """
WITH e AS (SELECT regexp_extract(resource, '^/cases/([0-9]+)([/?]|$)', 1) AS case_no, * FROM audit_events)
SELECT e.case_no, e.user_id, any_value(d.display_name) AS display_name, any_value(d.department) AS department, count(*) AS events,
       count(*) FILTER (WHERE result <> 'SUCCESS') AS refused, list_sort(list(DISTINCT action)) AS actions,
       min(timestamp_utc) AS first_event, max(timestamp_utc) AS last_event
FROM e LEFT JOIN staff_directory d ON e.user_id = d.user_id
WHERE e.case_no <> '' GROUP BY e.case_no, e.user_id
"""


def _folder(case_no: str | Column) -> Column:
    return F.pmod(F.xxhash64(case_no), F.lit(FOLDERS)).cast("int")


def write_history(history: DataFrame, path: str) -> None:
    """Write a case history to ``path``, in folders by case and sorted inside, so that one case is found without reading all."""
    (history.withColumn("folder", _folder("case_no")).hint("rebalance", F.col("folder")).sortWithinPartitions("folder", "case_no")
     .write.mode("errorifexists").partitionBy("folder").parquet(path))


def read_history(spark: SparkSession, path: str, case_no: str | None = None) -> DataFrame:
    """A written case history, or only the rows of one case, for which one folder is read."""
    history = spark.read.parquet(path)
    if case_no is not None:
        folder = spark.range(1).select(_folder(F.lit(case_no))).first()[0]
        history = history.where((F.col("folder") == folder) & (F.col("case_no") == case_no))
    return history.drop("folder")
