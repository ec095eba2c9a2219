"""Completeness of the audit trail: missing event numbers, and the event table rebuilt from its log streams."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import jsonvals, timeparse
from auditlens.operators import ingest
from auditlens.sources.tables import RECORD_FIELDS

# The fields that copies of one event should agree in.
CONTENT = [c for c in RECORD_FIELDS if c != "event_id"]

# Event ids are "EVT-" and a running number.
EVENT_NUMBER_PATTERN = r"^EVT-([0-9]{1,18})\z"
# Numbers are compared within blocks of the first width, blocks within blocks of the second, and so on. An
# 18-digit number leaves at most a million blocks to the last step, so no task orders more than a million rows.
BLOCK_WIDTHS = (10 ** 6, 10 ** 12, 10 ** 18)


def event_number(event_id="event_id") -> Column:
    """The running number of an event id, null for ids of another form."""
    digits = F.regexp_extract(event_id, EVENT_NUMBER_PATTERN, 1)
    return F.when(digits != "", digits.cast("long"))


def audit_trail_gaps(ev: DataFrame, raw: DataFrame) -> DataFrame:
    """Runs of event numbers that never arrived, though lower and higher ones did.

    Numbers of stored events and received records count alike, valid or not.
    Neighbours are compared inside blocks of a million numbers first; each
    block then stands for one span from its least to its greatest number, and
    the spans are compared in the same way.
    """
    spans = (ev.select("event_id").unionByName(raw.select("event_id")).select(event_number().alias("first"))
             .where(F.col("first").isNotNull()).distinct().withColumn("last", F.col("first")))
    gaps = []
    for width in BLOCK_WIDTHS:
        spans = spans.withColumn("_block", F.floor(F.col("first") / F.lit(width).cast("decimal(20,0)")))
        following = F.lead("first").over(Window.partitionBy("_block").orderBy("first"))
        gaps.append(spans.select((F.col("last") + 1).alias("first_missing"), (following - 1).alias("last_missing"))
                    .where(F.col("last_missing") >= F.col("first_missing")))
        spans = spans.groupBy("_block").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_block")
    found = gaps[0].unionByName(gaps[1]).unionByName(gaps[2])
    return found.withColumn("missing", F.col("last_missing") - F.col("first_missing") + 1)


AUDIT_TRAIL_GAPS_SQL = """
WITH ids AS (SELECT event_id FROM audit_events UNION ALL SELECT event_id FROM audit_raw),
     n AS (SELECT DISTINCT CAST(substr(event_id, 5) AS BIGINT) AS n FROM ids
           WHERE regexp_full_match(event_id, 'EVT-[0-9]{1,18}')),
     p AS (SELECT n, lead(n) OVER (ORDER BY n) AS following FROM n)
SELECT n + 1 AS first_missing, following - 1 AS last_missing, following - n - 1 AS missing
FROM p WHERE following > n + 1
"""


def conflicting_records(ev: DataFrame, raw: DataFrame) -> DataFrame:
    """Events that arrived more than once with different content: a sign of tampering or of faulty resending.

    Stored events and received records, valid or not, count alike; rows without
    an id are left out. Returns ``event_id``, ``copies``, ``versions`` (different
    contents), ``fields`` (those that disagree, sorted) and ``stored`` (whether the
    event table has it). Times compare as instants where a load would accept
    them, null ``details`` as ``{}``, all else as exact text; null disagrees with any text.

    A digest of each row tells which ids disagree at all, so only their rows
    are compared field by field.
    """
    def told(rows: DataFrame, time: Column, stored: bool) -> DataFrame:
        text = {c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in CONTENT}
        instant = F.concat(F.lit("@"), F.unix_micros(time).cast("string"))
        text |= {"timestamp_utc": F.coalesce(instant, text["timestamp_utc"]), "details": F.coalesce("details", F.lit("{}"))}
        return rows.where("event_id is not null").select("event_id", F.lit(stored).alias("stored"), *[c.alias(name) for name, c in text.items()])

    received = F.when(timeparse.is_iso_instant("timestamp_utc"), timeparse.iso_instant("timestamp_utc"))
    rows = told(ev, F.col("timestamp_utc"), True).unionByName(told(raw, received, False))
    digest = F.xxhash64(*CONTENT)
    suspects = rows.groupBy("event_id").agg(F.min(digest).alias("least"), F.max(digest).alias("most")).where("least <> most").select("event_id")
    differs = [F.when(F.min(c) != F.max(c), F.lit(c)) for c in sorted(CONTENT)]
    return rows.join(suspects, "event_id", "left_semi").groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct(*CONTENT).alias("versions"), F.array_compact(F.array(*differs)).alias("fields"),
        F.bool_or("stored").alias("stored"))


def records_of_lines(logs: DataFrame) -> DataFrame:
    """The record each log line holds, every member as text, with ``reason`` where it is no valid record.

    ``details`` is the member's JSON text, ``{}`` when the line has none. A
    line that is not one JSON object has the reason ``not_json_object``.
    """
    members = F.from_json(jsonvals.single("line"), "map<string,string>")
    nested = F.from_json(jsonvals.single("line"), "details variant").getField("details")
    fields = [F.col("_members").getItem(c).alias(c) for c in RECORD_FIELDS if c != "details"]
    records = (logs.select("ts_ns", "line", members.alias("_members"), nested.alias("_details"))
               .select("ts_ns", "line", F.col("_members").isNull().alias("_unreadable"), *fields,
                       F.coalesce(F.to_json("_details"), F.lit("{}")).alias("details")))
    checked = ingest.rejection_reason(records)
    return checked.withColumn("reason", F.when(F.col("_unreadable"), F.lit("not_json_object"))
                              .otherwise(F.col("reason"))).drop("_unreadable")


def events_of_records(records: DataFrame) -> DataFrame:
    """One stored event per id: its earliest valid record, and of several at that time the lowest line."""
    record = F.struct("ts_ns", "line", *[c for c in RECORD_FIELDS if c != "event_id"])
    earliest = (records.where(F.col("reason").isNull()).groupBy("event_id").agg(F.min(record).alias("_r"))
                .select("event_id", *[F.col(f"_r.{c}").alias(c) for c in RECORD_FIELDS if c != "event_id"]))
    return ingest.to_stored_rows(earliest)


def restore_events(logs: DataFrame, folder: str) -> DataFrame:
    """Rebuild the event table from log streams below ``folder`` and return it.

    Events go to ``events``, lines without a valid record to ``rejected``,
    each with its reason. Repeated entries and their order change nothing.
    """
    records = records_of_lines(logs)
    (records.where(F.col("reason").isNotNull()).select("ts_ns", "line", "reason")
     .write.parquet(os.path.join(folder, "rejected")))
    events = os.path.join(folder, "events")
    ingest.write_events(events_of_records(records), events)
    return ingest.read_stored(logs.sparkSession, events)
