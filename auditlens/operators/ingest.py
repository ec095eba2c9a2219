"""Ingest of raw batches into the stored event table, time recovery, and log-line publishing.

A raw batch holds records as received (every field text), in input order
``batch_file`` then ``record_no``. Loading validates each record, keeps the
first valid record per ``event_id``, skips ids the table already holds (stored
rows never change), parses the UTC time and appends. Rerunning a load adds
nothing, and a rerun after an interrupted load adds exactly what is missing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from auditlens.functions import ipaddr, jsonvals, timecols, timeparse
from auditlens.operators import idindex
from auditlens.session import checkpointed
from auditlens.sources.tables import EVENT_COLUMNS, RECORD_FIELDS

# Fields a record cannot lack, in the order they are checked.
REQUIRED_FIELDS = ["event_id", "timestamp_raw", "timestamp_utc", "timezone", "source_system", "source_type",
                   "user_id", "action", "result"]


def conform_events(raw: DataFrame) -> DataFrame:
    """Keep the twelve record fields (plus file and position when present); absent fields become null.

    Unknown fields are dropped. ``details`` stays null here; storing turns it into ``{}``.
    """
    keep = [c for c in ("batch_file", "record_no") if c in raw.columns]
    fields = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in RECORD_FIELDS]
    return raw.select(*keep, *fields)


def rejection_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing check of a raw record, null when it is valid."""
    reason = F.lit(None).cast("string")
    checks = [(F.col(f).isNull(), f"missing_{f}") for f in REQUIRED_FIELDS]
    checks.append((~timeparse.is_iso_instant("timestamp_utc"), "bad_timestamp_utc"))
    checks.append((F.col("user_ip").isNotNull() & ~ipaddr.is_ip("user_ip"), "bad_user_ip"))
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return df.withColumn("reason", reason)


def reject_invalid_records(raw: DataFrame) -> DataFrame:
    """Raw records failing validation, each with its first failing reason (every copy judged alone)."""
    return rejects_of_checked(rejection_reason(raw))


def rejects_of_checked(checked: DataFrame) -> DataFrame:
    """As :func:`reject_invalid_records`, for records that have their ``reason``."""
    return checked.where(F.col("reason").isNotNull()).select("batch_file", "record_no", "event_id", "reason")


class InvalidRecords(ValueError):
    """Raised by a strict validation when a batch holds invalid records."""


def validate_events(raw: DataFrame, strict: bool = False) -> DataFrame:
    """The rejects of a batch with their reasons; with ``strict``, fail instead when there is any."""
    rejects = reject_invalid_records(raw)
    if strict and not rejects.isEmpty():
        first = rejects.first()
        raise InvalidRecords(f"invalid record {first.batch_file}#{first.record_no}: {first.reason}")
    return rejects


def first_valid_records(raw: DataFrame) -> DataFrame:
    """The first valid record per ``event_id`` in input order, plus how many valid copies the id had."""
    return first_of_checked(rejection_reason(raw))


def first_of_checked(checked: DataFrame) -> DataFrame:
    """As :func:`first_valid_records`, for records that have their ``reason``.

    ``min`` over a struct led by (batch_file, record_no) picks the earliest
    record; it aggregates partially in every task, so a much-repeated id is
    never gathered in one place.
    """
    valid = checked.where(F.col("reason").isNull())
    record = F.struct("batch_file", "record_no", *[c for c in RECORD_FIELDS if c != "event_id"])
    firsts = valid.groupBy("event_id").agg(F.min(record).alias("_r"), F.count(F.lit(1)).alias("_copies"))
    return firsts.select("event_id", "_copies", *[F.col(f"_r.{c}").alias(c) for c in
                                                 ["batch_file", "record_no"] + RECORD_FIELDS if c != "event_id"])


def with_time_columns(df: DataFrame, text: str = "timestamp_utc") -> DataFrame:
    """Parse ISO ``timestamp_utc`` text (``Z`` or an offset) to an instant; add ``hour_utc`` and ISO ``dow_utc``."""
    parsed = df.withColumn("timestamp_utc", timeparse.iso_instant(text))
    return (parsed.withColumn("hour_utc", timecols.utc_hour("timestamp_utc"))
            .withColumn("dow_utc", timecols.iso_weekday("timestamp_utc")))


def to_stored_rows(records: DataFrame) -> DataFrame:
    """Shape validated records as stored events: parsed UTC time, hour, ISO weekday, ``{}`` for null details."""
    shaped = with_time_columns(records).withColumn("details", F.coalesce("details", F.lit("{}")))
    return shaped.select(*EVENT_COLUMNS)


def already_stored(ids: DataFrame, stored: DataFrame) -> DataFrame:
    """The ids of ``ids`` (distinct) that ``stored`` holds.

    A batch is small next to the stored table, so the join is a semi-join of
    the stored ids against the batch's ids: once the batch side has been
    computed, adaptive execution sees its real size and broadcasts it when
    small, and the stored table is then scanned but never shuffled. Counting
    the batch up front instead would compute it twice.
    """
    return stored.select("event_id").join(ids, "event_id", "left_semi").distinct()


def new_events(raw: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Rows a load of ``raw`` adds to ``stored``: first valid record per new id, in the stored schema."""
    firsts = first_valid_records(raw)
    if stored is not None:
        found = already_stored(firsts.select("event_id"), stored)
        firsts = firsts.join(found, "event_id", "left_anti")
    return to_stored_rows(firsts)


def load_reconciliation(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """One row reconciling a load: read, rejected, repeated, already stored, added, and stored after.

    ``records_read = records_rejected + records_repeated + records_already_stored + rows_added``.
    """
    checked = rejection_reason(raw)
    read = checked.agg(F.count(F.lit(1)).alias("records_read"),
                       F.count_if(F.col("reason").isNotNull()).alias("records_rejected"))
    copies = checked.where(F.col("reason").isNull()).groupBy("event_id").agg(F.count(F.lit(1)).alias("_copies"))
    found = already_stored(copies.select("event_id"), stored).withColumn("_stored", F.lit(True))
    ids = copies.join(found, "event_id", "left")
    per_id = ids.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("records_repeated"),
                     F.count_if(F.col("_stored").isNotNull()).alias("records_already_stored"),
                     F.count_if(F.col("_stored").isNull()).alias("rows_added"))
    stored_rows = stored.agg(F.count(F.lit(1))).scalar()
    ids_summary = per_id.select(F.struct("records_repeated", "records_already_stored", "rows_added")).scalar()
    return read.select(
        "records_read", "records_rejected",
        ids_summary.getField("records_repeated").alias("records_repeated"),
        ids_summary.getField("records_already_stored").alias("records_already_stored"),
        ids_summary.getField("rows_added").alias("rows_added"),
        (stored_rows + ids_summary.getField("rows_added")).cast("long").alias("rows_stored"))


def normalize_timestamps(raw: DataFrame, local_zone: str = timeparse.DEFAULT_LOCAL_ZONE) -> DataFrame:
    """Each raw record's UTC instant recovered from ``timestamp_raw`` alone."""
    return raw.select("batch_file", "record_no", "event_id", "timestamp_raw",
                      timeparse.raw_instant("timestamp_raw", local_zone).alias("parsed_utc"))


def timestamp_mismatches(ev: DataFrame, local_zone: str = timeparse.DEFAULT_LOCAL_ZONE,
                         tolerance_s: int = 0) -> DataFrame:
    """Stored events whose raw source time, read alone, disagrees with ``timestamp_utc`` beyond the tolerance."""
    parsed = ev.select("event_id", "timestamp_raw", "timestamp_utc",
                       timeparse.raw_instant("timestamp_raw", local_zone).alias("parsed_utc"))
    diff = F.unix_micros("parsed_utc") - F.unix_micros("timestamp_utc")
    off = F.col("parsed_utc").isNull() | (F.abs(diff) > F.lit(tolerance_s * timecols.MICROS_PER_SECOND))
    return parsed.where(off).withColumn("skew_seconds", timecols.seconds_between("parsed_utc", "timestamp_utc"))


def to_log_lines(ev: DataFrame, job: str = "regaudit-loader") -> DataFrame:
    """Log entries of stored events: stream labels, time in ns and one compact JSON line per event.

    ``details`` is nested as JSON (not quoted text) when it parses, and kept
    as a JSON string otherwise; null members are written as JSON null.
    """
    parsed = F.try_parse_json(jsonvals.single("details"))
    as_text = F.variant_get(F.parse_json(F.to_json(F.array(F.col("details")))), "$[0]", "variant")
    details = F.when(parsed.isNotNull() | F.col("details").isNull(), parsed).otherwise(as_text)
    record = F.struct(
        "event_id", "timestamp_raw", timecols.iso_utc_text("timestamp_utc").alias("timestamp_utc"), "timezone",
        "source_system", "source_type", "user_id", "user_ip", "action", "resource", "result",
        details.alias("details"))
    line = F.to_json(record, {"ignoreNullFields": "false"})
    return ev.select("source_system", "source_type", F.lit(job).alias("job"), F.col("timestamp_utc").alias("ts"),
                     (F.unix_micros("timestamp_utc") * F.lit(1000)).alias("ts_ns"), line.alias("line"))


def write_log_streams(logs: DataFrame, path: str, mode: str = "append") -> None:
    """Write one log stream per (source_system, source_type), time-ordered within each stream.

    Range partitioning on (labels, time) keeps each output file a contiguous,
    sorted slice of one stream, and splits a busy stream over many tasks.
    """
    (logs.repartitionByRange("source_system", "source_type", "ts_ns")
     .sortWithinPartitions("source_system", "source_type", "ts_ns")
     .write.mode(mode).partitionBy("source_system", "source_type").parquet(path))


def write_events(events: DataFrame, path: str, if_empty: bool = False) -> bool:
    """Append stored events, partitioned by UTC date so time-scoped reads prune folders.

    Rows are dealt to tasks by date first, so a date gets one file, or several
    of a good size if it is large.

    With ``if_empty`` nothing is written when ``path`` already holds a row;
    returns whether rows were written.
    """
    spark = events.sparkSession
    if if_empty and table_exists(spark, path) and not read_stored(spark, path).isEmpty():
        return False
    (events.withColumn("event_date", timecols.utc_date("timestamp_utc")).hint("rebalance", F.col("event_date"))
     .write.mode("append").partitionBy("event_date").parquet(path))
    return True


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds anything (a table written at least once)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and len(fs.listStatus(hpath)) > 0


def read_stored(spark: SparkSession, path: str, with_date: bool = False) -> DataFrame:
    """Read an event table written by :func:`write_events`.

    With ``with_date`` the ``event_date`` partition column is kept, so date
    filters prune folders; otherwise the stored schema is returned.
    """
    from pyspark.sql import types as T

    from auditlens.sources.tables import EVENT_SCHEMA

    schema = T.StructType(EVENT_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
    df = spark.read.schema(schema).parquet(path)
    return df if with_date else df.select(*EVENT_COLUMNS)


def load_report(raw: DataFrame, ev: DataFrame, logs: DataFrame) -> DataFrame:
    """One row reconciling a load end to end: records read, rows stored, log entries and log streams."""
    streams = logs.select("source_system", "source_type").distinct()
    return raw.agg(F.count(F.lit(1)).alias("records_read")).select(
        "records_read",
        ev.agg(F.count(F.lit(1))).scalar().alias("rows_stored"),
        logs.agg(F.count(F.lit(1))).scalar().alias("log_entries"),
        streams.agg(F.count(F.lit(1))).scalar().alias("log_streams"))


def load_batch(raw: DataFrame, stored: DataFrame, target_path: str, quarantine_path: str,
               if_empty: bool = False, index_path: str | None = None) -> Row | None:
    """Load a raw batch: quarantine rejects, append new events to ``target_path``, report the counts.

    ``stored`` must include what ``target_path`` already holds. The batch is
    read and checked once; everything else works on the checked records. The
    report has the columns of :func:`load_reconciliation` and is counted while
    the rows are written. Rejects are written per ``batch_file`` with dynamic
    partition overwrite, so a rerun replaces rather than repeats them; new
    events are found by anti-join against ``stored``, so a rerun - also after an
    interrupted run - appends only what is missing. With ``if_empty`` the load
    is skipped (returning None) when ``stored`` holds any row, for one-time
    initial loads.

    ``index_path`` names an index of the ids in ``stored`` (see
    :mod:`auditlens.operators.idindex`). The load then reads that instead of
    the stored ids, and adds its own. It is made from ``stored`` if it doesn't exist.
    """
    if if_empty and not stored.isEmpty():
        return None
    before = stored.count()
    received = Observation("received")
    checked = checkpointed(rejection_reason(raw).observe(
        received, F.count(F.lit(1)).alias("records_read"), F.count_if(F.col("reason").isNotNull()).alias("records_rejected")))
    rejects_of_checked(checked).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_file").parquet(quarantine_path)
    result = add_new_events(checked, stored, target_path, index_path, uuid.uuid4().hex)
    read = {"records_read": 0, "records_rejected": 0} if checked.isEmpty() else received.get  # Spark observes no empty table
    return Row(**read, **result, rows_stored=before + result["rows_added"])


def add_new_events(checked: DataFrame, stored: DataFrame, target_path: str, index_path: str | None = None, load: str = "") -> dict[str, int]:
    """Append the events of checked records whose ids are not stored yet; returns how many ids came to what.

    With an index, its folders tell which ids are stored. A ``load`` that begins
    for the second time was interrupted, so it may have stored events and not
    their ids: the stored events themselves are asked then.
    """
    firsts = first_of_checked(checked)
    ids, again = firsts.select("event_id"), False
    if index_path is None:
        found = already_stored(ids, stored)
    else:
        spark = checked.sparkSession
        if not table_exists(spark, os.path.join(index_path, "ids")):
            idindex.add_ids(stored, index_path)
        ids, again = checkpointed(ids), not idindex.begin(spark, index_path, load)
        found = already_stored(ids, stored) if again else idindex.known_ids(ids, index_path)
    result = Observation("result")
    is_new = F.col("_stored").isNull()
    told = checkpointed(firsts.join(found.withColumn("_stored", F.lit(True)), "event_id", "left").observe(
        result, F.sum(F.col("_copies") - 1).alias("records_repeated"), F.count_if(~is_new).alias("records_already_stored"),
        F.count_if(is_new).alias("rows_added")))
    write_events(to_stored_rows(told.where(is_new)), target_path)
    if index_path is not None:
        idindex.add_ids(told if again else told.where(is_new), index_path)
    return {"records_repeated": 0, "records_already_stored": 0, "rows_added": 0} if told.isEmpty() else result.get
