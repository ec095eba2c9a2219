"""Declared schemas and readers of the audit tables.

Every reader passes an explicit schema, so no job pays for schema inference
and a drifting source fails loudly instead of changing column types.

Tables:

* ``audit_events`` - the stored event table, one row per loaded event.
* ``audit_raw`` - a received batch of raw records, every field still text.
* ``log_lines`` - stored log streams: labels, time and one JSON line per entry.
* ``staff_directory`` - accounts known to HR and IT.
* ``ip_ranges`` - known networks in CIDR text with category and location.
* ``ip_watchlist`` - addresses under watch.
* ``ip_assignments`` - networks with the period in which each assignment was valid.
* ``staff_teams`` - the team and manager of accounts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from auditlens.functions import jsonvals
from auditlens.session import scratch_path, shared_root

S = T.StringType()

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", S),
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("timestamp_raw", S),
    T.StructField("timezone", S),
    T.StructField("source_system", S),
    T.StructField("source_type", S),
    T.StructField("user_id", S),
    T.StructField("user_ip", S),
    T.StructField("action", S),
    T.StructField("resource", S),
    T.StructField("result", S),
    T.StructField("details", S),
    T.StructField("hour_utc", T.IntegerType()),
    T.StructField("dow_utc", T.IntegerType()),
])
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# The twelve fields a source record carries, all as text.
RECORD_FIELDS = ["event_id", "timestamp_utc", "timestamp_raw", "timezone", "source_system",
                 "source_type", "user_id", "user_ip", "action", "resource", "result", "details"]
RECORD_SCHEMA = T.StructType([T.StructField(name, S) for name in RECORD_FIELDS])

RAW_SCHEMA = T.StructType([T.StructField("batch_file", S), T.StructField("record_no", T.LongType())]
                          + list(RECORD_SCHEMA.fields))

LOG_SCHEMA = T.StructType([
    T.StructField("source_system", S),
    T.StructField("source_type", S),
    T.StructField("job", S),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ts_ns", T.LongType()),
    T.StructField("line", S),
])
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

DIRECTORY_SCHEMA = T.StructType([
    T.StructField("user_id", S),
    T.StructField("display_name", S),
    T.StructField("category", S),
    T.StructField("department", S),
    T.StructField("role", S),
    T.StructField("terminated_on", T.DateType()),
])

RANGES_SCHEMA = T.StructType([T.StructField("cidr", S), T.StructField("category", S),
                              T.StructField("location", S)])

WATCHLIST_SCHEMA = T.StructType([T.StructField("user_ip", S), T.StructField("listed_on", T.DateType()),
                                 T.StructField("note", S)])

ASSIGNMENTS_SCHEMA = T.StructType([T.StructField("cidr", S), T.StructField("category", S),
                                   T.StructField("location", S), T.StructField("valid_from", T.DateType()),
                                   T.StructField("valid_to", T.DateType())])

TEAMS_SCHEMA = T.StructType([T.StructField("user_id", S), T.StructField("team", S), T.StructField("manager_id", S)])

SCHEMAS = {
    "audit_events": EVENT_SCHEMA,
    "audit_raw": RAW_SCHEMA,
    "log_lines": LOG_SCHEMA,
    "staff_directory": DIRECTORY_SCHEMA,
    "ip_ranges": RANGES_SCHEMA,
    "ip_watchlist": WATCHLIST_SCHEMA,
    "ip_assignments": ASSIGNMENTS_SCHEMA,
    "staff_teams": TEAMS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder: ``<dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_events")


def audit_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_raw")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_directory")


def ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_ranges")


def ip_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_watchlist")


def ip_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_assignments")


def staff_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_teams")


def read_event_files(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """Read source event files: a JSON array per file, or JSON Lines when ``lines``.

    Fields are read as text with a declared schema (a nested ``details`` object
    is kept as its JSON text); unknown fields are dropped. Each record carries
    its file name and position so that "first record wins" is well defined.
    A large file of either kind is read by several tasks; see :func:`records_of_arrays`.
    """
    from pyspark.sql import functions as F

    place = [F.col("_metadata.file_name").alias("batch_file"), F.col("_metadata.file_block_start").alias("_block")]
    if lines:
        return number_records(spark.read.schema(RECORD_SCHEMA).json(path).select("*", *place))
    return number_records(records_of_arrays(spark.read.text(path).select("value", *place)), "_order")


# Text in quotes, escaped quotes included.
QUOTED_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
PIECES_TOGETHER = 65_536  # pieces of a file that are numbered in one go


def records_of_arrays(text: DataFrame) -> DataFrame:
    """The records of JSON array files, given their lines (``value, batch_file, _block``) as they were read.

    JSON text has no line break inside quotes, so each line tells by itself how
    many braces it opens and closes. Their running sum, first inside each split
    and then over the splits of a file, shows the lines on which no record is
    open; the file is cut there. Records on one line stay together. A piece
    that is no valid JSON gives one record without any field. The pieces are
    written as JSON Lines below the session's checkpoint folder and read from
    there, so that nested ``details`` keep their exact text.

    Returns the record fields, ``batch_file``, and ``_block`` and ``_order``, which tell the place in the file.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    split = ["batch_file", "_block"]
    bare = F.regexp_replace("value", QUOTED_PATTERN, "")
    braces = lambda brace: F.length(bare) - F.length(F.replace(bare, F.lit(brace), F.lit("")))
    inside = Window.partitionBy(*split).orderBy("_pos")
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    own = (text.withColumn("_pos", F.monotonically_increasing_id()).withColumn("_opened", braces("{") - braces("}"))
           .withColumn("_open", F.coalesce(F.sum("_opened").over(before(inside)), F.lit(0))))

    # A few rows per split: how many of its lines start with so many braces open, counted from the split's start.
    levels = own.groupBy(*split, "_open").agg(F.count(F.lit(1)).alias("_lines"), F.sum("_opened").alias("_opened"))
    splits = Window.partitionBy("batch_file").orderBy("_block")
    opened = levels.groupBy(*split).agg(F.sum("_opened").alias("_opened"), F.collect_list(F.struct("_open", "_lines")).alias("_levels"))
    opened = opened.withColumn("_open_before", F.coalesce(F.sum("_opened").over(before(splits)), F.lit(0)))
    cuts = F.aggregate("_levels", F.lit(0).cast("long"),
                       lambda n, x: n + F.when(x["_open"] + F.col("_open_before") <= 0, x["_lines"]).otherwise(0))
    starts = (opened.withColumn("_cuts", cuts)
              .select(*split, "_open_before", F.coalesce(F.sum("_cuts").over(before(splits)), F.lit(0)).alias("_cuts_before")))

    is_cut = (F.col("_open") + F.col("_open_before") <= 0).cast("long")
    piece = F.col("_cuts_before") + F.sum(is_cut).over(inside)
    pieces = (own.join(starts, split).withColumn("_piece", piece).groupBy("batch_file", "_piece")
              .agg(F.sort_array(F.collect_list(F.struct("_block", "_pos", "value"))).alias("_lines")))
    bare_text = F.ltrim(F.rtrim(F.array_join(F.col("_lines.value"), " "), F.lit(" \t,]")), F.lit(" \t,["))
    records = F.coalesce(jsonvals.single(F.concat(F.lit("["), F.col("_text"), F.lit("]"))), F.lit("[{}]"))
    line = F.concat(F.rtrim(F.to_json(F.struct("batch_file", "_piece")), F.lit("}")), F.lit(',"_records":'), records, F.lit("}"))
    shared_root(text.sparkSession)
    folder = scratch_path(text.sparkSession, "json-lines")
    pieces.select("batch_file", "_piece", bare_text.alias("_text")).where("_text <> ''").select(line).write.text(folder)
    schema = T.StructType([T.StructField("batch_file", S), T.StructField("_piece", T.LongType()), T.StructField("_records", T.ArrayType(RECORD_SCHEMA))])
    return (text.sparkSession.read.schema(schema).json(folder).select("batch_file", "_piece", F.posexplode("_records").alias("_at", "_record"))
            .select("_record.*", "batch_file", F.floor(F.col("_piece") / PIECES_TOGETHER).alias("_block"),
                    F.struct("_piece", "_at").alias("_order")))


def number_records(df: DataFrame, order: str | None = None) -> DataFrame:
    """Number the records of each ``batch_file`` from 0 in file order, given the start ``_block`` of each one's split.

    Call it on rows as they were read, or name the column that tells their
    ``order`` inside a split. Records are numbered inside their split, and a
    split starts where the counts of the earlier ones end, so a large file
    stays spread over many tasks.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    # Ids rise within a task, and a split is read by one task.
    read = df.withColumn("_pos", F.col(order) if order else F.monotonically_increasing_id())
    inside = F.row_number().over(Window.partitionBy("batch_file", "_block").orderBy("_pos")) - 1
    earlier = Window.partitionBy("batch_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy("batch_file", "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        "batch_file", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    numbered = read.withColumn("_inside", inside).join(starts, ["batch_file", "_block"])
    return numbered.withColumn("record_no", (F.col("_start") + F.col("_inside")).cast("long")).select(RAW_SCHEMA.fieldNames())
