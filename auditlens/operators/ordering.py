"""Splitting time-ordered work on one key over many tasks.

Ordered analyses (a trailing time window per address, the next event of an
account) partition by a key. One key can hold a large share of all rows - a
brute-forced address, a monitoring account - and a plain
``Window.partitionBy(key)`` would put all of it in one task.

``with_time_buckets`` adds a time bucket to the partition key. Each row lives
in its home bucket and is also copied, flagged as not at home, into the
neighbouring buckets whose rows may need it: ``forward`` for trailing windows
(rows of the next ``carry_s`` seconds look back at it), ``backward`` for
look-ahead (rows of the previous ``carry_s`` seconds look forward to it).
Results are read from home rows only, and are exact as long as the analysis
never looks further than ``carry_s``. The copies add about ``carry_s /
bucket_s`` of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.timecols import MICROS_PER_SECOND


def with_time_buckets(df: DataFrame, ts: str, bucket_s: int, carry_s: int,
                      direction: str = "forward") -> DataFrame:
    """Add ``_bucket`` (partition part) and ``_home`` (row belongs to that bucket)."""
    if bucket_s <= 0:
        raise ValueError("bucket_s must be positive")
    step = F.lit(bucket_s * MICROS_PER_SECOND)
    micros = F.unix_micros(F.col(ts))
    home = F.floor(micros / step)
    carry = F.lit(carry_s * MICROS_PER_SECOND)
    if direction == "forward":
        first, last = home, F.floor((micros + carry) / step)
    elif direction == "backward":
        first, last = F.floor((micros - carry) / step), home
    else:
        raise ValueError("direction must be 'forward' or 'backward'")
    return (df.withColumn("_home_bucket", home)
            .withColumn("_bucket", F.explode(F.sequence(first, last)))
            .withColumn("_home", F.col("_bucket") == F.col("_home_bucket"))
            .drop("_home_bucket"))


def number_rows(df: DataFrame, bucket: str, order: list[str], name: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... in ``(bucket, *order)`` order without a single-task window.

    ``bucket`` must be a coarse, order-compatible key (for example a time
    bucket). Rows are numbered inside each bucket; a bucket's offset is the
    running total of the counts of all earlier buckets.
    """
    from pyspark.sql import Window

    local = F.row_number().over(Window.partitionBy(bucket).orderBy(*order))
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_count"))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(bucket, F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset"))
    numbered = df.withColumn("_local", local).join(offsets, bucket)
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_local", "_offset")
