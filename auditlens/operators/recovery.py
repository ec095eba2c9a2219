"""Event times recovered from source text alone, with the order of ids telling how ambiguous clocks were set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import timeparse
from auditlens.operators.trail import event_number

BLOCK = 100_000  # event numbers that one task puts in order at once
MARGIN = 1_000  # numbers beyond a block's ends whose times it sees, too
NEIGHBOURS = 16  # events on either side whose stated times count
MOST_MICROS = 6 * 3_600_000_000  # a neighbour further out of order than this says nothing about the clock


def _disorder(instant: Column, earlier: Column, later: Column) -> Column:
    """How far ``instant`` lies before its earlier neighbours and after its later ones, added up."""
    beyond = lambda gap: F.least(F.greatest(gap, F.lit(0)), F.lit(MOST_MICROS)).cast("long")
    at, start = F.unix_micros(instant), F.lit(0).cast("long")
    return (F.aggregate(earlier, start, lambda total, t: total + beyond(t - at))
            + F.aggregate(later, start, lambda total, t: total + beyond(at - t)))


def recover_event_times(ev: DataFrame, local_zone: str = timeparse.DEFAULT_LOCAL_ZONE) -> DataFrame:
    """Each event's UTC time from ``timestamp_raw`` and the order of ids: ``event_id, timestamp_raw, recovered_utc, reading``.

    Text with a zone is ``stated``. A wall time without one is read as
    ``local`` or as ``utc``, whichever fits better between the stated times of
    events with neighbouring numbers; ``local`` where both fit alike or the id
    has no number. Other text gives nulls. Numbers are compared in blocks that
    overlap a little, so no task orders all events.
    """
    number, stated = event_number(), timeparse.iso_instant("timestamp_raw")
    rows = ev.select("event_id", "timestamp_raw", number.alias("_n"), stated.alias("_stated"),
                     timeparse.local_wall_instant("timestamp_raw", local_zone).alias("_local"),
                     timeparse.local_wall_instant("timestamp_raw", "UTC").alias("_utc"))
    block = lambda n: F.floor(n / F.lit(BLOCK))
    near = F.when(F.col("_stated").isNotNull(), F.array_distinct(F.array(*[block(F.col("_n") + d) for d in (0, -MARGIN, MARGIN)])))
    unnumbered = -1 - F.pmod(F.xxhash64("event_id"), F.lit(4096))
    placed = (rows.withColumn("_own", F.coalesce(block(F.col("_n")), unnumbered))
              .withColumn("_block", F.explode(F.when(F.col("_n").isNull(), F.array("_own")).otherwise(F.coalesce(near, F.array("_own")))))
              .withColumn("_anchor", F.when(F.col("_n").isNotNull(), F.unix_micros("_stated"))))
    order = Window.partitionBy("_block").orderBy("_n")
    around = placed.select("*", F.collect_list("_anchor").over(order.rowsBetween(-NEIGHBOURS, -1)).alias("_earlier"),
                           F.collect_list("_anchor").over(order.rowsBetween(1, NEIGHBOURS)).alias("_later"))
    disorder = lambda c: _disorder(F.col(c), F.col("_earlier"), F.col("_later"))
    reading = (F.when(F.col("_stated").isNotNull(), "stated")
               .when(F.col("_local").isNotNull(), F.when(disorder("_utc") < disorder("_local"), "utc").otherwise("local")))
    return (around.where(F.col("_block") == F.col("_own")).withColumn("reading", reading)
            .select("event_id", "timestamp_raw", F.when(F.col("reading") == "utc", F.col("_utc")).otherwise(F.coalesce("_stated", "_local"))
                    .alias("recovered_utc"), "reading"))
