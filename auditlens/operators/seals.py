"""Seals over the stored events: a chain of daily digests that shows any later change to the trail."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions import timecols
from auditlens.sources.tables import EVENT_COLUMNS


def event_digest() -> Column:
    """SHA-256 of an event's columns, each as text after its length in bytes; null is ``-``, times are microseconds."""
    def told(name: str) -> Column:
        text = (F.unix_micros(name) if name == "timestamp_utc" else F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[told(c) for c in EVENT_COLUMNS]), 256)


def daily_seals(ev: DataFrame) -> DataFrame:
    """One row per UTC date with events: ``day, events, seal``. The order of rows doesn't matter.

    Event digests are combined per minute, minutes per hour and hours per day,
    so no task holds more than the digests of one minute. A day's seal covers
    the seal before it. Only that last step sees all days at once, one short row each.
    """
    of_parts = lambda *order: F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(*order, "digest"))), lambda x: x["digest"]), ""), 256)
    minutes = (ev.select(timecols.floor_to_seconds("timestamp_utc", 60).alias("minute"), event_digest().alias("digest"))
               .groupBy("minute").agg(of_parts().alias("digest"), F.count(F.lit(1)).alias("events")))
    hours = (minutes.groupBy(timecols.floor_to_seconds("minute", 3600).alias("hour"))
             .agg(of_parts("minute").alias("digest"), F.sum("events").alias("events")))
    days = (hours.groupBy(timecols.utc_date("hour").alias("day"))
            .agg(of_parts("hour").alias("digest"), F.sum("events").alias("events")))
    chain = F.aggregate(
        F.sort_array(F.collect_list(F.struct("day", "events", "digest"))),
        F.expr("struct('' AS seal, CAST(array() AS array<struct<day: date, events: bigint, seal: string>>) AS rows)"),
        lambda done, x: _sealed(done, x, F.sha2(F.concat(done["seal"], x["digest"]), 256)), lambda done: done["rows"])
    return days.agg(chain.alias("rows")).select(F.inline("rows"))


def _sealed(done: Column, day: Column, seal: Column) -> Column:
    row = F.struct(day["day"].alias("day"), day["events"].alias("events"), seal.alias("seal"))
    return F.struct(seal.alias("seal"), F.array_append(done["rows"], row).alias("rows"))


def write_seals(ev: DataFrame, path: str) -> None:
    """Seal the events and keep the seals in a new table at ``path``; a table that exists is never replaced."""
    daily_seals(ev).coalesce(1).write.mode("errorifexists").parquet(path)


def first_changed_day(ev: DataFrame, seals: DataFrame) -> dt.date | None:
    """The first date whose events no longer fit the ``seals`` written earlier, or None if all do.

    Events removed or added count like changed ones. Dates after the last sealed one are new and are not judged.
    """
    last = seals.agg(F.max("day")).scalar()
    now = daily_seals(ev).select("day", F.col("seal").alias("_now")).where(F.col("day") <= last)
    differs = ~F.col("seal").eqNullSafe(F.col("_now"))
    return seals.select("day", "seal").join(now, "day", "full").where(differs).agg(F.min("day")).first()[0]
