"""Time columns computed from the instant alone, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    return F.unix_micros(_c(ts))


def utc_date(ts="timestamp_utc") -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))


def utc_hour(ts="timestamp_utc") -> Column:
    """Hour of day, 0-23, in UTC."""
    return F.pmod(F.floor(F.unix_micros(_c(ts)) / F.lit(3_600 * MICROS_PER_SECOND)), F.lit(24)).cast("int")


def iso_weekday(ts="timestamp_utc") -> Column:
    """ISO weekday of the UTC date: Monday 1 to Sunday 7."""
    return (F.weekday(utc_date(ts)) + 1).cast("int")


def floor_to_seconds(ts, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket (aligned to 1970 UTC) holding the instant."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    return F.when(diff >= 0, F.floor(diff / F.lit(MICROS_PER_SECOND))).otherwise(
        -F.floor(-diff / F.lit(MICROS_PER_SECOND))).cast("long")


def iso_utc_text(ts) -> Column:
    """ISO-8601 text of the instant in UTC: ``2026-03-15T14:23:11Z``, with ``.ffffff`` when not whole seconds."""
    micros = F.unix_micros(_c(ts))
    day_us = 86_400 * MICROS_PER_SECOND
    in_day = F.pmod(micros, F.lit(day_us))
    secs = F.floor(in_day / F.lit(MICROS_PER_SECOND)).cast("long")
    frac = F.pmod(in_day, F.lit(MICROS_PER_SECOND))
    two = lambda c: F.lpad(c.cast("string"), 2, "0")
    clock = F.concat(two(F.floor(secs / 3600)), F.lit(":"), two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
                     F.lit(":"), two(F.pmod(secs, F.lit(60))))
    fraction = F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(micros.isNotNull(), F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"), clock,
                                                fraction, F.lit("Z")))
