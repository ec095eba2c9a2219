"""The weekly rhythm of each source system, and hours that fall out of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions import timecols

TEST_DAYS = 7
BORROWED = 2.0  # an hour of the week weighs its own past against this many like hours of other days
WIDTH = 3.0  # spread of the usual range, in standard deviations


def expected_volume(ev: DataFrame) -> DataFrame:
    """Events per system and hour of the last seven dates, with the expected number and the usual range ``low`` to ``high``.

    Learned from earlier dates only. An hour is expected to be like the same
    hour of the same weekday before, and, as those are few, like that hour on
    other working days or on other weekend days. The range grows with the
    system's past deviations. Systems without earlier events are left out.
    Events are reduced to one row per system and hour at once; all else works on those.
    """
    hourly = ev.groupBy("source_system", timecols.floor_to_seconds("timestamp_utc", 3600).alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    day = timecols.utc_date("hour")
    last = hourly.agg(F.max(day)).scalar()
    span = F.struct(hourly.agg(F.min(day)).scalar().alias("first"), F.date_sub(last, TEST_DAYS - 1).alias("test"), last.alias("last"))
    systems = (hourly.withColumn("_span", span).where(day < F.col("_span.test"))
               .select("source_system", F.col("_span.first").alias("_first"), F.col("_span.test").alias("_test"), F.col("_span.last").alias("_last"))
               .distinct())
    hours = (systems.select("source_system", "_test", F.explode(F.sequence("_first", "_last")).alias("_day"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_clock"))
             .withColumn("hour", F.timestamp_seconds(F.unix_date("_day").cast("long") * 86_400 + F.col("_clock") * 3600)))
    filled = (hours.join(hourly, ["source_system", "hour"], "left").na.fill(0, ["events"])
              .select("source_system", "hour", "events", "_clock", F.weekday("_day").alias("_weekday"),
                      (F.weekday("_day") >= 5).alias("_weekend"), (F.col("_day") < F.col("_test")).alias("_past")))

    past = filled.where("_past")
    total = lambda name: (F.sum("events").alias(f"{name}_sum"), F.count(F.lit(1)).alias(f"{name}_n"))
    own = past.groupBy("source_system", "_weekday", "_clock").agg(*total("_own"))
    like = past.groupBy("source_system", "_weekend", "_clock").agg(*total("_like"))
    any_day = past.groupBy("source_system", "_clock").agg(*total("_any"))
    usual = F.coalesce(F.col("_like_sum") / F.col("_like_n"), F.col("_any_sum") / F.col("_any_n"))
    expected = (F.coalesce("_own_sum", F.lit(0)) + BORROWED * usual) / (F.coalesce("_own_n", F.lit(0)) + BORROWED)
    told = (filled.join(any_day, ["source_system", "_clock"]).join(like, ["source_system", "_weekend", "_clock"], "left")
            .join(own, ["source_system", "_weekday", "_clock"], "left").withColumn("expected", expected))

    # Counts of independent events vary by their mean; a system whose past varied more gets a wider range.
    varied = F.avg(F.pow(F.col("events") - F.col("expected"), 2) / F.greatest("expected", F.lit(1.0)))
    spread = told.where("_past").groupBy("source_system").agg(F.greatest(varied, F.lit(1.0)).alias("_varied"))
    reach = F.lit(WIDTH) * F.sqrt(F.col("_varied") * F.greatest("expected", F.lit(1.0)))
    busy = F.col("expected") >= 20
    low = F.greatest(F.col("expected") - reach, F.when(busy, 1.0).otherwise(0.0))
    high = F.when(busy, F.least(F.col("expected") + reach, 2 * F.col("expected"))).otherwise(F.col("expected") + reach)
    return (told.where("not _past").join(spread, "source_system").withColumn("low", low).withColumn("high", high)
            .select("source_system", "hour", "events", "expected", "low", "high", (~F.col("events").between(F.col("low"), F.col("high"))).alias("unusual")))
