"""Habits of accounts, and how unlike its own account a day's activity looks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions import timecols
from auditlens.session import checkpointed

# What an event tells about who caused it.
TRAITS = ("user_ip", "source_system", "action", "resource", "hour_utc")


def trait_counts(ev: DataFrame, keys: list[str]) -> DataFrame:
    """How often each value of each trait occurs: ``*keys, trait, value, n``. A null is a value like any other."""
    values = F.array(*[F.struct(F.lit(t).alias("trait"), F.coalesce(F.concat(F.lit("="), F.col(t).cast("string")), F.lit("")).alias("value"))
                       for t in TRAITS])
    return (ev.select(*keys, F.explode(values).alias("_v")).groupBy(*keys, "_v.trait", "_v.value")
            .agg(F.count(F.lit(1)).alias("n")))


def unlike_own_habits(past: DataFrame, recent: DataFrame, smoothing: float = 5.0) -> DataFrame:
    """Account-days of ``recent`` with a ``score`` that is higher the less they look like the account's ``past``.

    Returns ``user_id, day, events, score``. The score is the mean, over the
    day's events and their traits, of the log of how much likelier the value is
    for any account than for this one. An account's shares are smoothed with
    those of all accounts, which weigh as much as ``smoothing`` events, so a new
    value counts more the longer the account's past is, and an account without
    a past scores 0. Events without an account are
    left out. Everything is counted before it is joined, so a busy account
    weighs no more than its different values. How usual a value is overall is
    stored before it is joined: adaptive execution may then split the join at a
    value that most account-days have.
    """
    day = timecols.utc_date("timestamp_utc").alias("day")
    seen = trait_counts(recent.where(F.col("user_id").isNotNull()).select("user_id", day, *TRAITS), ["user_id", "day"])
    own = trait_counts(past.where(F.col("user_id").isNotNull()), ["user_id"])
    total = own.where(F.col("trait") == TRAITS[0]).groupBy("user_id").agg(F.sum("n").alias("own_total"))
    usual = checkpointed(own.groupBy("trait", "value").agg(F.sum("n").alias("all_n")))
    all_total = total.agg(F.coalesce(F.sum("own_total"), F.lit(0))).scalar()
    tables = [(own.withColumnRenamed("n", "own_n"), ["user_id", "trait", "value"]), (usual, ["trait", "value"]), (total, ["user_id"])]
    joined = reduce(lambda df, other: df.join(other[0], other[1], "left"), tables, seen)
    general = (F.coalesce("all_n", F.lit(0)) + 0.5) / (all_total + 1.0)
    personal = ((F.coalesce("own_n", F.lit(0)) + F.lit(smoothing) * general)
                / (F.coalesce("own_total", F.lit(0)) + F.lit(smoothing)))
    events = F.sum(F.when(F.col("trait") == TRAITS[0], F.col("n")))
    return (joined.groupBy("user_id", "day")
            .agg(events.alias("events"), (F.sum(F.col("n") * F.log(general / personal)) / F.sum("n")).alias("score")))
