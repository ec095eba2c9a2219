"""How far an intruder may have got: from suspicious networks through accounts and outside addresses, forward in time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions import timecols
from auditlens.operators import network
from auditlens.session import checkpointed

COLUMNS = ["event_id", "timestamp_utc", "user_id", "user_ip", "action", "resource"]


def _within_reach(reached: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and stretch of time, the first event reached in it and the last one reached in the stretch before."""
    ends = reached.groupBy(key, "_stretch").agg(F.min("_at").alias("least"), F.max("_at").alias("most"))
    moved = ends.select(key, F.explode(F.array(F.struct("_stretch", "least", F.lit(None).cast("long").alias("before")),
                                               F.struct((F.col("_stretch") + 1).alias("_stretch"), F.lit(None).cast("long").alias("least"),
                                                        F.col("most").alias("before")))).alias("m"))
    return moved.groupBy(key, "m._stretch").agg(F.min("m.least").alias(f"_first_{key}"), F.max("m.before").alias(f"_before_{key}"))


def intrusion_spread(ev: DataFrame, ranges: DataFrame, max_gap: int = 86_400) -> DataFrame:
    """Successful events from outside that an intruder may have made, with ``hops``, the fewest steps from a suspicious network.

    Events from a network of the category ``suspicious`` have 0 hops. An event
    is one step from an earlier one, by at most ``max_gap`` seconds, of the same
    account or address. Events at the same instant don't reach each other.

    Time is cut into stretches of ``max_gap``. Whether a step leads to an event then
    shows in two numbers: the first event reached in its own stretch, and
    the last one in the stretch before. So each round joins a small table on
    equal keys, and no account or address is ever compared pair by pair. There
    are as many rounds as the longest chain has steps.
    """
    gap = max_gap * timecols.MICROS_PER_SECOND
    outside = network.external_ip_events(ev.where("result = 'SUCCESS'")).select(*COLUMNS)
    suspicious = F.coalesce(F.col("category") == "suspicious", F.lit(False))
    told = network.with_network(outside, ranges).select(
        *COLUMNS, F.unix_micros("timestamp_utc").alias("_at"), F.floor(F.unix_micros("timestamp_utc") / F.lit(gap)).alias("_stretch"),
        suspicious.alias("_reached"))
    rows = checkpointed(told)
    found = []
    while True:
        reached, rest = rows.where("_reached"), rows.where("not _reached").drop("_reached")
        found.append(reached.select(*COLUMNS, F.lit(len(found)).cast("long").alias("hops")))
        if reached.isEmpty():
            return reduce(DataFrame.unionByName, found)
        hit = F.lit(False)
        for key in ("user_id", "user_ip"):
            rest = rest.join(_within_reach(reached, key), [key, "_stretch"], "left")
            hit = hit | F.coalesce(F.col(f"_first_{key}") < F.col("_at"), F.lit(False)) | F.coalesce(
                F.col(f"_before_{key}") >= F.col("_at") - gap, F.lit(False))
        rows = checkpointed(rest.select(*COLUMNS, "_at", "_stretch", hit.alias("_reached")))
