"""Incidents: flagged events that belong together by account or outside address, and by time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions import ipaddr, timecols
from auditlens.operators import graph, sessions
from auditlens.session import checkpointed


def _runs(flagged: DataFrame, key: str, kind: str, max_gap_s: int) -> DataFrame:
    """``event_id`` and the name of its run: events of one ``key``, each less than ``max_gap_s`` after the one before."""
    runs = sessions.run_starts(flagged.select("event_id", "timestamp_utc", key), key, max_gap_s * timecols.MICROS_PER_SECOND - 1)
    return runs.select("event_id", F.concat_ws(":", F.lit(kind), F.unix_micros("run_start"), key).alias(f"{kind}_run"))


def incidents(found: DataFrame, ev: DataFrame, max_gap_s: int = 3600) -> DataFrame:
    """Join the events of the evidence table ``found`` into incidents, one row each.

    Two flagged events belong together when they are less than ``max_gap_s``
    apart and share the account or the external address; incidents are the
    sets this connects. Events are never paired: those of an account, or of an
    address, form runs, each event ties a run of its account to one of its
    address, and runs that are tied, directly or through others, are one incident.
    """
    evidence = found.groupBy("event_id").agg(F.sort_array(F.collect_set("rule")).alias("_rules"))
    # An event without an account is alone in its run.
    account = F.coalesce(F.concat(F.lit("="), "user_id"), F.concat(F.lit("?"), "event_id"))
    address = F.when(ipaddr.is_external("user_ip"), F.col("user_ip"))
    flagged = checkpointed(ev.select("event_id", "timestamp_utc", "user_id", account.alias("_account"), address.alias("_address"))
                           .join(evidence, "event_id"))
    placed = checkpointed(_runs(flagged, "_account", "account", max_gap_s)
                          .join(_runs(flagged.where(F.col("_address").isNotNull()), "_address", "address", max_gap_s),
                                "event_id", "left"))
    tied = graph.connected_components(placed.select("account_run", "address_run").distinct(), "account_run", "address_run")
    events = (flagged.join(placed.select("event_id", "account_run"), "event_id")
              .join(tied.withColumnRenamed("node", "account_run"), "account_run", "left")
              .withColumn("_incident", F.coalesce("component", "account_run")))
    return events.groupBy("_incident").agg(
        F.min("event_id").alias("incident_id"), F.min("timestamp_utc").alias("first_event"),
        F.max("timestamp_utc").alias("last_event"), F.count(F.lit(1)).alias("n_events"),
        F.sort_array(F.collect_set("user_id")).alias("users"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("_rules")))).alias("rules")).drop("_incident")
