"""Address analyses: external addresses, IP switching, watchlists, known networks, shared addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import ipaddr, timecols
from auditlens.operators import graph, joins
from auditlens.session import checkpointed

INTERNAL = ipaddr.DEFAULT_INTERNAL_NETWORKS


def multi_ip_users(ev: DataFrame, min_ips: int = 2) -> DataFrame:
    """Accounts seen from at least ``min_ips`` distinct non-null addresses, with the addresses."""
    pairs = ev.where(F.col("user_ip").isNotNull()).select("user_id", "user_ip").distinct()
    agg = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("distinct_ips"),
                                       F.sort_array(F.collect_list("user_ip")).alias("ips"))
    return agg.where(F.col("distinct_ips") >= min_ips).orderBy(F.desc("distinct_ips"), "user_id")


MULTI_IP_USERS_SQL = """
SELECT user_id, count(DISTINCT user_ip) AS distinct_ips, list_sort(list(DISTINCT user_ip)) AS ips
FROM audit_events WHERE user_ip IS NOT NULL GROUP BY user_id HAVING count(DISTINCT user_ip) >= 2
"""


def _next_event_pairs(df: DataFrame, value: str, max_gap_s: int, bucket_s: int) -> DataFrame:
    """Pair each event of an account with its next one (by time, then id) when the gap is below ``max_gap_s``.

    Events are ordered within (account, time bucket). The last event of a
    bucket is followed by the first of the account's next one, which the small
    table of each bucket's first and last event tells. Returns ``user_id,
    event_id1, t1, v1, event_id2, t2, v2, gap_us`` for pairs whose ``value`` differs.
    """
    event = F.struct(F.col("timestamp_utc").alias("t"), F.col("event_id").alias("e"), F.col(value).alias("v"))
    bucket = F.floor(F.unix_micros("timestamp_utc") / F.lit(bucket_s * timecols.MICROS_PER_SECOND))
    placed = df.select("user_id", bucket.alias("_bucket"), event.alias("_event")).repartition("user_id", "_bucket")
    inside = Window.partitionBy("user_id", "_bucket").orderBy("_event")
    across = Window.partitionBy("user_id").orderBy("_bucket")
    ends = placed.groupBy("user_id", "_bucket").agg(F.min("_event").alias("_first"), F.max("_event").alias("_event"))
    pairs = (placed.select("user_id", "_event", F.lead("_event").over(inside).alias("_next"))
             .unionByName(ends.select("user_id", "_event", F.lead("_first").over(across).alias("_next"))))
    return (pairs.withColumn("gap_us", F.unix_micros("_next.t") - F.unix_micros("_event.t"))
            .where((F.col("gap_us") < max_gap_s * timecols.MICROS_PER_SECOND) & (F.col("_event.v") != F.col("_next.v")))
            .select("user_id", F.col("_event.e").alias("event_id1"), F.col("_event.t").alias("t1"),
                    F.col("_event.v").alias("v1"), F.col("_next.e").alias("event_id2"), F.col("_next.t").alias("t2"),
                    F.col("_next.v").alias("v2"), "gap_us"))


def rapid_ip_changes(ev: DataFrame, max_gap_s: int = 3600, bucket_s: int = 600) -> DataFrame:
    """Consecutive events of an account from different addresses less than ``max_gap_s`` apart.

    Null-address events are dropped first, so they never break a pair.
    """
    located = ev.where(F.col("user_ip").isNotNull()).select("user_id", "event_id", "timestamp_utc", "user_ip")
    pairs = _next_event_pairs(located, "user_ip", max_gap_s, bucket_s)
    return pairs.select("user_id", "event_id1", "t1", F.col("v1").alias("ip1"), "event_id2", "t2",
                        F.col("v2").alias("ip2"),
                        F.floor(F.col("gap_us") / F.lit(timecols.MICROS_PER_SECOND)).cast("long").alias("gap_seconds"))


RAPID_IP_CHANGES_SQL = """
WITH e AS (SELECT user_id, event_id, timestamp_utc, user_ip,
                  lead(event_id) OVER w AS event_id2, lead(timestamp_utc) OVER w AS t2, lead(user_ip) OVER w AS ip2
           FROM audit_events WHERE user_ip IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_utc, event_id))
SELECT user_id, event_id AS event_id1, timestamp_utc AS t1, user_ip AS ip1, event_id2, t2, ip2,
       CAST(floor((epoch_us(t2) - epoch_us(timestamp_utc)) / 1000000) AS BIGINT) AS gap_seconds
FROM e WHERE event_id2 IS NOT NULL AND ip2 <> user_ip AND epoch_us(t2) - epoch_us(timestamp_utc) < 3600000000
"""


def _external(networks=INTERNAL):
    return ipaddr.is_external("user_ip", networks)


def ip_fingerprint(ev: DataFrame, internal_networks=INTERNAL) -> DataFrame:
    """Internal and external event counts of accounts with any external address."""
    agg = ev.groupBy("user_id").agg(
        F.count_if(ipaddr.is_internal("user_ip", internal_networks)).alias("internal"),
        F.count_if(_external(internal_networks)).alias("external"),
        F.count(F.lit(1)).alias("total"))
    return agg.where(F.col("external") > 0).orderBy(F.desc("external"), "user_id")


_INTERNAL_SQL = ("(regexp_full_match(user_ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')"
                 " AND (starts_with(user_ip, '10.') OR starts_with(user_ip, '192.168.')))")

IP_FINGERPRINT_SQL = f"""
SELECT user_id, count(*) FILTER (WHERE coalesce({_INTERNAL_SQL}, false)) AS internal,
       count(*) FILTER (WHERE user_ip IS NOT NULL AND NOT coalesce({_INTERNAL_SQL}, false)) AS external,
       count(*) AS total
FROM audit_events GROUP BY user_id
HAVING count(*) FILTER (WHERE user_ip IS NOT NULL AND NOT coalesce({_INTERNAL_SQL}, false)) > 0
"""


def external_ip_events(ev: DataFrame, internal_networks=INTERNAL) -> DataFrame:
    """Every event from an address outside the internal networks (null addresses excluded)."""
    return (ev.where(_external(internal_networks))
            .select("event_id", "timestamp_utc", "user_id", "user_ip", "source_system", "action", "resource", "result"))


EXTERNAL_IP_EVENTS_SQL = f"""
SELECT event_id, timestamp_utc, user_id, user_ip, source_system, action, resource, result
FROM audit_events WHERE user_ip IS NOT NULL AND NOT coalesce({_INTERNAL_SQL}, false)
"""


def external_ips_by_user(ev: DataFrame, internal_networks=INTERNAL) -> DataFrame:
    """Each account's use of each external address: count, first and last time."""
    agg = (ev.where(_external(internal_networks)).groupBy("user_id", "user_ip").agg(
        F.count(F.lit(1)).alias("events"), F.min("timestamp_utc").alias("first_seen"),
        F.max("timestamp_utc").alias("last_seen")))
    return agg.orderBy(F.desc("events"), "user_id", "user_ip")


EXTERNAL_IPS_BY_USER_SQL = f"""
SELECT user_id, user_ip, count(*) AS events, min(timestamp_utc) AS first_seen, max(timestamp_utc) AS last_seen
FROM audit_events WHERE user_ip IS NOT NULL AND NOT coalesce({_INTERNAL_SQL}, false) GROUP BY user_id, user_ip
"""


def watchlist_key(text="user_ip") -> "F.Column":
    """Comparison key of an address: IPv6 text in canonical form, anything else as written.

    IPv4 text is valid only in canonical dotted decimal (no leading zeros), and
    text that is not an address compares as itself, so only IPv6 needs work.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.contains(":") & (ipaddr.ip_family(t) == "v6"), ipaddr.ip_key(t)).otherwise(t)


def listed_key(text="user_ip") -> "F.Column":
    """``=`` plus the comparison key, and the empty text for a null address, which no listed address can produce.

    The key is never null, so a join on it adds no null filter that would compute it a second time.
    """
    return F.coalesce(F.concat(F.lit("="), watchlist_key(text)), F.lit(""))


def listed_keys(watchlist: DataFrame) -> DataFrame:
    """The different keys of the listed addresses, as ``_ip_key``."""
    return watchlist.where(F.col("user_ip").isNotNull()).select(listed_key().alias("_ip_key")).distinct()


def watchlist_events(ev: DataFrame, watchlist: DataFrame,
                     max_broadcast_rows: int = joins.DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Events whose address equals a listed one, compared as addresses (case and zero compression ignored)."""
    keyed = ev.withColumn("_ip_key", listed_key())
    return (keyed.join(joins.bounded_broadcast(listed_keys(watchlist), max_broadcast_rows), "_ip_key", "left_semi")
            .select("event_id", "timestamp_utc", "user_id", "user_ip", "action", "result", "resource"))


def parsed_networks(ranges: DataFrame, net: Column) -> DataFrame:
    """``family, prefix_len, prefix`` (binary digits) of each valid network in ``cidr``, and ``net``."""
    text = F.substring_index("cidr", "/", -1)
    length = F.when(~F.col("cidr").contains("/"), F.lit("")).when(text.rlike(r"^[0-9]{1,3}\z"), text)
    # The address is parsed once per row inside a one-element generator.
    parsed = F.inline(F.array(F.struct(ipaddr.ip_bits(F.substring_index("cidr", "/", 1)).alias("bits"))))
    width = F.length("bits")
    return (ranges.select(net.alias("net"), length.alias("length"), parsed)
            .select("net", "bits", F.when(width == 32, "v4").when(width == 128, "v6").alias("family"),
                    F.when(F.col("length") == "", width).otherwise(F.expr("try_cast(length AS int)")).alias("prefix_len"))
            .where(F.col("prefix_len") <= width)
            .select("family", "prefix_len", F.substring("bits", F.lit(1), F.col("prefix_len")).alias("prefix"), "net"))


def prepared_ranges(ranges: DataFrame) -> DataFrame:
    """One row per valid network, that of the lowest CIDR text: family, prefix length, prefix bits and label."""
    return (parsed_networks(ranges, F.struct("cidr", "category", "location"))
            .groupBy("family", "prefix_len", "prefix").agg(F.min("net").alias("net")))


def prefix_lengths(networks: DataFrame) -> dict[str, list[int]]:
    """The prefix lengths that occur in each family, longest first."""
    pairs = sorted(((r.prefix_len, r.family) for r in networks.select("prefix_len", "family").distinct().collect()), reverse=True)
    return {family: [length for length, f in pairs if f == family] for family in ("v4", "v6")}


def _join_lengths(rows: DataFrame, networks: DataFrame, family: str, lengths: list[int], small: bool) -> tuple[DataFrame, list]:
    """Join ``rows`` to the networks of ``family`` once for each of the prefix ``lengths``, on an address's leading bits.

    The address is ``_v4`` (a number) or ``_v6`` (binary digits). Returns the
    rows and, longest prefix first, the columns with ``net`` of the network of each length.
    """
    own = networks.where(F.col("family") == family)
    found = []
    for length in lengths:
        if family == "v4":
            key, bits = F.shiftright("_v4", 32 - length), F.coalesce(F.conv("prefix", 2, 10).cast("long"), F.lit(0).cast("long"))
        else:
            key, bits = F.substring("_v6", 1, length), F.col("prefix")
        name = f"_{family}_{length}"
        part = own.where(F.col("prefix_len") == length).select(bits.alias(f"{name}_key"), F.col("net").alias(name))
        rows = rows.join(F.broadcast(part) if small else part, key == F.col(f"{name}_key"), "left").drop(f"{name}_key")
        found.append(F.col(name))
    return rows, found


def ipv4_ranges(networks: DataFrame, lengths: list[int], small: bool = True) -> DataFrame:
    """The IPv4 networks cut into ranges of addresses that don't overlap: ``_block, _first, _last, _nets``.

    Every range lies in one block of addresses with the same leading 16 bits
    and carries the networks that hold it, longest prefix first. ``networks``
    has one row per network, with ``family, prefix_len, prefix, net``, and
    ``lengths`` are the prefix lengths that occur, longest first.
    """
    low = F.conv(F.rpad("prefix", 32, "0"), 2, 10).cast("long")
    size = F.expr("shiftleft(1L, 32 - prefix_len)")
    spans = networks.where("family = 'v4'").select(low.alias("low"), (low + size - 1).alias("high"))
    start = F.shiftleft("_block", 16)
    inside = spans.select("low", "high", F.explode(F.sequence(F.shiftright("low", 16), F.shiftright("high", 16))).alias("_block"))
    edges = inside.select("_block", F.explode(F.array(F.greatest("low", start), F.least(F.col("high"), start + 65535) + 1)).alias("_v4"))
    edges = edges.where(F.col("_v4") < start + 65536).distinct()
    following = F.lead("_v4").over(Window.partitionBy("_block").orderBy("_v4"))
    cut = edges.withColumn("_last", F.coalesce(following, start + 65536) - 1)
    held, found = _join_lengths(cut, networks, "v4", lengths, small)
    return held.select("_block", F.col("_v4").alias("_first"), "_last", F.array_compact(F.array(*found)).alias("_nets")).where(F.size("_nets") > 0)


def _containing_networks(ev: DataFrame, prepared: DataFrame, small: bool) -> DataFrame:
    """Add ``_nets``: ``net`` of every network that holds the event's address, longest prefix first; null or empty if none.

    ``prepared`` has one row per network; ``small`` ones are broadcast. IPv4
    addresses take one join, however many prefix lengths there are: their 16
    leading bits lead to the few ranges they can be in. IPv6 addresses are
    joined once per prefix length that occurs.
    """
    networks = checkpointed(prepared)
    lengths = prefix_lengths(networks)
    # The address is parsed once per row inside a one-element generator.
    parsed = F.inline(F.array(F.struct(
        ipaddr.ipv4_number("user_ip").alias("_v4"), F.when(F.col("user_ip").contains(":"), ipaddr.ip_bits("user_ip")).alias("_v6"))))
    labelled, longer = _join_lengths(ev.select("*", parsed), networks, "v6", lengths["v6"], small)
    nothing = F.lit(None).cast(f"array<{prepared.schema['net'].dataType.simpleString()}>")
    longer = F.array_compact(F.array(*longer)) if longer else nothing
    if not lengths["v4"]:
        return labelled.withColumn("_nets", longer)
    ranges = checkpointed(ipv4_ranges(networks, lengths["v4"], small))
    held = (F.shiftright("_v4", 16) == F.col("_block")) & F.col("_v4").between(F.col("_first"), F.col("_last"))
    labelled = labelled.join(F.broadcast(ranges) if small else ranges, held, "left")
    return labelled.withColumn("_nets", F.coalesce("_nets", longer))


def with_network(ev: DataFrame, ranges: DataFrame, max_broadcast_rows: int = joins.DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``cidr``, ``category`` and ``location`` of each event's most specific known network.

    The longest prefix of the same family wins; equal networks go to the lower
    CIDR text, and text that is not a network matches nothing. The networks
    are broadcast where their number allows it.
    """
    labelled = _containing_networks(ev, prepared_ranges(ranges), joins.fits(ranges, max_broadcast_rows))
    labelled = labelled.withColumn("_net", F.get("_nets", F.lit(0)))
    return labelled.select(*ev.columns, "_net.cidr", "_net.category", "_net.location")


def classify_ips(ev: DataFrame, ranges: DataFrame) -> DataFrame:
    """Label each event's address with its most specific known network: CIDR, category and location."""
    return with_network(ev.select("event_id", "user_ip"), ranges)


def network_at_event_time(ev: DataFrame, assignments: DataFrame,
                          max_broadcast_rows: int = joins.DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Label each event's address with the network assignment that was valid on the event's UTC day.

    Both ends of a period count, and one without an end still lasts. The
    longest prefix with a valid assignment wins, then the latest start, then
    the lower CIDR text. A network carries all of its periods, latest first, so
    an event meets each network once however often it was assigned anew.
    """
    # Ascending order of the negated start puts the latest assignment first.
    period = F.struct((-F.unix_date("valid_from")).alias("_latest_first"), "cidr", "valid_from", "valid_to", "category", "location")
    prepared = (parsed_networks(assignments, period)
                .groupBy("family", "prefix_len", "prefix").agg(F.sort_array(F.collect_set("net")).alias("net")))
    dated = ev.select("event_id", "user_ip", timecols.utc_date("timestamp_utc").alias("_day"))
    labelled = _containing_networks(dated, prepared, joins.fits(assignments, max_broadcast_rows))
    valid = lambda p: (p.valid_from <= F.col("_day")) & (p.valid_to.isNull() | (p.valid_to >= F.col("_day")))
    return labelled.withColumn("_net", F.get(F.filter(F.flatten("_nets"), valid), F.lit(0))).select(
        "event_id", "user_ip", "_net.cidr", "_net.valid_from", "_net.category", "_net.location")


def activity_by_location(ev: DataFrame, ranges: DataFrame) -> DataFrame:
    """Map dataset: events and distinct addresses per location (null for unknown) and account."""
    located = with_network(ev.select("user_id", "user_ip"), ranges)
    return located.groupBy("location", "user_id").agg(F.count(F.lit(1)).alias("events"),
                                                      F.countDistinct("user_ip").alias("distinct_ips"))


def location_changes(ev: DataFrame, ranges: DataFrame, max_gap_s: int = 3600,
                     bucket_s: int = 600) -> DataFrame:
    """Consecutive events of an account from different known locations less than ``max_gap_s`` apart."""
    located = (with_network(ev.select("event_id", "user_id", "timestamp_utc", "user_ip"), ranges)
               .where(F.col("location").isNotNull()).select("event_id", "user_id", "timestamp_utc", "location"))
    pairs = _next_event_pairs(located, "location", max_gap_s, bucket_s)
    return pairs.select("user_id", "event_id1", "t1", F.col("v1").alias("location1"), "event_id2", "t2",
                        F.col("v2").alias("location2"),
                        F.floor(F.col("gap_us") / F.lit(timecols.MICROS_PER_SECOND)).cast("long").alias("gap_seconds"))


def shared_ip_account_groups(ev: DataFrame, internal_networks=INTERNAL) -> DataFrame:
    """Accounts linked, directly or through others, by using the same external addresses.

    Connected components of the account-address graph, so accounts are never
    paired. A group is named for its least account. Group totals are stored
    before they are joined back: adaptive execution may then split the join at
    a group that holds most accounts.
    """
    edges = checkpointed(ev.where(_external(internal_networks)).select("user_id", "user_ip").distinct())
    # Account nodes sort before address nodes, so the least node of a component is an account.
    account, address = F.concat(F.lit("a"), "user_id"), F.concat(F.lit("b"), "user_ip")
    nodes = checkpointed(graph.connected_components(edges.select(account.alias("a"), address.alias("b"))))
    users = F.count(F.lit(1)).alias("_users")
    used = edges.groupBy("user_ip").agg(users).select(address.alias("node"), "_users")
    is_account = F.col("node").startswith("a")
    totals = checkpointed(nodes.join(used, "node", "left").groupBy("component").agg(
        F.count_if(is_account).alias("group_size"), F.count_if(F.col("_users") >= 2).alias("shared_ips"))
        .where(F.col("group_size") >= 2))
    return nodes.where(is_account).join(totals, "component").select(
        F.expr("substring(node, 2)").alias("user_id"), F.expr("substring(component, 2)").alias("group_id"),
        "group_size", "shared_ips")
