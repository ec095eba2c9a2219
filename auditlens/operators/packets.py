"""Packets of pseudonymised events for reviewers outside the organisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions import ipaddr, jsonvals, timecols
from auditlens.functions import predicates as P
from auditlens.operators import exports, ordering

PACKET_COLUMNS = ["packet_no", "seq", "event_id", "timestamp_utc", "source_system", "source_type", "user_token",
                  "user_kind", "ip_token", "ip_scope", "action", "resource", "result", "rows_exported"]
PACKET_SCHEMA = ("packet_no long, seq long, event_id string, timestamp_utc timestamp, source_system string, "
                 "source_type string, user_token string, user_kind string, ip_token string, ip_scope string, "
                 "action string, resource string, result string, rows_exported long")
# SHA-256 works on blocks of this many bytes.
HASH_BLOCK_BYTES = 64


def keyed_token(text, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text as hex: equal for equal texts, and not to be computed without ``secret``.

    The secret takes part in the query plan, so keep plans and event logs of
    such jobs as safe as the secret itself.
    """
    if not secret or len(secret) > HASH_BLOCK_BYTES:
        raise ValueError(f"the secret must have 1 to {HASH_BLOCK_BYTES} bytes")
    block = secret.ljust(HASH_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256)
    return F.sha2(F.concat(outer, F.unhex(digest)), 256)


def general_resource(resource="resource") -> Column:
    """The resource without its query part, and with ``*`` for path parts that are numbers."""
    return F.regexp_replace(F.substring_index(resource, "?", 1), r"(?<![^/])[0-9]+(?![^/])", "*")


def review_packets(ev: DataFrame, secret: bytes, size: int = 10_000, bucket_s: int = 60) -> DataFrame:
    """All events in time order (ties by id), ``size`` to a packet, without names or addresses.

    Accounts and addresses appear as tokens keyed by ``secret``, with the kind
    of account and whether the address is internal. Nothing else of an event
    leaves than the listed columns. Rows are numbered within time buckets, so
    no task orders the whole table.
    """
    if size < 1:
        raise ValueError("size must be positive")
    bucket = F.floor(F.unix_micros("timestamp_utc") / F.lit(bucket_s * timecols.MICROS_PER_SECOND))
    needed = ev.select(
        "event_id", "timestamp_utc", "source_system", "source_type", "user_id", "user_ip", "action",
        general_resource().alias("resource"), "result",
        jsonvals.whole_number(exports.ROWS_EXPORTED).alias("rows_exported"), bucket.alias("_bucket"))
    numbered = ordering.number_rows(needed, "_bucket", ["timestamp_utc", "event_id"], "_n")
    position = F.col("_n") - 1
    within = F.pmod(position, F.lit(size))
    packed = (numbered.withColumn("seq", (within + 1).cast("long"))
              .withColumn("packet_no", ((position - within) / F.lit(size) + 1).cast("long")).drop("_bucket", "_n"))
    kind = (F.when(P.service_account(), "service").when(P.leaver_account(), "leaver").otherwise("other"))
    scope = F.when(F.col("user_ip").isNotNull(), F.when(ipaddr.is_external("user_ip"), "external").otherwise("internal"))
    # Tokens are long and hardly compress, so rows get theirs where their packet is, after the last shuffle.
    return packed.repartition("packet_no").withColumns({
        "user_token": keyed_token("user_id", secret), "user_kind": kind,
        "ip_token": keyed_token("user_ip", secret), "ip_scope": scope}).select(*PACKET_COLUMNS)


def write_packets(packets: DataFrame, path: str) -> None:
    """Write each packet to a folder of its own, ``packet_no=N``, as one gzip file of JSON lines in ``seq`` order."""
    (packets.repartition("packet_no").sortWithinPartitions("packet_no", "seq")
     .write.partitionBy("packet_no").option("compression", "gzip")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))


def read_packets(spark, path: str) -> DataFrame:
    """Packets as :func:`write_packets` wrote them."""
    return (spark.read.schema(PACKET_SCHEMA).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
            .select(*PACKET_COLUMNS))
