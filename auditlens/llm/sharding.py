"""Sharding over fixed virtual slots: records hash into slots, and a small versioned map puts slots into shards."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlens.llm import text as texts
from auditlens.operators.ingest import table_exists
from auditlens.session import checkpointed, scratch_path, shared_root

SLOTS = 8192


def rebalanced(shard_of: list[int], size_of: list[int], shards: int) -> list[int]:
    """An edited slot map whose shards are near equal in size; most slots stay where they are.

    Moves slots from the fullest to the emptiest shard, each time the one that
    comes nearest to closing half the gap, until no move makes it smaller.
    Works on the slot map alone, whose length is fixed.
    """
    found = list(shard_of)
    inside: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, shard in enumerate(found):
        if size_of[slot]:
            inside[shard][slot] = size_of[slot]
    sizes = [sum(x.values()) for x in inside]
    while True:
        full, empty = sizes.index(max(sizes)), sizes.index(min(sizes))
        gap = sizes[full] - sizes[empty]
        slot = min(inside[full], key=lambda s: abs(2 * inside[full][s] - gap), default=None)
        if slot is None or inside[full][slot] >= gap:
            return found
        size = inside[full].pop(slot)
        inside[empty][slot] = size
        found[slot] = empty
        sizes[full] -= size
        sizes[empty] += size


def store_map(spark: SparkSession, path: str, version: int, shard_of: list[int]) -> None:
    """Add a version of the slot map below ``path``; older versions stay readable."""
    rows = spark.createDataFrame(list(enumerate(shard_of)), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, f"version={version}"))


def stored_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(os.path.join(path, f"version={version}"))


def latest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest slot map below ``path``, 0 if there is none."""
    if not table_exists(spark, path):
        return 0
    return spark.read.parquet(path).agg(F.max("version")).first()[0]


def assign_shards(docs: DataFrame, map_path: str, shards: int = 16, slots: int = SLOTS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of near equal bytes.

    Returns ``id, size, text_crc32, virtual_slot, shard, slot``; ``slot`` numbers the
    records of a shard from 0 without gaps. The first version of the map deals
    the virtual slots out in turn. Each call edits the latest version below
    ``map_path``, moving slots until the shards' bytes are level, and stores the
    result as the next; so a table that has grown moves few records. A null text
    has no bytes, and every record counts one byte more than its text. Rows that
    repeat an id share its virtual slot.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = checkpointed(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit(3)), F.lit(slots)).cast("int").alias("virtual_slot"),
        F.spark_partition_id().alias("part")))
    before = latest_version(spark, map_path)
    if before:
        shard_of = dict(stored_map(spark, map_path, before).collect())  # one row per slot
        if len(shard_of) != slots:
            raise ValueError(f"the map at {map_path} has {len(shard_of)} slots, not {slots}")
        dealt = [shard_of[slot] if shard_of[slot] < shards else slot % shards for slot in range(slots)]
    else:
        dealt = [slot % shards for slot in range(slots)]
        store_map(spark, map_path, 1, dealt)
    size_of = [0] * slots
    for slot, size in rows.groupBy("virtual_slot").agg(F.sum("size")).toLocalIterator():  # one row per slot
        size_of[slot] = size
    version = max(before, 1) + 1
    store_map(spark, map_path, version, rebalanced(dealt, size_of, shards))
    placed = rows.join(F.broadcast(stored_map(spark, map_path, version)), "virtual_slot")

    # Records are numbered inside (shard, part of the input), and each such piece starts where the one before ends.
    pieces = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    start = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("virtual_slot", "id", "text_crc32")) - 1
    return (placed.withColumn("own", own).join(pieces.select("shard", "part", start.alias("start")), ["shard", "part"])
            .select("id", "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("own")).alias("slot")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard of 16 and its number there; shards are level in bytes."""
    docs = texts.documents(spark, data_dir)
    shared_root(spark)
    found = assign_shards(docs, scratch_path(spark, "slot-map"))
    return found.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
