"""The prefix trie of a set of conversations: which openings they share, and what storing them once would save."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm import text as texts
from auditlens.session import checkpointed

# A node of the trie: the number of turns, and 128 bits that tell their contents in order.
NODE = ["depth", "x1", "x2"]

STRETCH = 1000  # turns of one conversation that a window function orders at once
IDS_TOGETHER = 1024  # width of the ranges in which ids are listed before they are hashed


def number_within(rows: DataFrame, key: str, order: list[str], last: str) -> DataFrame:
    """``rows`` with ``place``: 1, 2, ... within each ``key`` by ``order`` and then ``last``, nulls first.

    Rows are sorted over all partitions, so a key with very many rows spans
    several. At most one key per partition goes on from the partition before;
    the places it has used there are the only thing the partitions share.
    """
    spread = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order, last)
    placed = checkpointed(spread.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    going_on = (placed.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"))
                .select(key, "_part", F.sum("_n").over(earlier).alias("_used")).where("_used > 0"))
    inside = F.row_number().over(Window.partitionBy(key, "_part").orderBy("_row"))
    return (placed.withColumn("_inside", inside).join(F.broadcast(going_on), [key, "_part"], "left")
            .withColumn("place", F.col("_inside") + F.coalesce("_used", F.lit(0))).drop("_part", "_row", "_inside", "_used"))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, role, text, place`` of each turn; null roles and texts are empty, turns without a conversation are left out."""
    filled = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return number_within(filled, "conv_id", ["turn", "role"], "text").drop("turn")


def _openings(turns: DataFrame, kept: DataFrame) -> DataFrame:
    """Every opening of the conversations in ``kept`` (``conv_id, length``): its node and the words before its last turn.

    An opening's 128 bits are those of its turns and their places, combined by
    exclusive or. They are combined within stretches of a conversation, and each
    stretch starts from what the earlier ones give.
    """
    rows = turns.join(kept, "conv_id").withColumn("stretch", F.floor((F.col("place") - 1) / STRETCH))
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    parts = {"x1": F.bit_xor, "x2": F.bit_xor, "words": F.sum}
    whole = rows.groupBy("conv_id", "stretch").agg(*[f(c).alias(c) for c, f in parts.items()])
    start = (whole.select("conv_id", "stretch", *[f(c).over(earlier).alias(f"{c}_before") for c, f in parts.items()])
             .where("words_before is not null"))
    inside = rows.select("conv_id", "length", "stretch", F.col("place").alias("depth"), F.col("words").alias("own"),
                         *[f(c).over(so_far).alias(c) for c, f in parts.items()])
    before = lambda c: F.coalesce(f"{c}_before", F.lit(0))
    return (inside.join(start, ["conv_id", "stretch"], "left")
            .select("conv_id", "length", "depth", *[F.col(x).bitwiseXOR(before(x)).alias(x) for x in ("x1", "x2")],
                    (F.col("words") + before("words") - F.col("own")).alias("before")))


def _listed_ends(whole: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    Ids are listed in ranges first. The ranges of a node are then hashed one
    after the other, so even a node that ends very many conversations takes
    little memory.
    """
    ranges = (whole.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_TOGETHER).alias("range"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches):
        node, found = None, None
        for batch in batches:
            done = []
            for *own, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4))):
                if own == node:
                    found.update(b",")
                else:
                    if node:
                        done.append((*node, found.hexdigest()))
                    node, found = own, hashlib.sha256()
                found.update(ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, found.hexdigest())])

    def rows(done):
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        columns = zip(*done) if done else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[*NODE, "ends_sha256"])

    return (ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range")
            .mapInArrow(digest, "depth long, x1 long, x2 long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different opening of the conversations in ``turns`` (``conv_id, turn, role, text``), the empty one included.

    Returns ``conv_id`` (the least id of a conversation that begins so),
    ``depth`` (its turns), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless openings that begin so), ``saved_tokens`` (words
    that need not be stored again if each opening that begins so is stored
    once) and ``ends_sha256`` (of the comma-joined ids of conversations that end here).

    Turns go by ``turn``, null first, then by role and text; null roles and
    texts are empty; repeated rows are turns of their own, and rows without a
    ``conv_id`` are left out. ``conversations`` may name all ``conv_id``, so
    that those without turns count, too. Without any conversation there is no row.

    Equal conversations are collapsed into one weighted sequence first, and
    only its least conversation goes on. Sequences that are an opening of
    another are removed by an anti-join, which leaves the leaves. Each node's
    least sequence owns it, and a sequence owns all its openings from some
    depth on; so sums over a node's subtree are sums over the sequences that
    pass it, and no task follows the tree.
    """
    content = ordered_turns(turns).select(
        "conv_id", F.col("place").cast("long").alias("place"), texts.word_count(F.col("text")).alias("words"),
        F.xxhash64("place", "role", "text").alias("x1"), F.xxhash64(F.lit("second"), "text", "role", "place").alias("x2"))
    content = checkpointed(content)
    told = content.groupBy("conv_id").agg(F.count(F.lit(1)).alias("depth"), F.bit_xor("x1").alias("x1"), F.bit_xor("x2").alias("x2"),
                                          F.sum("words").alias("total"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        told = ids.join(told, "conv_id", "full").na.fill(0)
    whole = checkpointed(told)
    sequences = checkpointed(whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"),
                                                      F.max("total").alias("total")))

    kept = sequences.select("conv_id", F.col("depth").alias("length"))
    top = kept.select("conv_id", "length", *[F.lit(0).cast("long").alias(c) for c in (*NODE, "before")])
    openings = checkpointed(_openings(content, kept).unionByName(top))
    nodes = checkpointed(openings.groupBy(*NODE).agg(F.min("conv_id").alias("owner"), F.min("before").alias("before"),
                                                     F.bool_or(F.col("depth") < F.col("length")).alias("inner")))

    leaves = sequences.join(nodes.where("inner"), NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.min("depth").alias("since"), F.min("before").alias("words_before"))
    above = (openings.join(owned, "conv_id").where(F.col("depth") == F.col("since") - 1).select("conv_id", *NODE)
             .join(nodes.select(*NODE, F.col("owner").alias("above")), NODE).select("conv_id", "above"))
    known = checkpointed(sequences.select("conv_id", "weight", "total").join(owned, "conv_id", "left")
                         .join(leaves, "conv_id", "left").join(above, "conv_id", "left"))

    own = F.col("since") <= F.col("depth")
    left = F.col("total") - F.col("before")  # words from this opening's last turn on
    once = F.when(own, left).otherwise(F.coalesce(F.col("total") - F.col("words_before"), F.lit(0)))  # some sequences own no node
    goes_on = (F.col("length") > F.col("depth")) & (F.col("since") <= F.col("depth") + 1)
    parent = F.when(F.col("depth") > 0, F.when(F.col("since") < F.col("depth"), F.col("conv_id")).otherwise(F.col("above")))
    summed = openings.join(known, "conv_id").groupBy(*NODE).agg(
        F.min(F.struct("conv_id", parent.alias("parent"))).alias("least"), F.sum("weight").alias("n_convs"),
        F.count_if(goes_on).alias("n_children"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * left - once).alias("saved_tokens"))
    return summed.join(_listed_ends(whole), NODE, "left").select(
        "least.conv_id", "depth", F.col("least.parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
