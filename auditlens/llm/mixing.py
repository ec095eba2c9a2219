"""Mixing the sources of a collection to target weights, with a cap on how often a source is repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlens.llm import text as texts
from auditlens.operators.joins import bounded_broadcast
from auditlens.session import checkpointed

# The seeded order of a source's documents is cut in two steps: first between these buckets, then inside one.
BUCKET_BITS = 12


def place(id_col: str, seed: int) -> Column:
    """A document's place in its source's seeded order, from 0 to 2 ** 63."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 1)


def fill(sources: DataFrame, goal: float, max_epochs: float) -> DataFrame:
    """``sources`` (``source, size, weight``) with each one's ``target``; the targets add up to ``goal``.

    Every source gets its weight's share of the goal. Sources whose share is
    above ``max_epochs`` times their size are clamped there, and what is left
    is shared among the others by weight, until no share is above its cap. If
    all sources are clamped, the targets add up to less than the goal.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    level = None
    while True:
        free = F.lit(True) if level is None else F.col("weight") * F.lit(level) < cap
        taken, weight = sources.agg(F.sum(F.when(~free, cap)), F.sum(F.when(free, F.col("weight")))).first()
        if not weight:
            return sources.withColumn("target", cap)
        new = max(0.0, goal - (taken or 0.0)) / weight
        if level is not None and new <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level = new


def mix_plan(sizes: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """How often the documents of each source are taken: ``source, source_size, target, whole, cut``.

    ``sizes`` has a row per document (``source, size, place``) and ``weights`` one
    per source (``source, weight``). The mix is ``share`` times as large as all
    documents. A document is taken ``whole`` times, and once more if its place
    is at most ``cut``. The cut is set so that the sizes up to it come as near
    to the fractional repetition as whole documents allow; documents at the
    same place go together. Null is a source like any other.
    """
    bucket = F.shiftright("place", 63 - BUCKET_BITS)
    buckets = checkpointed(sizes.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size")))
    sources = buckets.groupBy("source").agg(F.sum("size").alias("size"))
    named = weights.select(F.col("source").alias("_name"), "weight")
    sources = checkpointed(sources.join(named, F.col("source").eqNullSafe(F.col("_name")), "left")
                           .select("source", "size", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")))
    total = sources.agg(F.sum("size")).first()[0] or 0
    epochs = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(F.lit(0.0))
    plan = checkpointed(fill(sources, share * total, max_epochs).withColumn("whole", F.floor(epochs + F.lit(1e-12)))
                        .withColumn("part", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("size")))
                        .select("source", F.col("size").alias("source_size"), "target", "whole", "part"))
    wanted = bounded_broadcast(plan.select(F.col("source").alias("_source"), "part"))
    same = F.col("source").eqNullSafe(F.col("_source"))

    before = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
    edge = checkpointed(buckets.withColumn("before", before).join(wanted, same)
                        .where((F.col("before") <= F.col("part")) & (F.col("before") + F.col("size") > F.col("part")))
                        .select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), "before", "part"))
    inside = (sizes.join(bounded_broadcast(edge), same & (bucket == F.col("_bucket")))
              .groupBy("source", "place", "before", "part", "_bucket").agg(F.sum("size").alias("size")))
    up_to = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    fits = up_to - F.col("size") / 2 < F.col("part")
    last = (inside.withColumn("fits", fits).groupBy(F.col("source").alias("_source"), "_bucket")
            .agg(F.max(F.when(F.col("fits"), F.col("place"))).alias("last"))
            .select("_source", F.coalesce("last", F.shiftleft(F.col("_bucket").cast("long"), 63 - BUCKET_BITS) - 1).alias("cut")))
    return checkpointed(plan.join(last, same, "left")
                        .select("source", "source_size", "target", "whole",
                                F.when(F.col("part") > 0, F.coalesce("cut", F.lit(-1))).otherwise(F.lit(-1)).alias("cut")))


def with_copies(rows: DataFrame, plan: DataFrame, rank: Column, source_col: str = "source") -> DataFrame:
    """``rows`` with the plan's columns for their source and ``_copies``, how often the mix takes each row."""
    own = bounded_broadcast(plan.select(*[F.col(c).alias(f"_{c}") for c in plan.columns]))
    return (rows.join(own, rows[source_col].eqNullSafe(own["_source"]), "left")
            .withColumn("_copies", F.coalesce(F.col("_whole") + (rank <= F.col("_cut")).cast("long"), F.lit(0))))


def cycled_weights(sizes: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights for the sources in code-point order, null last: the numbers of ``cycle`` over and over."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    return (sizes.select("source").distinct()
            .select("source", F.element_at(F.array(*map(F.lit, cycle)), (rank % len(cycle) + 1).cast("int")).alias("weight")))


def document_sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    return checkpointed(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    texts.word_count(F.col(text_col)).alias("size"), place(id_col, seed).alias("place")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 11, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: ``docs`` with each row as often as the plan takes it; columns as given.

    Sizes are word counts, so a document without words weighs nothing and
    comes as often as its place says. Without ``weights`` (``source, weight``) the
    sources get those of ``cycled_weights``.
    """
    sizes = document_sizes(docs, id_col, text_col, source_col, seed)
    plan = mix_plan(sizes, cycled_weights(sizes) if weights is None else weights, share, max_epochs)
    taken = with_copies(docs, plan, place(id_col, seed), source_col).where("_copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*[docs[c] for c in docs.columns])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes of it."""
    sizes = document_sizes(texts.documents(spark, data_dir), "doc_id", "text", "source", seed=11)
    plan = mix_plan(sizes, cycled_weights(sizes))
    return with_copies(sizes, plan, F.col("place")).select(
        F.col("id").alias("doc_id"), "size", F.col("_source_size").cast("long").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_copies") * F.col("size")).alias("taken"), "source", F.col("_copies").alias("copies"))
