"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive, found in an R-tree."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.session import checkpointed, scratch_path, shared_root

LEAF = 256  # rows in a leaf
FAN_OUT = 8  # boxes in a box
TREE = 20_000  # rows in a partition, whose leaves make one tree
TOGETHER = 20_000  # anchors searched for in one pass over the trees
SIDE_BY_SIDE = 512  # queries that share a queue
NONE = np.iinfo(np.int64).max


def tiles(rows: np.ndarray, leaf: int, axes: int = 4) -> list[np.ndarray]:
    """Row numbers of each leaf by sort-tile-recursive packing over the widest coordinates."""
    widest = np.argsort(-np.ptp(rows, axis=0), kind="stable")[:axes]

    def cut(own: np.ndarray, left: np.ndarray) -> list[np.ndarray]:
        own = own[np.argsort(rows[own, left[0]], kind="stable")]
        leaves = -(-len(own) // leaf)
        slabs = leaves if len(left) == 1 else int(np.ceil(leaves ** (1 / len(left))))
        size = leaf * -(-leaves // slabs)
        parts = [own[at:at + size] for at in range(0, len(own), size)]
        return parts if len(left) == 1 else [tile for part in parts for tile in cut(part, left[1:])]

    return cut(np.arange(len(rows)), widest) if len(rows) else []


@dataclass
class Boxes:
    """Bounds of groups of rows: of every coordinate, and of the labels."""

    low: np.ndarray
    high: np.ndarray
    low_label: np.ndarray
    high_label: np.ndarray

    def grouped(self) -> Boxes:
        """The boxes around every ``FAN_OUT`` neighbouring ones."""
        at = np.arange(0, len(self.low), FAN_OUT)
        return Boxes(np.minimum.reduceat(self.low, at), np.maximum.reduceat(self.high, at),
                     np.minimum.reduceat(self.low_label, at), np.maximum.reduceat(self.high_label, at))


@dataclass
class Queries:
    """Vectors to search with. Scores must lie from ``least`` to ``most``; rows have the query's label if ``same``, else another one."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same: bool

    def part(self, at: slice | np.ndarray) -> Queries:
        return Queries(self.ids[at], self.labels[at], self.vectors[at], self.least[at], self.most[at], self.same)

    def reach(self, boxes: Boxes) -> np.ndarray:
        """For each box and query the highest score that may count there, -inf where none can."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        highest, lowest = boxes.high @ up.T + boxes.low @ down.T, boxes.low @ up.T + boxes.high @ down.T
        low, high = boxes.low_label[:, None], boxes.high_label[:, None]
        fits = (low <= self.labels) & (self.labels <= high) if self.same else (low != self.labels) | (high != self.labels)
        fits &= (highest >= self.least) & (lowest <= self.most)
        return np.where(fits, np.minimum(highest, self.most), -np.inf)


def best_first(leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]], levels: list[Boxes], queries: Queries,
               most: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's ``most`` best rows: higher scores first, then smaller ids.

    Boxes are opened in the order of the best score they may hold. A query
    leaves out boxes that lie outside its scores or strictly below its last
    place, where a tie could still win by its id. Rows with the query's id don't count.
    """
    best = np.full((len(queries.ids), most), -np.inf)
    ids = np.full((len(queries.ids), most), NONE)
    number, queue = count(), []

    def add(level: int, start: int, stop: int) -> None:
        boxes = levels[level]
        own = slice(start, stop)
        reach = queries.reach(Boxes(boxes.low[own], boxes.high[own], boxes.low_label[own], boxes.high_label[own]))
        for i, row in enumerate(reach):
            if (row > -np.inf).any():
                heapq.heappush(queue, (-row.max(), next(number), level, start + i, row))

    add(len(levels) - 1, 0, len(levels[-1].low))
    while queue:
        _, _, level, box, reach = heapq.heappop(queue)
        live = np.flatnonzero((reach > -np.inf) & (reach >= best[:, -1]))
        if not len(live):
            continue
        if level:
            add(level - 1, box * FAN_OUT, min((box + 1) * FAN_OUT, len(levels[level - 1].low)))
            continue
        own, labels, vectors = leaves[box]
        asked = queries.part(live)
        scores = asked.vectors @ vectors.T
        fits = (labels == asked.labels[:, None]) == asked.same
        fits &= (own != asked.ids[:, None]) & (scores >= asked.least[:, None]) & (scores <= asked.most[:, None])
        scores = np.where(fits, scores, -np.inf)
        better = np.flatnonzero((scores.max(axis=1) >= best[live, -1]) & fits.any(axis=1))
        live, scores = live[better], scores[better]
        first = np.argsort(-scores, axis=1, kind="stable")[:, :most]  # a leaf's rows are in order of their ids
        found = np.take_along_axis(scores, first, axis=1)
        both = np.concatenate([best[live], found], axis=1)
        both_ids = np.concatenate([ids[live], np.where(found > -np.inf, own[first], NONE)], axis=1)
        order = np.lexsort((both_ids, -both), axis=1)[:, :most]
        best[live], ids[live] = np.take_along_axis(both, order, axis=1), np.take_along_axis(both_ids, order, axis=1)
    return best, ids


def packed_leaves(rows: DataFrame, scale: int) -> DataFrame:
    """Leaves of R-trees over ``vec_id, label, embedding``: a row per leaf, the leaves of a partition making one tree.

    Spark's sort by label and first coordinate is the first cut, and each
    partition is tiled further. Components become ``floor(scale * x)``.
    """
    total, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()

    def pack(batches):
        held = [(b.column(0).to_numpy(), b.column(1).to_numpy(), matrix(b.column(2), width, scale)) for b in batches if b.num_rows]
        if held:
            ids, labels, vectors = (np.concatenate(x) for x in zip(*held))
            for tile in tiles(np.column_stack([labels, vectors]), LEAF):
                own = tile[np.argsort(ids[tile], kind="stable")]
                yield pa.RecordBatch.from_arrays([pa.array([x[own].tobytes()], pa.binary()) for x in (ids, labels, vectors)],
                                                 names=["ids", "labels", "vectors"])

    parts = -(-total // TREE) if total > 8 * TREE else max(1, min(8, total // 1000))  # few rows are dealt over more tasks
    return (rows.repartitionByRange(parts, "label", F.get("embedding", F.lit(0)), "vec_id")
            .mapInArrow(pack, "ids binary, labels binary, vectors binary"))


def matrix(column: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    found = np.zeros((len(column), width))
    found[np.arange(width) < sizes[:, None]] = np.floor(scale * column.flatten().to_numpy().astype(np.float64))
    return found


def search(leaves: DataFrame, queries: Queries, most: int) -> DataFrame:
    """The ``most`` best rows for each query: ``query`` (its number), ``place`` from 1, ``score`` and ``vec_id``."""
    sent = leaves.sparkSession.sparkContext.broadcast(queries)

    def look(batches):
        asked, own = sent.value, []
        for batch in batches:
            for ids, labels, vectors in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(ids, np.int64)
                own.append((ids, np.frombuffer(labels, np.int64), np.frombuffer(vectors, np.float64).reshape(len(ids), -1)))
        if not own:
            return
        levels = [Boxes(*(np.array(x) for x in zip(*((v.min(axis=0), v.max(axis=0), l.min(), l.max()) for _, l, v in own))))]
        while len(levels[-1].low) > FAN_OUT:
            levels.append(levels[-1].grouped())
        for at in range(0, len(asked.ids), SIDE_BY_SIDE):
            best, ids = best_first(own, levels, asked.part(slice(at, at + SIDE_BY_SIDE)), most)
            query, place = np.nonzero(best > -np.inf)
            yield pa.RecordBatch.from_arrays([pa.array(query + at), pa.array(best[query, place].astype(np.int64)), pa.array(ids[query, place])],
                                             names=["query", "score", "vec_id"])

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return (leaves.mapInArrow(look, "query long, score long, vec_id long").withColumn("place", place).where(F.col("place") <= most))


def narrowed(leaves: DataFrame, queries: Queries, most: int) -> Queries:
    """``queries`` that leave out scores below the last place they reach among some of the rows.

    A random share of the leaves is searched first, one in the square root of
    the number of trees. So few rows of the others can still win that the trees
    return about that many rows for each query, not ``most`` from every tree.
    """
    trees = leaves.rdd.getNumPartitions()
    share = max(2, round(trees ** 0.5))
    some = leaves.where(F.pmod(F.xxhash64("ids"), F.lit(share)) == 0).coalesce(-(-trees // share))
    last = search(some, queries, most).where(F.col("place") == most).toArrow()
    least = queries.least.copy()
    least[last["query"].to_numpy()] = last["score"].to_numpy()
    return replace(queries, least=least)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   scale: int = 256) -> DataFrame:
    """Hard negatives for each of the ``anchors`` and each of its positives.

    ``vectors`` has ``vec_id, label, embedding``; ``anchors`` is a condition on
    its columns. A score is the inner product of two vectors whose components
    became ``floor(scale * x)``; ties go to the smaller ``vec_id``. An anchor's
    positives are its best ``positives`` rows of the same label. A negative has
    another label and scores ``least`` to ``most`` percent of the positive; the
    best ``negatives`` are returned: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite
    component take no part. Shorter vectors count as filled up with zeros. Rows
    that share an id count each, but never for an anchor of that id. Scores are
    exact below 2**53. Without anchors there are no rows.

    All vectors are packed into R-trees once. Anchors are searched for in
    groups of about ``TOGETHER``, so what is sent to every task doesn't grow with the table.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding",
                    F.coalesce(anchors, F.lit(False)).alias("anchor")))
    leaves = checkpointed(packed_leaves(rows.drop("anchor"), scale))
    chosen = rows.where("anchor").drop("anchor")
    n, width = chosen.count(), rows.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    groups = -(-n // TOGETHER)
    folder = scratch_path(spark, "hard-negatives")
    kind = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], kind).write.parquet(folder)
    for group in range(groups):
        own = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        ids, labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
        asked = matrix(own["embedding"].chunk(0), width, scale)
        wide = np.full(len(ids), np.inf)
        found = search(leaves, narrowed(leaves, Queries(ids, labels, asked, -wide, wide, True), positives), positives).toArrow()
        query, score, positive = (found[c].to_numpy() for c in ("query", "score", "vec_id"))
        window = Queries(ids[query], labels[query], asked[query], np.ceil(score * least / 100), np.floor(score * most / 100), False)
        pairs = spark.createDataFrame(pa.table({"query": np.arange(len(query)), "anchor_id": ids[query], "positive_id": positive,
                                                "positive_score": score}))
        (search(leaves, narrowed(leaves, window, negatives), negatives).join(F.broadcast(pairs), "query")
         .select("anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                 "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(folder))
    return spark.read.schema(kind).parquet(folder)
