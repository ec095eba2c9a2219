"""Exact duplicates by sorting contents, so that equal texts become neighbours."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import text as texts
from auditlens.session import checkpointed

# Leading characters that place a text in the global order; a digest orders the texts that share them.
LEAD = 48

RUNS = "id long, keep_id long, size long, first boolean, sha256 string, part int, edge boolean"


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _runs(batches):
    """Compare each text of a sorted partition with the one before it; rows of a run leave when it ends.

    Of the run still open at the end of a batch, only the ids stay in memory.
    """
    part = TaskContext.get().partitionId()
    ids, shas, starts, last, closed = np.empty(0, object), [], [], None, 0

    def rows(ids, starts, shas, ends):
        size = np.diff([*starts, len(ids)])
        first = np.zeros(len(ids), bool)
        first[starts] = True
        edge = np.zeros(len(starts), bool)
        edge[0] |= closed == 0  # the two may be one run
        edge[-1] |= ends
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(np.repeat(ids[starts], size), pa.int64()),
             pa.array(np.repeat(size, size)), pa.array(first),
             pa.array(np.repeat(np.array(shas, object), size), pa.string()),
             pa.array(np.full(len(ids), part, np.int32)), pa.array(np.repeat(edge, size))],
            names=["id", "keep_id", "size", "first", "sha256", "part", "edge"])

    for batch in batches:
        base = len(ids)
        ids = np.concatenate([ids, np.array(batch.column(0).to_pylist(), object)])
        for i, text in enumerate(batch.column(1).to_pylist()):
            if text != last:
                starts.append(base + i)
                shas.append(hashlib.sha256(text.encode()).hexdigest())
                last = text
        if len(starts) > 1:
            yield rows(ids[:starts[-1]], starts[:-1], shas[:-1], False)
            closed += len(starts) - 1
            ids, starts, shas = ids[starts[-1]:], [0], shas[-1:]
    if len(ids):
        yield rows(ids, starts, shas, True)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row of each group of equal texts stays: one row per document, with its group.

    Texts are equal when they are identical after normalising white space.
    They are range-partitioned by their leading characters, a digest and the
    id, with splitters that Spark samples, and sorted; then every text is
    compared in full with its neighbour. The id in the order lets a very large
    group spread over many partitions. A group that crosses partition borders
    is put together from one small row per border, by digest.

    Returns ``id, keep_id, size, kept, sha256`` (digest of the normalised
    text). Null and empty texts form one group. A null id sorts last, so it
    stays only where a whole group has none; of rows that repeat an id and its
    text, one stays.
    """
    text = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    order = [F.substring("text", 1, LEAD), F.xxhash64("text"), F.col("id").asc_nulls_last()]
    ordered = (rows.repartitionByRange(*order)
               .sortWithinPartitions(*order[:2], "text", F.col("id").asc_nulls_last()))
    runs = checkpointed(ordered.mapInArrow(_runs, RUNS))
    across = (runs.where("edge").groupBy("sha256", "part").agg(F.min("keep_id").alias("keep_id"), F.max("size").alias("size"))
              .groupBy("sha256").agg(F.min("keep_id").alias("_keep"), F.sum("size").alias("_size"),
                                     F.min("part").alias("_part"), F.count(F.lit(1)).alias("_parts"))
              .where("_parts > 1"))
    return (runs.join(F.broadcast(across), "sha256", "left")  # two rows per partition at most
            .select("id", F.coalesce("_keep", "keep_id").alias("keep_id"), F.coalesce("_size", "size").alias("size"),
                    (F.col("first") & F.coalesce(F.col("part") == F.col("_part"), F.lit(True))).alias("kept"), "sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the least id; columns as given.

    Different texts all stay, also where their rows share an id or have none.
    """
    stay = exact_groups(docs, id_col, text_col).where("kept").select(F.xxhash64("id", "sha256").alias("_row_key"))
    digest = F.sha2(normalised(F.col(text_col)), 256)
    return texts.keep_rows(docs, stay, F.xxhash64(F.col(id_col).cast("long"), digest), id_col)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, its group's size and the text's digest."""
    found = exact_groups(texts.documents(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"), "keep_id", F.col("size").alias("group_size"), "kept",
                        F.col("sha256").alias("text_sha256"))
