"""What the text operators share: reading the tables, words, and the split into training and held-out rows."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def remainder(key: str, parts: int) -> Column:
    """CRC-32 of the key's text modulo ``parts``: the same split of the rows in every run and engine."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(parts))


def word_count(text: Column) -> Column:
    """Number of words; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bounded_sample(rows: DataFrame, key: str, most: int, seed: int = 7) -> DataFrame:
    """About ``most`` rows of ``rows`` and never more than a quarter above, spread evenly by a seeded hash of ``key``.

    For fitting models; a table of fewer rows is taken whole.
    """
    total = rows.count()
    if total <= most:
        return rows
    share = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000))
    return rows.where(share < F.lit(int(1_000_000 * most / total) + 1)).limit(most + most // 4)


def keep_rows(docs: DataFrame, wanted: DataFrame, row_key: Column, id_col: str) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in the column ``_row_key`` of ``wanted``; columns as given.

    ``row_key`` is a hash of a row's id and content, so rows that share an id,
    or have none, are told apart by their texts. Rows alike in both count as
    one. The join and the removal of repeated rows share one exchange of the
    documents.
    """
    keyed = docs.withColumn("_row_key", row_key)
    return keyed.join(wanted, "_row_key", "left_semi").dropDuplicates(["_row_key", id_col]).drop("_row_key")


def portions(rows: pa.RecordBatch | pa.Array, texts: pa.Array, most_bytes: int) -> Iterator:
    """``rows`` in slices whose ``texts`` have about ``most_bytes`` together; a longer text is a slice of its own."""
    start = held = 0
    for i, text in enumerate(texts):
        size = text.as_buffer().size if text.is_valid else 0
        if held + size > most_bytes and i > start:
            yield rows.slice(start, i - start)
            start, held = i, 0
        held += size
    if len(texts) > start:
        yield rows.slice(start)
