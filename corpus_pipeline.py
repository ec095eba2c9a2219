"""From raw documents to training tokens: the stages a collection goes through, in order.

Each stage is a function of (spark, docs, data_dir) and works on what the stage
before it kept. ``run`` applies them to the ``documents`` table of a folder and
stores every stage's result as Parquet, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from auditlens.llm import bpe, exact_dedup, mixing, quality, simhash, text
from auditlens.session import scratch_path, shared_root


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of good quality, as rules learned from the ``labels`` table judge it."""
    return quality.drop_low_quality(docs, text.read_table(spark, data_dir, "labels"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: rows repeat."""
    return mixing.mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every row to train on, with their number and digests to check them by."""
    return bpe.token_rows(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)))


STAGES = [("quality rules", quality_rules), ("exact duplicates", exact_duplicates), ("near duplicates", near_duplicates),
          ("source mix", source_mix), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; results are stored below the session's checkpoint folder."""
    shared_root(spark)
    folder = scratch_path(spark, "corpus")
    docs = text.documents(spark, sf_dir)
    for number, (name, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
