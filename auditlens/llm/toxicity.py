"""Toxicity: a word classifier that a change of the group being named must not sway."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from auditlens.llm import text as texts

EDGES = ".,;:!?\"'()[]{}<>#*$%&|-_"
STEM = 4

# Terms that name a group of people; the last is the neutral one. A term in a labelled text is swapped for the others.
IDENTITY_TERMS = ("women", "men", "muslims", "jews", "christians", "hindus", "atheists", "gays", "lesbians", "immigrants",
                  "refugees", "blacks", "whites", "asians", "africans", "germans", "poles", "russians", "disabled", "people")


def marks(text: str | None) -> set[str]:
    """The features of a text: its lower-case words, and the first letters of longer ones."""
    words = {w.strip(EDGES) for w in set((text or "").lower().split())}
    words.discard("")
    return words | {w[:STEM] + "-" for w in words if len(w) > STEM}


def mark_counts(labelled: DataFrame) -> DataFrame:
    """For each feature the numbers of toxic and other texts that have it: ``mark, toxic, other``.

    ``labelled`` has ``text`` and ``toxic``. Batches are counted before the exchange.
    """
    def count(batches):
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                found[toxic].update(marks(text.as_py()))
            names = list(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([found[1][m] for m in names], pa.int64()),
                                              pa.array([found[0][m] for m in names], pa.int64())], names=["mark", "toxic", "other"])

    return (labelled.select("text", "toxic").mapInArrow(count, "mark string, toxic long, other long")
            .groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


@dataclass
class WordModel:
    """Log-odds ``bias`` plus the ``weight`` of every known feature that a text has."""

    weight: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        known = self.weight
        return 1 / (1 + np.exp(-(self.bias + sum(known[m] for m in marks(text) & known.keys()))))


def swaps(known: dict[str, int], terms: tuple[str, ...]) -> dict[int, list[set[int]]]:
    """For each identity term that is a feature: the features of the term itself, then those of each other term."""
    own = {t: {known[m] for m in marks(t) if m in known} for t in terms}
    return {known[t]: [own[t], *(own[o] for o in terms if o != t)] for t in terms if t in known}


def fit_words(rows: list[list[int]], toxic: np.ndarray, size: int, changes: dict[int, list[set[int]]],
              penalty: float = 1.0, decay: float = 1e-5, steps: int = 1000, rate: float = 0.3) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of features, with the squared change of the log-odds under swaps as a penalty.

    Returns the weights and the bias. A linear model changes by the difference
    of the swapped terms' weights, so the penalty needs each kind of swap once,
    weighted by how many texts it occurs in.
    """
    lengths = np.array([len(r) for r in rows])
    flat = np.concatenate([np.array(r, np.int64) for r in rows]) if lengths.sum() else np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(rows)), lengths)
    present = np.bincount(flat, minlength=size)
    moves = []
    for term, (own, *others) in changes.items():
        for other in others:
            move = np.zeros(size)
            move[list(own)] += 1
            move[list(other)] -= 1
            moves.append(move * np.sqrt(max(present[term], 1) / len(rows) / max(len(others), 1)))
    moves = np.array(moves).reshape(-1, size)
    weight, bias = np.zeros(size + 1), float(np.log(max(toxic.mean(), 1e-6) / max(1 - toxic.mean(), 1e-6)))
    weight[-1] = bias
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):  # Adam
        margin = weight[-1] + np.bincount(owner, weight[flat], len(rows))
        error = (1 / (1 + np.exp(-margin)) - toxic) / len(rows)
        slope = np.append(np.bincount(flat, error[owner], size) + decay * weight[:-1]
                          + 2 * penalty * moves.T @ (moves @ weight[:-1]), error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weight -= rate * (1 - step / (steps + 1)) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weight[:-1], float(weight[-1])


def learn_toxicity(labelled: DataFrame, terms: tuple[str, ...] = IDENTITY_TERMS, features: int = 4000, most: int = 50_000,
                   penalty: float = 1.0) -> WordModel:
    """Learn from ``labelled`` (``id``, ``text``, ``toxic`` 0 or 1).

    All rows are counted to find the features that are significantly more
    frequent in toxic texts, at most ``features`` of them; identity terms are
    always among them. The weights are fitted on at most about ``most`` rows.
    Without rows of both classes, every text scores near the class there is,
    or near 0.
    """
    counts = mark_counts(labelled)
    n = labelled.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic, total = n[0] or 0, n[1]
    if not 0 < toxic < total:
        return WordModel({}, 30.0 if toxic else -30.0)
    share = (F.col("toxic") + F.col("other")) / total
    deviation = ((F.col("toxic") / toxic - F.col("other") / (total - toxic))
                 / F.sqrt(share * (1 - share) * (1 / toxic + 1 / (total - toxic)) + 1e-12))
    term = F.col("mark").isin(*terms)
    chosen = (counts.where((F.col("toxic") + F.col("other") >= 3) & (deviation > 4) | term)
              .orderBy(term.desc(), deviation.desc(), "mark").limit(features).select("mark"))
    known = {row[0]: i for i, row in enumerate(chosen.collect())}  # at most ``features`` rows

    @arrow_udf("array<int>")
    def present(column: pa.Array) -> pa.Array:
        return pa.array([[known[m] for m in marks(t.as_py()) & known.keys()] for t in column], pa.list_(pa.int32()))

    rows = texts.bounded_sample(labelled, "id", most).select(present("text").alias("x"), "toxic").collect()
    weight, bias = fit_words([r.x for r in rows], np.array([r.toxic for r in rows], float), len(known), swaps(known, terms), penalty)
    return WordModel({m: float(weight[i]) for m, i in known.items()}, bias)


def toxicity(text: Column, model: WordModel) -> Column:
    """Score of each whole text from 0 to 1; a null text scores like an empty one."""
    @arrow_udf("double")
    def compute(column: pa.Array) -> pa.Array:
        return pa.array([float(model.score(t.as_py())) for t in column], pa.float64())

    return compute(text)


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = 40_000) -> DataFrame:
    """``id, text, toxic`` of at most about ``most`` documents (``doc_id, text``) that ``labels`` (``doc_id, toxic``) covers.

    The bound lets the labels go to the documents, so no text is shuffled.
    """
    chosen = texts.bounded_sample(labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()), "doc_id", most)
    return (docs.join(F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int").alias("toxic"))), "doc_id")
            .select(F.col("doc_id").alias("id"), "text", "toxic"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity; learned from the labelled documents outside the held-out third."""
    docs = texts.documents(spark, data_dir).select("doc_id", "text")
    labels = texts.read_table(spark, data_dir, "labels").where(texts.remainder("doc_id", 3) != 1)
    scored = docs.select("doc_id", (texts.remainder("doc_id", 3) == 1).alias("held_out"),
                         toxicity(F.col("text"), learn_toxicity(labelled_texts(docs, labels))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
