"""Quality rules: gradient-boosted trees over statistics of each document, learned from quality labels."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from auditlens.llm import text as texts

SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct", "n_capitals", "n_digits", "n_marks", "n_lines"]

# Of each feature, how quality may change as it grows: -1 only down, 0 either way.
DIRECTIONS = {"words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
              "distinct_words": 0, "capitals": -1, "digits": 0, "marks_per_word": -1}


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Number of words inside windows of ``width`` words that occur more than once in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    count = Counter(windows)
    end = total = 0
    for i, window in enumerate(windows):
        if count[window] > 1:
            total += i + width - max(i, end)
            end = i + width
    return total


def statistics(text: str | None) -> tuple[int, ...]:
    """The numbers named in ``COUNTS`` for one text; all zero for null."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    without = lambda chars: len(data) - len(data.translate(None, chars))
    return (len(words), len(text) - sum(map(text.count, SPACES)), without(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(set(words)), without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), without(b"0123456789"),
            without(b".,;:!?"), len(lines))


def features(counts: np.ndarray) -> np.ndarray:
    """A column per feature of ``DIRECTIONS`` from a column per number of ``COUNTS``."""
    words, chars, symbols, dup_lines, repeats, distinct, capitals, digits, marks, lines = counts.astype(float).T
    per_word, per_char = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([words, chars / per_word, symbols / per_word, dup_lines / np.maximum(lines, 1), repeats / per_word,
                     distinct / per_word, capitals / per_char, digits / per_char, marks / per_word], axis=1)


@dataclass
class Trees:
    """Boosted trees as flat node arrays. A leaf has itself as both children; ``roots`` has the first node of each tree."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        at = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return self.base + self.value[at].sum(axis=1)


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 40, depth: int = 3, rate: float = 0.3,
              bins: int = 32, smooth: float = 5.0) -> Trees:
    """Boost regression trees on the logistic loss of labels 0 and 1.

    A split on a feature with a direction must order its children that way, and
    their midpoint bounds all values below, so the whole model is monotone.
    With one class only, the model is constant.
    """
    share = np.clip(y.mean() if len(y) else 1.0, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    nodes: list[list] = []
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T] if len(x) else []
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1) if len(x) else None
    margin, roots = np.full(len(y), base), []

    def grow(rows, gradient, weight, level, low, high) -> int:
        value = float(np.clip(-gradient[rows].sum() / (weight[rows].sum() + smooth), low, high))
        me = len(nodes)
        nodes.append([0, np.inf, me, me, rate * value])
        best = (1e-6, None)
        for f in range(x.shape[1]) if level < depth else ():
            g = np.bincount(binned[rows, f], gradient[rows], len(cuts[f]) + 1).cumsum()
            h = np.bincount(binned[rows, f], weight[rows], len(cuts[f]) + 1).cumsum()
            gl, hl, gr, hr = g[:-1], h[:-1], g[-1] - g[:-1], h[-1] - h[:-1]
            gain = gl**2 / (hl + smooth) + gr**2 / (hr + smooth) - g[-1]**2 / (h[-1] + smooth)
            vl, vr = np.clip(-gl / (hl + smooth), low, high), np.clip(-gr / (hr + smooth), low, high)
            gain[(hl < 1) | (hr < 1) | (directions[f] * (vr - vl) < 0)] = -1
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, float(vl[k]), float(vr[k])))
        if best[1]:
            f, k, vl, vr = best[1]
            middle = (vl + vr) / 2
            bounds = {-1: ((middle, high), (low, middle)), 1: ((low, middle), (middle, high)), 0: ((low, high),) * 2}[directions[f]]
            left = binned[rows, f] <= k
            nodes[me][:2] = [f, float(cuts[f][k])]
            nodes[me][2] = grow(rows[left], gradient, weight, level + 1, *bounds[0])
            nodes[me][3] = grow(rows[~left], gradient, weight, level + 1, *bounds[1])
        return me

    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-margin))
        before = len(nodes)
        roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), 0, -np.inf, np.inf))
        flat = flatten(nodes, [before], depth, 0.0)
        margin += flat.margins(x)
    return flatten(nodes, roots, depth, base)


def flatten(nodes: list[list], roots: list[int], depth: int, base: float) -> Trees:
    columns = list(zip(*nodes)) if nodes else [[]] * 5
    kinds = (np.int64, float, np.int64, np.int64, float)
    return Trees(*(np.array(c, k) for c, k in zip(columns, kinds)), np.array(roots, np.int64), depth, base)


def count_columns(text: Column) -> Column:
    """A struct of ``COUNTS`` for each text."""
    @arrow_udf("struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ">")
    def compute(column: pa.Array) -> pa.Array:
        counts = np.array([statistics(t.as_py()) for t in column], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in counts.T], COUNTS)

    return compute(text)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  most: int = 20_000) -> Trees:
    """Fit the trees on at most about ``most`` documents that ``labels`` (id, ``quality`` 0 or 1) covers."""
    sample = texts.bounded_sample(labels.where(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull())
                                  .select(F.col(id_col).alias("_id"), F.col("quality").alias("_quality")), "_id", most)
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .join(F.broadcast(sample), "_id").select(count_columns(F.col("_text")).alias("c"), "_quality")
            .select("c.*", "_quality").toPandas().to_numpy(np.int64))
    return fit_trees(features(rows[:, :-1]), rows[:, -1].astype(float), list(DIRECTIONS.values()))


def judged(docs: DataFrame, model: Trees, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``_quality``: the counts, ``base_failed``, ``score`` (0 to 1) and ``kept``.

    A document fails the base rule if it has fewer than 50 words or more than
    half of its words lie in repeated three-word windows; null and empty texts
    fail. Others are kept if the trees find good quality at least as likely.
    """
    kind = "struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ", base_failed: boolean, score: double, kept: boolean>"

    @arrow_udf(kind)
    def judge(column: pa.Array) -> pa.Array:
        counts = np.array([statistics(t.as_py()) for t in column], np.int64).reshape(-1, len(COUNTS))
        words, repeats = counts[:, 0], counts[:, 4]
        failed = (words < 50) | (100 * repeats > 50 * words)
        score = 1 / (1 + np.exp(-model.margins(features(counts))))
        return pa.StructArray.from_arrays([*map(pa.array, counts.T), pa.array(failed), pa.array(score),
                                           pa.array(~failed & (score >= 0.5))], [*COUNTS, "base_failed", "score", "kept"])

    return docs.withColumn("_quality", judge.asNondeterministic()(F.col(text_col)))  # computed once though used often


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the quality rules keep; columns as given."""
    columns = docs.columns
    return judged(docs, learn_quality(docs, labels, id_col, text_col), text_col).where("_quality.kept").select(*columns)


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its statistics and the verdict of the quality rules."""
    docs = texts.documents(spark, data_dir)
    model = learn_quality(docs, texts.read_table(spark, data_dir, "labels"))
    return judged(docs.select("doc_id", "text"), model).select(
        "doc_id", *[f"_quality.{c}" for c in [*COUNTS[:5], "base_failed", "kept", "score"]])
