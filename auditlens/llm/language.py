"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from auditlens.llm import text as texts

UNKNOWN = "und"
WINDOW = 128
WIDTHS = (2, 3, 4)


@dataclass
class ByteNetwork:
    """``filters[w]``: (w, 256, filters) byte weights of the filters of width w. ``out``, ``bias``: the softmax layer."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The largest response of each filter in each window, and where it is."""
        best, places = [], {}
        for width, weight in self.filters.items():
            n = x.shape[1] - width + 1
            response = sum(weight[k][x[:, k:k + n]] for k in range(width))
            places[width] = response.argmax(axis=1)
            best.append(np.take_along_axis(response, places[width][:, None], axis=1)[:, 0])
        return np.concatenate(best, axis=1), places

    def tables(self) -> dict[int, list[np.ndarray]]:
        """The same filters as weights of byte pairs, which halves the look-ups of scoring."""
        pairs = lambda a, b: (a[:, None] + b[None]).reshape(65536, -1).astype(np.float32)
        zero = np.zeros_like(self.out, shape=(256, next(iter(self.filters.values())).shape[2]))
        return {w: [pairs(f[k], f[k + 1] if k + 1 < w else zero) for k in range(0, w, 2)] for w, f in self.filters.items()}


def windows(data: bytes, size: int = WINDOW) -> np.ndarray:
    """All bytes of a text in rows of ``size``; the last row is filled up with spaces."""
    n = max(1, -(-len(data) // size))
    return np.frombuffer(data.ljust(n * size), np.uint8).reshape(n, size)


def fit_network(x: np.ndarray, y: np.ndarray, languages: list[str], filters: int = 8, epochs: int = 8, batch: int = 128,
                rate: float = 0.02, seed: int = 5) -> ByteNetwork:
    """Train on windows ``x`` (rows, bytes) and language numbers ``y`` with Adam; classes weigh the same."""
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.3, (w, 256, filters)) for w in WIDTHS]
    params += [rng.normal(0, 0.1, (filters * len(WIDTHS), len(languages))), np.zeros(len(languages))]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    share = np.bincount(y, minlength=len(languages))
    importance = len(y) / np.maximum(share, 1) / len(languages)
    step, steps = 0, epochs * -(-len(y) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            own = order[at:at + batch]
            model = ByteNetwork(languages, dict(zip(WIDTHS, params)), params[-2], params[-1])
            top, places = model.pooled(x[own])
            active = np.tanh(top)
            logits = active @ model.out + model.bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(own)), y[own]] -= 1
            p *= importance[y[own], None] / len(own)
            slope = (p @ model.out.T) * (1 - active**2)
            slopes = []
            for i, width in enumerate(WIDTHS):
                part, grad = slope[:, i * filters:(i + 1) * filters], np.zeros((width, 256, filters))
                for k in range(width):
                    np.add.at(grad[k], (x[own][np.arange(len(own))[:, None], places[width] + k], np.arange(filters)), part)
                slopes.append(grad)
            slopes += [active.T @ p, p.sum(axis=0)]
            step += 1
            pace = rate * (1 - step / (steps + 1))
            for q, g, m, v in zip(params, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g**2 - v)
                q -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return ByteNetwork(languages, dict(zip(WIDTHS, params)), params[-2], params[-1])


def learn_languages(docs: DataFrame, most: int = 1500, per_text: int = 3) -> ByteNetwork | None:
    """Train on ``docs`` (``id, text, lang``): windows from at most about ``most`` texts of each language.

    The windows are spread over the whole text. None if no text has a language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.coalesce(F.col("text"), F.lit("")).rlike(r"\p{L}"))
    counts = dict(known.groupBy("lang").count().orderBy("lang").collect())  # a row per language
    if not counts:
        return None

    @arrow_udf("array<binary>")
    def some(column: pa.Array) -> pa.Array:
        found = []
        for text in column:
            rows = windows(text.as_py().encode("utf-8", "surrogatepass"))
            found.append([rows[i].tobytes() for i in sorted({int(k) for k in np.linspace(0, len(rows) - 1, per_text)})])
        return pa.array(found, pa.list_(pa.binary()))

    languages = list(counts)
    place = F.pmod(F.xxhash64("id", F.lit(9)), F.lit(1_000_000))
    share = F.create_map(*[F.lit(v) for l in languages for v in (l, int(1_000_000 * min(1.0, most / counts[l])) + 1)])
    rows = (known.where(place < share[F.col("lang")]).limit(2 * most * len(languages))
            .select("lang", F.explode(some("text")).alias("w")).orderBy("lang", "w").collect())
    x = np.frombuffer(b"".join(r.w for r in rows), np.uint8).reshape(-1, WINDOW)
    return fit_network(x, np.array([languages.index(r.lang) for r in rows]), languages)


def language(text: Column, model: ByteNetwork | None) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text.

    Every window of a text is read and the windows' log-odds are averaged.
    Texts without a letter, null ones too, get ``und`` and 0; so do all texts
    without a model.
    """
    tables = model and {w: t for w, t in model.tables().items()}

    def log_odds(x: np.ndarray) -> np.ndarray:
        pair = (x[:, :-1].astype(np.uint16) << 8) | x[:, 1:]
        best = []
        for width, parts in tables.items():
            n = x.shape[1] - width + 1 - width % 2
            response = parts[0][pair[:, :n]]
            for k, part in enumerate(parts[1:], 1):
                response += part[pair[:, 2 * k:2 * k + n]]
            best.append(response.max(axis=1))
        return np.tanh(np.concatenate(best, axis=1)) @ model.out + model.bias

    @arrow_udf("struct<lang: string, score: double>")
    def compute(column: pa.Array) -> pa.Array:
        names, scores, waiting, held = [], [], [], 0

        def finish():
            starts = np.cumsum([0, *map(len, waiting)])
            x = np.concatenate(waiting)
            odds = np.concatenate([log_odds(x[i:i + 2048]) for i in range(0, len(x), 2048)])
            mean = np.add.reduceat(odds, starts[:-1]) / np.diff(starts)[:, None]
            p = np.exp(mean - mean.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            names.extend(model.languages[i] for i in p.argmax(axis=1))
            scores.extend(p.max(axis=1).tolist())

        for i, text in enumerate(column):
            waiting.append(windows(text.as_py().encode("utf-8", "surrogatepass")))
            held += len(waiting[-1])
            if held > 20_000 or i + 1 == len(column):
                finish()
                waiting, held = [], 0
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), compute(F.coalesce(text, F.lit("")))).otherwise(nothing)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its predicted language; learned from the documents outside the held-out third."""
    docs = texts.documents(spark, data_dir)
    model = learn_languages(docs.where(texts.remainder("doc_id", 3) != 1).select(F.col("doc_id").alias("id"), "text", "lang"))
    found = docs.select("doc_id", (texts.remainder("doc_id", 3) == 1).alias("held_out"), language(F.col("text"), model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")
