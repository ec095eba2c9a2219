"""Scoring texts with a gated recurrent language model over word units, and with plain word frequencies."""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass, fields
from heapq import heapreplace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import text as texts
from auditlens.session import checkpointed

END = ""  # the token that ends every text; no word is empty
LEAST_SIDE = 24  # least number of classes of units, and of members in each
TOGETHER = 500_000  # tokens that a task lays out side by side to learn from them
PIECE = 256  # weights in a row of the table that averages them
PORTION = 32_000_000  # bytes of text that a task splits into tokens at a time


def tokens(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The tokens of all texts, one text behind another, and how many each text has; null counts as empty."""
    bare = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(column, "")))
    ended = pc.if_else(pc.equal(bare, ""), bare, pc.binary_join_element_wise(bare, "", " "))  # the empty rest behind the last space is the end
    split = pc.ascii_split_whitespace(ended)
    return split.flatten(), pc.list_value_length(split).to_numpy()


def words(text: str | None) -> list[str]:
    """Words with A-Z in lower case, then the end token."""
    return tokens(pa.array([text], pa.string()))[0].to_pylist()


def in_lists(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Lists of the given sizes, filled with ``values`` in order."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def side_for(distinct: int) -> int:
    """Classes, and members of each, for a vocabulary: half as many units as the square root of its words."""
    return max(LEAST_SIDE, round((distinct**0.5 / 2) ** 0.5))


class Units(dict):
    """The unit of every word: its own for frequent words, else one chosen by its last letters.

    There are ``side`` classes of ``side`` units; five in nine are words of their own.
    """

    def __init__(self, frequent: list[str], side: int = LEAST_SIDE):
        self.side, self.own = side, side * side * 5 // 9
        super().__init__({w: i + 1 for i, w in enumerate(frequent[:self.own])})
        self[END] = 0

    def __missing__(self, word: str) -> int:
        ending = zlib.crc32(word.rstrip(".,;:!?")[-3:].encode("utf-8", "surrogatepass"))
        unit = 1 + self.own + ending % (self.side * self.side - self.own - 1)
        if len(self) < 500_000:
            self[word] = unit
        return unit

    def __reduce__(self):
        return Units, ([w for w, u in sorted(self.items(), key=lambda x: x[1]) if 0 < u <= self.own], self.side)


class Codes:
    """Numbers for look-up tables: a common word's place in the list of them, else the list's length plus the word's unit.

    ``unit`` is the table of units.
    """

    def __init__(self, common: list[str], units: Units):
        self.common, self.units = pa.array(common, pa.string()), units
        self.unit = np.array([*(units[w] for w in common), *range(units.side**2)], np.int32)

    def of(self, found: pa.Array) -> np.ndarray:
        """The number of each token; every different uncommon word is looked up once."""
        places = pc.index_in(found, value_set=self.common)
        other = found.filter(places.is_null()).dictionary_encode()
        code = places.fill_null(-1).to_numpy().copy()
        unit = np.array([self.units[w] for w in other.dictionary.to_numpy(zero_copy_only=False)], np.int32)
        code[code < 0] = len(self.common) + unit[other.indices.to_numpy()]
        return code


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def by_class(unit: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, slice]]]:
    """The order of units by class, their classes and members in that order, and where each class that occurs stands in it."""
    group = (unit // side).astype(np.int16)
    order = np.argsort(group, kind="stable")
    group, unit = group[order], unit[order]
    edges = np.searchsorted(group, np.arange(side + 1)).tolist()
    return order, group, unit % side, [(g, slice(a, b)) for g, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]


@dataclass
class GatedModel:
    """Gated recurrent network over units, with an output softmax factored into classes and their members.

    ``enter`` has the gates' input for each unit, ``carry`` the weights of the
    state, each with update gate, reset gate and candidate side by side. States
    and gates have a column for each text, so that every operation runs along
    long rows.
    """

    enter: np.ndarray
    carry: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_member: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def random(cls, hidden: int, side: int, rng: np.random.Generator) -> GatedModel:
        shapes = [(side * side, 3 * hidden), (hidden, 3 * hidden), (hidden, side), (side,), (side, hidden, side), (side, side)]
        return cls(*(rng.normal(0, 0.1, s).astype(np.float32) * (len(s) > 1 and s != (side, side)) for s in shapes))

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def step(self, unit: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state of each column, and the gates that led to it."""
        h = len(state)
        own, past = self.enter.take(unit, axis=0).T, self.carry.T @ state
        gates = past[:2 * h]
        gates += own[:2 * h]
        sigmoid(gates)
        keep, reset = gates[:h], gates[h:]
        fresh = reset * past[2 * h:]
        fresh += own[2 * h:]
        np.tanh(fresh, out=fresh)
        after = state - fresh
        after *= keep
        after += fresh
        return after, keep, reset, fresh, past[2 * h:]

    def predict(self, states: np.ndarray, unit: np.ndarray) -> Predicted:
        """How likely each column's unit is."""
        side = len(self.class_bias)
        order, group, member, own = by_class(unit, side)
        states = states.take(order, axis=1, mode="clip")
        classes, members = self.to_class.T @ states, np.empty((side, len(unit)), np.float32)
        classes += self.class_bias[:, None]
        for g, part in own:
            members[:, part] = self.to_member[g].T @ states[:, part] + self.member_bias[g][:, None]
        for logits in (classes, members):
            logits -= logits.max(axis=0)
            np.exp(logits, out=logits)
            logits *= 1 / logits.sum(axis=0)
        return Predicted(order, own, group, member, states, classes, members)


@dataclass
class Predicted:
    """Probabilities of classes and members, with a column for each unit asked for, in ``order`` of their classes."""

    order: np.ndarray
    own: list[tuple[int, slice]]  # the columns of each class
    group: np.ndarray
    member: np.ndarray
    states: np.ndarray
    classes: np.ndarray
    members: np.ndarray

    def log(self) -> np.ndarray:
        """Natural log of each unit's probability."""
        each = np.arange(len(self.order))
        return np.log(self.classes[self.group, each] * self.members[self.member, each] + 1e-30)


class Steps:
    """Adam with clipped gradients, at a rate that falls to zero over ``most`` steps; changes the model in place."""

    def __init__(self, model: GatedModel, rate: float, most: float = np.inf):
        self.arrays, self.rate, self.most, self.count = model.arrays(), rate, most, 0
        self.first, self.second = [np.zeros_like(p) for p in self.arrays], [np.zeros_like(p) for p in self.arrays]

    def take(self, slopes: list[np.ndarray]) -> None:
        self.count += 1
        shrink = min(1.0, 1 / (np.sqrt(sum(float(np.vdot(s, s)) for s in slopes)) + 1e-9))
        pace = self.rate * (1 - self.count / (self.most + 1)) / (1 - 0.9**self.count)
        for p, g, m, v in zip(self.arrays, slopes, self.first, self.second):
            g *= shrink
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= pace * m / (np.sqrt(v / (1 - 0.99**self.count)) + 1e-8)


def learn(model: GatedModel, steps: Steps, stream: np.ndarray, rows: int, window: int = 32) -> None:
    """Learn once from a stream of units, texts ending with unit 0, by back-propagation through windows of ``window`` steps.

    The stream is laid out in ``rows`` parallel rows, the last one filled up
    from its start. The state is carried from window to window and cleared
    where a text ends.
    """
    length, h, side = -(-len(stream) // rows), len(model.carry), len(model.class_bias)
    units = np.concatenate([np.zeros((rows, 1), np.int64), np.resize(stream, (rows, length))], axis=1)
    state = np.zeros((h, rows), np.float32)
    for at in range(0, length, window):
        seen, wanted = (np.ascontiguousarray(units[:, i:min(i + window, length + i - at)].T) for i in (at, at + 1))
        running = (seen != 0).astype(np.float32)
        saved, states = [], np.empty((h, *seen.shape), np.float32)
        for t, unit in enumerate(seen):
            before = state * running[t]
            state, *gates = model.step(unit, before)
            saved.append((before, *gates))
            states[:, t] = state
        found = model.predict(states.reshape(h, -1), wanted.reshape(-1))
        each = np.arange(wanted.size)
        found.classes[found.group, each] -= 1
        found.members[found.member, each] -= 1
        found.classes /= wanted.size
        found.members /= wanted.size
        slopes = [np.zeros_like(p) for p in model.arrays()]
        slopes[2], slopes[3] = found.states @ found.classes.T, found.classes.sum(axis=1)
        back = model.to_class @ found.classes
        for g, own in found.own:
            part = found.members[:, own]
            slopes[4][g], slopes[5][g] = found.states[:, own] @ part.T, part.sum(axis=1)
            back[:, own] += model.to_member[g] @ part
        place = np.empty_like(found.order)
        place[found.order] = each
        back = back.take(place, axis=1, mode="clip").reshape(states.shape)
        later = np.zeros((h, rows), np.float32)
        entered = np.empty((3 * h, *seen.shape), np.float32)
        for t in range(len(seen) - 1, -1, -1):
            before, keep, reset, fresh, past = saved[t]
            slope = back[:, t] + later
            kept = slope * keep
            slope -= kept
            inner = slope * (1 - fresh * fresh)
            own = np.concatenate([slope * (before - fresh) * keep, inner * past * reset * (1 - reset), inner])
            entered[:, t] = own
            own[2 * h:] *= reset
            slopes[1] += before @ own.T
            later = model.carry @ own
            later += kept
            later *= running[t]
        order, _, member, classes = by_class(seen.reshape(-1), side)
        entered, is_member = entered.reshape(3 * h, -1).take(order, axis=1, mode="clip"), np.zeros((side, seen.size), np.float32)
        is_member[member, each] = 1
        for g, own in classes:  # a product with ones and zeros sums the columns of each unit
            slopes[0][g * side:(g + 1) * side] = is_member[:, own] @ entered[:, own].T
        steps.take(slopes)


def fit_recurrent(stream: np.ndarray, side: int = LEAST_SIDE, hidden: int = 32, rows: int = 64, window: int = 32, passes: int = 3,
                  rate: float = 0.01, seed: int = 3) -> GatedModel:
    """A model trained from random weights by ``passes`` passes over a stream of units."""
    model = GatedModel.random(hidden, side, np.random.default_rng(seed))
    steps = Steps(model, rate, passes * -(-len(stream) // (rows * window)))
    for _ in range(passes):
        learn(model, steps, stream, rows, window)
    return model


def fit_on_all(model: GatedModel, train: DataFrame, codes: Codes, rounds: int = 3, rate: float = 0.004) -> GatedModel:
    """``model`` trained further on every text of ``train`` (``id, text``), where the texts are.

    Each round takes its share of the texts. Every task learns from its own
    texts, starting from the weights of the round before; the new weights are
    the tasks' mean, weighted by their tokens. Weights are averaged in pieces,
    so what reaches the driver is one model, however many tasks there are.
    """
    for number in range(rounds):
        pace = rate * (1 - number / rounds)

        def learn_own(batches, start=model, pace=pace):
            own = GatedModel(*(p.copy() for p in start.arrays()))
            steps, held, size, total = Steps(own, pace), [], 0, 0

            def learn_held():
                learn(own, steps, np.concatenate(held), min(256, 1 + size // 2048))
                held.clear()

            for batch in batches:
                for part in texts.portions(batch.column(0), batch.column(0), PORTION):
                    found, sizes = tokens(part)
                    for text in np.split(codes.unit[codes.of(found)], np.cumsum(sizes)[:-1]):
                        held.append(text)
                        size += len(text)
                        if size >= TOGETHER:
                            learn_held()
                            size, total = 0, total + size
            if held:
                learn_held()
            if total + size:
                flat = np.concatenate([p.reshape(-1) for p in own.arrays()])
                pieces = [flat[at:at + PIECE] for at in range(0, len(flat), PIECE)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array([total + size] * len(pieces), pa.int64()),
                                                  pa.array([p.tobytes() for p in pieces], pa.binary())], names=["piece", "n", "weights"])

        def mean(batches):
            sums, counts = {}, Counter()
            for batch in batches:
                for piece, n, weights in zip(*(c.to_pylist() for c in batch.columns)):
                    sums[piece] = sums.get(piece, 0) + n * np.frombuffer(weights, np.float32).astype(np.float64)
                    counts[piece] += n
            yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array(counts.values(), pa.int64()),
                                              pa.array([(sums[p] / counts[p]).astype(np.float32).tobytes() for p in sums], pa.binary())],
                                             names=["piece", "n", "weights"])

        share = train.where(F.pmod(F.xxhash64("id", F.lit(11)), F.lit(rounds)) == number).select("text")
        kind = "piece int, n long, weights binary"
        pieces = share.mapInArrow(learn_own, kind).repartition("piece").mapInArrow(mean, kind).collect()
        if pieces:
            flat = np.frombuffer(b"".join(bytes(r.weights) for r in sorted(pieces, key=lambda r: r.piece)), np.float32)
            ends = np.cumsum([p.size for p in model.arrays()])
            model = GatedModel(*(part.reshape(p.shape) for part, p in zip(np.split(flat, ends[:-1]), model.arrays())))
    return model


def log_likelihood(model: GatedModel, units: list[np.ndarray], together: int = 256, window: int = 32) -> np.ndarray:
    """Natural log-likelihood of each whole sequence of units, which ends with unit 0.

    The texts stand one behind another in up to ``together`` columns of similar
    length. The state is carried from window to window and cleared where a text
    ends.
    """
    sizes = np.array([len(u) for u in units])
    columns = int(min(together, sizes.sum() // sizes.max()))
    ends, behind = [(0, c) for c in range(columns)], [[] for _ in range(columns)]
    for i in np.argsort(-sizes, kind="stable").tolist():
        end, c = ends[0]
        heapreplace(ends, (end + int(sizes[i]), c))
        behind[c].append(i)
    length, h = max(ends)[0], len(model.carry)
    laid, owner = np.zeros((columns, length + 1), np.int32), np.full((columns, length), len(units), np.int32)
    for c, own in enumerate(behind):
        end = int(sizes[own].sum())
        laid[c, 1:end + 1], owner[c, :end] = np.concatenate([units[i] for i in own]), np.repeat(own, sizes[own])
    total, state = np.zeros(len(units) + 1), np.zeros((h, columns), np.float32)  # the last sum is that of the places left over
    for at in range(0, length, window):
        part = np.ascontiguousarray(laid[:, at:at + window + 1].T)
        states = np.empty((h, len(part) - 1, columns), np.float32)
        for t, unit in enumerate(part[:-1]):
            state = states[:, t] = model.step(unit, state * (unit != 0))[0]
        found = model.predict(states.reshape(h, -1), part[1:].reshape(-1))
        total += np.bincount(owner[:, at:at + window].T.reshape(-1)[found.order], found.log(), len(total))
    return total[:-1]


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in all of ``docs`` (``text``): ``word, n``; batches are counted before the exchange."""
    def count(batches):
        for batch in batches:
            for part in texts.portions(batch.column(0), batch.column(0), PORTION):
                yield pa.RecordBatch.from_arrays(tokens(part)[0].value_counts().flatten(), names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def unit_totals(counts: DataFrame, units: Units) -> dict[int, tuple[int, int]]:
    """For each unit the occurrences and the number of its words, over the whole vocabulary."""
    def add(batches):
        for batch in batches:
            unit = np.array([units[w] for w in batch.column(0).to_numpy(zero_copy_only=False)], np.int64)
            n = np.bincount(unit, batch.column(1).to_numpy(), units.side**2).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n), pa.array(np.bincount(unit, minlength=len(n)))],
                                             names=["unit", "n", "v"])

    rows = counts.mapInArrow(add, "unit long, n long, v long").groupBy("unit").agg(F.sum("n"), F.sum("v")).collect()
    return {unit: (n, v) for unit, n, v in rows}  # a row per unit


def score_texts(docs: DataFrame, train: DataFrame, known: int = 1_000_000, start_on: int = 1200) -> DataFrame:
    """Log10-likelihood of each text of ``docs`` (``id, text``) under models of ``train`` (``id, text``).

    Returns ``id, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` uses smoothed frequencies of single words. ``score`` is the
    recurrent model's probability of each token's unit, given all before it,
    times the word's smoothed frequency inside its unit. All of ``train`` is
    counted, and the network learns from all of it; its first weights come from
    about ``start_on`` of the texts.
    Counts of words that make up more than 1 / ``known`` of all tokens, fewer
    than ``known`` words, go to every task; the other words, none of which is
    frequent enough to fill a task, are joined with the table of counts. Null counts as an empty text, which is an end token.
    """
    counts = checkpointed(word_counts(train))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = counts.where(F.col("n") * known > F.lit(total)).collect()  # fewer than ``known`` rows
    common.sort(key=lambda r: (-r.n, r.word))
    units = Units([r.word for r in common if r.word != END], side_for(distinct))
    codes = Codes([r.word for r in common], units)
    scale = np.full(units.side**2, np.log10(0.5))
    for unit, (n, v) in unit_totals(counts, units).items():
        scale[unit] = np.log10(n + 0.5 * (v + 1))
    base_of = np.array([*(np.log10(r.n + 0.5) for r in common), *[0.0] * units.side**2])
    within_of = np.where(codes.unit <= units.own, 0.0, base_of - scale[codes.unit])  # a word with its own unit is certain there

    def to_units(batches):
        for batch in batches:
            found, sizes = tokens(batch.column(0))
            yield pa.RecordBatch.from_arrays([in_lists(codes.unit[codes.of(found)], sizes)], names=["units"])

    sample = texts.bounded_sample(train, "id", start_on).select("text").mapInArrow(to_units, "units array<int>")
    stream = np.array([u for row in sample.toLocalIterator() for u in row.units], np.int64)
    model = fit_on_all(fit_recurrent(stream, units.side), train, codes)

    def score(batches):
        for batch in batches:
            for part in texts.portions(batch, batch.column(1), PORTION):
                found, sizes = tokens(part.column(1))
                code, starts = codes.of(found), np.cumsum(sizes) - sizes
                is_rare = code >= len(common)
                n_rare = np.add.reduceat(is_rare, starts, dtype=np.int64)
                rare = in_lists(found.filter(pa.array(is_rare)), n_rare)
                base, within = (np.add.reduceat(table[code], starts) for table in (base_of, within_of))
                value = log_likelihood(model, np.split(codes.unit[code], starts[1:])) / np.log(10)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(sizes - n_rare), pa.array(base), pa.array(value + within), rare],
                    names=["id", "n_tokens", "seen", "base", "value", "rare"])

    scored = checkpointed(docs.select("id", "text").mapInArrow(
        score, f"id {docs.schema['id'].dataType.simpleString()}, n_tokens long, seen long, base double, value double, rare array<string>"))
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    looked_up = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
                 .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("found")))
    more = F.coalesce("more", F.lit(0.0))
    return (scored.drop("rare").join(looked_up, "row", "left")
            .select("id", "n_tokens", (F.col("seen") + F.coalesce("found", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") + more - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
                    (F.col("value") + more).alias("score")))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10-likelihood; learned from the documents outside the held-out fifth."""
    docs = texts.documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    found = score_texts(docs, docs.where(texts.remainder("id", 5) != 1))
    return found.select(F.col("id").alias("doc_id"), (texts.remainder("id", 5) == 1).alias("held_out"),
                        "n_tokens", "n_known", "train_tokens", "base_score", "score")
