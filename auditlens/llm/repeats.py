"""Long passages that repeat across a collection, found by parsing the texts into phrases at content-defined triggers."""

from __future__ import annotations

from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlens.llm import text as texts
from auditlens.operators.joins import fits
from auditlens.session import checkpointed

# Bytes of a text that are parsed at a time, and the bits that hold a place in them.
PIECE = 1 << 18
PLACE = np.uint64((1 << 20) - 1)

# Contested phrases that may be sent to every task; more of them are joined with the texts.
SENT = 1_000_000

BASE = 0x9E3779B97F4A7C15


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random odd byte values, powers of the hash base and of its inverse modulo 2 ** 64."""
    values = np.random.default_rng(17).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    up, down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, b, np.uint64)]))
                for b in (BASE, pow(BASE, -1, 1 << 64)))
    return values, up, down


class RollingHash:
    """Hashes of any substring of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray):
        values, up, self.down = _powers(PIECE + (1 << 14))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(values[data] * up[:len(data)])])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.down[start]
        for _ in range(2):
            x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def pieces(data: np.ndarray, length: int):
    """A text in pieces of ``PIECE`` string starts, each with the offset of its first byte."""
    for at in range(0, len(data) - length + 1, PIECE):
        yield at, data[at:at + PIECE + length - 1]


def parse(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of a piece: hash of the trigger, hash of the phrase, and first and last start of a ``length``-byte string.

    A trigger is the string of half that length with the least hash among all
    in a ``length``-byte string, so equal strings have equal triggers at equal
    distances. A phrase joins the neighbouring strings that share a trigger.
    """
    half = length // 2
    rolling = RollingHash(data)
    at = np.arange(len(data) - half + 1)
    trigger = rolling(at, at + half)
    key = (trigger & ~PLACE) | at.astype(np.uint64)
    span = length - half + 1
    blocks = np.full(-(-len(key) // span) * span, ~np.uint64(0))
    blocks[:len(key)] = key
    blocks = blocks.reshape(-1, span)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    start = np.arange(len(data) - length + 1)
    place = (np.minimum(backward[start], forward[start + span - 1]) & PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.append(first[1:] - 1, len(start) - 1)
    return trigger[place[first]], rolling(first, last + length), first, last


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _phrases(length: int):
    def scan(batches):
        for batch in batches:
            found = [[np.empty(0, np.int64)] for _ in range(5)]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for offset, data in pieces(_bytes(text.as_py()), length):
                    trigger, phrase, first, last = parse(data, length)
                    own = trigger.view(np.int64), phrase.view(np.int64), np.full(len(first), key), first + offset, last + offset
                    for column, values in zip(found, own):
                        column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found],
                                             names=["trigger", "phrase", "key", "first", "last"])

    return scan


def _strings(length: int):
    """Every ``length``-byte string of the contested phrases, as a hash with its place."""
    def scan(batches):
        for batch in batches:
            found = [[np.empty(0, np.int64)] for _ in range(4)]
            for key, text, contested in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = _bytes(text.as_py())
                for phrase in contested:
                    start = np.arange(phrase["last"] - phrase["first"] + 1)
                    rolling = RollingHash(data[phrase["first"]:phrase["last"] + length])
                    own = (rolling(start, start + length).view(np.int64), np.full(len(start), key), start + phrase["first"],
                           np.full(len(start), 1 if phrase["single"] else 2))
                    for column, values in zip(found, own):
                        column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], names=["string", "key", "first", "n"])

    return scan


def repeated_mask(size: int, once: list[tuple[int, int]], length: int) -> np.ndarray:
    """Which bytes of a text lie in a repeated string, given the starts (first, last) of strings that occur once."""
    if size < length:
        return np.zeros(size, bool)
    repeated = np.ones(size - length + 1, np.int8)
    for first, last in once:
        repeated[first:last + 1] = 0
    change = np.diff(repeated, prepend=0, append=0)
    cover = np.zeros(size + 1, np.int64)
    cover[np.flatnonzero(change == 1)] += 1
    np.add.at(cover, np.flatnonzero(change == -1) + length - 1, -1)
    return np.cumsum(cover[:-1]) > 0


def once_only(docs: DataFrame, length: int) -> DataFrame:
    """Where strings start that occur once in all texts: ``key, first, last``; ``docs`` has ``key`` and ``text``.

    Phrases are counted over the whole collection. A phrase that occurs twice
    holds repeated strings only. One that occurs once, and whose trigger
    belongs to no other phrase, holds none. Only for triggers with several
    phrases the strings themselves are counted, once for each different
    phrase.
    """
    phrases = docs.mapInArrow(_phrases(length), "trigger long, phrase long, key long, first long, last long")
    different = phrases.groupBy("trigger", "phrase").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("key", "first", "last")])  # of the same row
    counted = checkpointed(different.withColumn("kinds", F.count(F.lit(1)).over(Window.partitionBy("trigger")))
                           .where("n = 1 or kinds > 1")
                           .select("key", "first", "last", (F.col("n") == 1).alias("single"), (F.col("kinds") > 1).alias("contested")))
    contested = counted.where("contested")
    by_text = contested.groupBy("key").agg(F.collect_list(F.struct("first", "last", "single")).alias("phrases"))
    if fits(contested, SENT):
        by_text = F.broadcast(by_text)
    strings = docs.join(by_text, "key").select("key", "text", "phrases").mapInArrow(
        _strings(length), "string long, key long, first long, n long")
    single = (strings.groupBy("string").agg(F.sum("n").alias("n"), F.first("key").alias("key"), F.first("first").alias("first"))
              .where("n = 1").select("key", "first", F.col("first").alias("last")))
    return counted.where("single and not contested").select("key", "first", "last").unionByName(single)


def word_runs(text: str | None) -> np.ndarray:
    """Hashes of runs of 32 words, the least one of every 50 words in a row; none for a text of fewer words.

    Texts that have 50 words in a row in common have one of these runs in
    common, whatever white space stands between the words.
    """
    run = np.array([*map(crc32, _bytes(text).tobytes().split())], np.uint64)
    if len(run) < 50:
        return run[:0].view(np.int64)
    for k in (1, 2, 4, 8, 16):
        run = run[:-k] * np.uint64(BASE) + run[k:]
        run = (run ^ (run >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    for k in (1, 2, 4, 8, 3):  # the least of 19 neighbours
        run = np.minimum(run[:-k], run[k:])
    return np.unique(run).view(np.int64)


def shared_runs(docs: DataFrame) -> DataFrame:
    """How many of a text's ``word_runs`` stand in another text, too: ``key, n_shared_runs``, for texts that have any."""
    def scan(batches):
        for batch in batches:
            runs = [word_runs(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *runs])),
                                              pa.array(np.repeat(batch.column(0).to_numpy(), [len(r) for r in runs]))], names=["run", "key"])

    same = Window.partitionBy("run")
    return (docs.select("key", "text").mapInArrow(scan, "run long, key long")
            .select("key", (F.min("key").over(same) < F.max("key").over(same)).alias("shared")).where("shared")
            .groupBy("key").agg(F.count(F.lit(1)).alias("n_shared_runs")))


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes that lie in a ``length``-byte string which also starts elsewhere in the collection.

    Returns ``id, n_bytes, spans, kept, n_shared_runs``: ``spans`` has start and
    end of each removed run of bytes, ``kept`` the remaining bytes.
    ``n_shared_runs`` also tells of shorter passages, which are not removed: it
    is above zero for every text that has 50 words in a row in common with
    another, and zero if it has no 32 in common. Strings never cross
    texts, are judged on the texts as given, and may overlap; all copies of a
    string go. Null counts as empty, and a text shorter than ``length`` is kept
    whole. Strings are told apart by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("key"))
    once = once_only(keyed.select("key", "text"), length).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("once"))

    def cut(batches):
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, once in zip(batch.column(1), batch.column(2)):
                data = _bytes(text.as_py())
                known = once.values if once.is_valid else None
                starts = zip(*(known.field(i).to_pylist() for i in (0, 1))) if known is not None else []
                gone = repeated_mask(len(data), list(starts), length)
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
                sizes.append(len(data))
                spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
                kept.append(data[~gone].tobytes())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span),
                                              pa.array(kept, pa.binary()), batch.column(3)],
                                             names=["id", "n_bytes", "spans", "kept", "n_shared_runs"])

    kind = keyed.schema["id"].dataType.simpleString()
    return (keyed.join(once, "key", "left").join(shared_runs(keyed), "key", "left")
            .select("id", "text", "once", F.coalesce("n_shared_runs", F.lit(0)).cast("long").alias("n_shared_runs"))
            .mapInArrow(cut, f"id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary, n_shared_runs long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with what goes when repeated strings of 400 bytes are removed, a digest of what stays, and its shared runs of words."""
    found = without_repeats(texts.documents(spark, data_dir))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "n_shared_runs")
