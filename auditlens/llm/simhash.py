"""Near-duplicates by SimHash fingerprints and an inverted index over their bytes."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from auditlens.llm import text as texts
from auditlens.operators.graph import connected_components
from auditlens.session import checkpointed

SEED = 42


def fingerprint(text: str | None, width: int) -> int:
    """64-bit SimHash of a text's word shingles: a bit is set if more than half of the shingle hashes set it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # very long texts in pieces
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, width: int = 3) -> Column:
    """SimHash of each text as a signed long; zero where there is no word."""
    @arrow_udf("long")
    def compute(column: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), width) for t in column), np.uint64, len(column))
        return pa.array(found.view(np.int64))

    return compute(text)


def _masks(max_bits: int) -> list[tuple[int, int]]:
    """For each choice of the bytes that must agree: its number and the mask that keeps them, as signed longs."""
    found = []
    for n, free in enumerate(combinations(range(8), max_bits)):
        mask = (1 << 64) - 1
        for b in free:
            mask &= ~(255 << (8 * b))
        found.append((n, mask - (1 << 64) if mask >> 63 else mask))
    return found


def _within(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Least index that each fingerprint of one posting reaches through steps of at most ``max_bits`` bits.

    Looks up every fingerprint that differs in so many of the free bits
    instead of comparing all pairs.
    """
    free = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [1 << b for b in range(64) if free >> b & 1]
    flips = [sum(c) for k in range(1, max_bits + 1) for c in combinations(bits, k)]
    order = np.argsort(prints)
    ranked = prints[order]
    pairs = []
    for flip in flips:
        other = prints ^ np.uint64(flip)
        at = np.minimum(np.searchsorted(ranked, other), len(ranked) - 1)
        hit = np.flatnonzero(ranked[at] == other)
        pairs.append((hit, order[at[hit]]))
    one, two = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.empty(0, int), np.empty(0, int))
    label = np.arange(len(prints))
    while True:
        new = label.copy()
        np.minimum.at(new, one, label[two])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(max_bits: int, few: int = 12):
    """Links inside the postings of a sorted partition; a posting never holds more than 256 ** max_bits fingerprints."""
    def scan(batches):
        rest = None
        for batch in batches:
            table = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)])
            rest = table if rest is None else np.concatenate([rest, table], axis=1)
            new = np.flatnonzero((rest[0, 1:] != rest[0, :-1]) | (rest[1, 1:] != rest[1, :-1]))
            if len(new):
                yield from found(rest[:, :new[-1] + 1])
                rest = rest[:, new[-1] + 1:]
        if rest is not None:
            yield from found(rest)

    def found(rows):
        key, prints, ids = rows[:2], rows[2].view(np.uint64), rows[3]
        start = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0)]))
        size = np.diff([*start, len(ids)])
        one, two = [], []
        spread = np.repeat(size, size)
        small = np.flatnonzero(spread <= few)
        group = np.repeat(np.arange(len(size)), size)
        for step in range(1, few):
            at = small[small + step < len(ids)]
            at = at[group[at] == group[at + step]]
            at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
            one.append(ids[at])
            two.append(ids[at + step])
        for i in np.flatnonzero(size > few):
            own = slice(start[i], start[i] + size[i])
            label = _within(prints[own], max_bits)
            one.append(ids[own])
            two.append(ids[own][label])
        a, b = np.concatenate(one), np.concatenate(two)
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return scan


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` between the ids of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` holds distinct fingerprints (``print``, signed long) with an
    ``id``. Of the eight bytes at least ``8 - max_bits`` must agree in place.
    The inverted index has one posting for each such set of positions and its
    bytes, so two fingerprints meet exactly where their tally of shared
    positional bytes reaches that minimum; a posting per single byte would
    hold 1/256 of all rows. Pairs that meet are verified bit by bit. Large
    postings give links that connect the same fingerprints, not all pairs.
    """
    postings = prints.select("id", "print", F.explode(F.array(*[
        F.struct(F.lit(n).cast("long").alias("places"), F.col("print").bitwiseAND(F.lit(mask)).alias("bytes"))
        for n, mask in _masks(max_bits)])).alias("p"))
    return (postings.select("p.places", "p.bytes", "print", "id").repartition("places", "bytes")
            .sortWithinPartitions("places", "bytes").mapInArrow(_links(max_bits), "a long, b long"))


def row_key(id_col: str, text_col: str) -> Column:
    """A hash that tells rows apart by id and text."""
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                max_bits: int = 2) -> DataFrame:
    """One row per document: ``id``, ``print`` and ``component``, the least id it reaches over linked fingerprints.

    Equal fingerprints are linked, too, so all texts without words form one
    group. Only one id per distinct fingerprint enters the index: ``first_id``,
    the least. Rows without an id get the least id of their fingerprint's
    group; a fingerprint that only such rows have is linked with no other, and
    its component is null. ``row_key`` tells apart rows that share an id.
    """
    rows = checkpointed(docs.select(F.col(id_col).cast("long").alias("id"), fingerprints(F.col(text_col), width).alias("print"),
                                    row_key(id_col, text_col).alias("row_key")))
    distinct = checkpointed(rows.groupBy("print").agg(F.min("id").alias("first_id")))
    links = near_links(distinct.where("first_id is not null").select("print", F.col("first_id").alias("id")), max_bits)
    groups = checkpointed(distinct.join(connected_components(links), F.col("first_id") == F.col("node"), "left")
                          .select("print", "first_id", F.coalesce("component", "first_id").alias("component")))
    return rows.join(groups, "print").select("id", "print", "component", "first_id", "row_key")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                     max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the least id; columns as given.

    Where rows with different fingerprints share that id, or have no id, one
    row of each fingerprint stays.
    """
    groups = near_groups(docs, id_col, text_col, width, max_bits)
    least = F.col("id").eqNullSafe(F.col("first_id")) & F.col("first_id").eqNullSafe(F.col("component"))
    stay = groups.where(least).groupBy("print").agg(F.min("row_key").alias("_row_key")).select("_row_key")
    return texts.keep_rows(docs, stay, row_key(id_col, text_col), id_col)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates that it belongs to."""
    found = near_groups(texts.documents(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
