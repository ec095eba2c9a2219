"""Byte-level BPE encoding and decoding with the rank files of public tokenizers."""

from __future__ import annotations

import base64
import heapq
import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from auditlens.llm import text as texts

# The pattern that splits a text into pieces, as published with the rank files; merges never cross pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Bytes of text that are split together, new pieces that are encoded together, and pieces whose ids a task remembers for later texts.
TOGETHER = 3_000_000
NEW_TOGETHER = 50_000
REMEMBERED = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their rank, which is also their id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The merges of a rank table: which token two neighbouring tokens become."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.of_bytes = np.array([ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)], np.int32)
        self.of_pair = {ranks[t[:i]] << 32 | ranks[t[i:]]: rank for t, rank in ranks.items()
                        for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of every piece as packed 32-bit numbers, by replaying the merges over all pieces together.

        The pieces lie behind one another in one array of tokens. An inverted
        index maps each merge to the positions where its pair stands. Merges
        are applied in rank order, each to all of its positions, and only the
        neighbours of a merged pair are looked up again. Should a merge make a
        pair of lower rank, that pair comes first, as it would if each piece
        were encoded alone.
        """
        if not pieces:
            return []
        of_pair = self.of_pair
        joined = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
        ends = np.cumsum([len(piece) + 1 for piece in pieces])
        first = self.byte[joined]
        first[ends - 1] = -1
        tokens: list[int] = first.tolist()
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        pairs = np.append(self.of_bytes[256 * joined[:-1].astype(np.int32) + joined[1:]], -1)
        pairs[(first < 0) | np.append(first[1:] < 0, True)] = -1
        due: list[int] = pairs.tolist()
        order = np.argsort(pairs, kind="stable")
        found, starts = np.unique(pairs[order], return_index=True)
        index = {rank: own.tolist() for rank, own in zip(found.tolist(), np.split(order, starts[1:])) if rank >= 0}
        ranks = list(index)
        heapq.heapify(ranks)
        while ranks:
            rank = heapq.heappop(ranks)
            places = sorted(index.pop(rank))
            for n, at in enumerate(places):
                if due[at] != rank:
                    continue
                gone = after[at]
                tokens[at], tokens[gone], due[gone] = rank, -2, -1
                right = after[at] = after[gone]
                before[right] = at
                lower = False
                new = due[at] = of_pair.get(rank << 32 | tokens[right], -1)
                if new >= 0:
                    if new in index:
                        index[new].append(at)
                    else:
                        index[new] = [at]
                        heapq.heappush(ranks, new)
                    lower = new < rank
                left = before[at]
                if left >= 0:
                    new = due[left] = of_pair.get(tokens[left] << 32 | rank, -1)
                    if new >= 0:
                        if new in index:
                            index[new].append(left)
                        else:
                            index[new] = [left]
                            heapq.heappush(ranks, new)
                        lower = lower or new < rank
                if lower:
                    if rank not in index:
                        index[rank] = []
                        heapq.heappush(ranks, rank)
                    index[rank].extend(places[n + 1:])
                    break
        left_over = np.array(tokens, np.int32)
        kept = left_over >= 0
        stops = 4 * np.cumsum(kept)[ends - 1]
        packed = left_over[kept].tobytes()
        return [packed[a:b] for a, b in zip([0, *stops.tolist()], stops.tolist())]


@cache
def _merges(ranks: tuple[tuple[bytes, int], ...]) -> Merges:
    """A worker builds the merges once, however many tasks it runs."""
    return Merges(dict(ranks))


def _encoded(part: pa.Array, merges: Merges, known: dict[str, bytes]) -> pa.Array:
    """Token ids of some texts; ``known`` holds the ids of pieces met before and takes in the new ones."""
    split = regex.compile(PIECES).findall
    pieces = [split(t.as_py() or "") for t in part]
    now = set(chain.from_iterable(pieces))
    if len(known) > REMEMBERED:  # pieces that keep occurring stay
        common = {p: known[p] for p in now & known.keys()}
        known.clear()
        known.update(common)
    new = list(now - known.keys())
    for at in range(0, len(new), NEW_TOGETHER):
        some = new[at:at + NEW_TOGETHER]
        known.update(zip(some, merges.encode([p.encode("utf-8", "surrogatepass") for p in some])))
    ids = [b"".join(map(known.__getitem__, own)) for own in pieces]
    ends = np.cumsum([0, *(len(own) // 4 for own in ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _decoded(ids: pa.Array, table: dict[int, bytes]) -> pa.Array:
    return pa.array([b"".join(map(table.__getitem__, own.values.to_numpy().tolist())) if own.is_valid else None
                     for own in ids], pa.binary())


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of each whole text as ``array<int>``; special tokens are ordinary text, null counts as empty.

    Each task collects the distinct new pieces of many texts and encodes them
    in one replay of the merges; the texts are then put together from their
    pieces.
    """
    table, known = tuple(ranks.items()), {}

    @arrow_udf("array<int>")
    def compute(column: pa.Array) -> pa.Array:
        parts = [_encoded(part, _merges(table), known) for part in texts.portions(column, column, TOGETHER)]
        return pa.concat_arrays(parts or [pa.array([], pa.list_(pa.int32()))])

    return compute.asNondeterministic()(text)  # computed once though used often


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for; null for null, and an error for an id that the table lacks."""
    table = {rank: token for token, rank in ranks.items()}

    @arrow_udf("binary")
    def compute(column: pa.Array) -> pa.Array:
        return _decoded(column, table)

    return compute(ids)


def tokenised(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """``docs`` with the token ids of each text in ``_ids``."""
    return docs.withColumn("_ids", encode(F.col(text_col), ranks))


def round_trips(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the token ids of each text in ``_ids``, and the bytes that these decode to in ``_back``.

    One worker encodes and decodes, and hands on a few texts at a time, so a
    task never holds the ids of a whole batch of long texts.
    """
    table = tuple(ranks.items())

    def compute(batches):
        merges, known, tokens = _merges(table), {}, {rank: token for token, rank in table}
        for batch in batches:
            for part in texts.portions(batch, batch.column(1), TOGETHER):
                ids = _encoded(part.column(1), merges, known)
                yield pa.RecordBatch.from_arrays([part.column(0), ids, _decoded(ids, tokens)], names=["doc_id", "_ids", "_back"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(compute, f"doc_id {kind}, _ids array<int>, _back binary")


def token_rows(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of each text, their number, and digests of the ids and of what they decode to."""
    return round_trips(docs, ranks, id_col, text_col).select(
        "doc_id", F.col("_ids").alias("token_ids"), F.size("_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("_back", 256).alias("decoded_sha256"))


def digests(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``token_rows`` without the ids themselves."""
    return token_rows(docs, ranks, id_col, text_col).drop("token_ids")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens as digests; the rank file is read from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return digests(texts.documents(spark, data_dir), ranks)
