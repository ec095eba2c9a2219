"""What the jobs over a folder of documents return, column by column, against plain versions; all rows are made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from text_rows import ODD, prose, table

from auditlens.llm import exact_dedup, mixing, quality, recurrent, repeats, sharding, simhash

SHARED = prose(77, 200)
ROWS = ODD + [(100 + i, prose(i % 23, 30 + 9 * i), ["en", "fr"][i % 2], ["a", "b", "c", None][i % 4], 1) for i in range(60)]
ROWS += [(200 + i, prose(500 + i, 40) + " " + SHARED[i * 7:] + "\n" + prose(600 + i, 20), "en", "c", 1) for i in range(6)]
ROWS += [(300, "# a | b\n\nsame line\nsame line\n same line\n" + prose(9, 70), "en", "d", 1), (301, " ".join(["one two three four"] * 20), "en", "d", 1)]


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("documents")
    table(spark, ROWS).repartition(5).write.parquet(str(path / "documents.parquet"))
    labels = [(r[0], int(r[0] % 3 > 0), 0) for r in ROWS if r[0] and r[0] != 9]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def compare(df, columns, want):
    assert sorted(map(tuple, df.select(*columns).collect()), key=str) == sorted(want, key=str)


def test_near_duplicates(spark, folder):
    prints = []
    for doc, text, *_ in ROWS:
        own = words(lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + 3]).encode(), 42) for i in range(max(1, len(own) - 2))] if own else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    component = {p: min((r[0] for r, own in zip(ROWS, prints) if own == p and r[0] is not None), default=None) for p in prints}
    linked, changed = [p for p in component if component[p] is not None], True
    while changed:
        changed = False
        for p in linked:
            least = min(component[q] for q in linked if (p ^ q).bit_count() <= 2)
            changed |= least != component[p]
            component[p] = least
    compare(simhash.near_duplicates(spark, folder), ["doc_id", "fingerprint", "component_id"],
            [(r[0], f"{p:016x}", component[p]) for r, p in zip(ROWS, prints)])


def test_exact_duplicates(spark, folder):
    groups = defaultdict(list)
    for doc, text, *_ in ROWS:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    want = []
    for text, docs in groups.items():
        docs.sort(key=lambda d: (d is None, d))
        want += [(d, docs[0], len(docs), i == 0, hashlib.sha256(text.encode()).hexdigest()) for i, d in enumerate(docs)]
    compare(exact_dedup.exact_duplicates(spark, folder), ["doc_id", "keep_id", "group_size", "kept", "text_sha256"], want)


def test_repeated_passages(spark, folder):
    data = [(r[0], (r[1] or "").encode()) for r in ROWS]
    count = Counter(b[i:i + 400] for _, b in data for i in range(len(b) - 399))
    want = []
    for doc, b in data:
        gone, until = bytearray(len(b)), 0
        for i in range(len(b) - 399):
            if count[b[i:i + 400]] > 1:
                start, until = max(i, until), i + 400
                gone[start:until] = b"\1" * (until - start)
        kept = bytes(c for c, g in zip(b, gone) if not g)
        want.append((doc, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    assert sum(w[2] > 0 for w in want) > 10
    compare(repeats.repeated_passages(spark, folder), ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"], want)


def test_quality_of_documents(spark, folder):
    want = []
    for doc, text, *_ in ROWS:
        own, seen, dup = words(text), set(), 0
        for line in (text or "").split("\n"):
            dup += bool(words(line)) and line in seen
            seen.add(line)
        windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        often = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 3)}
        want.append((doc, len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text or "")), dup, len(repeated),
                     len(own) < 50 or 100 * len(repeated) > 50 * len(own)))
    got = quality.quality_of_documents(spark, folder)
    compare(got, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"], want)
    assert not got.where("base_failed and kept").count() and got.where("kept is null").count() == 0


def test_mixed_documents(spark, folder):
    size = Counter()
    for _, text, _, source, _ in ROWS:
        size[source] += len(words(text))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: [3, 1, 2][i % 3] for i, s in enumerate(order)}
    target, left, free = {}, 1.5 * sum(size.values()), set(order)
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * size[s]}
        target |= {s: 2 * size[s] if over else share[s] for s in over or free}
        left -= sum(2 * size[s] for s in over)
        free = free - over if over else set()
    got = mixing.mixed_documents(spark, folder).collect()
    assert sorted([(r.doc_id, r.size, r.source_size, round(r.target, 4)) for r in got], key=str) == sorted(
        [(r[0], len(words(r[1])), size[r[3]], round(target[r[3]], 4)) for r in ROWS], key=str)
    assert all(0 <= r.taken <= 2 * r.size and r.taken % max(r.size, 1) == 0 for r in got)
    assert sorted(got, key=str) == sorted(mixing.mixed_documents(spark, folder).collect(), key=str)


def test_sharded_documents(spark, folder):
    got = sharding.sharded_documents(spark, folder)
    compare(got, ["doc_id", "size", "text_crc32", "law", "grown_shard"],
            [(r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode()), "bytes", None) for r in ROWS])
    slots = defaultdict(list)
    for r in got.collect():
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_scored_documents(spark, folder):
    tokens = [[*words(lower(r[1])), None] for r in ROWS]
    part = [None if r[0] is None else zlib.crc32(str(r[0]).encode()) % 5 for r in ROWS]
    count = Counter(t for own, p in zip(tokens, part) if p not in (1, None) for t in own)
    total = sum(count.values())
    want = [(r[0], None if p is None else p == 1, len(own), sum(count[t] > 0 for t in own), total,
             round(sum(math.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1))) for t in own), 3)) for r, own, p in zip(ROWS, tokens, part)]
    got = recurrent.scored_documents(spark, folder).collect()
    assert sorted([(*tuple(r)[:5], round(r.base_score, 3)) for r in got], key=str) == sorted(want, key=str)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
