"""Licence scans, conversation tries and hard negatives against plain versions; all rows are made up for the tests."""

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from text_rows import ODD, prose, table

from auditlens.llm import conversations, licenses, negatives

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def own_words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_license_phrases_match_a_plain_search(spark):
    texts = ["Released under the MIT License. MIT license,mit-license; mİt license", "(Apache License) apache license", "commit licenses",
             "CC BY-NC and cc-by cc by", "the GNU\nGeneral  Public License", "gnu general public", "", None, "...", "mKit license apache É"]
    rows = ODD + [(100 + i, t, None, None, None) for i, t in enumerate(texts)]
    got = licenses.find_licenses(table(spark, rows, extra=True)).collect()
    want = []
    for i, text, *_ in rows:
        words, found = own_words(text), []
        for phrase, label in licenses.PHRASES:
            parts = phrase.split()
            found += [(at, label) for at in range(len(words)) if words[at:at + len(parts)] == parts]
        places = [at for at, _ in found]
        want.append((i, len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))))
    assert sorted([tuple(r)[:6] for r in got], key=str) == sorted(want, key=str)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(","))) and 0 <= r.score <= 1 for r in got)
    assert licenses.find_licenses(table(spark, [])).count() == 0


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_notices_found_are_those_of_all_pairs(spark, threshold):
    rng = random.Random(5)
    stock = "licensed under the terms of this license version two three free software copy may use with without any form".split()
    notices = [(f"n{i}", " ".join(rng.sample(stock, 5 + 2 * i))) for i in range(5)] + [("empty", "...")]
    texts = [" ".join(rng.choice(stock + ["x", "y", "z"]) for _ in range(rng.randrange(1, 150))) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    found = licenses.notice_matches(rows, licenses.notice_table(spark, notices), threshold).collect()
    want = set()
    for row, text in enumerate(texts):
        words = text.split()
        for label, notice in notices[:5]:
            own = set(notice.split())
            for at in range(0, max(1, math.ceil(len(words) / 16) - 1)):
                share = len(own & set(words[16 * at:16 * at + 32])) / len(own)
                if len(own & set(words[16 * at:16 * at + 32])) >= math.ceil(len(own) * threshold):
                    want.add((row, label, round(share, 6)))
    assert want and {(r.row, r.label, round(r.containment, 6)) for r in found} == want


def test_a_notice_is_found_across_line_breaks_and_with_a_word_changed(spark):
    notice = licenses.NOTICES[5][1].replace("free of charge", "free of any charge").replace(" ", "\n")
    rows = [(1, prose(1, 700) + " " + notice + " " + prose(2, 90), None, None, None), (2, prose(3, 900), None, None, None)]
    got = {r.doc_id: r for r in licenses.find_licenses(table(spark, rows)).collect()}
    assert got[1].labels == "mit" and got[1].base_labels == "" and got[1].score >= 0.9
    assert got[2].labels == "" and got[2].score == 0


def plain_trie(turns, ids):
    """All members of every node, listed one by one."""
    own = defaultdict(list, {c: [] for c in ids})
    for c, turn, role, text in turns:
        if c is not None:
            own[c].append(((turn is not None, turn or 0), role or "", text or ""))
    rebuilt = {c: [x[1:] for x in sorted(v)] for c, v in own.items()}
    members, children, saved, leaves = defaultdict(list), defaultdict(list), {}, {}
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall("[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[x] for x in children[node])
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(rebuilt[c]) == len(node))
    return [(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
             hashlib.sha256(ends(n).encode()).hexdigest()) for n, m in members.items()]


def test_trie_matches_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(conversations, "STRETCH", 4)
    monkeypatch.setattr(conversations, "IDS_TOGETHER", 8)
    rng = random.Random(3)
    turns = [(None, 1, "user", "lost"), (7, None, None, None), (7, None, "user", "hello"), (7, 1, "user", "a b"), (7, 1, "user", "a b")]
    for c in range(60):  # few different turns, so openings and whole conversations repeat
        turns += [(c + 20, t, ["user", "assistant"][t % 2], rng.choice(["hi", "hi there", "how is it"])) for t in range(rng.randrange(5))]
    turns += [(500, t, "user", f"turn {t % 3}") for t in range(70)] + [(501, t, "user", f"turn {t % 3}") for t in range(65)]
    ids = sorted({c for c, *_ in turns if c is not None} | {900, 901})
    rng.shuffle(turns)
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as depth", "2 as x1", "3 as place")
    got = conversations.prefix_trie(df, spark.createDataFrame([(c,) for c in ids], "conv_id long")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_trie(turns, ids), key=str)
    got = conversations.prefix_trie(df).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_trie(turns, []), key=str)
    assert conversations.prefix_trie(df.limit(0)).count() == 0


def plain_negatives(rows):
    """Every score computed and sorted."""
    rows = sorted((r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])), key=lambda r: r[0])
    width = max(len(r[2]) for r in rows)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([[math.floor(256 * x) for x in r[2]] + [0] * (width - len(r[2])) for r in rows])
    found = []
    for a in np.flatnonzero(ids % 10 == 0):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        for p in order[(labels[order] == labels[a]) & (ids[order] != ids[a])][:5]:
            fits = order[(labels[order] != labels[a]) & (50 * score[p] <= 100 * score[order]) & (100 * score[order] <= 95 * score[p])][:3]
            found += [(int(ids[a]), int(ids[p]), rank, int(ids[n]), int(score[p]), int(score[n])) for rank, n in enumerate(fits, 1)]
    return sorted(found)


def test_hard_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(negatives, "LEAF", 8)
    monkeypatch.setattr(negatives, "TOGETHER", 12)
    rng = random.Random(2)
    rows = [(i, i % 3 if i % 4 else 0, [rng.choice([0.0, 0.5, -0.25, rng.random()]) for _ in range(5)]) for i in range(400)]
    rows += [(1000 + i, 1, [0.5] * 5) for i in range(40)]  # ties
    rows += [(2000, None, [1.0] * 5), (2010, 1, None), (2020, 1, [1.0, None]), (2030, 2, [float("nan")] * 5), (2040, 2, [float("inf")] * 5),
             (2050, 2, [0.5, 0.25]), (2060, 0, []), (2070, 9, [0.1] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").selectExpr("*", "1 as anchor", "2 as score")
    rows = [(i, label, v and [float(np.float32(x)) if x is not None else None for x in v] if v is not None else None) for i, label, v in rows]
    got = negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows)
    assert negatives.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
