import hashlib
import random
import re

import numpy as np
from text_rows import ODD, prose, table

from auditlens.llm import exact_dedup, repeats, simhash


def test_exact_groups_match_brute_force(spark):
    rows = ODD + [(100 + i, prose(i % 7, 40), "en", "a", 1) for i in range(60)]
    got = exact_dedup.exact_groups(table(spark, rows, extra=True)).collect()
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = sorted((str(i), min((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for i in ids)
    assert sorted((str(r.id), r.keep_id, r.size, r.sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    kept = exact_dedup.drop_exact_copies(table(spark, rows))
    assert kept.count() == len(groups) and kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert exact_dedup.exact_groups(table(spark, [])).count() == 0


def test_large_groups_are_whole_across_partitions_and_batches(spark):
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    docs = table(spark, [(i, "ab"[i >= 230], "en", "a", 1) for i in range(400)])
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = exact_dedup.exact_groups(docs).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = [(i, 0, 230, i == 0) for i in range(230)] + [(i, 230, 170, i == 230) for i in range(230, 400)]
    assert sorted((r.id, r.keep_id, r.size, r.kept) for r in got) == want


def test_links_match_all_pairs(spark):
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    # A dense cluster, so some postings are large, and scattered fingerprints.
    prints = {centre ^ sum(1 << b for b in rng.sample(range(20), rng.randrange(6))) for _ in range(400)}
    prints |= {rng.getrandbits(64) for _ in range(200)} | {0, 1, 3, 7}
    values = sorted(prints)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame(list(zip(signed, range(len(values)))), "print long, id long"))
    found = simhash.connected_components(links).collect()
    got = {r.node: r.component for r in found}

    def components(edges):
        parent = list(range(len(values)))

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in edges:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        return [root(x) for x in range(len(values))]

    want = components([(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 2])
    assert [got.get(i, i) for i in range(len(values))] == want


def test_near_groups_of_odd_rows(spark):
    got = simhash.near_groups(table(spark, ODD, extra=True)).collect()
    assert len(got) == len(ODD)
    group = {r.id: r.component for r in got}
    assert group[1] == group[2] == group[3] == 1 and group[4] == group[5] == group[6] == 4
    assert simhash.drop_near_copies(table(spark, [])).count() == 0


def test_different_texts_stay_though_they_share_an_id_or_have_none(spark):
    texts = [prose(i, 60) for i in range(300, 306)]
    rows = [(i, t, "en", "a", 1) for i, t in zip([7, 7, None, None, None, 8], texts)]
    copies = [(7, texts[0], "en", "a", 1), (9, texts[2], "en", "a", 1), (3, texts[5], "en", "a", 1)]
    for drop in (exact_dedup.drop_exact_copies, simhash.drop_near_copies):
        kept = drop(table(spark, rows + copies, extra=True)).collect()
        assert sorted(r.text for r in kept) == sorted(texts), drop.__name__
        assert {r.text: r.doc_id for r in kept}[texts[5]] == 3 and {r.text: r.doc_id for r in kept}[texts[2]] == 9


def test_repeats_match_brute_force(spark):
    shared, length = prose(1, 60), 100
    texts = [prose(2, 50) + shared + prose(3, 50), shared[:250], "ab" * 300, prose(4, 90), prose(4, 89), None, "", "é" * 99, prose(5, 5)]
    texts += [prose(6, 30) + shared[i:i + 100 + i % 3] + prose(100 + i, 4) for i in range(0, 90, 7)]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    data = [(t or "").encode() for t in texts]
    count = {}
    for b in data:
        for j in range(len(b) - length + 1):
            count[b[j:j + length]] = count.get(b[j:j + length], 0) + 1
    got = {r.id: bytes(r.kept) for r in repeats.without_repeats(table(spark, rows, extra=True), length).collect()}
    for i, b in enumerate(data):
        gone = {k for j in range(len(b) - length + 1) if count[b[j:j + length]] > 1 for k in range(j, j + length)}
        assert got[i] == bytes(c for k, c in enumerate(b) if k not in gone)


def test_shared_passages_of_fifty_words_show_though_they_are_short(spark):
    passage = [f"w{i}" for i in range(50)]  # far fewer than 400 bytes
    texts = [prose(i, 40) + " " + " \n".join(passage) + " " + prose(50 + i, i) for i in range(6)]
    texts += [prose(70, 60) + " " + " ".join(passage[:31]) + " " + prose(71, 60), prose(72, 200), prose(73, 49), prose(73, 49), None, None, ""]
    found = repeats.without_repeats(table(spark, [(i, t, None, None, None) for i, t in enumerate(texts)], extra=True)).collect()
    assert [r.id for r in sorted(found) if r.n_shared_runs > 0] == [*range(6)]
    assert all(r.spans == [] for r in found if r.id < 6)
