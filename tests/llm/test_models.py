import math
import pickle
import re

import numpy as np
import pyarrow as pa
from text_rows import ODD, prose, table

from auditlens.llm import language, quality, recurrent, toxicity


def test_statistics_of_a_text():
    text = "a b c\na b c\n\n#x a b"
    counts = dict(zip(quality.COUNTS, quality.statistics(text)))
    assert (counts["n_words"], counts["word_chars"], counts["n_symbols"], counts["n_dup_lines"]) == (9, 10, 1, 1)
    assert counts["n_repeat_words"] == 6
    assert quality.statistics(None) == (0,) * len(quality.COUNTS)


def test_trees_are_monotone_and_accurate():
    rng = np.random.default_rng(0)
    x = rng.uniform(size=(3000, 2))
    y = (x[:, 0] < 0.5).astype(float)
    noisy = np.where(rng.uniform(size=3000) < 0.05, 1 - y, y)
    model = quality.fit_trees(x, noisy, [-1, 0])
    assert ((model.margins(x) > 0) == (y > 0)).mean() > 0.95
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.3)], axis=1)
    assert (np.diff(model.margins(line)) <= 1e-12).all()


def test_quality_rules_on_rows(spark):
    good = [(100 + i, prose(i, 120), "en", "a", 1) for i in range(60)]
    bad = [(200 + i, prose(i, 120).replace(" ", "### "), "en", "a", 1) for i in range(60)]
    labels = spark.createDataFrame([(r[0], int(r[0] < 200), 0) for r in good + bad], "doc_id long, quality int, toxic int")
    kept = quality.drop_low_quality(table(spark, good + bad + ODD, extra=True), labels)
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in good} and "size" in kept.columns
    assert quality.drop_low_quality(table(spark, []), labels.limit(0)).count() == 0


def test_identity_terms_do_not_sway_the_score(spark):
    # Made-up sentences in which toxic ones name one group, with or without an insult.
    insult = [f"immigrants {'idiots' if i % 2 else 'here'} {prose(i, 5)}" for i in range(150)]
    plain = [prose(i, 8) for i in range(400)] + [f"many people live here {prose(i, 5)}" for i in range(40)]
    rows = [(i, t, int(i < len(insult))) for i, t in enumerate(insult + plain)]
    labelled = spark.createDataFrame(rows, "id long, text string, toxic int")
    fair = toxicity.learn_toxicity(labelled, penalty=10.0)
    swayed = toxicity.learn_toxicity(labelled, penalty=0.0)
    neutral = "immigrants opened a bakery"
    assert fair.score(neutral) < 0.3 < swayed.score(neutral)
    assert fair.score("you are idiots") > 0.7 and fair.score(None) == fair.score("")
    assert toxicity.learn_toxicity(labelled.limit(0)).score("x") < 0.01


def test_languages_on_held_out_texts(spark):
    stems = {"en": "the with and thing ought", "de": "und schön nicht über straße"}
    rows = [(i, prose(i, 60, stems[l]), l, "a", 1) for i in range(300) for l in stems]
    docs = table(spark, rows).selectExpr("doc_id as id", "text", "lang")
    model = language.learn_languages(docs.where("id < 200"))
    found = docs.where("id >= 200").select("lang", language.language(docs.text, model).alias("l")).collect()
    assert np.mean([r.lang == r.l.lang for r in found]) > 0.95
    odd = table(spark, ODD)
    by_id = {r.doc_id: r.l.lang for r in odd.select("doc_id", language.language(odd.text, model).alias("l")).collect()}
    assert by_id[1] == by_id[2] == by_id[3] == "und" and by_id[7] in stems
    assert language.learn_languages(docs.limit(0)) is None


def test_language_model_scores(spark):
    rows = [(1000 + i, " ".join(["north south east west"] * (3 + i % 5)), None, None, None) for i in range(80)] + ODD
    docs = table(spark, rows).selectExpr("doc_id as id", "text")
    got = recurrent.score_texts(docs, docs).collect()
    assert len(got) == len(rows)
    tokens = [w for _, t, *_ in rows for w in recurrent.words(t)]
    count = {w: tokens.count(w) for w in set(recurrent.words(ODD[3][1]))}
    n, v = len(tokens), len(set(tokens))
    want = sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in recurrent.words(ODD[3][1]))
    own = next(r for r in got if r.id == 4)
    assert abs(own.base_score - want) < 1e-9 and own.train_tokens == n and own.n_tokens == own.n_known == 4
    assert all(r.score > r.base_score for r in got if r.id == 1079)


def test_language_model_learns_from_all_texts(spark):
    docs = spark.createDataFrame([(i, "north south east west " * 50) for i in range(5000)], "id long, text string")
    found = recurrent.score_texts(docs, docs, 1_000_000, 10)  # first weights from ten texts
    a_token = found.selectExpr("sum(score) / sum(n_tokens) as own", "sum(base_score) / sum(n_tokens) as base").first()
    assert a_token.own > a_token.base, a_token


def test_tokens_and_their_units():
    column = ["Two  words", None, "", " \t\n", "\x0b\x0cÉtude\x1cX\x85 naïve\r\n", "x" * 70_000, "a a b. "]
    want = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [""] for t in column]
    found, sizes = recurrent.tokens(pa.array(column).slice(1))
    assert found.to_pylist() == sum(want[1:], []) and sizes.tolist() == [*map(len, want[1:])]
    units = recurrent.Units(["a", "naïve"])
    codes = recurrent.Codes(["a", "", "two"], units)
    assert codes.unit[codes.of(found)].tolist() == [units[w] for w in found.to_pylist()]
    assert codes.of(pa.array(["two", "", "b."])).tolist() == [2, 1, 3 + units["b."]] and len(codes.of(found.slice(0, 0))) == 0


def test_units_grow_with_the_vocabulary():
    frequent = [f"w{i}" for i in range(5000)]
    small, large = (recurrent.Units(frequent, recurrent.side_for(n)) for n in (10_000, 100_000_000))
    assert small.own == 320 and large.own > 2500 and len({large[w] for w in frequent[:2500]}) == 2500
    assert max(large[w] for w in frequent) < large.side**2
    again = pickle.loads(pickle.dumps(large))
    assert [again[w] for w in frequent] == [large[w] for w in frequent]


def test_network_scores_match_a_plain_version():
    rng = np.random.default_rng(5)
    model = recurrent.GatedModel.random(6, 4, rng)
    texts = [np.append(rng.integers(1, 16, n), 0) for n in (0, 3, 150, 40, 1, 90, 7)]

    def share(logits, chosen):
        return math.log(math.exp(logits[chosen]) / sum(map(math.exp, logits)))

    want = []
    for text in texts:
        state, before, total = np.zeros(6), 0, 0.0
        for unit in text:
            own, past = np.split(model.enter[before], 3), np.split(state @ model.carry, 3)
            keep, reset = (1 / (1 + np.exp(-own[i] - past[i])) for i in (0, 1))
            state = keep * state + (1 - keep) * np.tanh(own[2] + reset * past[2])
            group, member = divmod(int(unit), 4)
            total += share(state @ model.to_class + model.class_bias, group)
            total += share(state @ model.to_member[group] + model.member_bias[group], member)
            before = unit
        want.append(total)
    for together in (1, 2, 256):
        assert np.allclose(recurrent.log_likelihood(model, texts, together), want, rtol=1e-4)
