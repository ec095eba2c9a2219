"""The corpus pipeline over small folders of documents made up for the tests."""

import os

import corpus_pipeline
from text_rows import ODD, prose, table, tokenizer_dir

from auditlens.llm import bpe


def folder(spark, path, rows, labels):
    table(spark, rows, extra=True).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_clean_documents_pass_once_and_copies_go(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir())
    good = [(100 + i, prose(i, 120), "en", "ab"[i % 2], 1) for i in range(60)]
    bad = [(200 + i, prose(i, 120).replace(" ", "### "), "en", "a", 1) for i in range(60)]
    exact = [(300 + i, good[i][1].replace(" ", "  "), "en", "a", 1) for i in range(20)]
    near = [(400 + i, good[i][1].upper(), "en", "b", 1) for i in range(20)]
    no_id = [(None, prose(500 + i, 120), None, None, None) for i in range(3)]
    labels = [(r[0], int(r[0] < 200), 0) for r in good + bad] + [(None, None, None), (100, None, 1)]
    data_dir = folder(spark, tmp_path, good + bad + exact + near + no_id + ODD, labels)
    docs, left = spark.read.parquet(data_dir + "/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        left[name] = sorted(str(r.doc_id) for r in docs.collect())
    clean = sorted(str(r[0]) for r in good + no_id)
    assert not {str(r[0]) for r in bad} & set(left["quality rules"])
    assert set(clean + [str(r[0]) for r in exact]) <= set(left["quality rules"])
    assert set(clean) <= set(left["exact duplicates"]) and not {str(r[0]) for r in exact} & set(left["exact duplicates"])
    assert left["near duplicates"] == clean
    assert len(docs.columns) == 10 and 1.2 < len(left["source mix"]) / len(clean) < 1.8
    assert corpus_pipeline.run(spark, data_dir).count() == len(left["source mix"])


def test_last_stage_stores_the_tokens(spark, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir())
    docs = table(spark, ODD)
    found = corpus_pipeline.tokens(spark, docs, "")
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir(), bpe.RANK_FILE))
    rows = found.select("n_tokens", "token_ids", bpe.decode(found.token_ids, ranks).alias("text")).collect()
    assert sorted(bytes(r.text).decode() for r in rows) == sorted(r[1] or "" for r in ODD)
    assert all(len(r.token_ids) == r.n_tokens for r in rows)


def test_empty_tables_give_an_empty_result(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir())
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, [], [])).count() == 0
