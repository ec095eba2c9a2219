"""Small tables of documents for the tests of the text operators; all texts are made up for the tests."""

import os
import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(1, None, None, None, None), (2, "", "en", "b", 0), (3, " \t\n", None, "a", 3), (4, "One two  three", "en", "a", 14),
       (5, "One two three", "en", None, 13), (6, "one TWO three", "en", "a", 13), (7, "x" * 5000, "en", "a", 5000),
       (8, "é  漢字 \U0001f600 'll  123", "fr", "b", 12), (9, "word " * 30_000, "en", "a", 150_000),
       (9, "word " * 30_000, "en", "a", 150_000), (None, "no id here", "en", "a", 10)]


def prose(seed: int, words: int, stems: str = "the of and river stone light carry under") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(stems.split()) + rng.choice(["", "", "ed", "ing", "s"]) + str(rng.randrange(90)) for _ in range(words))


def table(spark, rows, extra: bool = False):
    """The rows as a table; with ``extra``, with columns named like some that the operators use inside."""
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", "1 as id", "2 as size", "3 as `print`", "4 as _source", "5 as key") if extra else df


def tokenizer_dir() -> str:
    import pytest

    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
