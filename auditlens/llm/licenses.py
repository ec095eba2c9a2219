"""Licence statements in texts: named phrases, and an exact set-similarity join with the wording of known notices."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import text as texts
from auditlens.llm.simhash import row_key

# A word is a run of ASCII letters and digits and of characters beyond ASCII.
NO_WORD = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{NO_WORD}]"

# Phrases that name a licence, and its label.
PHRASES = [("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit")]

# Wording of common licence notices, and the label a text gets that holds it.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
               "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("creative-commons", "Licensed under CC BY-NC 4.0."),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("public-domain", "This is free and unencumbered software released into the public domain."),
]

# Half the length of a text block in words, for notices of up to so many words.
REACHES = (16, 64, 256, 1024)


def words(text: Column) -> Column:
    """The words in lower case; the first and the last may be empty."""
    return F.split(F.lower(text), f"[{NO_WORD}]+")


def word_count(text: Column) -> Column:
    """Number of words; null for null."""
    parts = F.split(text, f"[{NO_WORD}]+")
    edges = (F.get(parts, F.lit(0)) == "").cast("int") + (F.element_at(parts, -1) == "").cast("int")
    return F.greatest(F.size(parts) - edges, F.lit(0)).cast("long")  # a text without any character has one part


def blocks(own: Column, reach: int) -> Column:
    """Blocks of ``2 * reach`` words, one starting every ``reach`` words, so any ``reach`` words in a row share a block."""
    last = F.greatest(F.ceil(F.size(own) / reach).cast("int") - 2, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(
        F.lit(reach).alias("reach"), F.slice(own, k * reach + 1, 2 * reach).alias("block")))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Each notice's number, label, different words and the ``reach`` of the blocks it is looked for in."""
    rows = F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(label).alias("label"), F.array_remove(words(F.lit(text)), "").alias("own"))
                     for n, (label, text) in enumerate(notices)])
    fits = [F.when(F.size("own") <= reach, reach) for reach in REACHES]
    return (spark.range(1).select(F.inline(rows))
            .select("notice", "label", F.array_distinct("own").alias("tokens"), F.coalesce(*fits, F.lit(REACHES[-1])).alias("reach")))


def notice_matches(rows: DataFrame, notices: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Text blocks that hold at least the share ``threshold`` of a notice's different words: ``row, label, containment``.

    An exact set-similarity join. Words are put in order of their frequency in
    all texts, rarest first. A block can only reach the threshold if it has one
    of the notice's first words in that order, as many as may be missing and
    one more: the inverted index holds those alone. What meets there passes if the
    block has enough words that occur in notices (length) and enough words
    follow the shared one on both sides (position); then both sets are
    compared. A pair is judged at its first common word only, so it is found
    once. The number of notices bounds what goes to every task.
    """
    tokens = notices.select(F.explode("tokens").alias("token")).distinct()
    counted = (rows.select(F.explode(words(F.col("text"))).alias("token")).join(F.broadcast(tokens), "token")
               .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    known = (tokens.join(F.broadcast(counted), "token", "left")
             .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))).alias("order")).first().order)
    if not known:
        return rows.select("row", F.lit("").alias("label"), F.lit(0.0).alias("containment")).limit(0)
    order = F.lit([r.token for r in known])

    ranked = (notices.withColumn("tokens", F.array_intersect(order, "tokens"))
              .withColumn("needed", F.ceil(F.size("tokens") * F.lit(threshold)).cast("int")))
    index = ranked.select("*", F.posexplode(F.slice("tokens", F.lit(1), F.size("tokens") - F.col("needed") + 1)).alias("at", "token"))
    summary = index.agg(F.collect_set("token").alias("first"), F.collect_set("reach").alias("reaches")).first()

    near = F.arrays_overlap(F.lit(summary.first), "own")  # other texts aren't cut into blocks
    cut = (rows.select("row", words(F.col("text")).alias("own"))
           .select("row", F.explode(F.when(near, F.concat(*[blocks(F.col("own"), reach) for reach in sorted(summary.reaches)]))).alias("b")))
    met = (cut.select("row", "b.reach", "b.block", F.explode(F.array_intersect(F.lit(summary.first), "b.block")).alias("token"))
           .join(F.broadcast(index), ["reach", "token"])
           .withColumn("own", F.array_intersect(order, "block")))
    place = F.array_position("own", F.col("token")) - 1
    possible = F.least(F.size("tokens") - F.col("at"), F.size("own") - place)
    both = F.array_intersect("own", "tokens")
    return (met.where(F.size("own") >= F.col("needed")).where(possible >= F.col("needed"))
            .withColumn("both", both).where((F.size("both") >= F.col("needed")) & (F.get("both", F.lit(0)) == F.col("token")))
            .select("row", "label", (F.size("both") / F.size("tokens")).alias("containment")))


def _place(phrase: str) -> str:
    """A pattern for the first word of a phrase where the whole phrase stands; only A-Z match in either case."""
    first, *rest = phrase.split()
    return f"(?i)(?<!{WORD}){first}(?={''.join(f'[{NO_WORD}]+{word}' for word in rest)}(?!{WORD}))"


def phrase_places(rows: DataFrame, phrases: list[tuple[str, str]] = PHRASES) -> DataFrame:
    """``id, row`` of ``rows`` with the number of words in ``text``, the places where phrases stand, and the phrases' labels.

    Adds ``n_words, n_base, first_word, last_word`` and the array ``base``.
    Places count words from 0 and are null where there is none. No phrase may
    begin inside another. A text is searched for places only if it has all
    letters of a phrase's words.
    """
    low, text = F.lower("text"), F.col("text")
    near = reduce(or_, [reduce(and_, [F.contains(low, F.lit(word)) for word in phrase.split()]) for phrase, _ in phrases])
    cut = rows.select("id", "row", "text", word_count(text).alias("n_words"),
                      F.when(near, F.split(text, "|".join(_place(phrase) for phrase, _ in phrases))).alias("parts"))
    some = F.size("parts") > 1
    labels = F.array_compact(F.array(*[F.when(text.rlike(_place(phrase)), F.lit(label)) for phrase, label in phrases]))
    return cut.select(
        "id", "row", F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.when(some, F.size("parts") - 1).otherwise(0).cast("long").alias("n_base"),
        F.when(some, word_count(F.get("parts", F.lit(0)))).alias("first_word"),
        F.when(some, F.col("n_words") - word_count(F.element_at("parts", -1)) - 1).alias("last_word"),
        F.when(some, labels).otherwise(F.array().cast("array<string>")).alias("base"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: list[tuple[str, str]] = NOTICES,
                  threshold: float = 0.9) -> DataFrame:
    """One row per document: where licence phrases stand, and the labels of phrases and notices found in it.

    Returns ``id_col, n_words, n_base, first_word, last_word, base_labels,
    labels, score``; labels are sorted and joined by commas. ``score`` is the
    largest share of a notice's words found in one block, 0 below
    ``threshold``. Null counts as an empty text, which has no label. Rows are
    told apart by id and text, so repeated rows and null ids each keep their own result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("row"))
    found = (notice_matches(rows.select("row", "text"), notice_table(docs.sparkSession, notices), threshold)
             .groupBy("row").agg(F.collect_set("label").alias("more"), F.max("containment").alias("score")))
    listed = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return (phrase_places(rows).join(found, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word", listed(F.col("base")).alias("base_labels"),
                    listed(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licence phrases and notices found in it."""
    return find_licenses(texts.documents(spark, data_dir))
