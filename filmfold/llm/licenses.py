"""License notices in texts: named phrases, and passages that hold most words of a known notice.

The second search compares every notice with all windows of consecutive words, across line breaks, that are as long as the notice
and a quarter more.  A window matches if it holds the share ``THRESHOLD`` of the notice's distinct words, and all those that tell
the notice from others.  Words are ordered by how many documents hold them, rarest first.  A window can only match if it has each
telling word and one of the notice's first ``n - ceil(THRESHOLD * n) + 1`` words.  Only the surroundings of one telling word or of
these first words, whichever are rarer, are joined with the notices and compared.

A null text has no words.  Rows that repeat an id get the labels of all rows with that id.

Texts of any length are searched whole.  An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.llm.tables import saved

#: A word is a run of ASCII letters, digits and characters beyond ASCII; between words lies what is neither.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
THRESHOLD = 0.8

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label and wording of the notices that passages are compared with, and the words that tell them from other licenses' notices.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"),
    ("apache-2.0", "You may not use this file except in compliance with the License", ""),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc nc"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", "gnu general public 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU GPL", "gpl"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "gnu general public",
    ),
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2"),
)


def words(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def _starts(tokens: Column, phrase: str) -> Column:
    """Where the words of a phrase stand one after another, counted in words from 0."""
    parts = phrase.split(" ")

    def place(word: Column, i: Column) -> Column:
        hit = word == parts[0]
        for k, part in enumerate(parts[1:], 1):
            hit = hit & F.coalesce(F.get(tokens, i + k) == part, F.lit(False))
        return F.when(hit, i)

    return F.filter(F.transform(tokens, place), lambda i: i.isNotNull())


def phrase_places(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row ``key, n_words, places``: an array of (start, label) of the phrases, by start."""
    none = F.array().cast("array<struct<start:int,label:string>>")
    any_phrase = "(?i)" + "|".join(p.replace(" ", BETWEEN) for p in PHRASES)

    def found(tokens: Column) -> Column:
        return F.array_sort(F.concat(*[labelled(_starts(tokens, p), label) for p, label in PHRASES.items()]))

    def labelled(starts: Column, label: str) -> Column:
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))

    body = F.coalesce(F.col(text), F.lit(""))
    places = F.when(body.rlike(any_phrase), F.transform(F.array(words(body)), found).getItem(0)).otherwise(none)
    return docs.select(
        F.col(key).alias("key"), F.regexp_count(body, F.lit(WORD)).cast("bigint").alias("n_words"), places.alias("places")
    )


def _notices() -> list[tuple[str, list[str], int, list[str]]]:
    """Label, distinct words, length in words and telling words of each notice."""
    import re

    fold = str.maketrans(UPPER, LOWER)
    found = [(label, re.findall(WORD, text.translate(fold)), telling.split()) for label, text, telling in NOTICES]
    return [(label, sorted(set(ws)), len(ws), telling) for label, ws, telling in found]


def notice_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``key, label, containment`` for every place where a window of words holds the share ``threshold`` of a notice's words."""
    spark = docs.sparkSession
    notices = _notices()
    vocabulary = sorted({w for _, ws, _, _ in notices for w in ws})
    known = F.array(*[F.lit(w) for w in vocabulary])
    # One row for each word of the notices: a table as small as their list.
    held = docs.select(F.explode(F.array_intersect(words(F.col(text)), known)).alias("word"))
    frequency = dict(held.groupBy("word").agg(F.count(F.lit(1))).collect())
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    rows = []
    for label, ws, length, telling in notices:
        ranked = sorted(ws, key=order.index)
        need = math.ceil(threshold * len(ws) - 1e-9)
        width = math.ceil(1.25 * length)
        # A match has every telling word, and at least one of any ``n - need + 1`` words.  Take those that fewest texts hold.
        ways = [[w] for w in telling] + [ranked[: len(ws) - need + 1]]
        some = min(ways, key=lambda way: sum(frequency.get(w, 0) for w in way))
        rows += [(w, label, ranked, telling, need, width) for w in some]
    prefixes = spark.createDataFrame(
        rows, "word string, label string, words array<string>, telling array<string>, need int, width int"
    )
    first = sorted({r[0] for r in rows})
    reach = max(r[5] for r in rows) - 1
    some = f"(?i)(?<!{WORD[:-1]})(" + "|".join(first) + f")(?!{WORD[:-1]})"

    def surroundings(tokens: Column) -> Column:
        places = F.filter(F.transform(tokens, lambda w, i: F.when(w.isin(first), i)), lambda i: i.isNotNull())
        return F.transform(
            places,
            lambda i: F.struct(
                F.get(tokens, i).alias("word"),
                F.least(i, F.lit(reach)).alias("at"),
                F.slice(tokens, F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)) + reach + 1).alias("near"),
            ),
        )

    def shared(start: Column) -> Column:
        window = F.slice("near", start + 1, F.col("width"))
        return F.when(F.size(F.array_except("telling", window)) == 0, F.size(F.array_intersect("words", window))).otherwise(0)

    starts = F.sequence(F.greatest(F.col("at") - F.col("width") + 1, F.lit(0)), F.col("at"))
    return (
        docs.filter(F.col(text).rlike(some))
        .select(F.col(key).alias("key"), F.explode(F.transform(F.array(words(F.col(text))), surroundings).getItem(0)).alias("place"))
        .select("key", "place.*")
        .join(F.broadcast(prefixes), "word")  # as many rows as the notices have words, at most
        # Most surroundings hold too few words as a whole; only in the others are windows compared.
        .filter(F.size(F.array_intersect("words", "near")) >= F.col("need"))
        .filter(F.size(F.array_except("telling", "near")) == 0)
        .withColumn("shared", F.array_max(F.transform(starts, shared)))
        .filter(F.col("shared") >= F.col("need"))
        .select("key", "label", (F.col("shared") / F.size("words")).alias("containment"))
    )


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the phrases' places and the labels of phrases and notices.

    ``key, n_words, places, notice_labels, containment``; the last is that of the best passage, 0 without one.
    """
    hits = (
        notice_passages(docs, key, text)
        .groupBy("key")
        .agg(F.collect_set("label").alias("notice_labels"), F.max("containment").alias("containment"))
    )
    return (
        phrase_places(docs, key, text)
        .join(saved(hits, "license-passages"), "key", "left")
        .withColumn("notice_labels", F.coalesce("notice_labels", F.array().cast("array<string>")))
        .withColumn("containment", F.coalesce("containment", F.lit(0.0)))
        .withColumnRenamed("key", key)
    )
