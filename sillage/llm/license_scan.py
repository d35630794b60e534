"""License scan: fixed phrases, and an exact set-similarity join of word windows with license notices.

A text carries a notice when a window of it, little longer than the notice,
holds at least 80% of the notice's distinct words, among them those that name
the license.  Windows run across line breaks, because notices are often
wrapped.  The join finds every such window without comparing all:

* the notices' words are ordered by how many documents of the corpus hold
  them, rarest first.  A window that holds enough of a notice must hold one of
  its first (rarest) words, the prefix, so only windows around a prefix word
  are looked at;
* a prefix word whose surroundings hold too few of the notice's words is
  dropped;
* around the others, every window is counted in full.

Only DataFrame functions run on the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.llm.tables import corpus_table
from sillage.llm.text_columns import alnum_words

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, wording and naming words of common license notices; without its naming words a notice is another license's.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "nc"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License", "gnu"),
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Released under the MIT Licence", "mit licence"),
    ("mit-text", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla"),
)
MIN_SHARE_PCT = 80
#: Words that may be put in between those of a notice, such as "terms of the".
EXTRA_WORDS = 3


def _phrase_starts(all_words: F.Column) -> F.Column:
    """Per phrase, the places where its words stand one after the other; looked for only where its last word occurs."""

    def with_word(at: F.Column, k: int, word: str) -> F.Column:
        return F.filter(at, lambda i: F.coalesce(F.get(all_words, i + k) == word, F.lit(False)))

    places = []
    for phrase, label in PHRASES.items():
        at = F.sequence(F.lit(0), F.size(all_words) - 1)
        for k, word in enumerate(phrase.split()):
            at = with_word(at, k, word)
        places.append(F.when(F.array_contains(all_words, phrase.split()[-1]), at).otherwise(
            F.array().cast("array<int>")).alias(label))
    return F.struct(*places)


def notice_windows(rows: DataFrame, notices: Sequence[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """(key, label, share) for every notice that some window of the text holds; ``rows`` has key and words."""
    spark = rows.sparkSession
    wordings = spark.createDataFrame(list(notices), "label string, text string, names string").select(
        "label", alnum_words("text").alias("notice"), alnum_words("names").alias("names")).collect()
    vocabulary = sorted({w for r in wordings for w in r.notice})
    held = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    counts = {r.word: r["count"] for r in rows.select(F.explode_outer(held).alias("word")).groupBy("word").count().collect()}
    prefixes = []
    for label, notice, names in wordings:
        ordered = sorted(set(notice), key=lambda w: (counts.get(w, 0), w))
        need = -(-MIN_SHARE_PCT * len(ordered) // 100)
        prefixes += [(w, label, ordered, names, len(notice) + EXTRA_WORDS, need) for w in ordered[: len(ordered) - need + 1]]
    index = spark.createDataFrame(prefixes, (
        "word string, label string, notice array<string>, names array<string>, n_words int, need int"))
    rare = sorted({p[0] for p in prefixes})
    reach = max(p[4] for p in prefixes) - 1
    near = F.transform("words", lambda w, i: F.when(w.isin(rare), F.struct(
        w.alias("word"), F.least(i, F.lit(reach)).alias("at"),
        F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("near"))))
    # the outer form, because Spark would test the plain one's array in a filter that goes through every text again
    found = rows.filter(F.arrays_overlap("words", F.array(*map(F.lit, rare)))).select(
        "key", F.explode_outer(F.array_compact(near)).alias("x")).select("key", "x.*").join(F.broadcast(index), "word")

    def common(words: F.Column) -> F.Column:
        named = F.size(F.array_except("names", words)) == 0
        return F.when(named, F.size(F.array_intersect("notice", words))).otherwise(0)

    first = F.greatest(F.col("at") - F.col("n_words") + 1, F.lit(0))
    around = F.slice("near", first + 1, F.col("at") - first + F.col("n_words"))
    most = F.array_max(F.transform(F.sequence(first, "at"), lambda start: common(F.slice("near", start + 1, F.col("n_words")))))
    return found.filter(common(around) >= F.col("need")).withColumn("most", most).filter("most >= need").groupBy(
        "key", "label").agg(F.max(F.col("most") / F.size("notice")).alias("share"))


def scanned(docs: DataFrame) -> DataFrame:
    """License findings of every row of ``docs`` (doc_id, text); null texts have no words and no findings.

    ``labels`` joins the labels of phrases and notices; ``score`` is 1 with a
    phrase, else the largest share of a notice that a window holds.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), alnum_words("text").alias("words"))
    notices = notice_windows(rows).groupBy("key").agg(F.collect_set("label").alias("notices"), F.max("share").alias("share"))
    places = rows.select("doc_id", "key", F.size("words").cast("long").alias("n_words"),
                         _phrase_starts(F.col("words")).alias("at"))
    every = F.concat(*(F.col(f"at.{label}") for label in PHRASES.values()))
    labels = F.array_compact(F.array(*(F.when(F.size(f"at.{x}") > 0, F.lit(x)) for x in PHRASES.values())))
    based = places.select("doc_id", "key", "n_words", every.alias("places"), F.array_sort(labels).alias("base"))
    return based.join(notices, "key", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("notices", F.array().cast("array<string>")))), ",").alias(
            "labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License findings of every document."""
    return scanned(corpus_table(spark, data_dir, "documents"))
