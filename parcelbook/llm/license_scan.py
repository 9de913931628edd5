"""License notices in documents, found by diagonal voting.

Every pair of neighbouring words is hashed and joined to the places where the
pair stands in a notice. The place in the document less the place in the notice
is the diagonal of a match: a notice quoted word by word gives all its pairs on
one diagonal, words put in or left out move the rest to a neighbouring one. Pairs
are counted per diagonal, neighbouring diagonals are merged, and the span found
is checked against the notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# (label, words of a phrase that must stand there unchanged)
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
# (label, opening words of a notice, which may be changed a little)
NOTICES = (
    ("agpl", "gnu affero general public license"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "creative commons attribution 4 0 international license"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)
SHARE = 0.8
#: Words that may be put in or left out at one place of a notice.
SHIFT = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and characters beyond ASCII; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BREAKS), lambda w: w != "")


def _pair_places(spark: SparkSession, phrases, notices) -> DataFrame:
    """A row per pair of neighbouring words in a phrase or notice; at most 64 words each."""
    rows = []
    for number, (label, text, exact) in enumerate([(*p, True) for p in phrases] + [(*n, False) for n in notices]):
        parts = text.split()
        if not 2 <= len(parts) <= 64:
            raise ValueError(f"a notice needs 2 to 64 words: {text}")
        rows += [(number, label, exact, len(parts) - 1, i, *pair) for i, pair in enumerate(zip(parts, parts[1:]))]
    table = spark.createDataFrame(rows, "notice int, label string, exact boolean, pairs int, place int, one string, two string")
    return table.withColumn("hash", F.xxhash64("one", "two"))


def notices_found(docs: DataFrame, phrases=PHRASES, notices=NOTICES, share: float = SHARE) -> DataFrame:
    """(doc_id, digest, label, exact, start, length, share) per phrase or notice standing in a text.

    `digest` tells texts with one id apart; `start` counts words from 0. An exact
    phrase has a row for each place, also where places overlap. A notice has one
    where at least `share` of its pairs of words stand together, at most half as
    long again as the notice.
    """
    lower = words(F.translate("text", UPPER, LOWER))
    # a generator, so that the text is split once and not for every use
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.inline(F.array(F.struct(lower.alias("words")))))
    pair = lambda a, b: F.struct(F.xxhash64(a, b).alias("hash"), a.alias("one"), b.alias("two"))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), pair)  # the last word has no next one
    pairs = texts.select("doc_id", "digest", F.posexplode(pairs).alias("at", "pair"))
    # a few hundred rows: the words of the notices given
    places = F.broadcast(_pair_places(docs.sparkSession, phrases, notices))
    hits = pairs.join(places, (F.col("pair.hash") == F.col("hash")) & (F.col("pair.one") == F.col("one")) & (F.col("pair.two") == F.col("two")))

    text, kind = ["doc_id", "digest"], ["notice", "label", "exact", "pairs"]
    # a set of places, so that repeated rows of documents count once
    votes = hits.groupBy(*text, *kind, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("seen"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    order = Window.partitionBy(*text, "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("exact"), 0).otherwise(SHIFT)
    merged = votes.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("run", F.sum("apart").over(order))
    merged = merged.groupBy(*text, *kind, "run").agg(F.bit_or("seen").alias("seen"), F.min("first").alias("start"), (F.max("last") + 2).alias("end"))
    spans = merged.select(*text, "label", "exact", "start", (F.col("end") - F.col("start")).alias("length"), (F.bit_count("seen") / F.col("pairs")).alias("share"), "pairs")
    enough = F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(share)
    return spans.where(enough & (F.col("length") <= 1.5 * (F.col("pairs") + 1))).drop("pairs")


def scan(docs: DataFrame, phrases=PHRASES, notices=NOTICES, share: float = SHARE) -> DataFrame:
    """One row per document: n_words, n_base, first_word, last_word, base_labels, labels and score.

    `n_base` counts all places of the exact phrases, `first_word` and `last_word`
    are the first and last of them (null without any). Labels are sorted and joined
    by commas, those of the phrases alone and those of all notices. The score is the
    greatest share of a notice that stands in the text, 0 without one. A null text
    is empty; rows without an id and repeated rows keep a row each.
    """
    exact = F.col("exact")
    labels = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = notices_found(docs, phrases, notices, share).groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
        labels(F.when(exact, F.col("label"))).alias("base_labels"),
        labels("label").alias("labels"),
        F.max("share").alias("score"),
    )
    every = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    joined = every.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return joined.fillna(none).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
