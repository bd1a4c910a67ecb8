"""License scan as an exact set-similarity join with license notices.

Texts are cut into overlapping blocks of words, so that every passage as long as
a notice lies whole in one block. A block matches a notice if it holds a given
share of the notice's distinct words. Words are ordered by how often the corpus
has them. A block that matches must hold one of the notice's rarest words (the
prefix filter), be large enough (length), and have enough of the corpus's less rare
template words from that word on (position). Only blocks with a rare
word leave their document; they are then compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARE_PERCENT = 80
BLOCK_WORDS = 64
STEP_WORDS = 32
# Phrases that name a license; all their words must stand consecutively.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
# Names of sibling licenses, which say more than the phrase they begin with.
SIBLINGS = tuple((f"cc by {' '.join(terms)}", "cc-by-" + "-".join(terms)) for terms in (("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")))
# The terms that Creative Commons notices differ in.
_TERMS = {"nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives"}
# Sentences of common notices, none longer than STEP_WORDS.
NOTICES = (
    ("licensed under the apache license version 2 0 you may not use this file except in compliance with the license", "apache-2.0"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2.0"),
    *(
        (
            f"this work is licensed under a creative commons attribution {' '.join(_TERMS[t] for t in terms)} 4 0 international license",
            "-".join(["cc-by", *terms, "4.0"]),
        )
        for terms in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd"))
    ),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z lower-cased; none for null."""
    folded = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _templates(notices: tuple[tuple[str, str], ...]) -> list[dict]:
    """Words and least number of common words of each template; a phrase needs all of its words.

    A notice with terms of ``_TERMS`` must have these and no others, since the rest of such notices is alike.
    """
    phrases = [
        {"phrase": p.split(), "label": label, "need": len(set(p.split())), "base": (p, label) in PHRASES, "must": [], "bar": []}
        for p, label in PHRASES + SIBLINGS
    ]
    notices = [{"phrase": [], "label": label, "words": n.split(), "base": False} for n, label in notices]
    for t in notices:
        commons = "commons" in t["words"]
        t["must"] = [w for w in _TERMS.values() if commons and w in t["words"]]
        t["bar"] = [w for w in _TERMS.values() if commons and w not in t["words"]]
    for k, t in enumerate(phrases + notices):
        t["template"], t["words"] = k, list(dict.fromkeys(t.get("words", t["phrase"])))
        t["need"] = t.get("need", math.ceil(len(t["words"]) * SHARE_PERCENT / 100))
    return phrases + notices


def find_licenses(docs: DataFrame, text_column: str = "text", notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """(key, n_base, first_word, last_word, base_labels, labels, score) for each distinct text that has any.

    ``key`` is ``xxhash64`` of the text (null counts as empty). ``n_base`` counts
    the places of the phrases, ``first_word`` and ``last_word`` are the first and
    last of them, counting words from 0. ``score`` is the largest share of a
    template's words in one block. Equal texts are one row. ``notices`` are pairs
    of a notice's words, no more than STEP_WORDS, and its label.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = docs.select(F.xxhash64(text).alias("key"), text_words(text).alias("words"))
    templates = _templates(notices)
    vocabulary = sorted({w for t in templates for w in t["words"]})
    # As many rows as the templates have words.
    counted = words.select(F.explode("words").alias("word")).where(F.col("word").isin(vocabulary)).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in counted.collect()}
    rows = []
    for t in templates:
        ordered = sorted(t["words"], key=lambda w: (frequency.get(w, 0), w))
        for place, word in enumerate(ordered[: len(ordered) - t["need"] + 1]):
            rows.append((word, t["template"], t["label"], t["phrase"], ordered, t["need"], t["base"], t["must"], t["bar"]))
    prefixes = docs.sparkSession.createDataFrame(
        rows, "word string, template int, label string, phrase array<string>, template_words array<string>, need int, "
        "base boolean, must array<string>, bar array<string>"
    )
    rare = sorted({r[0] for r in rows})

    hits = F.filter(F.transform("words", lambda w, k: F.when(w.isin(rare), k)), lambda k: k.isNotNull())
    step = lambda k: F.floor(k / STEP_WORDS).cast("int")
    starts = F.array_distinct(F.flatten(F.transform(hits, lambda k: F.array(step(k), F.greatest(step(k) - 1, F.lit(0))))))
    block = lambda s: F.struct(
        (s * STEP_WORDS).alias("start"), F.slice("words", s * STEP_WORDS + 1, BLOCK_WORDS).alias("block")
    )
    some = words.where(F.arrays_overlap("words", F.array(*[F.lit(w) for w in rare])))
    blocks = some.select("key", F.explode(F.transform(starts, block)).alias("b")).select("key", "b.*")
    tokens = blocks.withColumn("words", F.array_distinct("block")).withColumn(
        "word", F.explode(F.array_intersect("words", F.array(*[F.lit(w) for w in rare])))
    )
    long_enough = F.size("words") >= F.col("need")
    # Words of the block that templates have, from rare to frequent.
    ranked = F.array_intersect(F.array(*[F.lit(w) for w in sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))]), "words")
    first_common = F.element_at(F.array_intersect("template_words", "words"), 1) == F.col("word")
    enough_left = F.size("ranked") - F.array_position("ranked", F.col("word")) + 1 >= F.col("need")
    termed = (F.size(F.array_except("must", "words")) == 0) & ~F.arrays_overlap("bar", "words")
    common = F.size(F.array_intersect("words", "template_words"))
    matched = (
        tokens.withColumn("ranked", ranked).join(prefixes, "word").where(long_enough & enough_left & first_common)
        .where((common >= F.col("need")) & termed)
        .groupBy("key", "start", "template").agg(
            F.first("label").alias("label"), F.first("phrase").alias("phrase"), F.first("base").alias("base"), F.first("block").alias("block"),
            F.max(common / F.size("template_words")).alias("share"),
        )
    )
    n = F.size("phrase")
    places = F.filter(
        F.sequence(F.lit(0), F.greatest(F.size("block") - n, F.lit(0))),
        lambda k: F.slice("block", k + 1, n) == F.col("phrase"),
    )
    found = matched.withColumn("places", F.when(n > 0, F.transform(places, lambda k: k + F.col("start"))))
    # A phrase whose words are in the block but not in a row is no match.
    found = found.where(F.col("places").isNull() | (F.size("places") > 0))
    based = found.withColumn("places", F.when(F.col("base"), F.col("places")))
    at = based.select("key", "label", "share", F.explode_outer("places").alias("place")).groupBy("key", "label", "place").agg(
        F.max("share").alias("share")
    )
    named = F.when(F.col("place").isNotNull(), F.col("label"))
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return at.groupBy("key").agg(
        F.count("place").alias("n_base"), F.min("place").cast("long").alias("first_word"), F.max("place").cast("long").alias("last_word"),
        joined(named).alias("base_labels"), joined(F.col("label")).alias("labels"), F.max("share").alias("score"),
    )
