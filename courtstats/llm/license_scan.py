"""Licence statements in documents, found through a positional index of rare licence words.

Licences are known by key phrases. How many documents hold each phrase word is counted over the corpus;
a phrase is then looked up by its two rarest words: their positions in a document, each moved back by the
word's place in the phrase, must meet, and the whole phrase is verified where they do. Everything is a
built-in Spark expression over one document at a time, so no row is shuffled but the small word counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Statements that name a licence, with the label each gives.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Key phrases of licence texts and of further notices.
KEY_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "permission to use copy modify and or distribute this software": "isc",
    "free and unencumbered software released into the public domain": "unlicense",
    "creative commons zero": "cc0",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
}
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Lower-case words (ASCII letters and digits, and anything beyond ASCII), as an array."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_IN_WORDS), "")


def word_rarity(docs: DataFrame, phrases: list[str]) -> dict[str, float]:
    """Inverse document frequency over ``docs`` of every word of ``phrases`` (their number bounds the result)."""
    vocabulary = sorted({w for p in phrases for w in p.split()})
    found = docs.select(F.explode(F.array_union(
        F.array_intersect(words_of(F.col("text")), F.lit(vocabulary)), F.lit([""]))).alias("word"))
    counts = {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count("*").alias("n")).collect()}
    total = counts.get("", 0)
    return {w: math.log((1 + total) / (1 + counts.get(w, 0))) for w in vocabulary}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, matches, score`` for every row of ``docs`` (``doc_id``, ``text``).

    ``matches`` holds one struct ``label, notice, starts`` for each phrase found: ``notice`` tells
    whether it is one of ``NOTICES``, ``starts`` are the words it starts at, from 0. ``score`` is
    s / (1 + s), where s sums the rarity of the words of all phrases found: 0 without a phrase, nearer
    to 1 the more licence text there is. A null or empty text has no words. Repeated rows give a row
    each; other columns are ignored.
    """
    phrases = NOTICES | KEY_PHRASES
    rarity = word_rarity(docs, list(phrases))
    anchors = {p: _rarest_places(p.split(), rarity) for p in phrases}
    anchor_words = F.lit(sorted({p.split()[k] for p, places in anchors.items() for k in places}))

    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    indexed = words.select("doc_id", "words", F.when(
        F.arrays_overlap("words", anchor_words),
        F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                 lambda x: F.array_contains(anchor_words, x["word"])),
    ).alias("index"))
    found = F.filter(F.array(*(
        F.struct(F.lit(label).alias("label"), F.lit(phrase in NOTICES).alias("notice"),
                 _starts(phrase.split(), anchors[phrase]).alias("starts"),
                 F.lit(sum(rarity[w] for w in phrase.split())).alias("rarity"))
        for phrase, label in phrases.items())), lambda m: F.size(m["starts"]) > 0)
    matched = indexed.select("doc_id", F.size("words").cast("long").alias("n_words"),
                             F.when(F.col("index").isNotNull(), found).alias("found"))
    total = F.aggregate("found", F.lit(0.0), lambda s, m: s + m["rarity"])
    return matched.select(
        "doc_id", "n_words",
        F.coalesce(F.transform("found", lambda m: F.struct(m["label"].alias("label"), m["notice"].alias("notice"),
                                                           m["starts"].alias("starts"))),
                   F.array().cast("array<struct<label:string,notice:boolean,starts:array<int>>>")).alias("matches"),
        F.coalesce(total / (total + 1), F.lit(0.0)).alias("score"),
    )


def _rarest_places(words: list[str], rarity: dict[str, float]) -> list[int]:
    """Places of the two words of a phrase that fewest documents hold."""
    return sorted(range(len(words)), key=lambda k: (-rarity[words[k]], k))[:2]


def _starts(phrase: list[str], places: list[int]) -> Column:
    """Where the phrase starts in ``words``: moved-back positions of its rarest words that meet, verified."""
    def moved_back(k: int) -> Column:
        return F.transform(F.filter("index", lambda x: x["word"] == phrase[k]), lambda x: x["at"] - k)

    meeting = moved_back(places[0])
    for k in places[1:]:
        meeting = F.array_intersect(meeting, moved_back(k))
    return F.filter(meeting, lambda at: (at >= 0) & (F.slice("words", at + 1, len(phrase)) == F.lit(phrase)))
