"""License notices in texts: fixed phrases, and stretches that hold most of a notice's words.

The second part is a set-similarity join of text blocks with notice templates.  Template words
are ordered by how many documents hold them, rarest first.  A block that contains enough of a
template must hold one of the template's first words in that order (prefix filter) and must have
enough template words at all (length filter).  The rarest template word of a block also bounds what can follow it
in that order (positional filter).  Only documents with such a word are cut into blocks, and in blocks that pass every
stretch that starts at a template word is compared.  Where two templates differ in a word or two, those words must be there.

Everything is built-in column functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import tables

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Characteristic sentences of public licenses' notices, in lower-case words.
TEMPLATES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "apache-2": "licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "cc-by-nc": "this work is licensed under a creative commons attribution noncommercial international license",
    "cc-by-sa": "this work is licensed under a creative commons attribution sharealike international license",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
#: Short notices.  With six words at most all of them are needed, so one license's name never stands for another's.
NOTICES = {
    "under the mit license": "mit",
    "under the apache license version 2": "apache-2",
    "under the bsd license": "bsd",
    "under the gnu general public license": "gpl",
    "of the gnu general public license": "gpl",
    "mozilla public license version 2": "mpl-2",
    "under the isc license": "isc",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "released under the unlicense": "unlicense",
}
#: Share of a template's distinct words that must stand together.
CONTAINMENT = 0.85
#: Templates that share more than this part of their words are told apart by the words that only one has.
ALIKE = 0.75
#: Words over which a characteristic sentence may be spread.  A short notice stands in as many words as it has.
SPREAD = 64


def normalized(text: str) -> Column:
    """The text's words in lower case (A-Z only), each between single spaces."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, SEPARATORS, " ")), F.lit(" "))


def phrase_starts(line: Column, words: Column, phrase: str) -> Column:
    """The word numbers at which a phrase stands; only texts that hold it are looked through."""
    parts = phrase.split()
    here = lambda i: reduce(lambda a, b: a & b, [F.get(words, i + k) == part for k, part in enumerate(parts)])
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.coalesce(here(i), F.lit(False)))
    return F.when(F.contains(line, F.lit(f" {phrase} ")), starts).otherwise(F.array().cast("array<int>"))


def rarest_first(lines: DataFrame, templates: list[str]) -> list[list[str]]:
    """Each template's distinct words, ordered by the number of documents that hold them."""
    vocabulary = sorted({w for t in templates for w in t.split()})
    held = F.array_intersect(F.split("line", " "), F.array(*map(F.lit, vocabulary)))
    counts = {r["word"]: r["count"] for r in lines.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    return [sorted(set(t.split()), key=lambda w: (counts.get(w, 0), w)) for t in templates]


def telling_words(ordered: list[list[str]]) -> list[set[str]]:
    """For each template the words that tell it from templates much like it."""
    return [set().union(*(set(own) - set(other) for other in ordered if other is not own and len(set(own) & set(other)) > ALIKE * len(own)))
            for own in ordered]


def template_matches(lines: DataFrame, key: str, templates: list[tuple[str, str, int]], containment: float = CONTAINMENT) -> DataFrame:
    """Per row of ``lines`` with a match: ``labels`` and the best ``containment`` found.

    A template is its label, its text and the number of words over which it may be spread.
    """
    session = lines.sparkSession
    ordered = rarest_first(lines, [text for _, text, _ in templates])
    least = [math.ceil(containment * len(words) - 1e-9) for words in ordered]
    # With fewer than `least` words from some place on, a stretch whose rarest word is there cannot match.
    prefix = {w for words, n in zip(ordered, least, strict=True) for w in words[: len(words) - n + 1]}
    telling = telling_words(ordered)
    places = session.createDataFrame(
        [(t, label, spread, w, i, len(words), n, [words.index(x) for x in sorted(telling[t])])
         for t, ((label, _, spread), words, n) in enumerate(zip(templates, ordered, least, strict=True)) for i, w in enumerate(words)],
        "template int, label string, spread int, word string, place int, size int, least int, telling array<int>")
    hinted = F.arrays_overlap(F.split("line", " "), F.array(*map(F.lit, sorted(prefix))))
    words = lines.where(hinted).select(key, F.posexplode(F.split(F.trim("line"), " ")).alias("at", "word"))
    # Blocks are two spreads long and overlap by one, so every stretch lies whole in a block.
    number = F.floor(F.col("at") / F.col("spread"))
    held = (words.join(F.broadcast(places), "word").withColumn("block", F.explode(F.array(number, number - 1)))
            .groupBy(key, "template", "label", "spread", "block", "size", "least", "telling").agg(F.collect_list(F.struct("at", "place")).alias("hits")))
    from_here = lambda start: F.filter("hits", lambda h: (h["at"] >= start["at"]) & (h["at"] < start["at"] + F.col("spread")))
    count = lambda places: F.when(F.size(F.array_except("telling", places)) == 0, F.size(F.array_distinct(places)))
    together = F.array_max(F.transform("hits", lambda start: count(F.transform(from_here(start), lambda h: h["place"]))))
    # No more template words can be there than stand in the order from the rarest one on.
    positional = F.col("size") - F.array_min("hits.place") >= F.col("least")
    enough = positional & (F.size(F.array_distinct("hits.place")) >= F.col("least"))
    found = held.withColumn("together", F.when(enough, together)).where(F.col("together") >= F.col("least"))
    return found.groupBy(key).agg(F.array_sort(F.collect_set("label")).alias("labels"), F.max(F.col("together") / F.col("size")).alias("containment"))


def scan_licenses(texts: DataFrame, *, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Per row of ``texts``: its key, ``n_words``, the word numbers ``places`` where phrases stand, their labels as ``base_labels``, all ``labels``, and a ``score``.

    The score is 1 where a phrase stands, else the largest share of a template or notice found together, 0 without a
    match.  Null and empty texts have no words and no labels.  Repeated rows get a row each; rows that share a key share
    the labels that templates give; other columns are not read.
    """
    lines = texts.select(F.col(key).alias("_key"), normalized(text).alias("line"))
    wanted = [(label, t, SPREAD) for label, t in templates.items()] + [(label, t, len(t.split())) for t, label in notices.items()]
    matches = template_matches(lines, "_key", wanted, containment)
    words = F.when(F.trim("line") == "", F.array().cast("array<string>")).otherwise(F.split(F.trim("line"), " "))
    starts = {p: phrase_starts(F.col("line"), F.col("words"), p) for p in phrases}
    n_words = F.when(F.trim("line") == "", 0).otherwise(F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) - 1)
    any_phrase = reduce(lambda a, b: a | b, [F.contains("line", F.lit(f" {p} ")) for p in phrases])
    base = lines.select("_key", n_words.cast("long").alias("n_words"), F.when(any_phrase, words).alias("words"), F.when(any_phrase, F.col("line")).alias("line"))
    base = base.select("_key", "n_words", *(F.coalesce(s, F.array().cast("array<int>")).alias(f"starts{i}") for i, s in enumerate(starts.values())))
    own = F.array_compact(F.array(*(F.when(F.size(f"starts{i}") > 0, F.lit(label)) for i, label in enumerate(phrases.values()))))
    joined = base.join(matches, "_key", "left").withColumn("base_labels", F.array_sort(F.array_distinct(own)))
    return joined.select(
        F.col("_key").alias(key), "n_words", F.concat(*(F.col(f"starts{i}") for i in range(len(phrases)))).alias("places"), "base_labels",
        F.array_sort(F.array_union("base_labels", F.coalesce("labels", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("base_labels") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document names a license, and which."""
    found = scan_licenses(tables.read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
                        F.array_max("places").cast("long").alias("last_word"), F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")
