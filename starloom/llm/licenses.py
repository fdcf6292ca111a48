"""Finding licence notices: a set-similarity join of text blocks with templates.

A text is cut into overlapping blocks of words, long enough that every passage
of the longest template's length, and half as much again, lies whole in one. A block matches a template when it holds at
least ``CONTAINED`` of the template's distinct words. The join compares few
blocks: words are ordered by how many documents hold them, rarest first, and a
block can only match if it holds one of the template's first words in that order
(prefix filter), has enough words in all (length filter), and has enough of the
template left from its first shared word on (positional filter). Texts that hold
too few of every template's words are not cut into blocks at all. The filters
lose no match. The main path has DataFrame expressions only.

Phrases that name a licence are templates too, all of whose words a block must
hold; a check of the word order then gives their places. Notices so short that no
word may be missing pass the same check, as their words also occur by chance.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import stored
from starloom.llm.texts import KEY, NO_ID, id_key, text_key
from starloom.sources.parquet import read_table

# ASCII but letters and digits; listed one by one, as Java matches ranges far slower
BETWEEN_WORDS = "[" + "".join(f"\\x{c:02x}" for c in range(128) if not chr(c).isalnum()) + "]+"
CONTAINED = 0.9   # share of a notice's words that a block must hold

PHRASES = {  # words that stand one after the other: label
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = {  # usual wording of notices: label
    "this work is licensed under the gnu general public license version 3": "gpl",
    "licensed under the apache license version 2 0": "apache",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "source code form is subject to the terms of the mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "eclipse public license": "epl",
    "cc0 1 0 universal": "cc0",
    "waived all copyright and related or neighboring rights": "cc0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


def _words() -> Column:
    """The text's words, A-Z read as a-z; other letters keep their case."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), upper, lower), BETWEEN_WORDS), "")


def _texts_array(items) -> Column:
    return F.array(*[F.lit(x) for x in items])


def _template_words(text: str) -> list[str]:
    """A template's words, cut and folded like those of the texts."""
    return re.sub("[A-Z]", lambda c: c[0].lower(), re.sub(BETWEEN_WORDS, " ", text)).split(" ")


def _templates(phrases: dict[str, str], notices: dict[str, str], rarity: dict[str, int]) -> list[tuple]:
    """Words, label, whether a phrase, its distinct words rarest first, how many must occur."""
    out = []
    for template, label, phrase in [(t, l, True) for t, l in phrases.items()] + [(t, l, False) for t, l in notices.items()]:
        text = [w for w in _template_words(template) if w]
        if not text:
            continue
        words = sorted(set(text), key=lambda w: (rarity.get(w, 0), w))
        out.append((text, label, phrase, words, len(words) if phrase else math.ceil(CONTAINED * len(words))))
    return out


def matching_blocks(documents: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Every row's number of words, and every match of a block with a template.

    Matches have ``doc_id``, ``salt``, ``label``, ``phrase``, ``share`` (of the
    template's words that the block holds) and ``places`` (where the words of a phrase
    or short notice stand in order, in words from 0; each place is told by one block).
    """
    templates = _templates(phrases, notices, {})
    vocabulary = sorted({w for text, *_ in templates for w in text})
    step = 3 * max(len(text) for text, *_ in templates) // 2 + 1  # a block has twice as many words
    worded = documents.select(id_key().alias("doc_id"), text_key().alias("salt"), _words().alias("words"))
    worded = worded.select("*", F.array_intersect("words", _texts_array(vocabulary)).alias("held"))
    enough = [F.size(F.array_intersect("held", _texts_array(words))) >= least for *_, words, least in templates]
    rows = stored(worded.select(*KEY, F.size("words").cast("long").alias("n_words"), "held",
                                F.when(reduce(or_, enough), F.col("words")).alias("words")), "licence-words")
    rarity = {r["word"]: r["count"] for r in rows.select(F.explode("held").alias("word")).groupBy("word").count().collect()}
    templates = _templates(phrases, notices, rarity)
    first = {w for *_, words, least in templates for w in words[:len(words) - least + 1]}
    starts = F.filter(F.transform("words", lambda w, i: F.when(w.isin(*first), F.floor(i / F.lit(step)))), lambda b: b.isNotNull())
    blocks = F.array_distinct(F.flatten(F.transform(starts, lambda b: F.array(b, F.greatest(b - 1, F.lit(0))))))
    blocks = rows.where("words is not null").select(*KEY, "words", F.explode(blocks).alias("b")).select(
        *KEY, (F.col("b") * step).alias("start"), F.slice("words", (F.col("b") * step + 1).cast("int"), 2 * step).alias("words"))
    table = F.array(*[F.struct(_texts_array(text).alias("text"), F.lit(label).alias("label"), F.lit(phrase).alias("phrase"),
                               F.lit(least == len(words)).alias("ordered"),
                               _texts_array(words).alias("rare_first"), F.lit(least).alias("least"))
                      for text, label, phrase, words, least in templates])
    block = blocks.withColumn("templates", table)

    def shared_from(t: Column) -> Column:
        """The place, in the template's order, of the first word that the block holds."""
        size = F.size(t["rare_first"])
        return F.aggregate(F.sequence(size, F.lit(1), F.lit(-1)), size + 1, lambda at, i: F.when(
            F.array_contains("words", F.element_at(t["rare_first"], i)), i).otherwise(at))

    possible = F.filter("templates", lambda t: (F.size("words") >= t["least"])
                        & (F.size(t["rare_first"]) - shared_from(t) + 1 >= t["least"]))
    pairs = (block.select(*KEY, "start", "words", F.explode(possible).alias("t"))
             .withColumn("overlap", F.size(F.array_intersect("words", "t.rare_first"))).where("overlap >= t.least"))
    in_order = F.filter(F.sequence(F.lit(0), F.least(F.size("words"), F.lit(step)) - 1),
                        lambda i: F.slice("words", i + 1, F.size("t.text")) == F.col("t.text"))
    places = F.when(F.col("t.ordered"), F.transform(in_order, lambda i: F.col("start") + i))
    return rows.select(*KEY, "n_words"), pairs.select(
        *KEY, "t.label", "t.phrase", (F.col("overlap") / F.size("t.rare_first")).alias("share"), places.alias("places"))


def find_licences(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per row of ``documents``: its words and the licences that it names.

    ``phrases`` and ``notices`` map wording of any length to labels.

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word``
    are the outermost ones, ``base_labels`` the phrases' labels; ``labels`` adds
    those of notices, and ``score`` is the largest share of a template found.
    """
    rows, matches = matching_blocks(documents, phrases, notices)
    base = F.when(F.col("phrase"), F.col("places"))
    found = matches.where("places is null or size(places) > 0").distinct().groupBy(*KEY).agg(
        F.sum(F.when(F.col("phrase"), F.size("places")).otherwise(0)).alias("n_base"),
        F.min(F.array_min(base)).alias("first_word"), F.max(F.array_max(base)).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    return (rows.join(found, KEY, "left").withColumn("doc_id", F.when(F.col("doc_id") != F.lit(NO_ID), F.col("doc_id")))
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                    *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")],
                    F.coalesce("score", F.lit(0.0)).alias("score")))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, and the licences that phrases and notices name."""
    return find_licences(read_table(spark, folder, "documents").select("doc_id", "text"))
