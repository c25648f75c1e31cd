"""Licence notices in documents, by an exact set-similarity join of text blocks and templates.

Documents are cut into blocks of words that overlap by half, so that every notice lies whole
in one of them.  A template is found where a block contains at least a given share of its
distinct words.  Words are ordered by how many documents hold them, rarest first: a block
that meets the share has one of the template's first (rarest) words, so only those are joined;
too small blocks and matches too far down the order to leave enough common words are
dropped before the words are compared.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.columns import copy_key, lowered

NON_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
STEP = 32  # words between block starts; a block has twice as many, a template at most one more; longer ones get longer steps


@dataclass(frozen=True)
class Template:
    """A notice to find: in any order at the given share, or, if ``exact``, word after word."""

    label: str
    text: str
    exact: bool = False

    @property
    def words(self) -> list[str]:
        return re.findall("[0-9a-z]+", self.text.lower())

    @property
    def step(self) -> int:
        """``STEP``, doubled until the template lies whole in one block wherever it starts."""
        step = STEP
        while len(self.words) > step + 1:
            step *= 2
        return step


# Names of licences, and sentences of their usual notices and disclaimers.
TEMPLATES = (
    Template("mit", "mit license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("mit", "Released under the MIT License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                    "software and associated documentation files"),
    Template("mit", "The above copyright notice and this permission notice shall be included in all copies or "
                    "substantial portions of the Software"),
    Template("mit", "The software is provided \"as is\", without warranty of any kind, express or implied, including but "
                    "not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement"),
    Template("mit", "In no event shall the authors or copyright holders be liable for any claim, damages or other "
                    "liability, whether in an action of contract, tort or otherwise"),
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template("apache", "you may not use this file except in compliance with the License"),
    Template("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License "
                       "is distributed on an \"as is\" basis, without warranties or conditions of any kind, either express "
                       "or implied"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms "
                    "of the GNU General Public License"),
    Template("gpl", "This program is distributed in the hope that it will be useful, but without any warranty; without "
                    "even the implied warranty of merchantability or fitness for a particular purpose"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
                    "permitted provided that the following conditions are met"),
    Template("bsd", "provided by the copyright holders and contributors \"as is\" and any express or implied warranties, "
                    "including, but not limited to, the implied warranties of merchantability and fitness for a "
                    "particular purpose"),
    Template("bsd", "In no event shall the copyright holder or contributors be liable for any direct, indirect, "
                    "incidental, special, exemplary, or consequential damages"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0"),
)


def document_frequency(df: DataFrame, words: Column, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows each word of a fixed vocabulary occurs."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    rows = df.select(F.explode(F.array_intersect(words, known)).alias("word")).groupBy("word").count().collect()
    return {r["word"]: r["count"] for r in rows}


def matches(df: DataFrame, text: Column, templates: tuple[Template, ...], share: float, step: int) -> DataFrame:
    """``(copy, label, exact, start, score)``: each place of an exact template and each block that
    contains enough of another one, with the word it starts at.  ``copy`` names the text.  Blocks start every
    ``step`` words, which no template exceeds by more than one."""
    words = F.array_remove(F.split(lowered(text), NON_WORDS), "")
    vocabulary = sorted({w for t in templates for w in t.words})
    held = document_frequency(df, words, vocabulary)
    order = sorted(vocabulary, key=lambda w: (held.get(w, 0), w))

    rows = []
    for number, t in enumerate(templates):
        ranked = sorted(set(t.words), key=order.index)
        least = len(ranked) if t.exact else math.ceil(share * len(ranked))
        rows += [(number, t.label, t.exact, t.words, ranked, least, place, ranked[place])
                 for place in range(len(ranked) - least + 1)]
    # one row per template and necessary word: as many as the templates, whatever the documents
    needed = df.sparkSession.createDataFrame(rows, "template int, label string, exact boolean, phrase array<string>, "
                                        "ranked array<string>, least int, place int, word string")

    # a text without any necessary word has no match; this reads letters only, and may let some others through
    plain, possible = F.lower(text), F.lit(False)
    for word in sorted({r[-1] for r in rows}):
        possible = possible | F.contains(plain, F.lit(word))
    blocks = (df.where(possible).select(copy_key(text).alias("copy"), words.alias("words")).where(F.size("words") > 0)
              .select("copy", F.posexplode(F.transform(F.sequence(F.lit(0), F.expr(f"int((size(words) - 1) div {step})")),
                                                       lambda b: F.slice("words", b * step + 1, 2 * step))).alias("b", "block"))
              .withColumn("known", F.array_intersect(F.array(*[F.lit(w) for w in order]), F.col("block"))))
    met = (blocks.select("*", F.posexplode("known").alias("at", "word")).join(F.broadcast(needed), "word")
           .where(F.size("known") >= F.col("least"))
           .where(F.least(F.size("known") - F.col("at"), F.size("ranked") - F.col("place")) >= F.col("least")))
    common = F.size(F.array_intersect("known", "ranked"))
    found = met.withColumn("common", common).where(F.col("common") >= F.col("least"))
    # an exact phrase counts in the block in whose first half it starts
    places = F.filter(F.sequence(F.lit(0), F.lit(step - 1)), lambda i: F.slice("block", i + 1, F.size("phrase")) == F.col("phrase"))
    starts = F.when(F.col("exact"), places).otherwise(F.array(F.lit(0)))
    first = (F.col("b") * step).cast("long")
    return found.select("copy", "label", "exact", F.explode(F.transform(starts, lambda i: first + i)).alias("start"),
                        (F.col("common") / F.size("ranked")).alias("score")).distinct()


def license_scan(df: DataFrame, text: str = "text", into: str = "license", share: float = 0.9,
                 templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """``df`` with ``into``, a struct for each row:

    ``n_words``; ``n_exact``, ``first`` and ``last``: places of exact templates and the words the
    first and last start at (null without any); ``exact_labels`` and ``labels``: sorted labels of
    exact and of all matches; ``score``: the largest share of a template found, 0 without any.
    Null and empty texts have no words and no matches.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    exact = F.col("exact")
    steps = sorted({t.step for t in templates})
    met = [matches(df, whole, tuple(t for t in templates if t.step == step), share, step) for step in steps]
    found = reduce(DataFrame.unionByName, met).groupBy("copy").agg(
        F.count_if(exact).alias("n_exact"), F.min(F.when(exact, F.col("start"))).alias("first"),
        F.max(F.when(exact, F.col("start"))).alias("last"),
        F.sort_array(F.collect_set(F.when(exact, F.col("label")))).alias("exact_labels"),
        F.sort_array(F.collect_set("label")).alias("labels"), F.max("score").alias("score"))
    n_words = F.size(F.array_remove(F.split(whole, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")).cast("long")
    keyed = df.withColumn(into, F.struct(copy_key(whole).alias("copy"), n_words.alias("n_words")))
    none = F.array().cast("array<string>")
    return keyed.join(found, F.col(into)["copy"] == found["copy"], "left").select(
        *[df[c] for c in df.columns if c.lower() != into.lower()], F.struct(
            F.col(into)["n_words"].alias("n_words"), F.coalesce(found["n_exact"], F.lit(0)).alias("n_exact"),
            found["first"].alias("first"), found["last"].alias("last"),
            F.coalesce(found["exact_labels"], none).alias("exact_labels"),
            F.coalesce(found["labels"], none).alias("labels"),
            F.coalesce(found["score"], F.lit(0.0)).alias("score")).alias(into))
