"""Find license notices in documents: fixed phrases, and runs of words close to a known notice.

A run matches a template if it has at least a threshold share of the template's words, and all that
name the license: many licenses differ in little else. Runs are at most twice as long as the template
and pass over line breaks and comment signs. Template words are ordered by how rare they are in the
whole corpus; a match must have a naming word or else one of the first few words of the template, its
prefix, so only the surroundings of such words are searched.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescope.llm.text import spaced_words, word_array

#: Phrase and its label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label and one sentence of the notice, as the licenses print it.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc", "This work is licensed under a Creative Commons Attribution International License"),
]

#: Phrases that tell a license from others with much the same notice; a match has those of its template.
NAMES = ["apache", "mit", "general public", "mozilla", "creative commons", "this software"]


def _phrase_places(spaced: str, phrase: str) -> Column:
    """Number of the phrase's places and the first and last of them as word numbers, from the spaces between."""
    first, _, rest = phrase.partition(" ")
    pattern = f" {first}(?= {rest} )" if rest else f" {first}(?= )"
    pieces = f"split({spaced}, '{pattern}', -1)"
    spaces = lambda s: f"length({s}) - length(replace({s}, ' ', ''))"
    last = f"{spaces(spaced)} - 1 - ({spaces(f'element_at({pieces}, -1)')})"
    return F.expr(f"if(contains({spaced}, ' {phrase} '), named_struct('n', size({pieces}) - 1, 'first', {spaces(f'{pieces}[0]')}, 'last', {last}), named_struct('n', 0, 'first', null, 'last', null))")


def _template_index(documents: DataFrame, templates: list[tuple[str, str]], names: list[str], threshold: float) -> DataFrame:
    """Per word that leads to a template: its label, words, naming phrases, words needed and longest run."""
    spark = documents.sparkSession
    texts = spark.createDataFrame(templates, "label string, text string").select("label", spaced_words(F.col("text")).alias("spaced")).collect()
    vocabulary = sorted({w for r in texts for w in r.spaced.split()})
    words = word_array(spaced_words(F.col("text")))
    used = documents.select(F.explode(F.array_intersect(words, F.lit(vocabulary))).alias("word")).groupBy("word").count()
    documents_with = {r["word"]: r["count"] for r in used.collect()}
    rows = []
    for template, (label, spaced) in enumerate(texts):
        rarest_first = lambda own: sorted(set(own), key=lambda w: (documents_with.get(w, 0), w))
        own = rarest_first(spaced.split())
        needed = math.ceil(threshold * len(own) - 1e-9)
        naming = [f" {n} " for n in names if f" {n} " in spaced]
        leads = rarest_first(" ".join(naming).split())[:1] or own[: len(own) - needed + 1]
        rows += [(word, template, label, own, naming, needed, 2 * len(spaced.split())) for word in leads]
    return spark.createDataFrame(rows, "word string, template int, label string, words array<string>, naming array<string>, needed int, longest int")


def _best_run(reach: int) -> Column:
    """Share of the template's words and start of the closest run among those that start in the first reach words of a block."""
    run = lambda i: F.slice("block", i + 1, F.col("longest"))
    named = lambda i: F.forall("naming", lambda n: F.contains(F.concat(F.lit(" "), F.array_join(run(i), " "), F.lit(" ")), n))
    starts = F.filter(F.sequence(F.lit(0), F.least(F.size("block"), F.lit(reach)) - 1), lambda i: F.array_contains("words", F.get("block", i)))
    shares = F.transform(F.filter(starts, named), lambda i: F.struct((F.size(F.array_intersect("words", run(i))) / F.size("words")).alias("containment"), i.alias("start")))
    return F.array_max(shares)


def find_licenses(documents: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = 0.8, names: list[str] | None = None) -> DataFrame:
    """One row per document: doc_id, n_words, phrases (n, first, last by phrase) and notices (label, word, containment).

    word is the number of a notice's first word. Words are as in `text.spaced_words`. A null or empty
    text has none. Rows with the same or no id are reported one by one; other columns are ignored.
    """
    index = _template_index(documents, templates or TEMPLATES, NAMES if names is None else names, threshold)
    known = index.select("word", "longest").collect()
    leads, reach = sorted({r.word for r in known}), max(r.longest for r in known)
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", spaced_words(F.col("text")).alias("spaced"))
    rows = rows.withColumn("phrases", F.struct(*[_phrase_places("spaced", p).alias(p) for p in PHRASES]))
    n_words = F.when(F.length("spaced") > 2, F.length("spaced") - F.length(F.replace("spaced", F.lit(" "), F.lit(""))) - 1).otherwise(0)
    rows = rows.select("row", "doc_id", n_words.cast("int").alias("n_words"), "phrases", word_array(F.col("spaced")).alias("all"))
    # Blocks overlap by the longest run, so each run lies whole in the block where it starts.
    has_lead = lambda words: F.arrays_overlap(words, F.lit(leads))
    blocks = F.transform(F.sequence(F.lit(0), F.col("n_words") - 1, F.lit(reach)), lambda i: F.struct(i.alias("at"), F.slice("all", i + 1, 2 * reach).alias("block")))
    blocks = F.when((F.col("n_words") > 0) & has_lead(F.col("all")), F.filter(blocks, lambda b: has_lead(b["block"])))
    found = rows.select("row", "doc_id", F.col("n_words").cast("long").alias("n_words"), "phrases", F.explode_outer(blocks).alias("b"))
    found = found.select("row", "doc_id", "n_words", "phrases", "b.at", "b.block", F.explode_outer(F.array_intersect("b.block", F.lit(leads))).alias("word"))
    found = found.join(F.broadcast(index), "word", "left")
    enough = F.size(F.array_intersect("words", "block")) >= F.col("needed")
    found = found.withColumn("best", F.when(enough, _best_run(reach)))
    close = F.col("best.containment") * F.size("words") >= F.col("needed") - 1e-9
    notice = F.when(close, F.struct("label", (F.col("at") + F.col("best.start")).alias("word"), F.col("best.containment").alias("containment")))
    return found.groupBy("row", "doc_id", "n_words", "phrases").agg(F.collect_set(notice).alias("notices")).drop("row")
