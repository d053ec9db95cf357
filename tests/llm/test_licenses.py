import random
import re

from sitescope.llm.licenses import NAMES, PHRASES, TEMPLATES, find_licenses


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text):
    words, phrases, notices = words_of(text), [], set()
    for phrase in PHRASES:
        own = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(own)] == own]
        phrases.append((len(at), min(at, default=None), max(at, default=None)))
    for label, template in TEMPLATES:
        own = words_of(template)
        naming = [n for n in NAMES if f" {n} " in f" {' '.join(own)} "]
        for i in range(len(words)):
            run = words[i : i + 2 * len(own)]
            if len(set(own) & set(run)) >= 0.8 * len(set(own)) - 1e-9 and all(f" {n} " in f" {' '.join(run)} " for n in naming):
                notices.add(label)
    return len(words), phrases, notices


def test_equals_brute_force(spark):
    pick = random.Random(6)
    pieces = ["CC-BY", "cc by cc by", "GNU General Public License", "General public", "license", "All rights reserved.", "rights", "é", "x1", "\n", ",", "by", "all"]
    texts = [" ".join(pick.choice(pieces) for _ in range(pick.randrange(20))) for _ in range(150)]
    for _, template in TEMPLATES:
        own = template.split()
        for n in range(5):
            texts.append("Intro\n" + " ".join(w for i, w in enumerate(own) if i % 6 != n) + " and more\nend")
        for n in (30, 60, 87, 100):
            texts.append("word " * n + template.replace(" ", "\n# ") + " word" * n)
    texts += [None, "", " \n.", "all rights reserved " * 2000]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    found = {r.doc_id: r for r in find_licenses(documents).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, [tuple(p) for p in r.phrases], {n.label for n in r.notices}) == brute_force(text), text


def labels(spark, texts):
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [{n.label for n in r.notices} for r in sorted(found, key=lambda r: r.doc_id)]


def test_other_licenses_get_no_label(spark):
    texts = [
        "Released under the BSD License",
        "Licensed under the Educational Community License, Version 2.0",
        "This Source Code Form is subject to the terms of the Example Public License",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
        "It was released in May " + "and so on " * 20 + "under a bridge, mit " + "and so on " * 20 + "the license",
    ]
    assert labels(spark, texts) == [set()] * len(texts)


def test_wrapped_notices(spark):
    texts = [
        "/*\n * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by",
        "// Licensed under the Apache\n// License, Version 2.0",
    ]
    assert labels(spark, texts) == [{"bsd"}, {"gpl"}, {"apache"}]


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
