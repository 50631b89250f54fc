"""Licence notices in texts, found by a positional index of rare words.

Every licence is known by key phrases and by a template, its usual notice. The
index holds the word positions of all of them.

* Phrases: a text is looked up by the rarest word of each phrase (the one with the
  highest inverse document frequency in the corpus); its position says where the
  phrase would start, and the words there must equal the phrase.
* Templates: a text is looked up by those of its own words that are in the template
  and rarest in the corpus. Each says where the notice would start. Where most of
  them agree, up to some inserted or missing words, the notice's key phrase must
  stand near.

All of it is DataFrame operations.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.llm.blocks import stored
from logkiln.llm.words import words

#: Key phrases by licence label.
LICENSES: dict[str, tuple[str, ...]] = {
    "apache": ("apache license", "licensed under the apache license version 2 0"),
    "bsd": ("redistribution and use in source and binary forms",),
    "cc-by": ("cc by",),
    "cc-by-nc": ("cc by nc", "attribution noncommercial"),
    "cc-by-sa": ("cc by sa", "attribution sharealike"),
    "gpl": ("general public license",),
    "lgpl": ("lesser general public license",),
    "mit": ("mit license", "permission is hereby granted free of charge"),
    "mpl": ("mozilla public license",),
    "public-domain": ("released into the public domain", "cc0 1 0"),
    "reserved": ("all rights reserved",),
}


class Template(NamedTuple):
    """The usual notice of a licence, and a phrase that no copy of it lacks."""

    label: str
    key: str
    text: str


TEMPLATES = (
    Template("apache", "in compliance with the license", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    Template("bsd", "source and binary forms", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer."""),
    Template("gpl", "general public license", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version."""),
    Template("isc", "with or without fee", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    Template("mit", "free of charge", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so."""),
    Template("mpl", "mozilla public license", """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    Template("public-domain", "public domain", """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means."""),
    Template("zlib", "redistribute it freely", """
        This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
        for any purpose, including commercial applications, and to alter it and redistribute it freely."""),
)

#: A text holds a notice if it has this share of the template's words, and if of the
#: rarest ones that it has, so many agree on the start, give or take so many words.
SHARE, RAREST, AGREEING, SLACK = 0.6, 8, 6, 12


def _template_places(w: Column, templates: Sequence[Template], common: Mapping[str, int]) -> Column:
    """``start, label, share`` of each notice in the words ``w``, by template and start.
    ``common`` holds the number of texts with each word of the templates that any text
    has. Linear in the words."""
    index = []
    for t in templates:
        found = re.findall("[a-z0-9]+", t.text.lower())
        # words that a notice repeats don't say where it starts
        at = {x: i for i, x in enumerate(found) if found.count(x) == 1}
        rarest = sorted(at, key=lambda x: (common.get(x, 0), at[x]))
        index.append(F.struct(F.lit(t.label).alias("label"), F.lit(f" {t.key} ").alias("key"), F.lit(len(found)).alias("length"),
                              F.array(*map(F.lit, rarest)).alias("words"),
                              F.create_map(*(F.lit(y) for x in rarest for y in (x, at[x]))).alias("at")))

    def places(t: Column, known: Column) -> Column:
        own = F.array_intersect(t["words"], known)  # in the template's order: rarest first
        looked_up = F.slice(own, 1, RAREST)
        marks = F.transform(w, lambda x, i: F.when(F.array_contains(looked_up, x), F.struct(
            (i - F.element_at(t["at"], x)).alias("start"), x.alias("word"))))
        marks = F.array_sort(F.filter(marks, lambda m: m.isNotNull()))
        # a word gives a start once, so no more marks than this lie within the slack
        agreed = F.transform(F.array(marks), lambda ms: F.filter(F.transform(ms, lambda m, i: F.when(F.size(F.array_distinct(F.transform(
            F.filter(F.slice(ms, i + 1, RAREST * (SLACK + 1)), lambda n: n["start"] <= m["start"] + SLACK),
            lambda n: n["word"]))) >= AGREEING, m["start"])), lambda s: s.isNotNull()))[0]
        near = F.filter(agreed, lambda s: F.concat(F.lit(" "), F.array_join(F.slice(
            w, F.greatest(s - SLACK, F.lit(0)) + 1, t["length"] + 3 * SLACK), " "), F.lit(" ")).contains(t["key"]))
        first = F.transform(F.array(near), lambda ss: F.filter(ss, lambda s, i: (i == 0) | (s - F.get(ss, i - 1) > SLACK)))[0]
        share = F.size(own) / F.size(t["words"])
        return F.when(share >= SHARE, F.transform(first, lambda s: F.struct(
            F.greatest(s, F.lit(0)).alias("start"), t["label"].alias("label"), share.alias("share"))))

    known = F.array_intersect(F.array(*map(F.lit, sorted(common))), w)
    return F.flatten(F.filter(F.flatten(F.transform(F.array(known), lambda k: F.transform(F.array(*index), lambda t: places(t, k)))),
                              lambda p: p.isNotNull()))


def license_notices(docs: DataFrame, licenses: Mapping[str, Sequence[str]] = LICENSES, id_col: str = "doc_id",
                    text_col: str = "text", templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """One row per input row: ``doc_id, n_words, notices`` (``start, label, phrase``
    of every place where a phrase's words stand consecutively, by start),
    ``templates`` (``start, label, share`` of every whole notice, even with changed
    names or line breaks; share of the template's words that the text has) and
    ``score``, the highest share of a label's phrases or of a template found.

    Null and wordless texts have no notices. Phrases are given in lower case, words
    parted by blanks; ``licenses`` and ``templates`` must fit in a query plan (some
    hundred phrases).
    """
    phrases = [(label, phrase, phrase.split()) for label, given in licenses.items() for phrase in given]
    vocabulary = sorted({w for _, _, ws in phrases for w in ws} | {w for t in templates for w in re.findall("[a-z0-9]+", t.text.lower())})
    longest = max(len(ws) for _, _, ws in phrases)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), words(F.col(text_col)).alias("w"))

    common = {r.word: r.n for r in texts.select(F.explode(F.array_intersect("w", F.array(*map(F.lit, vocabulary)))).alias("word"))
              .groupBy("word").agg(F.count("*").alias("n")).collect()}  # one row per licence word
    index: dict[str, list[tuple[int, str, str, list[str]]]] = {}
    for label, phrase, ws in phrases:
        rarest = min(range(len(ws)), key=lambda i: (common.get(ws[i], 0), i))
        index.setdefault(ws[rarest], []).append((rarest, label, phrase, ws))
    postings = F.create_map(*(x for word, found in index.items() for x in (F.lit(word), F.array(*(F.struct(
        F.lit(at).alias("at"), F.lit(label).alias("label"), F.lit(phrase).alias("phrase"), F.array(*map(F.lit, ws)).alias("words"))
        for at, label, phrase, ws in found)))))

    places = F.filter(F.transform("w", lambda w, i: F.when(w.isin(*index), i)), lambda i: i.isNotNull())
    whole = _template_places(F.col("w"), templates, common) if templates and common else F.expr("CAST(array() AS ARRAY<STRUCT<start: INT, label: STRING, share: DOUBLE>>)")
    looked_up = stored(texts.select("doc_id", F.size("w").cast("long").alias("n_words"), whole.alias("templates"), F.transform(places, lambda i: F.struct(
        i.alias("pos"), F.get("w", i).alias("word"), F.least(i, F.lit(longest)).alias("before"),
        F.slice("w", F.greatest(i - longest, F.lit(0)) + 1, F.lit(2 * longest)).alias("near"))).alias("marks")), "licence-words")

    def fitting(mark):
        fits = F.filter(F.element_at(postings, mark["word"]), lambda p: (mark["before"] >= p["at"]) & (
            F.slice(mark["near"], mark["before"] - p["at"] + 1, F.size(p["words"])) == p["words"]))
        return F.transform(fits, lambda p: F.struct((mark["pos"] - p["at"]).alias("start"), p["label"].alias("label"), p["phrase"].alias("phrase")))

    found = looked_up.select("doc_id", "n_words", F.array_sort(F.flatten(F.transform("marks", fitting))).alias("notices"), "templates")

    def share(label: str) -> Column:
        own = F.filter("notices", lambda x: x["label"] == label)
        return F.size(F.array_distinct(F.transform(own, lambda x: x["phrase"]))) / len(licenses[label])

    by_phrase = F.when(F.size("notices") > 0, F.array_max(F.array(*map(share, licenses)))).otherwise(0.0)
    return found.withColumn("score", F.greatest(by_phrase, F.coalesce(F.array_max("templates.share"), F.lit(0.0))))
