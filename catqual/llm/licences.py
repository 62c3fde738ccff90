"""Licence scan: find licence notices in texts by their word pairs.

Lines, paragraphs and their sentences are normalised to lower-case words and compared with
templates by the Dice coefficient of their word pairs. Texts of very different length cannot
be alike, so the number of words alone rules out most templates.

The templates are the notices, tags, file headers and telling paragraphs that works carry. Of
the long licences only the title is a template: a text that holds such a licence in full
begins with it.
"""

from __future__ import annotations

import json
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catqual.llm.frames import read_table

# Names as SPDX identifiers without "-only" or "-or-later".
_GNU = [("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
        ("AGPL-3.0", "GNU Affero General Public License", "3")]
_DATES = {"GPL-2.0": "June 1991", "GPL-3.0": "29 June 2007", "LGPL-2.1": "February 1999", "LGPL-3.0": "29 June 2007",
          "AGPL-3.0": "19 November 2007"}
_CREATIVE = {"": "Attribution", "-SA": "Attribution-ShareAlike", "-NC": "Attribution-NonCommercial",
             "-ND": "Attribution-NoDerivatives", "-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_SHORT = {"MIT": "MIT License", "Apache-2.0": "Apache License, Version 2.0", "BSD-2-Clause": "BSD 2-Clause License",
          "BSD-3-Clause": "BSD 3-Clause License", "ISC": "ISC License", "MPL-2.0": "Mozilla Public License, Version 2.0",
          "BSL-1.0": "Boost Software License, Version 1.0", "EPL-2.0": "Eclipse Public License, Version 2.0"}
_TAGS = [*_SHORT, *(name for name, _, _ in _GNU), *(f"CC-BY{kind}-4.0" for kind in _CREATIVE), "CC0-1.0", "Unlicense", "Zlib"]

# Notices by licence; several wordings may name one licence. "BSD" is the paragraph that all
# licences of that family share.
TEMPLATES = [
    # A tag without a name would be alike enough to one with a name of one word, were "SPDX" a part of it.
    *((name, f"{'SPDX-' if '-' in name else ''}License-Identifier: {name}") for name in _TAGS),
    *((name, title) for name, title in _SHORT.items()),
    *((name, f"{done} under the {title}.") for name, title in _SHORT.items()
      for done in ("Released", "Licensed", "This project is licensed")),
    *((name, f"{start} under the {title}, version {version}.") for name, title, version in _GNU
      for start in ("Licensed", "This work is licensed")),
    *((name, f"{title} Version {version}, {_DATES[name]}") for name, title, version in _GNU),
    *((name, f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} "
             f"as published by the Free Software Foundation, either version {version} of the License, or (at your "
             "option) any later version.") for name, title, version in _GNU),
    *((f"CC-BY{kind}-4.0", f"Licensed under CC BY{kind} 4.0.") for kind in _CREATIVE),
    *((f"CC-BY{kind}-4.0", f"This work is licensed under a Creative Commons {title} 4.0 International License.")
      for kind, title in _CREATIVE.items()),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, "
                "display, distribute, execute, and transmit the Software, and to prepare derivative works of the "
                "Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the "
                "following:"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]

_PARAGRAPH = r"\n(?:[^\p{L}\p{N}\n]*\n)+"
_SENTENCE = r"(?<=[.;!?])\s+"


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def telling_words(templates: list[tuple[str, str]], least: float) -> set[str]:
    """Words of which every passage that reaches ``least`` with a template has one or more.

    Such a passage shares at least least / (2 - least) of the template's pairs. The longest
    words that stand in more pairs than the passage can lack are therefore enough.
    """
    telling = set()
    for _, text in templates:
        words = _words(text)
        pairs, mine = list(zip(words[:-1], words[1:])), set()
        lacking = len(pairs) * (1 - least / (2 - least)) + 1e-9
        for word in sorted(set(words), key=lambda w: (w not in telling, -len(w), w)):
            if sum(not mine.isdisjoint(p) for p in pairs) > lacking:
                break
            mine.add(word)
        telling |= mine
    return telling


def _any_word(words: set[str]) -> str:
    """A pattern for any of the words in lower-case text. It looks at word starts only and
    at one branch for each first letter, which is many times faster than a plain list."""
    rest = {}
    for word in sorted(words):
        rest.setdefault(word[0], []).append(word[1:])
    return "(?<![a-z0-9])(?:" + "|".join(f"{a}(?:{'|'.join(b)})" for a, b in rest.items()) + ")"


def _known(templates: list[tuple[str, str]], least: float) -> Column:
    """The templates as one constant; built of single literals it would take Spark long to plan."""
    rows = []
    for name, text in templates:
        words = _words(text)
        pairs = Counter(" ".join(p) for p in zip(words[:-1], words[1:]))
        size = sum(pairs.values())
        # Even if the shorter lay whole in the longer, sizes outside could not reach ``least``.
        rows.append({"licence": name, "size": size, "low": size * least / (2 - least) - 1e-9,
                     "high": size * (2 - least) / least + 1e-9, "names": list(pairs),
                     "pairs": [{"pair": p, "n": n} for p, n in pairs.items()]})
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<licence:string,size:int,low:double,high:double,"
                                                "names:array<string>,pairs:array<struct<pair:string,n:int>>>>")


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Notices in lines, paragraphs and sentences of either that reach a Dice coefficient of
    ``least`` with a template of two words or more. Lines without letters or digits, such as
    the empty lines of a comment, separate paragraphs.

    Returns one row per text and licence found: id, ``licence``, ``similarity`` of the best
    passage and the ``notice`` itself (the first in order among equals). A notice that is
    like several licences names the nearest; ties name each. Null and empty texts have none.
    Rows that repeat an id count as one text.
    """
    known = _known(templates, least)
    # Most texts and passages have none of these words and need not be normalised.
    telling = _any_word(telling_words(templates, least))
    passages = F.array_distinct(F.concat(*(
        F.filter(F.split(text, ends), lambda passage: F.lower(passage).rlike(telling))
        for ends in ("\n", _PARAGRAPH, f"\n|{_SENTENCE}", f"{_PARAGRAPH}|{_SENTENCE}"))))

    def normal(passage):
        words = F.trim(F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]+", " "))
        return F.struct(passage.alias("notice"), F.split(words, " ").alias("words"))
    # Normalised before they become rows, as Spark would else repeat that for every use.
    rows = docs.where(F.lower(text).rlike(telling)).select(F.col(doc_id).alias("id"), F.explode(F.transform(passages, normal)).alias("passage")) \
        .select("id", "passage.*")
    size = F.size("words") - 1
    rows = rows.withColumn("near", F.filter(known, lambda t: size.between(t["low"], t["high"]))) \
        .where(F.size("near") > 0)
    pairs = F.zip_with(F.slice("words", 1, size), F.slice("words", F.lit(2), size), lambda a, b: F.concat(a, F.lit(" "), b))
    rows = rows.select("id", "notice", pairs.alias("pairs"), F.explode("near").alias("t"))
    # Different pairs in common must nearly reach the coefficient by themselves; only a pair
    # that the template repeats can count more than once.
    common = F.size(F.array_intersect("pairs", "t.names"))
    needed = least * (F.size("pairs") + F.col("t.size")) / 2 - (F.col("t.size") - F.size("t.names"))
    rows = rows.where((common > 0) & (common >= needed - 1e-9))
    shared = F.aggregate("t.pairs", F.lit(0), lambda total, p: total + F.least(
        p["n"], F.size(F.filter("pairs", lambda x: x == p["pair"]))))
    alike = rows.select("id", "notice", "t.licence", (2 * shared / (F.size("pairs") + F.col("t.size"))).alias("similarity")) \
        .where(F.col("similarity") >= least)
    best = alike.groupBy("id", "notice").agg(
        F.max("similarity").alias("similarity"), F.collect_set(F.struct("similarity", "licence")).alias("all"))
    found = best.select("id", "notice", "similarity", F.explode("all").alias("one")).where("one.similarity = similarity")
    return found.groupBy("id", "one.licence").agg(
        F.max("similarity").alias("similarity"),
        F.min_by("notice", F.struct(-F.col("similarity"), "notice")).alias("notice")).withColumnRenamed("id", doc_id)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document's text names, with the notice that does."""
    return find_licences(read_table(spark, folder, "documents"))
