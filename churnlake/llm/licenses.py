"""Licence scans: lines, paragraphs and whole texts compared with licence templates.

Text is lower-cased and every run of other characters than letters and digits becomes one
space, so that comment marks and line ends inside a notice don't count.  Lines without letters
and digits separate paragraphs.  Each line, each paragraph of several lines, and each text of
several lines as a whole, is compared with the templates by the Dice coefficient of their sets of word bigrams.  A coefficient of at least
``LEAST_SIMILARITY`` needs bigram sets of similar size, so a template only meets texts whose
word count lies within its bounds, which an equality join on the word count finds.

Each of them gets its most similar licence; between equals the id that sorts last.
Null texts and lines of fewer than two words match nothing.  Equal lines at the same place of
rows that repeat an id are reported once.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.tables import read_documents

LEAST_SIMILARITY = 0.8

# Licence notices, and paragraphs that licence texts consist of or can be told by, by SPDX
# identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:",
    ),
    ("BSD-3-Clause", "Licensed under the 3-Clause BSD License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "MIT",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of"
        " the Software.",
    ),
    (
        "MIT",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO"
        " THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE"
        " AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF"
        " CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS"
        " IN THE SOFTWARE.",
    ),
    (
        "ISC",
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL"
        " IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,"
        " INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER"
        " IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR"
        " PERFORMANCE OF THIS SOFTWARE.",
    ),
    (
        "BSD-2-Clause",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following"
        " disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission.",
    ),
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on"
        " an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the"
        " specific language governing permissions and limitations under the License.",
    ),
    (
        "Apache-2.0",
        "Grant of Copyright License. Subject to the terms and conditions of this License, each Contributor hereby grants to"
        " You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce,"
        " prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such"
        " Derivative Works in Source or Object form.",
    ),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any"
        " later version.",
    ),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any"
        " later version.",
    ),
    ("GPL-3.0-only", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
)


def template_rows(templates: tuple[tuple[str, str], ...] = TEMPLATES) -> list[tuple[int, int, str, list[str]]]:
    """The words of each template, with the least and the largest word count that it can be
    similar to."""
    rows = []
    for licence, text in templates:
        words = re.sub(r"[\W_]+", " ", text.lower()).split()
        bigrams = set(zip(words, words[1:], strict=False))
        fewest = math.ceil(len(bigrams) * LEAST_SIMILARITY / (2 - LEAST_SIMILARITY))
        most = math.floor((len(words) - 1) * (2 - LEAST_SIMILARITY) / LEAST_SIMILARITY)
        rows.append((max(1, fewest) + 1, most + 1, licence, words))
    return rows


def bigrams_of(words: Column) -> Column:
    """Distinct pairs of neighbouring words as 64-bit hashes, which compare faster than text."""
    first, second = F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1)
    return F.array_distinct(F.zip_with(first, second, lambda a, b: F.xxhash64(a, b)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, line, paragraph, license, similarity``: one row per line, paragraph or text that
    is a licence.  Both are counted from 1; a line has paragraph 0, a paragraph line 0, and the
    whole text has 0 in both."""
    rows = template_rows()
    fields = "array<struct<fewest:int,most:int,license:string,words:array<string>>>"
    names = ("fewest", "most", "license", "words")
    listed = F.from_json(F.lit(json.dumps([dict(zip(names, row, strict=True)) for row in rows])), fields)
    # A fixed list: each template once for every word count within its bounds.
    bounds = docs.sparkSession.range(1).select(F.inline(listed))
    compared = bounds.select("license", "fewest", "most", bigrams_of(F.col("words")).alias("template"))
    templates = F.broadcast(compared.select("license", "template", F.explode(F.sequence("fewest", "most")).alias("n_words")))
    most_words = max(most for _, most, _, _ in rows)
    lines = F.split("text", "\n")
    paragraphs = F.split("text", r"\n[^\p{L}\p{N}\n]*\n")
    nothing = F.array().cast("array<string>")
    parts = F.concat(
        F.array(F.when(F.size(lines) > 1, F.col("text")).otherwise("")),
        lines,
        F.when(F.size(paragraphs) > 1, paragraphs).otherwise(nothing),
    )
    of_lines = F.col("place") <= F.col("n_lines")
    several_lines = F.btrim("part", F.lit(" \t\r\n")).contains("\n")
    plain = F.trim(F.regexp_replace(F.lower("part"), r"[^\p{L}\p{N}]+", " "))
    words = (
        docs.where(F.col("text").isNotNull())
        .select("doc_id", F.size(lines).alias("n_lines"), F.posexplode(parts).alias("place", "part"))
        .where(of_lines | several_lines)
        .select(
            "doc_id",
            F.when(of_lines, F.col("place")).otherwise(0).alias("line"),
            F.when(of_lines, 0).otherwise(F.col("place") - F.col("n_lines")).alias("paragraph"),
            F.split(plain, " ").alias("words"),
        )
        .withColumn("n_words", F.size("words"))
        .where(F.col("n_words").between(2, most_words))
        .select("doc_id", "line", "paragraph", "n_words", bigrams_of(F.col("words")).alias("bigrams"))
    )
    shared = F.size(F.array_intersect("bigrams", "template"))
    similarity = 2 * shared / (F.size("bigrams") + F.size("template"))
    return (
        words.join(templates, "n_words")
        .select("doc_id", "line", "paragraph", F.struct(similarity.alias("similarity"), "license").alias("found"))
        .where(F.col("found.similarity") >= LEAST_SIMILARITY)
        .groupBy("doc_id", "line", "paragraph")
        .agg(F.max("found").alias("found"))
        .select("doc_id", "line", "paragraph", "found.license", "found.similarity")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in any document."""
    return scan_licenses(read_documents(spark, folder))
