"""Licence notices in texts, by digest of a canonical form.

Texts are brought to one form (lower case, no punctuation, no copyright lines,
one spelling), digested, and joined with the digests of known licences. The
comparison is of entire texts: the whole document, each of its paragraphs, as a
file header is one, and each of its lines, as a notice usually stands on a line
of its own. Nothing is matched in part.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal, in canonical form: as written, as read.
SPELLINGS = [
    ("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"), ("https", "http"),
    ("favour", "favor"), ("acknowledgement", "acknowledgment"), ("per cent", "percent"), ("copyright owner", "copyright holder"),
    ("honour", "honor"), ("analogue", "analog"), ("organisation", "organization"), ("whilst", "while"),
]

#: Names that notices use, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 License"],
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
SUBJECTS = ["", "This work is ", "This file is ", "This software is ", "This project is "]
VERBS = ["licensed under ", "released under ", "distributed under ", "available under "]

#: Full texts by SPDX identifier, those of short licences without title and copyright line.
TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in (files("spendcast.llm") / "license_texts").iterdir() if file.name.endswith(".txt")
}
UNTITLED = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"]

#: What standard file headers say first, by SPDX identifier.
HEADERS = {
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at""",
        """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE
        file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file
        to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at""",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ],
    "CC0-1.0": [
        """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to
        this software to the public domain worldwide. This software is distributed without any warranty.""",
    ],
}
#: What follows the first paragraph of the Apache headers.
APACHE_REST = """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express
or implied. See the License for the specific language governing permissions and limitations under the License."""
GNU = {"GPL-2.0": "General", "GPL-3.0": "General", "LGPL-3.0": "Lesser General", "AGPL-3.0": "Affero General"}


def _gnu_headers() -> list[tuple[str, str]]:
    """First paragraphs of GNU file headers, for one version only or later ones too."""
    known = []
    for spdx, kind in GNU.items():
        number, name, by = spdx.split("-")[1][0], f"the GNU {kind} Public License", "as published by the Free Software Foundation"
        for work in ("program", "library", "file"):
            start = f"This {work} is free software: you can redistribute it and/or modify it under the terms of"
            known.append((f"{spdx}-or-later", f"{start} {name} {by}, either version {number} of the License, or (at your option) any later version."))
            known += [(f"{spdx}-only", f"{start} {rest}.") for rest in (
                f"{name} {by}, version {number}", f"{name} {by}, version {number} of the License", f"version {number} of {name} {by}",
            )]
    return known


def _editions(spdx: str, text: str) -> list[str]:
    """Forms in which a full text is passed on: with a title, with bullets for
    numbers, without the advice around the terms."""
    end = "END OF TERMS AND CONDITIONS"
    known = [text, text.split(end)[0] + end] if end in text else [text]
    if spdx in UNTITLED:
        known.append(re.sub(r"(?m)^\d\. ", "* ", text))
        known += [f"{title}\n{body}" for body in list(known) for title in [f"{spdx} License", f"The {spdx} License", *NAMES[spdx]]]
    parts = re.split(r"(?m)^={50,}$", text)
    return known + parts[2:3]


def known_texts() -> list[tuple[str, str]]:
    """(SPDX identifier, text): full licences, file headers, and notices built from names."""
    known = [(spdx, edition) for spdx, text in TEXTS.items() for edition in _editions(spdx, text)]
    known += [(spdx, header) for spdx, headers in HEADERS.items() for header in headers] + _gnu_headers()
    known += [("Apache-2.0", f"{header} {APACHE_REST}") for header in HEADERS["Apache-2.0"]]
    for spdx, names in NAMES.items():
        known.append((spdx, f"SPDX-License-Identifier: {spdx}"))
        known += [(spdx, s + v + the + name) for s in SUBJECTS for v in VERBS for the in ("", "the ", "a ") for name in names]
    return known


#: Words that follow "copyright" or "(c)" where a licence's own sentence goes on.
_PROSE = (
    r"(?:holders?|owners?|ownership|notices?|laws?|licenses?|permission|disclaimer|statement|treaty|interest|doctrines|line|like|patent"
    r"|resulting|including|and|or|on|also|if|are|those|more|then|the (?:software|library|program|work))\b"
)
_STATEMENTS = (
    r"(?m)^[^\p{L}\p{N}\n(©]*(?:(?:copyright\b(?![^\p{L}\p{N}]*" + _PROSE + r")|\(c\)(?!\s*(?:you|under)\b)|©)[^\n]*"
    r"|all rights reserved[^\p{L}\p{N}\n]*)$"
)


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form; lines that only state a copyright,
    and lines without letters or digits, become empty."""
    text = F.lower(F.coalesce(text, F.lit("")))
    text = F.regexp_replace(text, _STATEMENTS, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    text = reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), SPELLINGS, text)
    return F.transform(F.split(text, "\n"), lambda line: F.trim(line))


def _joined(text: Column) -> Column:
    """Lines joined by blanks, with one spelling for pairs of words that a line break parted."""
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), [p for p in SPELLINGS if " " in p[0]], text)


def canonical(lines: Column) -> Column:
    """Canonical form of the entire text, from its canonical lines."""
    return _joined(F.array_join(F.array_remove(lines, ""), " "))


def paragraphs(lines: Column) -> Column:
    """Canonical form of each run of two or more lines between empty ones."""
    runs = F.split(F.array_join(lines, "\n"), "\n\n+")
    return F.transform(F.filter(runs, lambda run: run.contains("\n")), lambda run: _joined(F.trim(F.replace(run, F.lit("\n"), F.lit(" ")))))


def known_digests(spark: SparkSession) -> DataFrame:
    """(digest, license), a few hundred rows."""
    known = spark.createDataFrame(known_texts(), "license string, text string")
    return known.select(F.sha2(canonical(canonical_lines(F.col("text"))), 256).alias("digest"), "license").distinct()


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (id, licenses, whole_text): one row per input row.

    ``licenses`` lists the SPDX identifiers of all known texts among the
    document's lines, its paragraphs and the document itself, sorted, each once; ``whole_text``
    names the licence that the entire document is, else NULL. NULL, empty and
    unknown texts have an empty list. Rows that share an id are scanned
    together into one row; NULL ids are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), canonical_lines(F.col(text_col)).alias("lines")).where("id IS NOT NULL")
    # The whole text is the first part; a text of one line is both.
    parts = rows.select("id", F.posexplode(
        F.concat(F.array(canonical(F.col("lines"))), F.col("lines"), paragraphs(F.col("lines")))
    ).alias("at", "part"))
    digests = parts.where("part <> ''").select("id", "at", F.sha2("part", 256).alias("digest"))
    found = digests.join(F.broadcast(known_digests(docs.sparkSession)), "digest")  # a fixed list
    by_doc = found.groupBy("id").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"), F.min(F.when(F.col("at") == 0, F.col("license"))).alias("whole_text")
    )
    ids = docs.select(F.col(id_col).alias("id")).where("id IS NOT NULL").distinct()
    return ids.join(by_doc, "id", "left").select(
        "id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"), "whole_text"
    )
