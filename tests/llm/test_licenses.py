import os
import re
import textwrap

from spendcast.llm.licenses import TEXTS, scan_licenses


def test_notices_full_texts_and_odd_rows(spark):
    mit = "The MIT Licence\n".replace("The ", "") + "Copyright (c) 2020 Somebody\n\n" + TEXTS["MIT"].lower().replace(",", " ,")
    texts = {
        0: None, 1: "", 2: " ... \n\n", 3: mit, 4: "Some words.\nThis work is LICENCED... not\n", 5: "text\n  Released under the MIT License. \ntext",
        6: "Licensed under CC BY-NC 4.0.\nlicensed under the apache licence version 2.0", 7: "He was released under the MIT License of old.",
        8: "Released under the MIT License.", 9: "word " * 200_000 + "\nSPDX-License-Identifier: ISC", 10: "Copyright 2020 Somebody",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(5, "x", "x"), (None, "x", "x")], "doc_id long, text string, license string")
    got = {r.id: (r.licenses, r.whole_text) for r in scan_licenses(docs).collect()}
    want = {i: ([], None) for i in texts} | {
        3: (["MIT"], "MIT"), 5: (["MIT"], None), 6: (["Apache-2.0", "CC-BY-NC-4.0"], None), 8: (["MIT"], "MIT"), 9: (["ISC"], None),
    }
    assert got == want
    assert scan_licenses(docs.limit(0)).count() == 0


def test_table_notices_are_all_found(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    got = {r.id for r in scan_licenses(docs).where("size(licenses) > 0").collect()}
    assert got == {r.doc_id for r in docs.where(r"text rlike '(?m)^[^\n]*[Ll]icensed? (under|\.)|(?m)^Released under [^\n]*$'").collect()}


def rewrapped(text, width):
    """The text with other line breaks; paragraphs that state a copyright or hold a rule stay."""
    keep = re.compile(r"copyright (\(c\)|\[)|={5}", re.I)
    return "\n\n".join(p if keep.search(p) else textwrap.fill(p, width, break_on_hyphens=False, break_long_words=False) for p in text.split("\n\n"))


def test_whole_licenses_are_found_however_wrapped(spark):
    assert len(TEXTS) == 11
    start = "Copyright (c) 2020 Somebody\nAll rights reserved.\n\n"
    rows = [(f"{spdx} {width}", start + rewrapped(text, width)) for spdx, text in TEXTS.items() for width in (60, 71, 78, 100)]
    rows += [("MIT usual", start + TEXTS["MIT"].replace("\n", " ").replace("AUTHORS OR COPYRIGHT", "AUTHORS OR\nCOPYRIGHT"))]
    got = {r.id: r.whole_text for r in scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got == {name: name.split()[0] for name, _ in rows}


def test_file_headers_are_found_above_code(spark):
    apache = TEXTS["Apache-2.0"].split("Copyright [yyyy] [name of copyright owner]")[1]
    gpl = TEXTS["GPL-3.0-only"].split("Copyright (C) <year>  <name of author>")[1].split("Also add")[0]
    mpl = TEXTS["MPL-2.0"].split("Exhibit A - Source Code Form License Notice")[1].split("If it is not possible")[0].split("\n\n", 1)[1]
    rows = [(name, "# Copyright 2020 Somebody\n" + textwrap.indent(text.strip(), "# ", lambda line: True) + "\n\nimport os\n")
            for name, text in (("Apache-2.0", apache), ("GPL-3.0-or-later", gpl), ("MPL-2.0", mpl))]
    rows.append(("whole", apache))
    got = {r.id: (r.licenses, r.whole_text) for r in scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got == {name: ([name], None) for name, _ in rows[:3]} | {"whole": (["Apache-2.0"], "Apache-2.0")}
