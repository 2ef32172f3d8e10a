import os

import pytest

from spendcast.llm.html import extract_text, visible_text


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("plain &amp; <b>bold</b>  text", "plain & bold text"),
    ("<p>One<p>Two<br>three", "One\n\nTwo\nthree"),
    ("a<div>b<div>c</div></div>d", "a\nb\nc\nd"),
    ("<title>T</title><script>var x='</p>'</script><p hidden>no</p><p style='Display : none'>no</p>yes<!-- no -->", "yes"),
    ("<head><title>T</title></head><body>yes", "yes"),
    ("<ul><li>a<li>b<ol start=3><li>c</li><li>d</ol><li>e</ul>", "- a\n- b\n  3. c\n  4. d\n- e"),
    ("<table><tr><th>Name<th>N<tr><td>longer<td>1<tr><td colspan=2>both</table>", "Name    N\nlonger  1\nboth"),
    ("<table><tr><td>a<table><tr><td>x<td>y</table><td>b</table>", "a     b\n\nx  y"),
    ("<pre>a\n  b</pre>c", "a\n  b\n\nc"),
    ("<details><summary>s</summary>no<p>no</p></details><details open>yes</details>", "s\nyes"),
    ("</p></div>a</b><td>b", "a\nb"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td>a<td rowspan=0>b<td>c<tr><td>d<td>e</table>", "a  b  c\nd     e"),
    ("<p style='visibility:hidden'>no <b style='visibility:visible'>yes</b> no</p>", "yes"),
    ("<p style='display:none'>no <b style='visibility:visible;display:block'>no</b></p>yes", "yes"),
    ("<table><tr><td style='visibility:hidden'>no<td>b<tr><td>c<td>d</table>", "   b\nc  d"),
    ("<style>.x, p.y {color:red; display:none} #z{visibility:hidden}</style><p class='a x'>no<p class=y>no</p><i class=y>yes</i><b id=z>no", "yes"),
    ("<style>@media print {.x{display:none}} /* .x{display:none} */ .y{display:none}.y{display:block}</style>"
     "<i class=x>a</i> <i class=y>b</i> <i class=x style='display:none'>no</i>", "a b"),
    ("<div " * 3 + "<<>> &#0; &bogus; a<", None),
])
def test_layout(html, text):
    got = visible_text(html)
    assert text is None or got == text


def test_deep_and_long_pages_end():
    assert visible_text("<div>" * 50_000 + "x") == "x"
    assert visible_text("<b>word " * 50_000).count("word") == 50_000


def test_tables_keep_all_visible_words_and_columns(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    for r in pages.collect():
        body = r.html.split("<body>", 1)[1]
        for paragraph in body.split("<p>")[1:]:
            if "<" not in (plain := paragraph.split("</p>")[0]) and "&" not in plain:
                assert " ".join(plain.split()) in " ".join(got[r.page_id].split())
    odd = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "<p>a", "x")], "page_id long, html string, text string")
    assert [tuple(r) for r in extract_text(odd).collect()] == [(1, None), (1, ""), (None, "a")]
    assert extract_text(odd.limit(0)).count() == 0
