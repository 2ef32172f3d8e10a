"""Visible text of HTML pages, laid out as a reader sees it.

Each page's tags are put in a tree as a browser would: missing end tags are
implied, stray ones ignored. What the page hides is left out, and nothing else
is: menus, footers and advertisements are text too. Blocks stand on lines of
their own, paragraphs and headings apart, list items behind their mark and
indented by depth, and the cells of a table in aligned columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head title script style template noscript iframe object svg math datalist audio video canvas".split())
#: Blocks with an empty line around them, and blocks that only break the line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote figure table hr".split())
BLOCKS = SPACED | set(
    "html body address article aside details dialog dd div dt fieldset figcaption footer form header legend li main nav "
    "option search section summary tr td th thead tbody tfoot caption".split()
)
CELLS, SECTIONS = {"td", "th"}, {"thead", "tbody", "tfoot"}
#: Start tag: the open elements it ends, and those beyond which it doesn't look.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (CELLS, {"tr", "table"}), "th": (CELLS, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **{s: (SECTIONS | {"caption"}, {"table"}) for s in SECTIONS},
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = BLOCKS - CELLS - SECTIONS - {"html", "body", "tr", "option", "caption", "legend"}
PARAGRAPH_SCOPE = {"table", "button", "td", "th", "caption"}
WIDEST_PADDING = 60
SPANNED_COLUMNS = 100  # beyond these, cells are not moved aside for one above them
_DECLARED = re.compile(r"(?<![\w-])(display|visibility)\s*:\s*([\w-]+)", re.I)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_BRACE = re.compile(r"[{};]")
_SIMPLE = re.compile(r"[\w-]*[.#]?[\w-]+")
_BLANKS = re.compile(r"[ \t\n\r\f]+")


class _Lines:
    """Text that grows by words, line breaks and gaps."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.now: list[str] = []
        self.gap = self.space = False
        self.mark = self.indent = ""

    def add(self, text: str, as_is: bool) -> None:
        if as_is:
            first, *rest = text.split("\n")
            self._put(first)
            for line in rest:
                self.lines.append(self._line())
                self._put(line)
            return
        words = _BLANKS.sub(" ", text)
        if words[:1] == " ":
            self.space = bool(self.now)
            words = words[1:]
        if words:
            self._put((" " if self.space else "") + words.rstrip(" "))
            self.space = words[-1] == " "

    def _put(self, text: str) -> None:
        if text:
            if not self.now:
                if self.gap and self.lines:
                    self.lines.append("")
                self.gap = False
                self.now.append(self.mark or self.indent)
                self.mark = ""
            self.now.append(text)

    def _line(self) -> str:
        line, self.now, self.space = "".join(self.now), [], False
        return line

    def end_line(self, gap: bool = False) -> None:
        if self.now:
            self.lines.append(self._line())
        self.gap = self.gap or gap

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


class _Element:
    """``placed``: takes part in the layout; ``seen``: and its own text is not invisible."""

    __slots__ = ("tag", "placed", "seen", "as_is", "out", "rows", "span", "down", "number", "indent")

    def __init__(self, tag: str, placed: bool, seen: bool, as_is: bool, out: _Lines):
        self.tag, self.placed, self.seen, self.as_is, self.out = tag, placed, seen, as_is, out
        self.rows: list[list[tuple[str, int, int]]] = []
        self.span, self.down, self.number, self.indent = 1, 1, 0, out.indent

    @property
    def shown(self) -> bool:
        return self.placed and self.seen


def _declared(style: str) -> dict[str, str]:
    return {name.lower(): value.lower() for name, value in _DECLARED.findall(style)}


def _number(text: str | None, default: int, most: int) -> int:
    return min(int(text[:9]), most) if text and text.isascii() and text.isdigit() else default


def _in_columns(rows: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int]]]:
    """(text, columns) of the cells of each row, with empty ones below a cell that
    reaches over several rows."""
    taken: dict[int, int] = {}  # rows that a column is still taken for
    found = []
    for row in rows:
        above = taken
        taken = {column: n - 1 for column, n in above.items() if n > 1}
        cells, at = [], 0
        for text, span, down in row:
            while at in above:
                cells.append(("", 1))
                at += 1
            cells.append((text, span))
            if down > 1 and at + span <= SPANNED_COLUMNS:
                taken.update(dict.fromkeys(range(at, at + span), down - 1))
            at += span
        found.append(cells)
    return found


def _aligned(spanned: list[list[tuple[str, int, int]]]) -> Iterator[str]:
    """Lines of a table; a column is as wide as its widest cell, up to a limit."""
    rows = _in_columns(spanned)
    widths: dict[int, int] = {}
    for row in rows:
        at = 0
        for text, span in row:
            if span == 1:
                longest = max(map(len, text.split("\n")))
                widths[at] = max(widths.get(at, 0), min(longest, WIDEST_PADDING))
            at += span
    for row in rows:
        cells, at = [], 0
        for text, span in row:
            width = sum(widths.get(i, 0) for i in range(at, min(at + span, at + len(widths) + 1))) + 2 * (min(span, len(widths) + 1) - 1)
            cells.append((text.split("\n"), width))
            at += span
        for i in range(max((len(lines) for lines, _ in cells), default=0)):
            yield "  ".join((lines[i] if i < len(lines) else "").ljust(width) for lines, width in cells).rstrip()


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.out = _Lines()
        self.open = [_Element("", True, True, False, self.out)]
        self.count: dict[str, int] = {}  # of open elements by tag
        self.rules: dict[str, dict[str, str]] = {}  # of style sheets, by selector

    def _style(self, tag: str, given: dict[str, str | None]) -> dict[str, str]:
        """What style sheets and the element's own style say about its display."""
        found: dict[str, str] = {}
        if self.rules:
            names = ["." + c for c in (given.get("class") or "").split()] + ["#" + (given.get("id") or "")]
            for selector in [tag, *names, *[tag + n for n in names]]:
                found |= self.rules.get(selector, {})
        return found | _declared(given.get("style") or "")

    def _add_rules(self, sheet: str) -> None:
        sheet = _COMMENT.sub("", sheet)
        depth = start = body = 0
        for brace in _BRACE.finditer(sheet):
            if brace[0] == "{":
                if not depth:
                    body = brace.end()
                depth += 1
                continue
            if brace[0] == "}" and depth:
                depth -= 1
                if not depth:
                    self._add_rule(sheet[start : body - 1], sheet[body : brace.start()])
            if not depth:
                start = brace.end()

    def _add_rule(self, selectors: str, style: str) -> None:
        # What holds on some screens only ("@media ...") hides nothing here.
        if "@" not in selectors and (declared := _declared(style)):
            for selector in map(str.strip, selectors.split(",")):
                if _SIMPLE.fullmatch(selector):
                    self.rules[selector] = self.rules.get(selector, {}) | declared

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self._imply({"p"}, PARAGRAPH_SCOPE)
        if tag in IMPLIED:
            self._imply(*IMPLIED[tag])
        above, given = self.open[-1], dict(attrs)
        style = self._style(tag, given)
        placed = above.placed and tag not in HIDDEN and style.get("display", "none" if "hidden" in given else "") != "none"
        if tag == "dialog" and "open" not in given:
            placed = False
        if above.tag == "details" and above.number == 0 and tag != "summary":
            placed = False
        # What lies in an invisible element can be made visible again.
        seen = {"visible": True, "hidden": False, "collapse": False}.get(style.get("visibility"), above.seen)
        shown = placed and seen
        if shown and tag == "br":
            above.out.end_line() if above.out.now else above.out.lines.append("")
        if shown and tag in BLOCKS:
            above.out.end_line(tag in SPACED and not (tag in ("ul", "ol") and "li" in self.count))
        if tag in VOID:
            return
        element = _Element(tag, placed, seen, above.as_is or tag in ("pre", "textarea"), above.out)
        if tag == "details":
            element.number = int("open" in given)
        if tag in CELLS:
            element.out = _Lines()
            element.span = _number(given.get("colspan"), 1, 1000) or 1
            element.down = _number(given.get("rowspan"), 1, 65534) or 65534  # 0: all rows below
        elif tag == "ol":
            element.number = _number(given.get("start"), 1, 10**9) - 1
        elif tag == "li" and shown:
            inside = next((e for e in reversed(self.open) if e.tag in ("ul", "ol", "menu")), None)
            mark = "- "
            if inside is not None and inside.tag == "ol":
                inside.number += 1
                mark = f"{inside.number}. "
            element.out.mark = element.out.indent + mark
            element.out.indent += "  "
        self.open.append(element)
        self.count[tag] = self.count.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if self.count.get(tag):
            scope = CELLS | {"table"} if tag not in CELLS | SECTIONS | {"table", "tr", "body", "html"} else {"table"} - {tag}
            self._imply({tag}, scope)
        elif tag == "p":
            self.open[-1].out.end_line(gap=True)

    def _imply(self, tags: set[str], scope: set[str]) -> None:
        """Close the nearest of ``tags``, and all in it, unless it is beyond ``scope``."""
        if not any(self.count.get(t) for t in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self._close()
                return
            if self.open[i].tag in scope:
                return

    def _close(self) -> None:
        element = self.open.pop()
        self.count[element.tag] -= 1
        tag, above = element.tag, self.open[-1]
        if not element.placed:
            return
        if tag in CELLS:
            table = next((e for e in reversed(self.open) if e.tag in ("table", "tr")), None)
            if table is not None:
                table.rows = table.rows or [[]]
                table.rows[-1].append((element.out.text(), element.span, element.down))
            else:
                above.out.add(element.out.text(), True)
                above.out.end_line()
        elif tag == "tr":
            table = next((e for e in reversed(self.open) if e.tag == "table"), None)
            if table is not None:
                table.rows += element.rows
            else:
                self._table(above.out, element.rows)
        elif tag == "table":
            self._table(above.out, element.rows)
        elif tag == "li":
            element.out.mark, element.out.indent = "", element.indent
        if tag in BLOCKS and tag not in CELLS:
            above.out.end_line(tag in SPACED and not (tag in ("ul", "ol") and self.count.get("li")))

    @staticmethod
    def _table(out: _Lines, rows: list[list[tuple[str, int, int]]]) -> None:
        out.end_line()
        for line in _aligned(rows):
            out.add(line, True)
            if line:
                out.end_line()
            else:
                out.lines.append("")

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if element.tag == "style":
            self._add_rules(data)
        if element.shown and not (element.tag == "details" and element.number == 0):
            element.out.add(data, element.as_is)

    def finish(self) -> str:
        self.close()
        while len(self.open) > 1:
            self._close()
        return self.out.text()


def visible_text(html: str | None) -> str | None:
    """Visible text of one page; None for None."""
    if html is None:
        return None
    page = _Page()
    page.feed(html)
    return page.finish()


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace the pages' HTML by ``text_col``, their visible text.

    NULL pages give NULL, and pages that show nothing an empty text. All other
    columns stay; one already named ``text_col`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(page) for page in batch.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], [*batch.schema.names[1:], text_col])

    rows = pages.select(F.col(html_col).alias("__html"), *[c for c in pages.columns if c not in (html_col, text_col)])
    schema = rows.drop("__html").withColumn(text_col, F.lit(None).cast("string")).schema
    return rows.mapInArrow(run, schema)
