"""Visible text of HTML pages, laid out as a browser would.

The source is read once by a tree builder that supplies implied end tags. Text goes to the canvas
of the innermost table cell, or of the page; blocks leave line breaks, list items get markers and
indentation, and a finished table is written with aligned columns. Nothing is rendered
recursively, so nesting may be arbitrarily deep.

Not visible are comments, the head, scripts, styles, templates, noscript, and elements with the
``hidden`` attribute or an inline style that hides them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame

from tessera.llm.common import slices

# A quote opens a value only right after the equals sign; elsewhere it is an ordinary character.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*+)?)*+)>", re.DOTALL)
MAY_HIDE = re.compile(r"hidden|style", re.I)
ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"'][^\s>]*)))?")
DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?")
SPAN = re.compile(r"\b(col|row)span\s*=\s*[\"']?(\d+)", re.I)
LIST_START = re.compile(r"\bstart\s*=\s*[\"']?(-?\d+)", re.I)

RAW = frozenset({"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"})
INVISIBLE = frozenset({"head", "script", "style", "template", "noscript", "title", "iframe", "noembed", "noframes",
                       "datalist", "audio", "video", "canvas", "object"})
VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"})
IN_HEAD = frozenset({"base", "link", "meta", "noscript", "script", "style", "template", "title"})
# Line breaks around block elements; two leave an empty line.
BREAKS = dict.fromkeys(("address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt",
                        "fieldset", "figcaption", "figure", "footer", "form", "header", "legend", "li", "main", "nav",
                        "option", "search", "section", "summary", "tr", "optgroup"), 1)
BREAKS |= dict.fromkeys(("blockquote", "dl", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "ol", "p", "pre", "table", "ul", "menu"), 2)
CLOSES_P = frozenset(BREAKS) - {"body", "caption", "tr", "option", "optgroup", "legend"}
# Start tag -> open elements it ends, and the elements beyond which it does not look.
CELLS, LISTS = frozenset({"td", "th"}), frozenset({"ol", "ul", "menu", "table"})
IMPLIED = {
    "li": (frozenset({"li"}), LISTS), "dt": (frozenset({"dt", "dd"}), frozenset({"dl", "table"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl", "table"})), "option": (frozenset({"option"}), frozenset({"select"})),
    "td": (CELLS, frozenset({"table"})), "th": (CELLS, frozenset({"table"})),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (frozenset({"tbody", "thead", "tfoot", "caption", "tr"}), frozenset({"table"}))),
}
WIDEST_COLUMN = 60


def hiding(tag: str, attributes: str) -> tuple[bool, bool | None]:
    """Whether an element is left out with all it holds, and whether its own text is unseen.

    The latter is None where the element says nothing, so that it follows its parent; a visible child shows
    up inside an unseen parent. As in browsers, the first of repeated attributes counts, and the last of
    repeated declarations unless an earlier one is important. A dialog shows only while it is open.
    """
    if tag in INVISIBLE:
        return True, None
    if tag != "dialog" and not MAY_HIDE.search(attributes):
        return False, None
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    if "hidden" in values or (tag == "dialog" and "open" not in values):
        return True, None
    style: dict[str, tuple[bool, str]] = {}
    for name, value, important in DECLARATION.findall(unescape(values.get("style", "")).lower()):
        if important or not style.get(name, (False,))[0]:
            style[name] = bool(important), value
    unseen = {"hidden": True, "collapse": True, "visible": False, "initial": False}.get(style.get("visibility", (False, ""))[1])
    return style.get("display", (False, ""))[1] == "none", unseen


class Canvas:
    """Text under construction, with pending breaks and white space collapsed."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.indent = ""
        self.mark = ""

    def write(self, text: str, keep_space: bool = False) -> None:
        clean = text if keep_space else " ".join(text.split())
        if not clean:
            self.space = self.space or bool(text)
            return
        if self.breaks or self.mark or not self.parts:
            if self.parts:
                self.parts.append("\n" * max(self.breaks, 1))
            self.parts.append((self.indent[: -len(self.mark)] + self.mark) if self.mark else self.indent)
            self.breaks, self.mark = 0, ""
        elif self.space or (not keep_space and text[0].isspace()):
            self.parts.append(" ")
        self.parts.append(clean.replace("\n", "\n" + self.indent) if keep_space else clean)
        self.space = not keep_space and text[-1].isspace()

    def end_line(self, breaks: int) -> None:
        self.breaks = max(self.breaks, breaks)
        self.space = False

    def text(self) -> str:
        return "".join(self.parts)


class Table:
    """Rows of finished cells: text and the columns and rows each spans."""

    def __init__(self):
        self.rows: list[list[tuple[str, int, int]]] = []

    def lines(self) -> str:
        """The rows with their columns aligned; cells of several lines keep them."""
        grid: list[dict[int, list[str]]] = []
        taken: dict[int, int] = {}  # column -> rows that a cell above still covers
        for row in self.rows:
            cells, column = {}, 0
            covered = {c for c, n in taken.items() if n > 0}
            taken = {c: n - 1 for c, n in taken.items() if n > 1}
            for text, across, down in row:
                while column in covered:
                    column += 1
                cells[column] = text.split("\n")
                if down > 1:
                    taken |= dict.fromkeys(range(column, column + across), down - 1)
                column += across
            grid.append(cells)
        widths: dict[int, int] = {}
        for cells in grid:
            for column, lines in cells.items():
                widths[column] = max(widths.get(column, 0), min(WIDEST_COLUMN, max(map(len, lines))))
        order = sorted(widths)
        out = []
        for cells in grid:
            for n in range(max(map(len, cells.values()), default=0)):
                line = "  ".join((cells[c][n] if c in cells and n < len(cells[c]) else "").ljust(widths[c]) for c in order)
                out.append(line.rstrip())
        return "\n".join(out)


class Page:
    """Tree builder and renderer of one page."""

    def __init__(self):
        self.open: list[tuple[str, bool, bool]] = []  # tag, left out, text around it unseen
        self.hidden = 0
        self.unseen = False
        self.canvases = [Canvas()]
        self.tables: list[Table] = []
        self.spans: list[tuple[int, int]] = []
        self.lists: list[int | None] = []  # next number, or None for bullets
        self.indents: list[str] = []
        self.pre = 0
        self.paragraphs = 0

    def start(self, tag: str, attributes: str) -> None:
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.close_top()
        if self.paragraphs and tag in CLOSES_P:
            self.end("p")
        if tag in IMPLIED:
            ended, limit = IMPLIED[tag]
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in ended:
                    self.close_to(at)
                    break
                if self.open[at][0] in limit:
                    break
        canvas = self.canvases[-1]
        if tag in VOID:
            if not self.hidden:
                if tag == "br":
                    canvas.breaks, canvas.space = canvas.breaks + 1, False
                elif tag == "hr":
                    canvas.end_line(2)
            return
        hides, unseen = hiding(tag, attributes)
        self.open.append((tag, hides, self.unseen))
        if unseen is not None:
            self.unseen = unseen
        self.hidden += hides
        self.paragraphs += tag == "p"
        self.pre += tag == "pre"
        if tag == "table":
            self.tables.append(Table())
        elif tag == "tr" and self.tables:
            if not self.hidden:
                self.tables[-1].rows.append([])
        elif tag in CELLS and self.tables:
            found = {k.lower(): max(1, min(int(v), 1000)) for k, v in SPAN.findall(attributes)}
            self.spans.append((found.get("col", 1), found.get("row", 1)))
            self.canvases.append(Canvas())
        elif tag in ("ol", "ul", "menu"):
            first = LIST_START.search(attributes)
            self.lists.append((int(first[1]) if first else 1) if tag == "ol" else None)
            canvas.end_line(2 if len(self.lists) == 1 else 1)
        elif tag in BREAKS and not self.hidden:
            canvas.end_line(BREAKS[tag])
            if tag == "li":
                self.indents.append(canvas.indent)
                number = self.lists[-1] if self.lists else None
                canvas.mark = "- " if number is None else f"{number}. "
                if number is not None:
                    self.lists[-1] += 1
                canvas.indent += " " * len(canvas.mark)

    def end(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.close_to(at)
                return
            if self.open[at][0] in CELLS and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return  # a cell's content does not end what surrounds its table

    def close_to(self, at: int) -> None:
        while len(self.open) > at:
            self.close_top()

    def close_top(self) -> None:
        tag, hides, self.unseen = self.open.pop()
        visible = not self.hidden
        self.hidden -= hides
        self.paragraphs -= tag == "p"
        self.pre -= tag == "pre"
        if tag in CELLS and self.spans and len(self.canvases) > 1:
            text, span = self.canvases.pop().text(), self.spans.pop()
            if visible:
                if not self.tables[-1].rows:
                    self.tables[-1].rows.append([])
                self.tables[-1].rows[-1].append((text, *span))
        elif tag == "table":
            text = self.tables.pop().lines()
            if text.strip() and visible:
                self.canvases[-1].end_line(2)
                self.canvases[-1].write(text, keep_space=True)
                self.canvases[-1].end_line(2)
        elif tag in ("ol", "ul", "menu"):
            self.lists.pop()
            self.canvases[-1].end_line(1 if self.lists else 2)
        elif visible and tag in BREAKS:
            canvas = self.canvases[-1]
            canvas.end_line(BREAKS[tag])
            if tag == "li" and self.indents:
                canvas.indent, canvas.mark = self.indents.pop(), ""

    def text(self, raw: str) -> None:
        if self.open and self.open[-1][0] == "head" and not raw.isspace():
            self.close_top()
        if not self.hidden and not self.unseen:
            self.canvases[-1].write(unescape(raw) if "&" in raw else raw, bool(self.pre))


def visible_text(html: str | None) -> str:
    """The page's visible text; empty for null and for pages without any."""
    if not html:
        return ""
    page, at, size = Page(), 0, len(html)
    while at < size:
        token = TOKEN.search(html, at) if html.find(">", at) >= 0 else None
        if token is None:
            page.text(html[at:])
            break
        if token.start() > at:
            page.text(html[at : token.start()])
        at = token.end()
        name = token[2]
        if name is None:
            continue
        tag = name.lower()
        if token[1]:
            page.end(tag)
            continue
        page.start(tag, token[3])
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
            stop = end.start() if end else size
            if tag in ("textarea", "xmp"):
                page.text(html[at:stop])
            at = stop
    page.close_to(0)
    return page.canvases[0].text()


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """One row per page: its id and ``text``.

    Null and empty pages and pages without visible text give an empty text. Repeated rows are
    rendered each, other columns are ignored, and an empty table gives no rows.
    """
    id_type = pages.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches, 1000):
            yield pd.DataFrame({"id": batch["id"], "text": [visible_text(h) for h in batch["html"]]})

    return (pages.selectExpr(f"`{id_column}` AS id", f"`{html_column}` AS html")
            .mapInPandas(run, f"id {id_type}, text string").withColumnRenamed("id", id_column))
