"""Visible text of HTML pages as a browser lays it out: block spacing, lists and aligned tables.

A forgiving parser builds the element tree, closing the elements that HTML lets authors leave
open.  The tree is then walked without recursion, so nesting depth does not matter.  Hidden
elements, scripts, styles and the head give no text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField

from tidewater.llm.texts import map_texts
from tidewater.sources.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"head", "title", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "audio", "video", "datalist"}
#: What may stand in a head; any other tag, or text, ends it.
HEAD = {"base", "basefont", "bgsound", "head", "html", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
#: Blank lines that a block keeps above and below it.
SPACING = {
    **dict.fromkeys(["p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "hr"], 1),
    **dict.fromkeys(["address", "article", "aside", "body", "caption", "dd", "details", "div", "dt", "fieldset", "figcaption", "footer", "form", "header", "html", "legend", "li", "main", "nav", "optgroup", "option", "section", "summary", "tr"], 0),
}
#: Open elements that a start tag ends, and the elements beyond which it has no effect.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "table"}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl", "table"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr", "td", "th"}, {"table"}),
    **dict.fromkeys(["tbody", "thead", "tfoot"], ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"})),
    **dict.fromkeys(["option", "optgroup"], ({"option"}, {"select"})),
    "body": ({"head"}, set()),
}
ENDS |= {tag: ({"p"}, {"table", "td", "th", "button"}) for tag in SPACING if tag not in ENDS and tag not in ("html", "caption")}
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")


class Tree(HTMLParser):
    """Elements as ``(tag, attributes, children)``; a child is an element or a string."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = ("html", {}, [])
        self.open = [self.root]
        #: Where the open elements of each tag stand, so that no search walks through them all.
        self.places: dict[str, list[int]] = {}

    def nearest(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element with one of ``tags``; 0 without one."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def close_from(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop()[0]].pop()

    def end_head(self):
        if self.open[-1][0] == "head":
            self.close_from(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD:
            self.end_head()
        closed, border = ENDS.get(tag, ((), ()))
        while (place := self.nearest(closed)) > self.nearest(border):
            self.close_from(place)
            if tag not in ("tr", "tbody", "thead", "tfoot"):
                break
        node = (tag, dict(attrs), [])
        self.open[-1][2].append(node)
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        place = self.nearest([tag])
        if place > (0 if tag == "table" else self.nearest(["table"])):
            self.close_from(place)

    def handle_data(self, data):
        if SPACE.sub("", data):
            self.end_head()
        self.open[-1][2].append(data)


class Flow:
    """Lines of text in the making: white space collapses, and blocks keep their distance."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = 0
        self.indent = ""
        self.marker = ""

    def text(self, data: str) -> None:
        data = SPACE.sub(" ", data)
        if data.startswith(" ") and (not self.line or self.line[-1].endswith(" ")):
            data = data[1:]
        if data:
            self.line.append(data)

    def finish(self) -> None:
        """End the line at hand, if it has text."""
        if line := "".join(self.line).rstrip(" "):
            self.put([line])
        self.line = []

    def put(self, lines: list[str]) -> None:
        if self.lines:
            self.lines += [""] * self.gap
        self.gap = 0
        for line in lines:
            lead = self.indent[: len(self.indent) - len(self.marker)] + self.marker
            self.lines.append((lead + line).rstrip(" ") if line else "")
            self.marker = ""

    def space(self, gap: int) -> None:
        self.finish()
        self.gap = max(self.gap, gap)


def seen(tag: str, attrs: dict) -> bool:
    closed = tag == "dialog" and "open" not in attrs
    return not (closed or tag in UNSEEN or "hidden" in attrs or HIDING.search(attrs.get("style") or ""))


def shown_children(tag: str, attrs: dict, children: list) -> list:
    """All children, or only the summary of closed details."""
    if tag != "details" or "open" in attrs:
        return children
    return [child for child in children if child[0] == "summary"][:1]


def first_number(attrs: dict) -> int:
    start = (attrs.get("start") or "").strip()
    return int(start) if re.fullmatch("-?[0-9]{1,9}", start) else 1


def aligned(rows: list[list[str]]) -> list[str]:
    """Table rows as lines whose cells start in the same columns; a cell with several lines takes several."""
    cells = [[cell.split("\n") for cell in row] for row in rows]
    widths: list[int] = []
    for row in cells:
        for i, cell in enumerate(row):
            if i == len(widths):
                widths.append(0)
            widths[i] = max(widths[i], *map(len, cell))
    lines = []
    for row in cells:
        for k in range(max(map(len, row), default=0)):
            lines.append("  ".join((cell[k] if k < len(cell) else "").ljust(w) for cell, w in zip(row, widths)).rstrip(" "))
    return lines


def visible_text(html: str) -> str:
    """All visible text of a page; an empty or text-free page gives an empty string."""
    tree = Tree()
    tree.feed(html)
    tree.close()
    flow, flows, tables, lists, indents, verbatim = Flow(), [], [], [], [], 0
    todo: list[tuple] = [(tree.root, False)]
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            if verbatim:
                first, *rest = node.split("\n")
                flow.line.append(first)
                for line in rest:
                    flow.put(["".join(flow.line)])
                    flow.line = [line]
            else:
                flow.text(node)
            continue
        tag, attrs, children = node
        if not leaving:
            if not seen(tag, attrs):
                continue
            if tag == "br":
                flow.put(["".join(flow.line).rstrip(" ")])
                flow.line = []
                continue
            if tag in SPACING and not (tag in ("ul", "ol") and lists):
                flow.space(SPACING[tag])
            elif tag in SPACING:
                flow.finish()
            if tag in ("ul", "ol"):
                lists.append([tag, first_number(attrs) - 1])
            elif tag in ("li", "blockquote", "dd"):
                marker = ""
                if tag == "li":
                    lists[-1:] = [[lists[-1][0], lists[-1][1] + 1]] if lists else []
                    marker = f"{lists[-1][1]}. " if lists and lists[-1][0] == "ol" else "- "
                indents.append(flow.indent)
                flow.indent += " " * len(marker or "  ")
                flow.marker = marker
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                flows.append(flow)
                flow = Flow()
            elif tag in ("pre", "textarea"):
                verbatim += 1
            todo.append((node, True))
            todo.extend((child, False) for child in reversed(shown_children(*node)))
            continue
        if tag in ("td", "th") and tables:
            flow.finish()
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append("\n".join(flow.lines))
            flow = flows.pop()
        elif tag == "table":
            if lines := [line for line in aligned(tables.pop()) if line]:
                flow.space(SPACING[tag])
                flow.put(lines)
        elif tag in ("pre", "textarea"):
            verbatim -= 1
        if tag in SPACING:
            flow.space(0 if tag in ("ul", "ol") and len(lists) > 1 else SPACING[tag])
        if tag in ("ul", "ol"):
            lists.pop()
        elif tag in ("li", "blockquote", "dd"):
            flow.indent, flow.marker = indents.pop(), ""
    flow.finish()
    return "\n".join(flow.lines).strip("\n")


def extract_text(pages: DataFrame, carry: list[str], html: str = "html") -> DataFrame:
    """``row`` (the ``carry`` columns) and ``text``, the visible text of each page; a null page gives an empty text."""

    def texts(values: pa.Array) -> list[pa.Array]:
        return [pa.array([visible_text(v) for v in values.to_pylist()], pa.string())]

    return map_texts(pages, html, [StructField("text", StringType())], texts, carry)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(read_table(spark, folder, "pages"), ["page_id", "url"]).select("row.page_id", "row.url", "text")
