"""Visible text of web pages, laid out as a reader sees it.

Markup is built into a tree with the end tags that HTML lets authors leave
out. Rendering walks the tree, leaves out what a browser does not show, and
keeps the layout: blank lines between blocks, markers and indents of lists,
preformatted text, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.llm.frames import add_columns, read

# Elements by role in HTML's content model.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style template noscript title meta link object iframe canvas audio video datalist "
             "desc metadata defs symbol clippath mask annotation annotation-xml".split())
BLOCKS = set("html body address article aside blockquote center dd details dialog dir div dl dt fieldset "
             "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
             "search section summary table tr ul".split())
#: Parts of menus and drawings that are not blocks of the page, but stand apart from each other.
APART = set("option optgroup text".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
# Start tags that end an open element, up to the given container.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select", "datalist"}),
    **{t: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"})
       for t in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, {"html"}),
}
SECTIONS = {"thead", "tbody", "tfoot"}
# Parts of a table and what may be open between them and the table. Anything else that is not in
# a cell or caption moves before the table.
PARTS = {"td": SECTIONS | {"tr"}, "th": SECTIONS | {"tr"}, "tr": SECTIONS,
         **{t: set() for t in ("caption", "colgroup", "col", *SECTIONS)}}
FRAME = SECTIONS | {"table", "tr", "colgroup"}
_SPACE = re.compile(r"[ \t\n\r\f]+")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.children = tag, attrs, []


class TreeBuilder(HTMLParser):
    """A tree of elements and strings; every tag that may be left out is implied."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]

    def end(self, tags: set[str], within: set[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in within:
                return
            if self.open[k].tag in tags:
                del self.open[k:]
                if not self.open:
                    self.open = [self.root]
                return self.end(tags, within)

    def table(self) -> int:
        """The place of the innermost open table; 0 without one."""
        return next((k for k in range(len(self.open) - 1, 0, -1) if self.open[k].tag == "table"), 0)

    def enter(self, tag: str, table: int) -> None:
        """Close what is open in a table, down to where its part ``tag`` belongs."""
        at = table
        while at + 1 < len(self.open) and self.open[at + 1].tag in PARTS[tag]:
            at += 1
        del self.open[at + 1:]
        if tag in ("td", "th") and self.open[-1].tag != "tr":
            self.handle_starttag("tr", [])

    def add(self, node: Element | str) -> None:
        """Add a node where it is shown: before the table if it stands between the table's cells."""
        parent = self.open[-1]
        if parent.tag in FRAME and (node.strip() if isinstance(node, str) else node.tag not in PARTS):
            if table := self.table():
                self.open[table - 1].children.insert(-1, node)
                return
        parent.children.append(node)

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag in PARTS and (table := self.table()):
            self.enter(tag, table)
        elif tag in ENDS:
            self.end(*ENDS[tag])
        elif tag in BLOCKS:
            self.end({"p", "head"}, {"td", "th", "li", "div", "table", "button"})
        if self.open[-1].tag in FRAME and tag in ("form", "table") and (table := self.table()):
            if tag == "form":
                return
            del self.open[table:]
        element = Element(tag, dict(attrs))
        self.add(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        # Only drawings and formulas have elements that end in their start tag.
        if self.open[-1].tag == tag and any(e.tag in ("svg", "math") for e in self.open):
            self.open.pop()

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag(tag, [])
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return
            if self.open[k].tag in ("table", "td", "th") and tag not in BLOCKS | {"tr", "tbody", "thead", "tfoot"}:
                return

    def handle_data(self, data):
        self.add(data)


def hidden(element: Element) -> bool:
    attrs = element.attrs
    return (element.tag in HIDDEN or "hidden" in attrs or attrs.get("aria-hidden") == "true"
            or element.tag == "input" or element.tag == "dialog" and "open" not in attrs
            or bool(_UNSEEN.search(attrs.get("style") or "")))


class Page:
    """Lines under construction: text flows on until a block ends it."""

    def __init__(self):
        self.lines: list[str] = []
        self.line = ""
        self.gap = 0

    def flow(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if not self.line or self.line.endswith(" "):
            text = text.lstrip(" ")
        if text:
            if not self.line and self.lines:
                self.lines += [""] * self.gap
            self.gap = 0
            self.line += text

    def end_line(self, gap: int = 0, always: bool = False) -> None:
        if self.line.strip() or always:
            self.lines.append(self.line.rstrip())
        self.line = ""
        self.gap = max(self.gap, gap)

    def add(self, lines: list[str]) -> None:
        self.end_line()
        if lines:
            if self.lines:
                self.lines += [""] * self.gap
            self.gap = 0
            self.lines += lines


#: Lists and tables nested deeper than this are laid out as plain blocks.
MAX_DEPTH = 40


def span(cell: Element, name: str, most: int) -> int:
    """How many columns or rows a cell takes up."""
    value = cell.attrs.get(name) or ""
    return min(max(int(value[:9]), 1), most) if value.isascii() and value.isdigit() else 1


def table_lines(table: Element, depth: int) -> list[str]:
    """Rows of a table with their cells padded to the width of the columns.

    A cell that spans columns or rows stands in the first of them. Columns in
    which no cell starts are left out.
    """
    rows, captions, stack = [], [], list(reversed(table.children))
    busy: dict[int, int] = {}  # the last row that a cell from above takes up, by column
    while stack:
        child = stack.pop()
        if isinstance(child, str) or hidden(child):
            continue
        if child.tag == "tr":
            row, at = {}, 0
            for cell in child.children:
                if isinstance(cell, str) or cell.tag not in ("td", "th") or hidden(cell):
                    continue
                while busy.get(at, -1) >= len(rows):
                    at += 1
                row[at] = " ".join(layout(cell, depth)).strip()
                wide, high = span(cell, "colspan", 1000), span(cell, "rowspan", 65534)
                if high > 1:
                    busy.update(dict.fromkeys(range(at, at + wide), len(rows) + high - 1))
                at += wide
            rows.append(row)
        elif child.tag == "caption":
            captions += layout(child, depth)
        else:
            stack.extend(reversed(child.children))
    widths: dict[int, int] = {}
    for row in rows:
        for k, text in row.items():
            widths[k] = max(widths.get(k, 0), len(text))
    columns = sorted(widths)
    return captions + [line for row in rows if row and (line := " | ".join(
        row.get(k, "").ljust(widths[k]) for k in columns[:bisect_right(columns, max(row))]).rstrip())]


def layout(element: Element, depth: int = 0) -> list[str]:
    """The visible lines of an element; only lists and tables within it are laid out on their own."""
    page = Page()
    number = int(s) if (s := element.attrs.get("start") or "").isdigit() else 1
    stack: list = list(reversed(element.children))
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            page.flow(node)
        elif isinstance(node, tuple):
            page.end_line(node[0])
        elif hidden(node):
            continue
        elif node.tag == "br":
            page.end_line(always=True)
        elif node.tag == "hr":
            page.end_line(1)
        elif node.tag == "img":
            page.flow(node.attrs.get("alt") or "")
        elif node.tag == "table" and depth < MAX_DEPTH:
            page.end_line(1)
            page.add(table_lines(node, depth + 1))
            page.gap = 1
        elif node.tag in ("pre", "textarea"):
            gap = int(node.tag in SPACED)
            page.end_line(gap)
            page.add(text_of(node).strip("\n").split("\n"))
            page.gap = gap
        elif node.tag == "li" and depth < MAX_DEPTH:
            mark = "- "
            if element.tag == "ol":
                mark, number = f"{number}. ", number + 1
            lines = layout(node, depth + 1)
            page.add([mark + lines[0]] + [" " * len(mark) + x if x else x for x in lines[1:]] if lines else [])
        elif node.tag in ("ul", "ol", "menu", "dir") and depth < MAX_DEPTH:
            gap = 0 if element.tag == "li" else 1
            page.end_line(gap)
            page.add(layout(node, depth + 1))
            page.gap = gap
        elif node.tag in BLOCKS | APART:
            gap = int(node.tag in SPACED)
            page.end_line(gap)
            stack.append((gap,))
            stack.extend(reversed(node.children))
            if node.tag == "optgroup":
                stack += [(0,), node.attrs.get("label") or ""]
        else:
            stack.extend(reversed(node.children))
    page.end_line()
    return page.lines


def text_of(element: Element) -> str:
    parts, stack = [], [element]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node.tag == "br":
            parts.append("\n")
        elif not hidden(node):
            stack.extend(reversed(node.children))
    return "".join(parts)


def visible_text(html: str | None) -> str | None:
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(layout(builder.root)).strip("\n")


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the visible text, and ``n_chars``, its length.

    Null stays null with length 0; a page without visible text gives an empty
    text. Broken markup is read as far as a browser would. Clashing columns are
    replaced, except for ``html`` itself.
    """
    def run(values):
        texts = [visible_text(v) for v in values]
        return texts, [len(t or "") for t in texts]

    return add_columns(pages, html, "text string, n_chars long", lambda: run)


def extract_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
