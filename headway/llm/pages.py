"""Renders the visible text of web pages with its layout: blocks, lists and aligned tables.

A tree builder adds the tags that HTML lets authors leave out. Rendering skips
what a browser would not show and keeps everything else.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|[^<]+|<""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none\s*(?:!|;|$)", re.I)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)\s*(?:!|;|$)", re.I)
SPAN = re.compile(r"""\b(col|row)span\s*=\s*["']?(\d{1,4})""", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head script style template noscript title iframe object canvas svg datalist".split())
RAW = set("script style title textarea noscript iframe".split())
#: Blocks with an empty line around them, and blocks that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr fieldset".split())
BLOCKS = SPACED | set("""address article aside body center dd details dialog div dt figcaption footer form header
    html legend li main menu nav section summary caption tr option""".split())
#: An opening tag closes these elements if they are open, looking no further out than the given ancestors.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "option": ({"option"}, {"select", "datalist"}),
    "thead": ({"caption"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}), "body": ({"head"}, set()),
}
#: What a head can hold. Anything else, text included, ends it.
IN_HEAD = set("head base basefont bgsound link meta noframes noscript script style template title".split())
SECTIONS, CELLS = {"thead", "tbody", "tfoot"}, {"td", "th"}
#: Parts of a table and what they can stand in; elements left open in between end there.
TABLE_PARTS = (dict.fromkeys(SECTIONS | {"caption", "colgroup"}, {"table"}) | {"tr": SECTIONS | {"table"}}
               | dict.fromkeys(CELLS, SECTIONS | {"table", "tr"}))
#: Deeper elements become siblings, as in browsers.
MAX_DEPTH = 200
#: Characters up to which a table cell widens its column. Longer cells only push the rest of their own row.
WIDE_CELL = 40
#: Cells further right are shown as well, but push no cell of a later row aside.
MAX_COLUMNS = 1000


class Element:
    """``hidden`` elements are left out with all they hold. Of one that is not ``visible``, visible parts still show."""

    __slots__ = ("tag", "attributes", "children", "hidden", "visible")

    def __init__(self, tag: str, attributes: str = "", visible: bool = True):
        self.tag, self.attributes, self.children = tag, attributes, []
        self.hidden, self.visible = tag in UNSEEN, visible
        for name, *values in ATTRIBUTE.findall(attributes):
            name = name.lower()
            if name == "hidden":
                self.hidden = True
            elif name == "style":
                style = html.unescape("".join(values))
                self.hidden |= bool(NOT_DISPLAYED.search(style))
                for value in VISIBILITY.findall(style):
                    self.visible = value.lower() == "visible"


def build_tree(source: str) -> Element:
    """The element tree of a page, however incomplete its markup."""
    root = Element("#root")
    open_elements, at = [root], 0

    def close(tags: set[str], limit: set[str]) -> None:
        for depth in range(len(open_elements) - 1, 0, -1):
            if open_elements[depth].tag in tags:
                del open_elements[depth:]
                return
            if open_elements[depth].tag in limit:
                return

    def open_table_part(tag: str) -> None:
        """Goes back to where a part of the innermost table belongs, and adds the row that a loose cell lacks."""
        for depth in range(len(open_elements) - 1, 0, -1):
            if open_elements[depth].tag in TABLE_PARTS[tag]:
                del open_elements[depth + 1:]
                if tag in CELLS and open_elements[depth].tag != "tr" and len(open_elements) < MAX_DEPTH:
                    row = Element("tr", visible=open_elements[depth].visible)
                    open_elements[depth].children.append(row)
                    open_elements.append(row)
                return

    while at < len(source):
        token = TOKEN.match(source, at)
        at, tag = token.end(), token[2]
        if not tag:
            if source[token.start()] != "<" or token.end() - token.start() == 1:
                if open_elements[-1].tag == "head" and not token[0].isspace():
                    open_elements.pop()
                open_elements[-1].children.append(html.unescape(token[0]))
            continue
        tag = tag.lower()
        if token[1]:
            close({tag}, {"table", "td", "th"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else set())
            continue
        if open_elements[-1].tag == "head" and tag not in IN_HEAD:
            open_elements.pop()
        closed, limit = IMPLIED_END.get(tag, (set(), set()))
        if closed:
            close(closed, limit)
        if tag in BLOCKS:
            close({"p"}, {"td", "th", "li", "div", "section", "article", "blockquote", "table", "body"})
        if tag in TABLE_PARTS:
            open_table_part(tag)
        element = Element(tag, token[3], open_elements[-1].visible)
        open_elements[-1].children.append(element)
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(source, at)
            element.children.append(html.unescape(source[at:end.start() if end else len(source)]))
            at = end.end() if end else len(source)
        elif tag not in VOID and len(open_elements) < MAX_DEPTH:
            open_elements.append(element)
    return root


class Page:
    """Collects text: white space shrinks to one space, and breaks between blocks to the widest one asked for."""

    def __init__(self):
        self.parts, self.breaks, self.space, self.indent = [], 0, False, ""

    def write(self, text: str, keep_spaces: bool = False) -> None:
        if keep_spaces:
            text = text.replace("\n", "\n" + self.indent)
        else:
            shrunk = " ".join(text.split())
            self.space |= text[:1].isspace()
            if not shrunk:
                return
            text, ends_open = shrunk, text[-1].isspace()
        if self.breaks:
            self.parts.append("\n" * self.breaks * bool(self.parts) + self.indent)
        elif self.space and self.parts:
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.space = 0, not keep_spaces and ends_open

    def separate(self, lines: int) -> None:
        self.breaks = max(self.breaks, lines)


def _table_rows(element: Element) -> list[Element]:
    rows = []
    for child in element.children:
        if isinstance(child, Element) and not child.hidden:
            rows += [child] if child.tag == "tr" else _table_rows(child) if child.tag in SECTIONS else []
    return rows


def _outside_cells(part: Element) -> Element:
    """What stands in a table, or a part of it, but in no cell. Browsers show it before the table."""
    loose = Element("div", visible=part.visible)
    for child in part.children:
        if isinstance(child, str) or child.tag not in (CELLS if part.tag == "tr" else SECTIONS | {"tr"}):
            loose.children.append(child)
        elif child.tag not in CELLS and not child.hidden:
            loose.children.append(_outside_cells(child))
    return loose


def _placed_cells(table: Element) -> list[dict[int, str]]:
    """Per row the text of each cell by the number of its first column, with room left for cells that span."""
    rows, taken = [], {}
    for row in _table_rows(table):
        cells, column = {}, 0
        for cell in row.children:
            if isinstance(cell, Element) and cell.tag in CELLS and not cell.hidden:
                while taken.get(column, 0) > len(rows):
                    column += 1
                span = {name.lower(): int(number) for name, number in SPAN.findall(cell.attributes)}
                cells[column] = render(cell)
                width = min(max(span.get("col", 1), 1), 100)
                if span.get("row", 1) != 1:
                    until = len(rows) + span["row"] if span["row"] else float("inf")
                    taken.update(dict.fromkeys(range(column, min(column + width, MAX_COLUMNS)), until))
                column += width
        rows.append(cells)
    return rows


def _render_table(table: Element, page: Page) -> None:
    """Writes rows as lines with aligned columns. Rows with a cell of several lines come cell by cell instead.

    Padding stays in proportion to the number of cells; a table in which wide spans would need more is not aligned.
    """
    rows = _placed_cells(table)
    widths = dict.fromkeys(sorted({column for cells in rows for column in cells}), 0)
    for cells in rows:
        for column, text in cells.items():
            if len(text) <= WIDE_CELL and "\n" not in text:
                widths[column] = max(widths[column], len(text))
    aligned = len(rows) * sum(width + 2 for width in widths.values()) <= (WIDE_CELL + 2) * sum(map(len, rows))
    for cells in rows:
        if any("\n" in text for text in cells.values()):
            for text in filter(None, cells.values()):
                page.separate(2 if "\n\n" in text else 1)
                page.write(text, keep_spaces=True)
                page.separate(2 if "\n\n" in text else 1)
            continue
        columns = widths if aligned else cells
        line = "  ".join(cells.get(column, "").ljust(widths[column] if aligned else 0) for column in columns).rstrip()
        if line:
            page.separate(1)
            page.write(line, keep_spaces=True)
            page.separate(1)


def _render_into(element: Element, page: Page, keep_spaces: bool = False) -> None:
    number = 0
    for child in element.children:
        if isinstance(child, str):
            if child and element.visible:
                page.write(child, keep_spaces)
            continue
        if child.hidden:
            continue
        tag = child.tag
        if tag == "br":
            page.breaks += 1
            continue
        if tag in BLOCKS:
            page.separate(2 if tag in SPACED and element.tag != "li" else 1)
        indent = page.indent
        if tag == "li":
            number += 1
            if child.visible:
                page.write(f"{number}." if element.tag == "ol" else "-")
                page.space = True
            page.indent = indent + "  "
        if tag == "table":
            _render_into(_outside_cells(child), page)
            _render_table(child, page)
        else:
            if tag in CELLS:
                page.space = True
            _render_into(child, page, keep_spaces or tag in ("pre", "textarea"))
        page.indent = indent
        if tag in BLOCKS:
            page.separate(2 if tag in SPACED and element.tag != "li" else 1)


def render(element: Element) -> str:
    page = Page()
    _render_into(element, page)
    return "".join(page.parts)


def visible_text(source: Column) -> Column:
    """The visible text of each page with its layout; empty for pages without any, null for null."""
    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([None if page is None else render(build_tree(page)) for page in pages.to_pylist()], pa.string())

    return text(source)
