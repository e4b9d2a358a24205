"""Render HTML pages as plain text that keeps the layout.

Pages are read tag by tag into a tree, with the end tags that HTML lets authors leave out. The
tree is then rendered: hidden elements vanish, blocks stand on lines of their own, list items get
their mark and indent, and the cells of a table are padded to columns. A table that arranges a page
rather than data is rendered as the blocks in its cells.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import arrays
from starmart.sources.tables import table_path

TOKEN = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>|[^<]++|<""", re.S)
HIDDEN_STYLE = re.compile(r"(?:^|;)\s*display\s*:\s*none\b")
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(\w+)")
ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*=\s*+("[^"]*+"|'[^']*+'|[^\s"']++))?""")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript iframe object audio video datalist canvas title".split())
# Drawings and formulas follow the rules of XML: "/>" ends an element. Some of their elements are never drawn.
FOREIGN = ("svg", "math")
UNDRAWN = frozenset("annotation annotation-xml clippath defs desc marker mask metadata pattern symbol".split())
UNQUOTED_SLASH = re.compile(r"""=\s*[^\s"'=]*/\Z""")  # belongs to the value
RAW = frozenset("script style textarea title".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section summary table td th tr ul caption".split()
)
OWN_LINE = BLOCKS | {"option", "text"}  # choices of a list, labels in a drawing
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
# A start tag ends the open element named first, unless an element of the second set stands between.
CELLS = ("td", "th")
ROW_GROUPS = ("tbody", "thead", "tfoot")
IMPLIED = {
    "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "tr": (("tr",), ("table",)),
    "td": (CELLS, ("table", "tr")), "th": (CELLS, ("table", "tr")), "tbody": (ROW_GROUPS, ("table",)), "thead": (ROW_GROUPS, ("table",)), "tfoot": (ROW_GROUPS, ("table",)),
    "body": (("head",), ()),
}
HEAD = frozenset("title style script meta link base template noscript".split())
# Columns are padded up to this width; a longer cell pushes the rest of its row aside.
MAX_WIDTH = 60
MAX_SPAN = 1000


@dataclass(slots=True)
class Node:
    """An element with its children: other elements and pieces of text."""

    name: str
    hidden: bool = False
    silent: bool | None = None  # its own text is not seen, that of children may be; None: as around it
    span: int = 1
    rows: int = 1
    number: int | None = None  # of a list's first item, or of an item
    children: list = field(default_factory=list)


def _attributes(text: str) -> dict[str, str]:
    return {name: value.strip("\"'") for name, value in ATTRIBUTE.findall(text.lower())}


def _element(name: str, text: str) -> Node:
    """An element with what its attributes say on its looks."""
    node = Node(name, name in UNSEEN)
    if text and name not in UNSEEN:
        given = _attributes(text)
        style = given.get("style", "")
        node.hidden = "hidden" in given or bool(HIDDEN_STYLE.search(style))
        if said := VISIBILITY.findall(style):
            node.silent = said[-1] in ("hidden", "collapse")
        if name in CELLS:
            node.span, node.rows = (min(max(int(given[x][:5]), 1), MAX_SPAN) if given.get(x, "").isdecimal() else 1 for x in ("colspan", "rowspan"))
        if re.fullmatch(r"-?\d{1,9}", number := given.get({"ol": "start", "li": "value"}.get(name), "")):
            node.number = int(number)
    return node


def parse(page: str) -> Node:
    """The tree of a page; whatever is left open ends with the page."""
    root = Node("")
    stack = [root]
    opened: Counter[str] = Counter()
    position = 0

    def start(node: Node, stays: bool = True) -> None:
        if node.silent is None:
            node.silent = stack[-1].silent
        stack[-1].children.append(node)
        if stays:
            stack.append(node)
            opened[node.name] += 1

    def close(names: tuple[str, ...], barriers: tuple[str, ...]) -> None:
        if not any(opened[name] for name in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].name in names:
                opened.subtract(node.name for node in stack[i:])
                del stack[i:]
                return
            if stack[i].name in barriers:
                return

    while position < len(page):
        token = TOKEN.match(page, position)
        position = token.end()
        name = (token[2] or "").lower()
        if not name:
            if page[token.start()] != "<" or token[0] == "<":
                stack[-1].children.append(html.unescape(token[0]))
        elif token[1]:
            if name == "table":
                close((name,), ())
            else:
                close((name,), ("table",) if name in (*CELLS, *ROW_GROUPS, "tr") else (*CELLS, "table"))
        elif name == "form" and stack[-1].name in ("table", "tr", *ROW_GROUPS):
            continue  # a form between the parts of a table does not part them
        else:
            if name in BLOCKS:
                close(("p",), (*CELLS, "li", "div", "table"))
            if name in IMPLIED:
                close(*IMPLIED[name])
            elif name not in HEAD:
                close(("head",), ("body",))
            if name in CELLS and stack[-1].name in ("table", *ROW_GROUPS):
                start(Node("tr"))
            node = _element(name, token[3])
            foreign = name in FOREIGN or opened["svg"] + opened["math"] > opened["foreignobject"]
            node.hidden |= foreign and name in UNDRAWN
            ended = foreign and token[3].endswith("/") and not UNQUOTED_SLASH.search(token[3])
            start(node, name not in VOID and not ended)
            if name in RAW and not ended:
                end = re.compile(rf"</{name}", re.I).search(page, position)
                stop = end.start() if end else len(page)
                node.children.append(html.unescape(page[position:stop]))
                position = stop
    return root


class _Lines:
    """Text under construction: finished lines, and the line being written."""

    def __init__(self):
        self.lines: list[str] = []
        self.line, self.indent, self.mark = "", 0, ""

    def write(self, text: str, keep: bool) -> None:
        if keep:
            first, *rest = text.split("\n")
            self.line += first
            for more in rest:
                self.end()
                self.line = more
            return
        words = " ".join(text.split())
        if text[:1].isspace() and self.line and not self.line.endswith(" "):
            self.line += " "
        self.line += words
        if words and text[-1:].isspace():
            self.line += " "

    def end(self) -> None:
        if self.line.strip():
            self.lines.append((" " * max(0, self.indent - len(self.mark)) + self.mark + self.line).rstrip())
            self.mark = ""
        self.line = ""

    def gap(self) -> None:
        if self.lines and self.lines[-1]:
            self.lines.append("")


def _arranges_page(table: Node) -> bool:
    """Some cell holds a table, or several paragraphs, lists or headings."""
    steps = [(child, 0) for child in table.children]
    found: Counter[int] = Counter()
    while steps:
        node, cell = steps.pop()
        if isinstance(node, str) or node.hidden:
            continue
        if node.name in CELLS:
            cell = id(node)
        elif cell and node.name in SPACED:
            found[cell] += 1
            if node.name == "table" or found[cell] > 1:
                return True
        steps += [(child, cell) for child in reversed(node.children)]
    return False


def _rows(table: Node) -> tuple[list[list[Node]], list]:
    """The cells of each row, and whatever stands outside of cells."""
    rows, loose = [], []
    steps = table.children[::-1]
    while steps:
        node = steps.pop()
        if isinstance(node, str) or node.name not in ("tr", *ROW_GROUPS):
            loose.append(node)
        elif node.hidden:
            continue
        elif node.name == "tr":
            cells = [isinstance(child, Node) and child.name in CELLS for child in node.children]
            rows.append([child for child, cell in zip(node.children, cells) if cell and not child.hidden])
            loose += [child for child, cell in zip(node.children, cells) if not cell]
        else:
            steps += reversed(node.children)
    return rows, loose


def _write_rows(rows: list[list[Node]], out: _Lines) -> None:
    """Rows as lines, cells padded to the width of their columns."""
    out.end()
    texts: list[list[tuple[str, int]]] = []
    taken: Counter[int] = Counter()  # rows that a cell from above still fills, by column
    for row in rows:
        cells, column = [], 0
        for cell in row:
            while taken[column] > 0:
                cells.append(("", 1))
                column += 1
            cells.append((" ".join(render(cell).split()), cell.span))
            for i in range(column, column + cell.span) if cell.rows > 1 else ():
                taken[i] = cell.rows
            column += cell.span
        taken = Counter({i: n - 1 for i, n in taken.items() if n > 1})
        texts.append(cells)
    widths: Counter[int] = Counter()
    for row in texts:
        column = 0
        for text, span in row:
            if span == 1:
                widths[column] = max(widths[column], min(len(text), MAX_WIDTH))
            column += span
    for row in texts:
        line, column = [], 0
        for text, span in row:
            line.append(text.ljust(sum(widths[i] + 2 for i in range(column, column + span) if i in widths) - 2))
            column += span
        out.write("  ".join(line), True)
        out.end()


def render(root: Node) -> str:
    """The visible text of a tree. Works off a list of steps, so deep nesting does no harm."""
    out = _Lines()
    steps: list = [(child, 0, "", False) for child in reversed(root.children) if not (root.silent and isinstance(child, str))]
    while steps:
        node, number, parent, keep = steps.pop()
        if callable(node):
            node()
        elif isinstance(node, str):
            out.write(node, keep)
        elif node.hidden:
            continue
        elif node.name == "br":
            out.end()
        else:
            block = node.name in OWN_LINE
            if block:
                out.end()
            if node.name in SPACED and parent != "li":
                out.gap()
                steps.append((lambda: (out.end(), out.gap()), 0, "", False))
            elif block:
                steps.append((out.end, 0, "", False))
            if node.name == "table" and not _arranges_page(node):
                rows, loose = _rows(node)
                steps.append((lambda rows=rows: _write_rows(rows, out), 0, "", False))
                steps += [(child, 0, "table", keep) for child in reversed(loose)]
                continue
            if node.name in ("ul", "ol"):
                out.indent += 2 + (node.name == "ol")
                steps.append((lambda less=2 + (node.name == "ol"): setattr(out, "indent", out.indent - less), 0, "", False))
            elif node.name == "li":
                out.mark = f"{number}. " if parent == "ol" else "- "
                steps.append((lambda: (out.end(), setattr(out, "mark", "")), 0, "", False))
            count, children = 0 if node.number is None else node.number - 1, []
            for child in node.children:
                if isinstance(child, Node) and child.name == "li":
                    count = count + 1 if child.number is None else child.number
                elif node.silent and isinstance(child, str):
                    continue
                children.append((child, count, node.name, keep or node.name == "pre"))
            steps += reversed(children)
    out.end()
    return "\n".join(out.lines).strip("\n")


def extract(pages: DataFrame, source: str = "html", text: str = "text") -> DataFrame:
    """Pages with their visible text in a column ``text``, which replaces one of that name.

    Each row is rendered by itself. Null gives null, an empty page or one without visible text an
    empty string. Other columns pass through.
    """
    pages = pages.withColumn(text, F.col(source))

    def render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches, text):
            i = batch.schema.get_field_index(text)
            values = [None if page is None else render(parse(page)) for page in batch.column(i).to_pylist()]
            yield batch.set_column(i, text, pa.array(values, batch.column(i).type))

    return pages.mapInArrow(render_all, pages.schema)


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every web page."""
    return extract(spark.read.parquet(table_path(root, "pages"))).select("page_id", "url", "text")
