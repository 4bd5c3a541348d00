"""The visible text of web pages, laid out much as a browser shows it.

Tags build a tree: end tags that authors leave out are implied, as after `p`
or `li`, and stray ones are ignored. Scripts, styles, the head and elements
that are hidden drop out. The rest is rendered: blocks on lines of their own,
paragraphs and headings with an empty line around them, list items with
bullets or numbers, table rows with aligned cells, `pre` as written.

Each page is read once from start to end, and neither reading nor rendering
recurses, so the time grows with the page's length however it is nested.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, start tag, end tag or declaration. A tag ends at the first `>` outside quoted values;
#: a quote that never closes doesn't count, and a tag without `>` takes the rest of the page.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)?+)*+)(?:>|\Z)"
    r"|</([a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]*)))?")
MAY_HIDE = re.compile(r"(?i)hidden|style")
HIDING_STYLE = re.compile(r"(?i)(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b")
UNSEEN = {"script", "style", "head", "template", "noscript", "svg", "math", "iframe", "object", "select", "datalist", "audio", "video", "canvas", "title"}
RAW = {"script", "style", "textarea", "title"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "nav", "header", "footer", "main", "aside", "address", "form", "fieldset", "li", "dt", "dd", "tr", "caption", "figcaption", "details", "summary", "hr"}
IN_HEAD = {"title", "meta", "link", "base", "basefont", "bgsound", "style", "script", "noscript", "template", "html", "head"}
ROWS = {"table", "thead", "tbody", "tfoot", "tr"}  # hold no content of their own
CELLS = {"td", "th", "caption"}
TABLE_PARTS = ROWS | CELLS | {"colgroup", "col"}
CELL_WIDTH = 80  # a row with a longer cell gives each cell lines of its own
TABLE_WIDTH = 400  # cells of wider tables follow each other unaligned
TABLE_DEPTH = 8  # cells of tables inside so many others are plain blocks
MARGIN = 60  # lists within lists are indented no further
#: a start tag ends these open elements, unless one of the second set lies between
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": (CELLS, {"tr", "table"}),
    "th": (CELLS, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", *CELLS}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", *CELLS}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", *CELLS}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
SCOPE = {"table", "td", "th", "li", "div", "section", "article", "body", "html", "button", "blockquote", "dd"}


def hidden(tag: str, attributes: str) -> bool:
    """Whether an element's own attributes keep it off the page."""
    if not MAY_HIDE.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), html.unescape("".join(value)))
    return "hidden" in values or bool(HIDING_STYLE.search(values.get("style", ""))) or (tag == "input" and values.get("type", "").lower() == "hidden")


class Node:
    """An element; children are elements and strings."""

    __slots__ = ("tag", "seen", "spans", "children")

    def __init__(self, tag: str, seen: bool = True, spans: tuple[int, int] = (1, 1)) -> None:
        self.tag, self.seen, self.spans = tag, seen, spans
        self.children: list[Node | str] = []


def spans(attributes: str) -> tuple[int, int]:
    """How many columns and rows a cell takes, within the limits of HTML."""
    found = {name.lower(): "".join(value) for name, *value in reversed(ATTRIBUTE.findall(attributes))}
    columns, rows = (re.match(r"\s*([0-9]{1,6})", found.get(name, "")) for name in ("colspan", "rowspan"))
    # no columns count as one; no rows mean all that follow
    return min(int(columns[1]) or 1, 1000) if columns else 1, min(int(rows[1]) or 65534, 65534) if rows else 1


class OpenElements:
    """The elements that are open, outermost first; finding one takes as long in deep pages as in flat ones."""

    def __init__(self, root: Node) -> None:
        self.nodes = [root]
        self.places: dict[str, list[int]] = defaultdict(list)  # of each tag but the root's

    def push(self, node: Node) -> None:
        self.places[node.tag].append(len(self.nodes))
        self.nodes.append(node)

    def cut(self, size: int) -> None:
        """Closes all but the `size` outermost."""
        while len(self.nodes) > size:
            self.places[self.nodes.pop().tag].pop()

    def innermost(self, tags: Iterable[str]) -> int:
        """The place of the innermost element of `tags`; 0 for none."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def end(self, tags: set[str], within: set[str]) -> None:
        """Closes the outermost element of `tags` that lies inside `within`."""
        border = self.innermost(within)
        inside = [places[i] for t in tags if (places := self.places.get(t)) and (i := bisect_right(places, border)) < len(places)]
        if inside:
            self.cut(min(inside))


def parse(page: str) -> Node:
    """The tree of a page; any text gives one."""
    root = Node("html")
    opened = OpenElements(root)
    nodes = opened.nodes

    def add(child: Node | str) -> None:
        """Puts content into the open element, or in front of the table if it stands between cells."""
        if nodes[-1].tag in ROWS and (child.strip() if isinstance(child, str) else child.tag not in TABLE_PARTS):
            table = opened.innermost({"table"})
            if table:
                nodes[table - 1].children.insert(-1, child)  # an open table is its parent's last child
                return
        nodes[-1].children.append(child)

    def add_text(text: str) -> None:
        if nodes[-1].tag == "head" and text.strip():
            opened.cut(len(nodes) - 1)
        add(text)

    def start_part(tag: str) -> None:
        """Leaves content in front of the innermost table and opens the row that a cell needs."""
        inner = opened.innermost(ROWS | CELLS)
        if not inner or nodes[inner].tag in CELLS or not opened.innermost({"table"}):
            return
        opened.cut(inner + 1)
        if tag in ("td", "th") and nodes[-1].tag != "tr":
            row = Node("tr")
            nodes[-1].children.append(row)
            opened.push(row)

    at = 0
    while found := TOKEN.search(page, at):
        if found.start() > at:
            add_text(html.unescape(page[at : found.start()]))
        at = found.end()
        if found[1]:
            tag = found[1].lower()
            if nodes[-1].tag == "head" and tag not in IN_HEAD:
                opened.cut(len(nodes) - 1)
            if tag == "html" or (tag == "head" and len(nodes) > 1):
                continue
            if tag in BLOCKS and tag not in ("li", "dt", "dd", "tr"):
                opened.end({"p"}, SCOPE)
            if tag in ENDS:
                opened.end(*ENDS[tag])
            if tag in TABLE_PARTS and tag != "table":
                start_part(tag)
            elif tag == "table" and nodes[-1].tag in ROWS:
                opened.end({"table"}, CELLS)
            if tag == "body" and opened.innermost({tag}):
                continue
            node = Node(tag, tag not in UNSEEN and not hidden(tag, found[2]), spans(found[2]) if tag in ("td", "th") and found[2] else (1, 1))
            between = nodes[-1].tag in ROWS
            add(node)
            if tag in RAW:
                close = re.compile(rf"</{tag}(?![^\s/>])[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
                node.children.append(html.unescape(page[at : close.start() if close else len(page)]))
                at = close.end() if close else len(page)
            elif tag not in EMPTY and not (tag == "form" and between) and not found[2].endswith("/"):
                opened.push(node)
        elif found[3]:
            tag = found[3].lower()
            place = opened.innermost({tag})
            if place and place >= opened.innermost({"table"} if tag in TABLE_PARTS else {"table", *CELLS}):
                opened.cut(place)
    add_text(html.unescape(page[at:]))
    return root


class Lines:
    """Lines as they fill up. Layout spaces meet, so two blocks are an empty line apart at most."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False
        self.indent = self.mark = ""  # the mark of a list item stands for the indent of its first line
        self.items = 0

    def text(self, text: str) -> None:
        words = " ".join(text.split())
        if not words:
            if text and self.line and not self.line[-1].endswith(" "):
                self.line.append(" ")
            return
        if text[0].isspace() and self.line and not self.line[-1].endswith(" "):
            self.line.append(" ")
        self.line.append(words + " " * text[-1].isspace())

    def put(self, lines: Iterable[str]) -> None:
        """Adds finished lines."""
        for line in lines:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.lines.append((self.mark or self.indent) + line if line else "")
            if line:
                self.mark = ""

    def end_line(self) -> None:
        line = "".join(self.line).rstrip()
        self.line = []
        if line:
            self.put([line])

    def space(self) -> None:
        """Ends the line; an empty one follows, but not inside list items."""
        self.end_line()
        self.gap = self.gap or not self.items

    def item(self, mark: str) -> Callable[[], None]:
        """Starts a list item; returns what ends it."""
        self.end_line()
        indent, outer = self.indent, self.mark
        if len(indent) < MARGIN:
            self.mark = (outer or indent) + mark
            self.indent += " " * len(mark)
        elif not outer:
            self.mark = indent + mark
        self.items += 1

        def end() -> None:
            self.end_line()
            self.items -= 1
            self.indent = indent
            self.mark = outer if self.mark else ""  # an item without text leaves no mark

        return end


class Table:
    """Rows of cells, each with its first column, the column after it and its lines."""

    def __init__(self) -> None:
        self.captions: list[str] = []
        self.rows: list[list[tuple[int, int, list[str]]]] = []
        self.held: dict[int, tuple[int, int]] = {}  # first column: column after the cell, last row it reaches

    def add(self, lines: list[str], columns: int, rows: int) -> None:
        """Puts a cell into the last row, beside those that reach down into it."""
        row = self.rows[-1]
        at = row[-1][1] if row else 0
        while at in self.held and self.held[at][1] >= len(self.rows):
            at = self.held[at][0]
        if rows > 1:
            self.held[at] = at + columns, len(self.rows) + rows - 1
        row.append((at, at + columns, lines))

    def lines(self) -> list[str]:
        """Rows of short one-line cells are aligned; other rows give each cell lines of its own."""
        flat = [all(len(lines) < 2 and len("".join(lines)) <= CELL_WIDTH for _, _, lines in row) for row in self.rows]
        ending: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for row, is_flat in zip(self.rows, flat):
            for start, end, lines in row if is_flat else ():
                ending[start] += ()
                ending[end].append((start, len("".join(lines))))
        offsets: dict[int, int] = {}
        reach = 0
        for column in sorted(ending):
            reach = max([reach, *(offsets[start] + width + 2 for start, width in ending[column] if width)])
            offsets[column] = reach
        out = self.captions
        for row, is_flat in zip(self.rows, flat):
            if not is_flat:
                out += [line for _, _, lines in row for line in lines]
                continue
            line = ""
            for start, _, lines in row:
                if lines:
                    line = (line.ljust(offsets[start]) if reach <= TABLE_WIDTH else line + "  " * bool(line)) + lines[0]
            out += [line] if line else []
        return out


class Layout:
    """Writes elements as they open and close."""

    def __init__(self) -> None:
        self.page = Lines()
        self.tables: list[Table] = []
        self.raw: list[str] | None = None  # text inside `pre`
        self.numbers: dict[int, int] = defaultdict(int)  # items so far of each open list

    def text(self, text: str, parent: Node) -> None:
        if self.raw is not None:
            self.raw.append(text)
        elif parent.tag not in ROWS or text.strip():
            self.page.text(text)

    def open(self, node: Node, parent: Node) -> Callable[[], None] | None:
        """Starts an element; returns what ends it."""
        page, tag = self.page, node.tag
        if self.raw is not None:
            self.raw += ["\n"] if tag == "br" else []
        elif tag == "br":
            page.end_line()
        elif tag == "pre":
            page.space()
            self.raw = []
            return self._end_pre
        elif tag == "li":
            self.numbers[id(parent)] += 1
            return page.item(f"{self.numbers[id(parent)]}. " if parent.tag == "ol" else "- ")
        elif tag == "table" and len(self.tables) < TABLE_DEPTH:
            page.space()
            self.tables.append(Table())
            return self._end_table
        elif tag in CELLS | {"tr"} and parent.tag in ROWS and self.tables:
            return self._table_part(node)
        elif tag in BLOCKS:
            end = page.space if tag in SPACED else page.end_line
            end()
            return end
        return None

    def _end_pre(self) -> None:
        text, self.raw = "".join(self.raw or ()).strip("\n"), None
        self.page.put(text.split("\n") if text else ())
        self.page.space()

    def _end_table(self) -> None:
        self.page.space()
        self.page.put(self.tables.pop().lines())
        self.page.space()

    def _table_part(self, node: Node) -> Callable[[], None] | None:
        table, outer = self.tables[-1], self.page
        if node.tag == "tr":
            table.rows.append([])
            return None
        self.page = Lines()

        def end() -> None:
            self.page.end_line()
            lines, self.page = self.page.lines, outer
            if node.tag == "caption":
                table.captions += lines
            else:
                table.add(lines, *node.spans)

        return end


def visible_text(page: str | None) -> str:
    """The page's visible text; empty for null."""
    layout = Layout()
    root = parse(page or "")
    inside = [(root, iter(root.children), layout.page.end_line)]
    while inside:
        node, rest, end = inside[-1]
        for child in rest:
            if isinstance(child, str):
                layout.text(child, node)
            elif child.seen:
                inside.append((child, iter(child.children), layout.open(child, node)))
                break
        else:
            inside.pop()
            if end:
                end()
    return "\n".join(layout.page.lines)


def _texts(pages: pa.Array) -> pa.Array:
    return pa.array([visible_text(p) for p in pages.to_pylist()], pa.string())


def extract_text(pages: DataFrame, html_column: str = "html", into: str = "text") -> DataFrame:
    """`pages` with the visible text of each in the column `into`, which is replaced if there.

    Null and empty pages give an empty text, plain text comes back with its
    spaces evened out. Broken markup never fails.
    """
    return pages.withColumn(into, F.arrow_udf(_texts, "string")(html_column))
