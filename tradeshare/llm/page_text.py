"""Visible text of web pages, laid out in blocks, lists and aligned tables.

A small tree builder reads tags and text, adds the end tags that HTML lets
authors leave out, and skips what a browser doesn't show. The tree is then
rendered: blocks stand on lines of their own, list items get a marker, and the
cells of a table line up in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from tradeshare.llm.text import columns_of

# One tag from its start: name, attributes, end. Nothing is tried twice, so a tag without an end costs one pass.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+))?+)*+)>""")
ATTRIBUTE = re.compile(r"""([^\s/][^\s/=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s]*+)))?+""")
STYLE = re.compile(r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]+)", re.I)
SPACE = re.compile(r"[ \t\r\n\f]+")

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}  # hold text, not tags
UNSEEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "datalist", "title", "audio", "video", "canvas"}
UNDRAWN = {"defs", "desc", "metadata", "symbol", "annotation", "annotation-xml"}  # not shown inside of drawings and formulas
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
APART = {"option", "text"}  # inline, but never joined with the words around
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure"}  # set off by an empty line
BLOCKS = SPACED | {"html", "body", "address", "article", "aside", "dd", "details", "div", "dt", "fieldset", "figcaption", "footer", "form", "header", "hr", "li", "main", "nav", "section", "summary", "caption", "tr", "legend"}
LISTS = {"ul", "ol", "menu", "dir"}
# An opening tag ends open elements of these kinds, up to the nearest boundary.
ENDS = {
    "li": ({"li"}, LISTS),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
CELL_GAP = "  "
WIDEST = 80  # longer cells don't widen their column
ROWS_DOWN = 100  # rows that a cell reaches down at most
NESTED = 20  # lists and tables nested deeper are rendered as plain blocks
BUTTONS = {"submit": "Submit", "reset": "Reset", "button": ""}  # and what they say without a value
FIELDS = {"", "text", "search", "email", "url", "tel", "number"}  # show their value, or what they ask for


@dataclass
class Node:
    tag: str
    seen: bool = True  # takes part in the layout
    lit: bool = True  # its own text is visible; elements inside may differ
    children: list[Node | str] = field(default_factory=list)
    attributes: dict[str, str] = field(default_factory=dict)


class OpenElements:
    """The elements that are open, with the places of each tag, so that ends are found at once at any depth."""

    def __init__(self, root: Node):
        self.nodes = [root]
        self.places: dict[str, list[int]] = {}

    @property
    def last(self) -> Node:
        return self.nodes[-1]

    def push(self, node: Node) -> None:
        self.places.setdefault(node.tag, []).append(len(self.nodes))
        self.nodes.append(node)

    def cut(self, place: int) -> None:
        while len(self.nodes) > place:
            self.places[self.nodes.pop().tag].pop()

    def close(self, tags: set[str], boundary: set[str]) -> None:
        """End an open element of these kinds above the nearest boundary, and all inside it.

        Of one kind the innermost ends, of several the outermost.
        """
        floor = max((self.places[t][-1] for t in boundary if self.places.get(t)), default=0)
        found = [p[-1] if len(tags) == 1 else p[bisect_right(p, floor)] for t in tags if (p := self.places.get(t)) and p[-1] > floor]
        if found:
            self.cut(min(found))

    def text(self, text: str) -> None:
        """Add text to the open element; a head can't hold any, so it ends there."""
        if self.last.tag == "head" and text.strip():
            self.cut(len(self.nodes) - 1)
        self.last.children.append(unescape(text))


def _attributes(text: str) -> dict[str, str]:
    """Values by name; of repeated names the first counts."""
    return {name.lower(): unescape("".join(value)) for name, *value in reversed(ATTRIBUTE.findall(text))}


def _options(select: Node) -> list[Node]:
    found, waiting = [], select.children[::-1]
    while waiting:
        node = waiting.pop()
        if isinstance(node, Node):
            if node.tag == "option":
                found.append(node)
            else:
                waiting += node.children[::-1]
    return found


def _show_choice(select: Node) -> None:
    """Hide what a closed drop-down list doesn't show: all options but the chosen one."""
    if "multiple" in select.attributes or select.attributes.get("size", "1").strip() not in ("", "0", "1"):
        return
    options = _options(select)
    chosen = [o for o in options if "selected" in o.attributes][-1:] or [o for o in options if "disabled" not in o.attributes][:1]
    for option in options:
        option.seen = option.seen and any(option is c for c in chosen)


def _says(attributes: dict[str, str]) -> str:
    """What a form field or button shows."""
    kind = attributes.get("type", "").strip().lower()
    if kind in BUTTONS:
        return attributes.get("value", BUTTONS[kind])
    return (attributes.get("value") or attributes.get("placeholder", "")) if kind in FIELDS else ""


def _element(tag: str, text: str, parent: Node, drawn: bool) -> Node:
    """An element with its attributes; whether it is seen depends on its kind, its style and its parent."""
    attributes = _attributes(text) if text else {}
    style = {name.lower(): value.lower() for name, value in STYLE.findall(attributes.get("style", ""))}
    hidden = style.get("display", "none" if "hidden" in attributes else "") == "none"
    gone = hidden or tag in UNSEEN or (drawn and tag in UNDRAWN)
    lit = style["visibility"] == "visible" if "visibility" in style else parent.lit
    return Node(tag, parent.seen and not gone, lit, attributes=attributes)


def parse(html: str) -> Node:
    """The element tree of a page; unclosed and misplaced tags are repaired.

    The page is read once from start to end. As in a browser, a tag or comment
    that never ends hides what follows it.
    """
    root = Node("html")
    stack, selects = OpenElements(root), []
    start = at = 0  # text since start, read up to at
    ends: dict[str, re.Pattern] = {}
    while (at := html.find("<", at)) >= 0:
        if html.startswith(("<!", "<?"), at):
            stack.text(html[start:at])
            mark = "-->" if html.startswith("<!--", at) else ">"
            end = html.find(mark, at + 2)
            start = at = end + len(mark) if end >= 0 else len(html)
            continue
        if not (html[at + 1 : at + 2].isalpha() or (html.startswith("</", at) and html[at + 2 : at + 3].isalpha())):
            at += 1
            continue
        stack.text(html[start:at])
        hit = TAG.match(html, at)
        if not hit:
            start = len(html)
            break
        start = at = hit.end()
        closing, tag = hit[1], hit[2].lower()
        if tag == "html":
            continue
        if closing:
            stack.close({tag}, {"table"} - {tag} if tag != "body" else set())
            continue
        if stack.last.tag == "head" and tag not in IN_HEAD:
            stack.close({"head"}, set())
        if tag in BLOCKS and tag not in ("tr", "li"):
            stack.close({"p"}, {"td", "th", "li", "table", "div", "article", "section"})
        if tag in ENDS:
            stack.close(*ENDS[tag])
        drawn = bool(stack.places.get("svg") or stack.places.get("math"))
        node = _element(tag, hit[3], stack.last, drawn)
        stack.last.children.append(node)
        if tag == "select":
            selects.append(node)
        elif tag == "input" and (says := _says(node.attributes)):
            node.children.append(says)
        if drawn and hit[3].endswith("/"):  # only there, a slash ends an element
            continue
        if tag in RAW:
            end = ends.setdefault(tag, re.compile(rf"</{tag}\s*+>", re.I)).search(html, at)
            text = html[at : end.start() if end else len(html)]
            start = at = end.end() if end else len(html)
            node.children.append(unescape(text) if tag == "textarea" else text)
        elif tag not in VOID:
            stack.push(node)
    stack.text(html[start:])
    for select in selects:
        _show_choice(select)
    return root


def _run(steps: Generator) -> None:
    """Run nested steps with a stack of their own, so that no depth of a page is too deep."""
    stack = [steps]
    while stack:
        step = next(stack[-1], None)
        if step is None:
            stack.pop()
        else:
            stack.append(step)


class Page:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line = ""

    def text(self, words: str) -> None:
        words = SPACE.sub(" ", words)
        if not self.line or self.line.endswith(" "):
            words = words.lstrip(" ")
        self.line += words

    def end_line(self, always: bool = False) -> None:
        if always or self.line.strip(" "):
            self.lines.append(self.line.rstrip(" "))
        self.line = ""

    def gap(self) -> None:
        self.end_line()
        if self.lines and self.lines[-1]:
            self.lines.append("")

    def done(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def _number(node: Node, name: str, default: int, least: int = -(10**6), most: int = 10**6) -> int:
    text = node.attributes.get(name, "").strip()
    return max(least, min(most, int(text))) if re.fullmatch(r"-?[0-9]{1,7}", text) else default


def _render(node: Node, page: Page, level: int = 0) -> Generator:
    """Write an element's content to a page; ``level`` counts the lists and tables around it."""
    step = -1 if "reversed" in node.attributes else 1
    items = sum(isinstance(c, Node) and c.tag == "li" for c in node.children) if step < 0 else 1
    number = _number(node, "start", items) - step
    for child in node.children:
        if isinstance(child, str):
            if node.lit:
                page.text(child)
        elif not child.seen:
            continue
        elif child.tag == "br":
            page.end_line(always=True)
        elif child.tag == "table" and level < NESTED:
            page.gap()
            yield _table(child, page, level + 1)
            page.gap()
        elif child.tag == "pre":
            page.gap()
            parts: list[str] = []
            yield _plain(child, parts)
            page.lines += "".join(parts).strip("\n").split("\n")
            page.gap()
        elif child.tag == "li" and level < NESTED:
            number = _number(child, "value", number + step)
            inner = Page()
            yield _render(child, inner, level + 1)
            marker = f"{number}. " if node.tag == "ol" else "- "
            page.end_line()
            page.lines += [(marker if k == 0 else " " * len(marker)) + line if line else "" for k, line in enumerate(inner.done())]
        elif child.tag in BLOCKS:
            around = page.gap if child.tag in SPACED and node.tag != "li" else page.end_line
            around()
            yield _render(child, page, level)
            around()
        elif child.tag in APART:
            page.text(" ")
            yield _render(child, page, level)
            page.text(" ")
        else:
            yield _render(child, page, level)


def _plain(node: Node, parts: list[str]) -> Generator:
    """The text of an element as it stands."""
    for child in node.children:
        if isinstance(child, str):
            parts.append(child if node.lit else "")
        elif child.tag == "br":
            parts.append("\n")
        elif child.seen:
            yield _plain(child, parts)


def _rows(node: Node, rows: list[list[tuple[str, int, int]]], above: list[str], level: int) -> Generator:
    """Collect a table's cells row by row, with the columns and rows they span; captions and stray text go above it."""
    for child in node.children:
        if isinstance(child, str):
            if child.strip() and node.lit:
                above.append(SPACE.sub(" ", child).strip(" "))
        elif not child.seen:
            continue
        elif child.tag == "tr":
            rows.append([])
            yield _rows(child, rows, above, level)
        elif child.tag in ("td", "th"):
            inner = Page()
            yield _render(child, inner, level)
            if not rows:
                rows.append([])
            text = " ".join(line.strip() for line in inner.done() if line)
            rows[-1].append((text, _number(child, "colspan", 1, 1, 1000), _number(child, "rowspan", 1, 1, ROWS_DOWN)))
        elif child.tag in ("thead", "tbody", "tfoot", "form"):
            yield _rows(child, rows, above, level)
        else:
            inner = Page()
            yield _render(Node("div", children=[child]), inner, level)
            above += inner.done()


def _place(rows: list[list[tuple[str, int, int]]]) -> list[list[tuple[int, int, str]]]:
    """The first column, the column behind and the text of each cell, beside the cells that reach down from above."""
    reaching: list[tuple[int, int, int]] = []  # first column, column behind, first row free again
    placed = []
    for r, row in enumerate(rows):
        reaching = sorted(x for x in reaching if x[2] > r)
        column, k, cells, new = 0, 0, [], []
        for text, across, down in row:
            while k < len(reaching) and reaching[k][0] <= column:
                column, k = max(column, reaching[k][1]), k + 1
            cells.append((column, column + across, text))
            if down > 1:
                new.append((column, column + across, r + down))
            column += across
        reaching += new
        placed.append(cells)
    return placed


def _table(node: Node, page: Page, level: int) -> Generator:
    """Write a table with its columns aligned; rows without text are left out."""
    rows: list[list[tuple[str, int, int]]] = []
    yield _rows(node, rows, page.lines, level)
    placed = [r for r in _place(rows) if any(text for *_, text in r)]
    edges = sorted({c for row in placed for first, behind, _ in row for c in (first, behind)})  # other columns hold nothing of their own
    place = {c: k for k, c in enumerate(edges)}
    widths = [0] * len(edges)
    for row in placed:
        for first, behind, text in row:
            if place[behind] == place[first] + 1:
                widths[place[first]] = max(widths[place[first]], min(len(text), WIDEST))
    for row in placed:
        for first, behind, text in row:  # a cell over several columns widens the last of them, if it must
            across = widths[place[first] : place[behind]]
            room = sum(w + len(CELL_GAP) for w in across if w) - len(CELL_GAP)
            if len(across) > 1 and min(len(text), WIDEST) > room:
                widths[place[behind] - 1] += min(len(text), WIDEST) - max(room, 0)
    starts = [0]
    for width in widths:
        starts.append(starts[-1] + (width + len(CELL_GAP) if width else 0))
    for row in placed:
        line = ""
        for first, _, text in row:
            if text:
                line = (line + CELL_GAP if line else "").ljust(starts[place[first]]) + text
        page.lines.append(line)


def visible_text(html: str) -> str:
    """The text that a reader of the page sees."""
    page = Page()
    _run(_render(parse(html), page))
    return "\n".join(page.done())


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, urls, pages in columns_of(batches, "page_id", "url", "html"):
        for k in range(0, len(ids), 200):
            texts = [None if p is None else visible_text(p) for p in pages[k : k + 200].to_pylist()]
            yield pa.RecordBatch.from_arrays([ids[k : k + 200], urls[k : k + 200], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """All visible text of every page: ``page_id, url, text``.

    A null page gives null, one without visible text an empty text. Each row is
    read by itself, so repeated rows do no harm; other columns play no part.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_texts, "page_id long, url string, text string")
