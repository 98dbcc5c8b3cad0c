"""Renders HTML as the text a reader sees, keeping paragraphs, lists and tables in shape.

The tree is built tag by tag with the end tags that HTML lets authors leave
out.  An element is laid out as soon as it closes, from its children's
layouts, so depth costs no recursion.  Elements nested deeper than on any
common page only start new lines, and indents and columns have limits, so time
and output stay in proportion to the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object audio video canvas svg datalist annotation annotation-xml".split())
#: Elements that leave the head open.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements on lines of their own, and those among them that a blank line sets apart.
LINES = frozenset("address article aside body center dd details dialog div dl dt fieldset figcaption figure footer form header "
                  "hgroup html legend li main nav optgroup option search section select summary caption".split())
SPACED = frozenset("blockquote h1 h2 h3 h4 h5 h6 menu ol p pre table ul".split())
ROWS, CELLS, LISTS = frozenset("thead tbody tfoot".split()), frozenset("td th".split()), frozenset("ul ol menu".split())
#: For a start tag: open elements that it ends, and those beyond which it doesn't look.
_ENDS = {"li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
         "optgroup": ({"option", "optgroup"}, {"select"}), "tr": ({"tr", "caption"}, {"table"}), "td": (CELLS, {"tr", "table"}),
         "th": (CELLS, {"tr", "table"})} | {tag: (ROWS | {"tr", "caption"}, {"table"}) for tag in ROWS}
_ENDS_PARAGRAPH = (LINES | SPACED | {"hr"}) - {"option", "optgroup", "caption", "summary", "legend"}
_BLOCKS = LINES | SPACED | ROWS | {"tr"}
_GONE, _VISIBILITY = re.compile(r"display\s*:\s*none", re.I), re.compile(r"visibility\s*:\s*(\w+)", re.I)
#: Levels of elements that are laid out, and of lists that are indented.
DEEPEST, INDENTED = 100, 8
#: A column is as wide as its widest cell, but no wider than this, or than so many times its average cell.
COLUMN, OUTLIER = 40, 4
#: Cells over several rows that are kept track of at once.
SPANS = 40
_BLANKS = re.compile(r"[ \t\n\r\f]+")


class _Break(NamedTuple):
    """A forced line break."""


class _Block(NamedTuple):
    text: str
    gap: int


class _Cell(NamedTuple):
    text: str
    width: int
    height: int


class _Row(NamedTuple):
    cells: list[_Cell]


class _Element:
    """``gone`` elements have no place on the page; ``hidden`` ones show no text of their own."""

    __slots__ = ("tag", "attributes", "content", "gone", "hidden", "raw", "number", "flat")

    def __init__(self, tag: str, attributes: dict, parent: _Element | None, flat: bool = False):
        self.tag, self.attributes, self.number, self.flat = tag, attributes, 0, flat
        self.content = parent.content if flat else []
        style = attributes.get("style") or ""
        self.gone = (parent is not None and parent.gone) or tag in HIDDEN or "hidden" in attributes or bool(_GONE.search(style)) or (
            tag == "dialog" and "open" not in attributes)
        shown = _VISIBILITY.findall(style)
        invisible = shown[-1].lower() in ("hidden", "collapse") if shown else parent is not None and parent.hidden
        self.hidden = self.gone or invisible
        self.raw = tag in ("pre", "textarea") or (parent is not None and parent.raw)

    def end_line(self) -> None:
        if self.content and not isinstance(self.content[-1], _Break):
            self.content.append(_Break())


def _flow(element: _Element) -> str:
    """The content from top to bottom: runs of text, and blocks with the larger of two neighbours' gaps between them."""
    parts, run = [], []

    def end_run() -> None:
        text = "".join("\n" if isinstance(piece, _Break) else piece for piece in run) if element.raw else "\n".join(
            _BLANKS.sub(" ", line).strip() for line in "".join("\0" if isinstance(piece, _Break) else piece for piece in run).split("\0"))
        run.clear()
        if text.strip():
            parts.append(_Block(text.strip("\n"), 1))

    for piece in element.content:
        if isinstance(piece, str | _Break) and not isinstance(piece, _Block):
            run.append(piece)
        else:
            end_run()
            piece = _Block("  ".join(cell.text for cell in piece.cells), 1) if isinstance(piece, _Row) else piece
            if piece.text.strip():
                parts.append(_Block(piece.text, getattr(piece, "gap", 1)))
    end_run()
    return "".join(("\n" * max(part.gap, before.gap) if before else "") + part.text for before, part in zip([None, *parts], parts))


def _placed(rows: list[list[_Cell]]) -> Iterator[list[tuple[int, _Cell]]]:
    """Each row's cells with their first columns, which cells of earlier rows may push to the right."""
    spans: list[tuple[int, int, int]] = []
    for number, row in enumerate(rows):
        spans = sorted(span for span in spans if span[2] > number)
        at, placed, taken = 0, [], iter([*spans, (1 << 60, 0, 0)])
        start, stop, _ = next(taken)
        for cell in row:
            while start < at + cell.width:
                at = max(at, stop)
                start, stop, _ = next(taken)
            placed.append((at, cell))
            if cell.height > 1 and len(spans) < SPANS:
                spans.append((at, at + cell.width, number + cell.height))
            at += cell.width
        yield placed


def _table(element: _Element) -> str:
    """Rows as lines whose columns start at the same place; other content, as captions, above them."""
    rows = list(_placed([piece.cells for piece in element.content if isinstance(piece, _Row)]))
    element.content = [piece for piece in element.content if not isinstance(piece, _Row)]
    sizes: dict[int, list[int]] = {}
    for row in rows:
        for at, cell in row:
            if cell.width == 1:
                sizes.setdefault(at, []).append(max(map(len, cell.text.split("\n"))))
    columns = sorted(sizes)
    starts, start = {}, 0
    for at in columns:
        starts[at] = start
        start += min(max(sizes[at]), max(COLUMN, OUTLIER * sum(sizes[at]) // len(sizes[at]))) + 2
    lines = []
    for row in rows:
        texts = [cell.text.split("\n") for _, cell in row]
        for k in range(max(map(len, texts), default=0)):
            line = ""
            for (at, _), text in zip(row, texts):
                if k < len(text) and text[k]:
                    line = (line + "  " if line else "").ljust(starts.get(at, 0)) + text[k]
            lines.append(line.rstrip())
    return "\n".join(filter(None, [_flow(element), "\n".join(lines).strip("\n")]))


def _span(element: _Element, name: str) -> int:
    value = element.attributes.get(name) or "1"
    return min(1000, int(value)) if value.isascii() and value.isdigit() and len(value) < 9 else 1


class PageText(HTMLParser):
    """Feed it a page, then ask for its ``text``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("html", {}, None)]
        self.counts = Counter(["html"])

    def _open(self, tag: str, attributes: dict) -> None:
        parent = self.open[-1]
        element = _Element(tag, attributes, parent, flat=len(self.open) > DEEPEST)
        if element.flat and tag in _BLOCKS and not element.gone:
            element.end_line()
        self.open.append(element)
        self.counts[tag] += 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body":
            self._end({"head"}, set())
        if tag in ("html", "body"):
            return
        if tag not in IN_HEAD and self.open[-1].tag == "head":
            self._close_to(len(self.open) - 1)
        if tag in _ENDS_PARAGRAPH:
            self._end({"p"}, CELLS | {"table", "button", "object"})
        if tag in _ENDS:
            self._end(*_ENDS[tag])
        if tag in CELLS | ROWS | {"tr"}:
            self._leave_wrappers()
        if tag in CELLS and self.open[-1].tag in ROWS | {"table"}:
            self._open("tr", {})
        parent = self.open[-1]
        if tag == "br" and not parent.hidden:
            parent.content.append(_Break())
        elif tag == "hr" and not parent.hidden:
            parent.content.append(_Block("", 1))
        elif tag == "input" and not parent.hidden:
            kind = dict(attrs)
            if (kind.get("type") or "text").lower() in ("text", "submit", "button", "reset", "search", "email", "url"):
                parent.content.append(f" {kind.get('value') or ''} ")
        if tag not in VOID:
            self._open(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body", "br"):
            self._end({tag}, {"table"} if tag not in ("table",) else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close_to(len(self.open) - 1)
        if not self.open[-1].hidden:
            self.open[-1].content.append(data)

    def _end(self, tags: set, limits: set) -> None:
        """Close the innermost open element among the tags, unless a limit stands between."""
        if not any(self.counts[tag] for tag in tags):
            return None
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                return self._close_to(at)
            if self.open[at].tag in limits:
                return None
        return None

    def _leave_wrappers(self) -> None:
        """Close what stands between a table or row and its next part, such as a form around cells."""
        if not any(self.counts[tag] for tag in ROWS | {"table", "tr"}):
            return None
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in ROWS | {"table", "tr"}:
                return self._close_to(at + 1)
            if self.open[at].tag in CELLS | HIDDEN | {"caption"}:
                return None
        return None

    def _close_to(self, at: int) -> None:
        while len(self.open) > at:
            element = self.open.pop()
            self.counts[element.tag] -= 1
            self._lay_out(element, self.open[-1])

    def _lay_out(self, element: _Element, parent: _Element) -> None:
        tag = element.tag
        if element.gone:
            return
        if element.flat:
            if tag in _BLOCKS:
                element.end_line()
            elif tag in CELLS:
                element.content.append(" ")
        elif tag in CELLS:
            # A height of 0 reaches to the end of the table.
            parent.content.append(_Cell(_flow(element), _span(element, "colspan") or 1, _span(element, "rowspan") or 1 << 30))
        elif tag == "tr":
            # Like browsers, show what is in no cell before the table.
            parent.content.extend(piece for piece in element.content if not isinstance(piece, _Cell))
            parent.content.append(_Row([piece for piece in element.content if isinstance(piece, _Cell)]))
        elif tag == "table":
            parent.content.append(_Block(_table(element), 2))
        elif tag == "li":
            parent.number += 1
            mark = f"{parent.number}. " if parent.tag == "ol" else "- "
            text = _flow(element)
            indent = " " * len(mark) if sum(self.counts[outer] for outer in LISTS) <= INDENTED else ""
            parent.content.append(_Block(mark + text.replace("\n", "\n" + indent) if text else "", 1))
        elif tag in SPACED or tag in LINES:
            inner = tag in LISTS and any(self.counts[outer] for outer in LISTS)
            parent.content.append(_Block(_flow(element), 2 if tag in SPACED and not inner else 1))
        elif tag == "mtd":
            parent.content.extend([" ", *element.content, " "])
        else:
            parent.content.extend(element.content)

    @property
    def text(self) -> str:
        self.close()
        self._close_to(1)
        return _flow(self.open[0])


def page_text(html: str | None) -> str | None:
    """The visible text of a page; null for null."""
    if html is None:
        return None
    page = PageText()
    page.feed(html)
    return page.text


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(id, text) for every row of ``pages``.

    Text is visible unless an element that browsers don't show holds it, or
    one with a ``hidden`` attribute, a closed dialog, or an inline style that hides it.  Style
    sheets and scripts are not run.  Null pages have null text, empty ones
    empty text; broken markup is read as far as it goes.
    """
    def render(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = pa.array([page_text(html.as_py()) for html in part.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), texts], [id_col, "text"])

    return pages.select(id_col, html_col).mapInArrow(render, f"`{id_col}` {dict(pages.dtypes)[id_col]}, text string")
