"""Visible text of web pages, laid out as a reader sees it.

A builder follows the tags, closes those that HTML leaves out, and skips what isn't shown.
Blocks stand on lines of their own, list items get bullets or numbers, and the cells of a
table are aligned in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Tags that can stand in a head; any other one, and any text, closes it.
IN_HEAD = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}
#: A drawing shows only the text in elements that are made for it, and none in definitions.
DRAWN_TEXT = {"text", "foreignobject"}
UNDRAWN = {"defs", "symbol", "clippath", "mask", "pattern", "marker"}
UNSEEN = {"head", "title", "script", "style", "template", "noscript", "datalist", "annotation", "annotation-xml", "iframe", "object", "canvas", "audio", "video"}
APART = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "article", "section", "nav", "header", "footer", "aside", "main", "form", "figure", "fieldset", "hr"}
LINES = {"div", "li", "dt", "dd", "tr", "caption", "address", "figcaption", "legend", "details", "summary", "body", "option"}
#: What an opening tag closes by itself, and the tags beyond which it closes nothing.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
    **dict.fromkeys((APART | {"div", "address"}) - {"table"}, ({"p"}, {"td", "th", "li", "table", "button"})),
    "body": ({"head"}, set()),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
}
#: Elements that show white space as it is written.
PRE = {"pre", "textarea"}
DISPLAY = re.compile(r"(?<![\w-])display\s*:\s*([\w-]+)", re.IGNORECASE)
VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
#: Inputs that don't show their value as text.
WORDLESS = {"hidden", "password", "checkbox", "radio", "range", "color", "file", "image"}
#: Tags that may close more than the cell they stand in.
TABLE_PARTS = {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption", "body", "html"}
CELLS = {"td", "th", "caption"}
#: A cell wider than this goes on in a further line, unless it is the last of its row.
WIDEST = 200
#: Items of lists within lists are indented up to this depth.
DEEPEST = 20


@dataclass(slots=True)
class _Element:
    """An open tag and what it passes on to the elements in it."""

    tag: str = ""
    gone: bool = False  # takes no part in the page, with all it holds
    mute: bool = False  # part of a drawing, outside its text
    seen: bool = True  # its own text is visible; elements in it may differ
    folded: bool = False  # shows its summary only
    drawn: bool = False  # text that starts anew in a drawing
    across: int = 1
    down: int = 1

    @property
    def laid_out(self) -> bool:
        return not (self.gone or self.mute)


PAGE = _Element()


class _Sink:
    """Text in the making, with the line breaks that are due before its next word."""

    def __init__(self):
        self.parts, self.due, self.space = [], 0, False

    def write(self, text: str) -> None:
        if self.parts and self.due:
            there = len(self.parts[-1]) - len(self.parts[-1].rstrip("\n"))
            self.parts.append("\n" * (self.due - there))
        elif self.parts and self.space:
            self.parts.append(" ")
        self.due, self.space = 0, False
        self.parts.append(text)


class PageText(HTMLParser):
    """Feeds on a page and holds its visible text."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "title", "textarea")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.places: dict[str, list[int]] = defaultdict(list)  # where in `open` each tag stands
        self.choices: list[tuple[bool, list[tuple[int, str]]]] = []  # for each <select>: whether it lists all options, and these
        self.marks: list[int] = []  # for each open option: 2 if chosen, 1 if it can be, else 0
        self.pre = 0
        self.pre_opened = False  # a line break right after <pre> isn't shown
        self.sinks, self.tables, self.lists = [_Sink()], [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._top().tag == "head" and tag not in IN_HEAD:
            self._close()
        if tag in IMPLIED:
            self._imply(*IMPLIED[tag])
        sink, top, given = self.sinks[-1], self._top(), dict(attrs)
        self.pre_opened = tag in PRE
        element = self._inside(top, tag, given)
        if top.laid_out and not element.gone:
            if tag == "br" and self.pre and top.seen:
                sink.write("\n")
            elif tag == "br":
                sink.due = min(sink.due + 1, 2)
            sink.due = max(sink.due, 2 if tag in APART else 1 if tag in LINES else 0)
        if tag == "input" and element.laid_out and element.seen and (given.get("type") or "").lower() not in WORDLESS:
            self._write_words(given.get("value") or "")
        if tag in VOID:
            return
        self.places[tag].append(len(self.open))
        self.open.append(element)
        self.pre += tag in PRE
        if not element.laid_out:
            return
        if element.drawn:
            sink.due = max(sink.due, 1)
        if tag == "select":
            size = given.get("size") or ""
            self.choices.append(("multiple" in given or (size.isdecimal() and int(size) > 1), []))
            self.sinks.append(_Sink())
        elif tag == "option" and self.choices:
            self.marks.append(2 if "selected" in given else 0 if "disabled" in given else 1)
            self.sinks.append(_Sink())
        elif tag == "optgroup" and self.choices and element.seen and given.get("label"):
            self.choices[-1][1].append((0, given["label"]))
        if tag in ("ul", "ol"):
            self.lists.append(_number(given.get("start"), 1) - 1 if tag == "ol" else None)
            if len(self.lists) > 1:
                sink.due = 1
        elif tag == "li":
            numbered = bool(self.lists) and self.lists[-1] is not None
            if numbered:
                self.lists[-1] = _number(given.get("value"), self.lists[-1] + 1)
            if element.seen:
                sink.write("  " * (min(len(self.lists), DEEPEST) - 1) + (f"{self.lists[-1]}. " if numbered else "- "))
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.sinks.append(_Sink())

    def handle_endtag(self, tag: str) -> None:
        # A tag that closes nothing in its cell doesn't end the cell.
        within = -1 if tag in TABLE_PARTS else self._nearest(CELLS)
        if self._nearest({tag}) > within:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._top().tag == "head" and data.strip():
            self._close()
        top = self._top()
        if not top.laid_out or not top.seen or top.folded:
            return
        sink = self.sinks[-1]
        if self.pre:
            shown = (unescape(data) if self.cdata_elem else data).replace("\r\n", "\n")
            shown = shown.removeprefix("\n") if self.pre_opened else shown
            self.pre_opened = False
            if shown:
                sink.write(shown)
            return
        self._write_words(data)

    def _write_words(self, data: str) -> None:
        sink, words = self.sinks[-1], data.split()
        if not words:
            sink.space |= bool(data)
            return
        sink.space |= data[0].isspace()
        if sink.parts and sink.parts[-1].endswith(("- ", ". ")) and not sink.due:
            sink.space = False
        if sink.parts and sink.parts[-1].lstrip(" 0123456789") in ("- ", ". "):
            sink.due = 0
        sink.write(" ".join(words))
        sink.space = data[-1].isspace()

    def unknown_decl(self, data: str) -> None:
        """Conditional comments and the like show nothing."""

    def text(self) -> str:
        while self.open:
            self._close()
        return "".join(self.sinks[0].parts).strip("\n")

    def _top(self) -> _Element:
        return self.open[-1] if self.open else PAGE

    def _inside(self, top: _Element, tag: str, given: dict[str, str | None]) -> _Element:
        """The element that ``tag`` opens within ``top``."""
        style = given.get("style") or ""
        display, visibility = DISPLAY.findall(style)[-1:], VISIBILITY.findall(style)[-1:]
        gone = (
            top.gone or tag in UNSEEN or "hidden" in given or [d.lower() for d in display] == ["none"]
            or (top.mute and tag in UNDRAWN) or (top.folded and tag != "summary") or (tag == "dialog" and "open" not in given)
        )
        drawn = top.mute and tag in DRAWN_TEXT
        return _Element(
            tag, gone, tag == "svg" or (top.mute and not drawn), visibility[0].lower() == "visible" if visibility else top.seen,
            tag == "details" and "open" not in given, drawn,
            min(max(_number(given.get("colspan"), 1), 1), 1000), min(_number(given.get("rowspan"), 1), 65534) or 65534,
        )

    def _nearest(self, tags: set[str]) -> int:
        """Where the innermost open element with one of these tags stands; -1 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def _imply(self, closes: set[str], within: set[str]) -> None:
        border = self._nearest(within)
        while (first := self._nearest(closes)) > border:
            while len(self.open) > first:
                self._close()

    def _close(self) -> str:
        element = self.open.pop()
        tag = element.tag
        self.places[tag].pop()
        self.pre -= tag in PRE
        if not element.laid_out:
            return tag
        if tag == "option" and self.choices:
            self.choices[-1][1].append((self.marks.pop(), "".join(self.sinks.pop().parts).strip()))
        elif tag == "select":
            self.sinks.pop()
            every, options = self.choices.pop()
            chosen = [name for mark, name in options if mark == 2][-1:] or [name for mark, name in options if mark][:1]
            if text := "\n".join(name for _, name in options) if every else "".join(chosen):
                self.sinks[-1].write(text)
                self.sinks[-1].space = True
        elif element.drawn:
            self.sinks[-1].due = max(self.sinks[-1].due, 1)
        if tag in ("td", "th") and self.tables:
            cell = "".join(self.sinks.pop().parts).strip("\n").rstrip()
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append((cell.split("\n"), element.across, element.down))
        elif tag == "table":
            for line in _aligned(self.tables.pop()):
                self.sinks[-1].write(line)
                self.sinks[-1].due = 1
        elif tag in ("ul", "ol"):
            self.lists.pop()
        sink = self.sinks[-1]
        sink.due = max(sink.due, 2 if tag in APART and not (tag in ("ul", "ol") and self.lists) else 1 if tag in LINES else 0)
        return tag


def _number(text: str | None, otherwise: int) -> int:
    """A whole number as an attribute gives it."""
    found = re.match(r"\s*([+-]?[0-9]{1,9})", text or "")
    return int(found[1]) if found else otherwise


def _folded(lines: list[str]) -> list[str]:
    """The lines with those that are too wide for a column broken between words."""
    folded = []
    for line in lines:
        while len(line) > WIDEST and (end := line.rfind(" ", 1, WIDEST + 1)) > 0 and line[:end].strip():
            folded.append(line[:end])
            line = line[end + 1:]
        folded.append(line)
    return folded


def _aligned(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """The lines of a table whose cells start in line. A cell has lines and a number of columns and of rows that it takes."""
    taken: dict[int, int] = {}  # the row up to which a cell from above takes a column
    placed: list[list[tuple[int, int, list[str]]]] = []
    for r, row in enumerate(rows):
        column, cells = 0, []
        for i, (lines, across, down) in enumerate(row):
            while taken.get(column, 0) > r:
                column += 1
            cells.append((column, column + across, lines if i == len(row) - 1 else _folded(lines)))
            if down > 1:
                taken.update(dict.fromkeys(range(column, column + across), r + down))
            column += across
        placed.append(cells)
    # A cell is followed by the next one of its row, so the last one of a row needs no width.
    starts = sorted({start for cells in placed for start, _, _ in cells})
    needs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for cells in placed:
        for start, end, lines in cells[:-1]:
            width = max((len(line) for line in lines if len(line) <= WIDEST), default=0)
            needs[bisect_left(starts, end)].append((bisect_left(starts, start), width))
    at = [0] * (len(starts) + 1)
    for i in range(1, len(at)):
        at[i] = max([at[i - 1], *(at[first] + width + 2 for first, width in needs[i])])
    left = dict(zip(starts, at))
    shown = []
    for cells in placed:
        for n in range(max((len(lines) for _, _, lines in cells), default=0)):
            parts, length = [], 0
            for start, _, lines in cells:
                if n < len(lines) and lines[n]:
                    gap = max(left[start] - length, 2 if length else 0)
                    parts += [" " * gap, lines[n]]
                    length += gap + len(lines[n])
            shown.append("".join(parts).rstrip())
    return [line for line in shown if line]


def page_text(html: str | None) -> str:
    """The visible text of a page; "" for a null or empty one.

    Broken markup is read as far as it makes sense. Time grows with the length of the page, however deep its tags are nested.
    """
    page = PageText()
    try:
        page.feed(html or "")
        page.close()
    except AssertionError:  # the parser's answer to a declaration that it can't read
        page = PageText()
        page.feed((html or "").replace("<![", "<!-- ").replace("<!ELEMENT", "<!--"))
        page.close()
    return page.text()


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """All columns of `pages` and the visible text of each page; a column named like `into` is replaced."""

    @F.arrow_udf("string")
    def render(batch: pa.Array) -> pa.Array:
        return pa.array([page_text(h) for h in batch.to_pylist()], pa.string())

    return pages.select(*[F.col(f"`{c}`") for c in pages.columns if c != into], render(F.col(html)).alias(into))
