"""Visible text of web pages, laid out as a reader would see it.

The markup is read into a stack of open elements with the tags that HTML
implies: a new paragraph closes the last one, a new list item or table cell its
predecessor. Elements that a browser doesn't show are skipped. Blocks stand on
lines of their own, paragraphs between blank lines, list items behind their
mark, and the cells of a table in aligned columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignkit.llm.storage import read_corpus

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
UNSEEN = {"head", "script", "style", "template", "noscript", "title", "iframe", "object", "audio", "video", "canvas", "svg",
          "select", "datalist", "textarea"}
#: Elements with a blank line around them, and others that only start a line of their own.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset",
                   "figcaption", "footer", "form", "header", "html", "legend", "li", "main", "nav", "section", "summary", "tr"}
#: A start tag closes the open elements on the left side, looking no further out than the right side.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "body": ({"head"}, set()),
}
#: End tags of inner elements don't reach beyond these.
WALLS = {"td", "th", "table", "li"}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
_SPACES = re.compile(r"[ \t\n\r\f]+")
_UNFINISHED = re.compile(r"<[A-Za-z/!?]")

#: Blanks between the columns of a table, and the largest spans of a cell that browsers accept.
GAP, MOST_COLUMNS, MOST_ROWS = "  ", 1000, 65534


class _Flow:
    """Text that is laid out together: a page, a list item or a table cell."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0  # line ends due before the next text
        self.open = False  # whether the last line has text that a word could follow
        self.space = False

    def line(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def write(self, text: str, exact: bool = False) -> None:
        if not exact:
            text = _SPACES.sub(" ", text)
            starts, ends, text = text.startswith(" "), text.endswith(" "), text.strip(" ")
            if not text:
                self.space = self.space or starts
                return
            text = " " + text if (self.space or starts) and self.open and not self.breaks else text
            self.space = ends
        if self.breaks and self.parts:
            self.parts.append("\n" * self.breaks)
        self.parts.append(text)
        self.breaks, self.open = 0, True

    def text(self) -> str:
        return "".join(self.parts).strip("\n")


class _Table:
    """Cells at their columns; a cell may span several columns and reach into later rows."""

    def __init__(self):
        self.rows: list[list[tuple[int, int, str]]] = []  # cells as column, columns spanned, text
        self.taken: dict[int, int] = {}  # the row from which on a column is free again
        self.column = 0

    def row(self) -> None:
        self.rows.append([])
        self.column = 0

    def cell(self, text: str, columns: int, rows: int) -> None:
        if not self.rows:
            self.row()
        row = len(self.rows) - 1
        while self.taken.get(self.column, 0) > row:
            self.column += 1
        self.rows[-1].append((self.column, columns, text))
        if rows > 1:
            self.taken.update(dict.fromkeys(range(self.column, self.column + columns), row + rows))
        self.column += columns

    def text(self) -> str:
        rows = [r for r in self.rows if any(text for _, _, text in r)]
        cells = [cell for r in rows for cell in r]
        widths = dict.fromkeys(sorted({column for column, _, _ in cells}), 0)  # of the columns in which a cell starts
        for column, columns, text in sorted(cells, key=lambda cell: cell[1]):
            inside = [c for c in range(column, column + columns) if c in widths]
            missing = len(text) - sum(widths[c] for c in inside) - len(GAP) * (len(inside) - 1)
            widths[inside[-1]] += max(missing, 0)
        starts, at = {}, 0
        for column, width in widths.items():
            starts[column] = at
            at += width + len(GAP)
        lines = []
        for r in rows:
            pieces, at = [], 0
            for column, _, text in r:
                if text:
                    pieces += [" " * (starts[column] - at), text]
                    at = starts[column] + len(text)
            lines.append("".join(pieces))
        return "\n".join(lines)


def _span(value: str | None, most: int) -> int:
    """A cell's span as browsers read it: 1 unless it is a positive number, and ``most`` at most."""
    return min(max(int(value), 1), most) if re.fullmatch("[0-9]{1,9}", value or "") else 1


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # tag, whether it hides its content, whether it keeps white space
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands
        self.spans: list[tuple[int, int]] = []  # columns and rows of the open cells
        self.flows = [_Flow()]
        self.lists: list[int | None] = []  # the next number, or None for bullets
        self.tables: list[_Table] = []
        self.hidden = self.exact = 0

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag in BLOCKS:
            self._close({"p"}, WALLS)
        values = dict(attrs)
        if tag in VOID:
            if self.hidden:
                return
            if tag == "br":
                self.flows[-1].breaks, self.flows[-1].space = self.flows[-1].breaks + 1, False
            elif tag == "hr":
                self.flows[-1].line(2)
            elif tag == "img" and values.get("alt"):
                self.flows[-1].write(values["alt"])
            return
        hides = tag in UNSEEN or "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style") or ""))
        self.places[tag].append(len(self.open))
        self.open.append((tag, hides, tag == "pre"))
        self.hidden, self.exact = self.hidden + hides, self.exact + (tag == "pre")
        if self.hidden:
            return
        if tag in BLOCKS:
            self.flows[-1].line(2 if tag in SPACED and not (tag in ("ul", "ol") and self.lists) else 1)
        if tag in ("ul", "ol"):
            start = values.get("start") or ""
            self.lists.append((int(start) if re.fullmatch("[0-9]{1,9}", start) else 1) if tag == "ol" else None)
        elif tag == "table":
            self.tables.append(_Table())
        elif tag == "tr" and self.tables:
            self.tables[-1].row()
        elif tag in ("td", "th") and self.tables:
            self.spans.append((_span(values.get("colspan"), MOST_COLUMNS), _span(values.get("rowspan"), MOST_ROWS)))
        if tag == "li" or tag in ("td", "th") and self.tables:
            self.flows.append(_Flow())

    def handle_endtag(self, tag):
        if tag == "p" and not self.places["p"]:
            self.handle_starttag("p", [])
        self._close({tag}, WALLS - {tag} if tag not in ("table", "tr", "ul", "ol", "body", "html") else set())

    def handle_data(self, data):
        if not self.hidden:
            self.flows[-1].write(data, bool(self.exact))

    def _close(self, tags: set[str], walls: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all inside it, unless one of ``walls`` stands between."""
        at, wall = (max((self.places[t][-1] for t in names if self.places[t]), default=-1) for names in (tags, walls))
        while at >= wall and len(self.open) > at >= 0:
            self._pop()

    def _pop(self) -> None:
        tag, hides, exact = self.open.pop()
        self.places[tag].pop()
        self._leave(tag, hides, exact)

    def _leave(self, tag: str, hides: bool, exact: bool) -> None:
        seen = not self.hidden
        self.hidden, self.exact = self.hidden - hides, self.exact - exact
        if not seen:
            return
        if tag == "li":
            text, number = self.flows.pop().text(), self.lists[-1] if self.lists else None
            mark = "- " if number is None else f"{number}. "
            if number is not None:
                self.lists[-1] = number + 1
            self._block(mark + text.replace("\n", "\n" + " " * len(mark)) if text else "")
        elif tag in ("td", "th") and self.tables:
            self.tables[-1].cell(_SPACES.sub(" ", self.flows.pop().text()), *self.spans.pop())
        elif tag in ("ul", "ol"):
            self.lists.pop()
        elif tag == "table":
            self._block(self.tables.pop().text())
        if tag in BLOCKS:
            self.flows[-1].line(2 if tag in SPACED and not (tag in ("ul", "ol") and self.lists) else 1)

    def _block(self, text: str) -> None:
        if text:
            self.flows[-1].line(1)
            self.flows[-1].write(text, exact=True)

    def text(self) -> str:
        while self.open:
            self._pop()
        return self.flows[0].text()


def visible_text(html: str | None) -> str | None:
    """The visible text of a page; null stays null, and markup without text gives an empty text."""
    if html is None:
        return None
    page = _Page()
    # No tag ends behind the last ">": what begins there is left out, as in browsers.
    end = html.rfind(">") + 1
    page.feed(html[:end] + _UNFINISHED.split(html[end:], maxsplit=1)[0])
    page.close()
    return page.text()


@F.arrow_udf(T.StringType())
def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([visible_text(x.as_py()) for x in batch], pa.string())


def extract_text(pages: DataFrame, html_column: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the visible text in ``to``; other columns pass through, repeated rows included.

    A null page gives null, an empty one an empty text, an empty table an empty
    one. Long pages are read whole, in time that grows with their length.
    ``to`` replaces a column of that name.
    """
    return pages.withColumn(to, render(F.col(f"`{html_column}`").cast("string")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_corpus(spark, tables_dir, "pages")).select("page_id", "url", "text")
