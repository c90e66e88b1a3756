"""Visible text of HTML pages, laid out as a browser would show it.

A tree builder reads the tags in order, closes elements whose end tags are implied and skips what is
not shown (scripts, styles, comments, hidden elements, all but the texts of drawings). Text flows into a writer that collapses white
space outside ``pre``, starts blocks on lines of their own with an empty line between paragraphs,
marks and indents list items, and aligns the cells of tables in columns.

Defined results for odd input: null html gives null text; an empty page or one without visible text
gives an empty text; broken markup is read to the end, unclosed elements end with the page; repeated
rows get equal texts; an empty table gives an empty result; further columns pass through
``extract_text`` unless they bear the name of the output column.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?>(?:[^>"']++|"[^"]*"|'[^']*')*))>|[!?/][^>]*+>)""", re.S)
UNBALANCED = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
MAY_HIDE = re.compile("hidden|style", re.I)
# Parts of a style in which colons and semicolons do not separate declarations.
STYLE_VALUES = re.compile(r"""/\*.*?\*/|"[^"]*"|'[^']*'|\([^)]*\)""", re.S)
SPACES = str.maketrans("\t\n\r\f", "    ")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("script style template title noscript iframe object datalist audio video annotation annotation-xml".split())
# Drawings show the text of these elements, unless it lies in those below.
SVG_TEXT = ("text", "foreignobject")
SVG_UNSEEN = set("defs desc metadata symbol clippath mask pattern marker".split())
RAW = {t: re.compile(rf"</{t}(?=[\s/>])", re.I) for t in ("script", "style", "title", "textarea", "iframe")}
# Empty lines around an element: 1 separates paragraphs, 0 only starts a new line.
PARAGRAPHS = dict.fromkeys("p h1 h2 h3 h4 h5 h6 blockquote pre figure table ul ol dl menu hr".split(), 1)
BLOCKS = PARAGRAPHS | dict.fromkeys(
    ("address article aside body caption center dd details dialog div dt fieldset figcaption footer form "
     "header hgroup html legend li main nav option optgroup search section summary tr").split(), 0)
# An opening tag ends the open elements named first, up to the nearest of those named second.
CELLS, ROWS = {"td", "th", "caption"}, {"thead", "tbody", "tfoot"}
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "table"}), "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}), "option": ({"option"}, {"select", "table"}),
    "tr": (CELLS | {"tr"}, {"table"}), "td": (CELLS, {"table"}), "th": (CELLS, {"table"}),
} | {t: (CELLS | ROWS | {"tr"}, {"table"}) for t in ROWS}
P_ENDS = ({"p"}, {"table", "button", "object"} | CELLS)
PAD = 40  # columns are aligned up to this width; longer cells stay whole


def attributes_of(source: str) -> dict[str, str]:
    """Names and values of a tag's attributes; of equal names the first counts."""
    out: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(source):
        out.setdefault(name.lower(), html.unescape("".join(values)))
    return out


def hides(source: str) -> bool:
    """Whether a tag's attributes hide its element."""
    if not MAY_HIDE.search(source):
        return False
    found = attributes_of(source)
    style = {}
    for part in STYLE_VALUES.sub(" ", found.get("style", "")).lower().split(";"):
        name, _, value = part.partition(":")
        style[name.strip()] = value.replace("!important", "").strip()
    return "hidden" in found or style.get("display") == "none" or style.get("visibility") == "hidden"


class Writer:
    """Text of one flow: the page or a table cell."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.indent, self.mark = 0, False, 0, ""

    def line(self, empty: int = 0) -> None:
        """The next text starts a new line, after ``empty`` empty lines."""
        self.breaks, self.space = max(self.breaks, 1 + empty), False

    def text(self, value: str, keep: bool = False) -> None:
        if keep:
            self._start()
            self.parts.append(value)
            return
        words = value.translate(SPACES) if not value.isprintable() else value
        while "  " in words:
            words = words.replace("  ", " ")
        body = words.strip(" ")
        if body:
            gap = self.space or words[0] == " "
            self._start(gap)
            self.parts.append(body)
            self.space = words[-1] == " "
        elif words:
            self.space = True

    def _start(self, gap: bool = False) -> None:
        if self.breaks or not self.parts:
            lead = "  " * max(0, self.indent - bool(self.mark)) + self.mark
            self.parts.append(("\n" * self.breaks if self.parts else "") + lead)
            self.breaks, self.mark = 0, ""
        elif gap:
            self.parts.append(" ")
        self.space = False

    def done(self) -> str:
        return "".join(self.parts).rstrip()


def align(rows: list[dict[int, str]]) -> Iterator[str]:
    """Lines of a table; ``rows`` map columns to texts."""
    width: Counter[int] = Counter()
    for row in rows:
        for k, cell in row.items():
            width[k] = max(width[k], min(PAD, max(map(len, cell.split("\n")))))
    used = sorted(k for k in width if width[k])
    for row in rows:
        for line in zip_longest(*[row.get(k, "").split("\n") for k in used], fillvalue=""):
            text = "  ".join(c.ljust(width[k]) for k, c in zip(used, line, strict=True)).rstrip()
            if text:
                yield text


class Page:
    """Open elements of a page, and the writers that their text goes to."""

    def __init__(self) -> None:
        self.open: list[str] = []
        self.count: Counter[str] = Counter()
        self.hidden_from: int | None = None  # depth of the outermost hidden element
        self.writers = [Writer()]
        self.tables: list[dict] = []
        self.lists: list[int | None] = []

    def start(self, tag: str, attributes: str) -> None:
        if tag in ENDS:
            self._close_implied(*ENDS[tag])
        if tag in BLOCKS:
            self._close_implied(*P_ENDS)
        out = self.writers[-1]
        if tag in VOID:
            if self.hidden_from is None and tag in ("br", "hr"):
                out.breaks, out.space = (out.breaks + 1 if tag == "br" else 2), False
            return
        drawing = self.count["svg"] and not self.count["foreignobject"]
        if attributes.endswith("/") and (drawing or self.count["math"] or tag in ("svg", "math")):
            return  # only there a slash ends the element
        self.open.append(tag)
        self.count[tag] += 1
        if self.hidden_from is None and (tag in UNSEEN or drawing and tag in SVG_UNSEEN or attributes and hides(attributes)):
            self.hidden_from = len(self.open)
        if self.hidden_from is not None:
            return
        if tag in ("td", "th") and self.tables:
            found = attributes_of(attributes) if "span" in attributes.lower() else {}
            sizes = [re.match(r"\s*(\d{1,4})", found.get(n, "")) for n in ("colspan", "rowspan")]
            self.tables[-1]["span"] = tuple(min(100, max(1, int(n[1]))) if n else 1 for n in sizes)
            self.writers.append(Writer())
        elif tag in BLOCKS:
            nested = tag in ("ul", "ol", "menu") and self.lists
            out.line(0 if nested else BLOCKS[tag])
        if drawing and tag == "text":
            out.space = True  # texts of a drawing stand apart
        elif tag == "table":
            self.tables.append({"rows": [], "below": {}, "span": (1, 1)})
        elif tag == "tr" and self.tables:
            self._new_row()
        elif tag in ("ul", "ol", "menu"):
            self.lists.append(0 if tag == "ol" else None)
            out.indent += 1
        elif tag == "li":
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
                out.mark = f"{self.lists[-1]}. "
            else:
                out.mark = "- "

    def end(self, tag: str) -> None:
        if tag == "p" and not self.count["p"]:
            self.writers[-1].line(1)
        if not self.count[tag]:
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth] == tag:
                while len(self.open) > depth:
                    self._pop()
                return
            if self.open[depth] in CELLS and tag not in CELLS | ROWS | {"tr", "table"}:
                return  # an end tag inside a cell closes nothing outside it

    def _close_implied(self, ends: set[str], within: set[str]) -> None:
        if not any(self.count[t] for t in ends):
            return
        last = None
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth] in ends:
                last = depth
            elif self.open[depth] in within:
                break
        while last is not None and len(self.open) > last:
            self._pop()

    def _new_row(self) -> None:
        table = self.tables[-1]
        table["rows"].append({})
        table["below"] = {k: n - 1 for k, n in table["below"].items() if n > 1}

    def _pop(self) -> None:
        tag, depth = self.open.pop(), len(self.open) + 1
        self.count[tag] -= 1
        if self.hidden_from is not None:
            if self.hidden_from == depth:
                self.hidden_from = None
            return
        if tag in ("td", "th") and self.tables:
            table, text = self.tables[-1], self.writers.pop().done()
            if not table["rows"]:
                self._new_row()
            row, (columns, rows) = table["rows"][-1], table["span"]
            at = table.setdefault("next", {}).get(id(row), 0)
            while table["below"].get(at):
                at += 1
            row[at] = text
            if rows > 1:
                table["below"] |= {k: rows for k in range(at, at + columns)}
            table["next"] = {id(row): at + columns}
        elif tag == "table":
            out = self.writers[-1]
            for line in align(self.tables.pop()["rows"]):
                out.line()
                out.text(line, keep=True)
        elif tag in ("ul", "ol", "menu") and self.lists:
            self.lists.pop()
            self.writers[-1].indent = max(0, self.writers[-1].indent - 1)
        if tag in BLOCKS:
            self.writers[-1].line(0 if self.lists and tag in ("ul", "ol", "menu") else BLOCKS[tag])
        if tag == "li":
            self.writers[-1].mark = ""

    def text(self, value: str) -> None:
        if self.count["svg"] and not any(self.count[t] for t in SVG_TEXT):
            return
        if self.hidden_from is None and value:
            value = html.unescape(value) if "&" in value else value
            self.writers[-1].text(value, keep=bool(self.count["pre"] or self.count["textarea"]))


def render(source: str) -> str:
    """The visible text of one page."""
    page, at, last = Page(), 0, source.rfind(">")
    while True:
        tag = source.find("<", at)
        if tag > last:  # no tag can end any more, but a comment may be left open
            tag = source.find("<!--", tag)
        found = MARKUP.match(source, tag) or UNBALANCED.match(source, tag) if tag >= 0 else None
        if tag < 0:
            page.text(source[at:])
            break
        if not found:  # a bare "<" is text
            page.text(source[at:tag + 1])
            at = tag + 1
            continue
        page.text(source[at:tag])
        at = found.end()
        name = (found[2] or "").lower()
        if name and found[1]:
            page.end(name)
        elif name:
            page.start(name, found[3])
            if name in RAW and page.open[-1:] == [name]:  # no markup inside
                close = RAW[name].search(source, at)
                page.text(source[at:close.start() if close else len(source)])
                at = close.start() if close else len(source)
    while page.open:
        page._pop()
    return page.writers[0].done()


def extract_text(pages: DataFrame, source: str = "html", target: str = "text") -> DataFrame:
    """``pages`` without ``source`` and with its visible text as ``target``."""
    kept = [c for c in pages.columns if c not in (source, target)]
    schema = T.StructType([*[pages.schema[c] for c in kept], T.StructField(target, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if h is None else render(h) for h in batch.column(source).to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(texts, pa.string())],
                                             names=[*kept, target])

    return pages.select(*[f"`{c}`" for c in kept], source).mapInArrow(run, schema)
