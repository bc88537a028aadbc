"""Render the visible content of HTML pages as plain text, preserving layout."""

import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalsieve.llm import corpus, ragged
from signalsieve.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    HTMLTreeParser,
)

# Tags grouped by default browser style: not rendered, separated by blank lines, or preformatted.
NON_RENDERED_TAGS = set(
    "audio canvas datalist desc head iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)
BLANK_LINE_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
PREFORMATTED_TAGS = {"pre", "textarea"}
LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"option"}
# CSS ``display`` values that make any element render as a block.
BLOCK_DISPLAYS = {
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
}

BULLET = "* "
INDENT = "  "
# Roman numerals for 0 to 9, and the letters substituted for "ivx" at each power of ten.
ROMAN_DIGITS = ["", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix"]
ROMAN_LETTERS = ["ivx", "xlc", "cdm", "m"]
COLUMN_GAP = 2
# Wider cells overflow: they are not truncated and don't widen the column beyond this limit.
MAX_COLUMN_WIDTH = 80
MAX_COLUMN_SPAN = 64

WHITESPACE_PATTERN = re.compile(r"[\t\n\f ]{2,}|[\t\n\f]")
DISPLAY_PATTERN = re.compile(
    r"(?<![\w-])display\s*:\s*([\w-]+)(\s*!\s*important)?", re.I
)
VISIBILITY_PATTERN = re.compile(
    r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.I
)
INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the visible text of each page's ``html`` in reading order.

    Returns one row per page with ``page_id``, ``title`` and ``text``. Scripts, styles and elements
    hidden by an attribute, an inline style or a simple CSS rule are excluded; visible boilerplate
    such as menus and footers is kept. Paragraphs and headings are separated by blank lines, list
    items get markers and indentation, and table cells are aligned in columns.

    Malformed markup is repaired, never rejected. Null or empty HTML produces empty text, and a
    missing title is null. See :mod:`signalsieve.llm` for the handling of null or duplicate ids,
    long pages, extra columns and empty tables, with ``html`` as the text column.
    """

    def render_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.chunk_batches(batches, "html"):
            sources = (
                html.decode(errors="replace") for html in batch["html"].to_pylist()
            )
            titles, texts = (
                pa.array(column, pa.string()) for column in zip(*map(render, sources))
            )
            yield pa.record_batch(
                [batch["page_id"], titles, texts], ["page_id", "title", "text"]
            )

    html = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html")
    html_df = pages.select(F.col("page_id").cast("bigint"), html)
    html_df = corpus.deduplicate_by_key(html_df, "page_id", "html")
    return corpus.map_batches(
        html_df, render_pages, "page_id bigint, title string, text string"
    )


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a page."""
    page = HTMLTreeParser(html)
    context = Context(_find_hidden_selectors("".join(page.styles)))
    return page.title, "\n".join(_render_lines(page.root.children, context))


class Context(NamedTuple):
    """Rendering state that an element inherits from its ancestors."""

    hiding_selectors: frozenset[str]
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False

    def within(self, element: Element) -> "Context | None":
        """Return the context for an element's children, or None if it is excluded from layout."""
        tag = element.tag
        attrs = element.attrs
        context = self
        display = _get_inline_display(element)
        if tag in NON_RENDERED_TAGS or display == "none":
            return None
        if not display and (
            "hidden" in attrs or (tag == "dialog" and "open" not in attrs)
        ):
            return None
        if not display and self.hiding_selectors:
            classes = (f".{name}" for name in attrs.get("class", "").split())
            suffixes = ["", f"#{attrs.get('id', '')}", *classes]
            if not self.hiding_selectors.isdisjoint(
                [*suffixes[1:], *(tag + suffix for suffix in suffixes)]
            ):
                return None
        if "style" in attrs and (
            declarations := VISIBILITY_PATTERN.findall(attrs["style"])
        ):
            context = self._replace(visible=declarations[-1].lower() == "visible")
        if tag in PREFORMATTED_TAGS:
            return context._replace(preformatted=True)
        return context._replace(in_list=True) if tag in LIST_TAGS else context


class TextFlow:
    """An output line buffer that collapses the blank lines between adjacent blocks into one."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for part in complete_lines:
                self.line.append(part)
                self.end_line()
        else:
            text = WHITESPACE_PATTERN.sub(" ", text)
            if not self.line or self.line[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self.line.append(text)

    def end_line(self, gap: bool = False) -> None:
        if self.line:
            self.add(["".join(self.line).rstrip(" ")])
            self.line = []
        self.gap |= gap

    def add(self, lines: Iterable[str]) -> None:
        for line in lines:
            if self.gap and line and self.lines and self.lines[-1]:
                self.lines.append("")
            if line or self.lines:
                self.lines.append(line)
            self.gap = False


class Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    align: str


def _find_hidden_selectors(stylesheet: str) -> frozenset[str]:
    """Return the selectors that top-level CSS rules resolve to ``display: none``."""
    depth, selectors = 0, []
    normal: dict[str, str] = {}
    important: dict[str, str] = {}
    parts = re.split(r"([{}])", re.sub(r"(?s)/\*.*?(\*/|$)", "", stylesheet))
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{" and depth == 0:
            selectors = [
                selector.strip() for selector in text.rpartition(";")[2].split(",")
            ]
        elif brace == "}" and depth == 1:
            for display, is_important in DISPLAY_PATTERN.findall(text.lower()):
                (important if is_important else normal).update(
                    dict.fromkeys(selectors, display)
                )
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)
    return frozenset(
        name for name, display in (normal | important).items() if display == "none"
    )


def _get_inline_display(element: Element) -> str | None:
    """Return the last inline ``display`` value, giving precedence to ``!important``."""
    if "style" not in element.attrs:
        return None
    declarations = DISPLAY_PATTERN.findall(element.attrs["style"].lower())
    return (
        sorted(declarations, key=lambda decl: bool(decl[1]))[-1][0]
        if declarations
        else None
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = INTEGER_PATTERN.match(element.attrs.get(attribute, ""))
    return int(match[1]) if match else default


def _format_list_number(number: int, list_type: str) -> str:
    """Format an item number for list ``type`` a, A, i or I, falling back to decimal."""
    parts = []
    if list_type in ("a", "A"):
        quotient = number
        while quotient > 0:
            quotient, letter_idx = divmod(quotient - 1, 26)
            parts.append(string.ascii_lowercase[letter_idx])
    elif list_type in ("i", "I") and 0 < number < 4000:
        for digit, letters in zip(reversed(str(number)), ROMAN_LETTERS):
            parts.append(ROMAN_DIGITS[int(digit)].translate(dict(zip(b"ivx", letters))))
    numeral = "".join(reversed(parts)) or str(number)
    return numeral.upper() if list_type.isupper() else numeral


def _get_list_numbering(element: Element, context: Context) -> tuple[int, int]:
    """Return the start number and step of an ordered list."""
    if "reversed" not in element.attrs:
        return _get_int_attribute(element, "start", 1), 1
    items = (node for node in element.children if getattr(node, "tag", None) == "li")
    return (
        _get_int_attribute(
            element, "start", sum(context.within(item) is not None for item in items)
        ),
        -1,
    )


def _display_width(line: str) -> int:
    """Return the width of a line in terminal columns."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in base_chars
    )


def _render_lines(nodes: list[Element | str], context: Context) -> list[str]:
    flow = TextFlow()
    _render_children(Element("div", children=nodes), flow, context)
    flow.end_line()
    while flow.lines and not flow.lines[-1]:
        flow.lines.pop()
    return flow.lines


def _apply_hanging_indent(marker: str, lines: list[str]) -> Iterator[str]:
    for i, line in enumerate(lines):
        yield line and (" " * len(marker) if i else marker) + line


def _render_children(parent: Element, flow: TextFlow, parent_context: Context) -> None:
    nodes = parent.children
    if parent.tag == "details" and "open" not in parent.attrs:
        nodes = [node for node in nodes if getattr(node, "tag", None) == "summary"][:1]
    ordinal, step = (
        _get_list_numbering(parent, parent_context) if parent.tag == "ol" else (0, 0)
    )
    for node in nodes:
        if isinstance(node, str):
            flow.write(
                node if parent_context.visible else " ", parent_context.preformatted
            )
        elif (context := parent_context.within(node)) is None:
            continue
        elif node.tag == "br":
            flow.write("\n", preformatted=True)
        elif (
            node.tag not in LINE_BREAK_TAGS
            and _get_inline_display(node) not in BLOCK_DISPLAYS
        ):
            _render_children(node, flow, context)
        else:
            gap = node.tag in BLANK_LINE_TAGS and not (
                node.tag in LIST_TAGS and parent_context.in_list
            )
            flow.end_line(gap)
            if node.tag == "table":
                flow.add(_table(node, context))
            elif node.tag in ("li", "dd", "blockquote"):
                marker = BULLET if node.tag == "li" else INDENT
                if node.tag == "li" and step:
                    ordinal = _get_int_attribute(node, "value", ordinal)
                    marker = f"{_format_list_number(ordinal, parent.attrs.get('type', ''))}. "
                    ordinal += step
                flow.add(
                    _apply_hanging_indent(marker, _render_lines(node.children, context))
                )
            else:
                _render_children(node, flow, context)
            flow.end_line(gap)


def _iter_table_parts(
    parent: Element, tags: set[str], parent_context: Context, leading_lines: list[str]
) -> Iterator[tuple[Element, Context]]:
    """Yield the displayed rows or cells of ``parent`` with their contexts.

    Captions and misplaced content are appended to ``leading_lines``, which precede the table.
    """
    for node in parent.children:
        if isinstance(node, str) or node.tag not in tags | ROW_GROUP_TAGS | {"form"}:
            leading_lines += _render_lines([node], parent_context)
        elif (context := parent_context.within(node)) and node.tag in tags:
            yield node, context
        elif context:
            yield from _iter_table_parts(node, tags, context, leading_lines)


def _table(table: Element, table_context: Context) -> list[str]:
    lines: list[str] = []
    rows: list[list[Cell]] = []
    next_free_row: dict[int, int] = defaultdict(int)
    for row, row_context in _iter_table_parts(table, {"tr"}, table_context, lines):
        cells, column = [], 0
        for cell, context in _iter_table_parts(row, CELL_TAGS, row_context, lines):
            while next_free_row[column] > len(rows):
                column += 1
            span = min(max(_get_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN)
            align = cell.attrs.get("align", "").lower()
            cells.append(
                Cell(column, span, _render_lines(cell.children, context), align)
            )
            end_row = len(rows) + _get_int_attribute(cell, "rowspan", 1)
            next_free_row.update(dict.fromkeys(range(column, column + span), end_row))
            column += span
        rows.append([cell for cell in cells if cell.lines])

    widths = [0] * (max(next_free_row, default=0) + 1)
    for cell in sorted(
        (cell for cells in rows for cell in cells), key=lambda cell: cell.span
    ):
        required_width = (
            min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        )
        end = cell.column + cell.span
        widths[end - 1] += max(required_width - sum(widths[cell.column : end]), 0)
    offsets = [0, *accumulate(widths)]
    return lines + [
        line for cells in rows for line in _render_table_row(cells, offsets)
    ]


def _render_table_row(cells: list[Cell], offsets: list[int]) -> list[str]:
    parts: list[list[str]] = [
        [] for _ in range(max((len(c.lines) for c in cells), default=0))
    ]
    line_widths = [0] * len(parts)
    for cell in cells:
        left = offsets[cell.column]
        for i, text in enumerate(cell.lines):
            slack = max(
                offsets[cell.column + cell.span]
                - COLUMN_GAP
                - left
                - _display_width(text),
                0,
            )
            start = left + {"right": slack, "center": slack // 2}.get(cell.align, 0)
            padding = max(start - line_widths[i], COLUMN_GAP if line_widths[i] else 0)
            parts[i].append(" " * padding + text)
            line_widths[i] += padding + _display_width(text)
    return ["".join(line).rstrip(" ") for line in parts]
