"""Render the visible content of HTML pages as plain text, in the style of a text browser.

Block elements start a new line, and blank lines separate paragraphs, headings, lists and tables. List
items get a marker and a hanging indent, preformatted text preserves whitespace, and table cells are
aligned in columns. Boilerplate is not removed, and lines are not wrapped.
"""

import re
import unicodedata
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.llm.batches import map_texts, sanitize_text
from tillworks.llm.html_tree import CELL_TAGS, HEADING_TAGS, LIST_TAGS, Element, parse

# Block elements with vertical margins and with a left margin, respectively.
SPACED_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
INDENTED_TAGS = {"blockquote", "dd"}

# The widest cell that affects column sizing, and the largest column offset. Neither truncates text.
MAX_COLUMN_WIDTH = 80
MAX_ALIGNED_WIDTH = 400

_COLUMN_SEPARATOR = "  "
_NON_BREAKING_SPACE = "\xa0"
_REPEATED_SPACES = re.compile("  +")
# Convert whitespace to spaces and drop soft hyphens, which are only visible where a line wraps.
_WHITESPACE_TRANSLATION = str.maketrans("\t\n\f\r", "    ", "\xad")


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Return each row's ``page_id`` with the ``title`` and visible ``text`` extracted from ``html``.

    Runs in a single pass with no shuffle. Null HTML or a page with no visible content yields empty text,
    and a missing title yields null. Malformed, truncated, long and deeply nested pages are rendered in
    full. Duplicate rows and rows with null IDs are preserved, and empty input returns no rows.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        result_type = pa.struct({"title": pa.string(), "text": pa.string()})
        return pa.array(list(map(render, html_batch.to_pylist())), result_type)

    page_col = map_texts(
        render_batch, "title string, text string", sanitize_text("html")
    )
    return pages_df.select("page_id", page_col.alias("page")).select(
        "page_id", "page.*"
    )


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single HTML page."""
    title, body = parse(html)
    return title, "\n".join(_render_element(body))


class _FlowLayout:
    """Accumulates output lines while laying out an element's content."""

    def __init__(self, in_list: bool):
        self.lines = []
        self._in_list = in_list
        self._line = []
        self._wants_gap = False
        self._number, self._step = None, 1

    def add_content(self, element: Element) -> None:
        """Lay out an element's children."""
        for child in element.children:
            if isinstance(child, Element):
                self._add_element(child)
            elif element.keeps_spaces:
                first_line, *remaining_lines = child.replace(
                    " ", _NON_BREAKING_SPACE
                ).split("\n")
                self._line.append(first_line)
                for line in remaining_lines:
                    self.end_line(even_if_empty=True)
                    self._line.append(line)
            else:
                self._line.append(
                    child
                    if child.isprintable()
                    else child.translate(_WHITESPACE_TRANSLATION)
                )

    def end_line(self, even_if_empty: bool = False) -> None:
        """Collapse repeated spaces in the current line and flush it to the output."""
        if self._line or even_if_empty:
            line = (
                _REPEATED_SPACES.sub(" ", "".join(self._line))
                .strip(" ")
                .replace(_NON_BREAKING_SPACE, " ")
                .rstrip()
            )
            self._line.clear()
            if line or even_if_empty:
                self._add_lines([line])

    def _add_element(self, element: Element) -> None:
        if element.tag == "br":
            self.end_line(even_if_empty=True)
        elif element.is_block or element.tag == "table":
            has_margin = element.tag in SPACED_TAGS and not (
                self._in_list and element.tag in LIST_TAGS
            )
            self._end_block(has_margin)
            self._add_block(element)
            self._end_block(has_margin)
        elif element.tag == "button":
            self._line.append(" ")
            self.add_content(element)
            self._line.append(" ")
        else:
            self.add_content(element)

    def _end_block(self, has_margin: bool) -> None:
        self.end_line()
        self._wants_gap |= has_margin

    def _add_block(self, element: Element) -> None:
        if element.tag == "table":
            self._add_lines(_render_table(element))
        elif element.tag in LIST_TAGS:
            self._add_list(element)
        elif element.tag == "li":
            self._add_lines(
                _apply_hanging_indent(
                    self._marker(element), _render_element(element, in_list=True)
                )
            )
        elif element.tag in INDENTED_TAGS:
            self._add_lines(
                _apply_hanging_indent(_COLUMN_SEPARATOR, _render_element(element))
            )
        else:
            self.add_content(element)

    def _add_list(self, element: Element) -> None:
        saved_state = self._number, self._step, self._in_list
        self._number, self._in_list = None, True
        self._step = -1 if "reversed" in element.attributes else 1
        if element.tag == "ol":
            default_start = 1 if self._step > 0 else len(_find_children(element, "li"))
            self._number = _get_int_attribute(element, "start", default_start)
        self.add_content(element)
        self._number, self._step, self._in_list = saved_state

    def _marker(self, item: Element) -> str:
        if self._number is None:
            return "- "
        number = _get_int_attribute(item, "value", self._number)
        self._number = number + self._step
        return f"{number}. "

    def _add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._wants_gap and self.lines and self.lines[-1] and lines[0]:
                self.lines.append("")
            self._wants_gap = False
            self.lines += lines


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]
    width: int


def _render_element(element: Element, in_list: bool = False) -> list[str]:
    layout = _FlowLayout(in_list)
    layout.add_content(element)
    layout.end_line()
    non_empty_indices = [index for index, line in enumerate(layout.lines) if line]
    return (
        layout.lines[non_empty_indices[0] : non_empty_indices[-1] + 1]
        if non_empty_indices
        else []
    )


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    indent = " " * len(marker)
    return [
        line and (indent if index else marker) + line
        for index, line in enumerate(lines)
    ]


def _render_table(table: Element) -> list[str]:
    rows = [
        row
        for tag in ("thead", "tbody", "tfoot")
        for row_group in _find_children(table, tag)
        for row in _build_cell_grid(row_group)
    ]
    column_offsets = _compute_column_offsets([cell for row in rows for cell in row])
    lines = [
        line
        for caption in _find_children(table, "caption")
        for line in _render_element(caption)
    ]
    for row in rows:
        if any(len(cell.lines) > 1 and cell.width > MAX_COLUMN_WIDTH for cell in row):
            # Treat this as a page layout row: stack the cells to avoid interleaving their lines.
            lines += [line for cell in row for line in cell.lines]
        else:
            lines += _render_row(row, column_offsets)
    return lines


def _build_cell_grid(row_group: Element) -> list[list[_Cell]]:
    """Assign a row group's cells to columns, skipping columns occupied by an earlier rowspan."""
    rows, rowspan_ends = [], {}
    for row_index, row in enumerate(_find_children(row_group, "tr")):
        cells, column = [], 0
        for cell in _find_children(row, *CELL_TAGS):
            while rowspan_ends.get(column, 0) > row_index:
                column += 1
            end_column = column + max(_get_int_attribute(cell, "colspan", 1), 1)
            rowspan = _get_int_attribute(cell, "rowspan", 1) or len(row_group.children)
            if rowspan > 1:
                spanned_columns = range(column, min(end_column, MAX_ALIGNED_WIDTH))
                rowspan_ends |= dict.fromkeys(spanned_columns, row_index + rowspan)
            if lines := _render_element(cell):
                cells.append(
                    _Cell(column, end_column, lines, max(map(_display_width, lines)))
                )
            column = end_column
        rows.append(cells)
    return rows


def _compute_column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Return each column's smallest start offset that leaves room for the preceding cells."""
    cells_by_end = defaultdict(list)
    for cell in cells:
        if cell.width <= MAX_COLUMN_WIDTH:
            cells_by_end[cell.end_column].append(cell)
    offsets, offset = {}, 0
    for column in sorted({cell.first_column for cell in cells}.union(cells_by_end)):
        cell_ends = (
            offsets[cell.first_column] + cell.width + len(_COLUMN_SEPARATOR)
            for cell in cells_by_end[column]
        )
        offsets[column] = offset = min(max([offset, *cell_ends]), MAX_ALIGNED_WIDTH)
    return offsets


def _render_row(row: list[_Cell], offsets: dict[int, int]) -> list[str]:
    height = max((len(cell.lines) for cell in row), default=0)
    parts = [[] for _ in range(height)]
    widths = [0] * height
    for cell in row:
        for index, line in enumerate(cell.lines):
            padding = max(
                offsets[cell.first_column] - widths[index],
                len(_COLUMN_SEPARATOR) if parts[index] else 0,
            )
            parts[index] += [" " * padding, line]
            widths[index] += padding + _display_width(line)
    return ["".join(line).rstrip() for line in parts]


def _display_width(text: str) -> int:
    """Return the number of columns ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_characters = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(
        2 if unicodedata.east_asian_width(character) in "WF" else 1
        for character in base_characters
    )


def _find_children(element: Element, *tags: str) -> list[Element]:
    return [
        child
        for child in element.children
        if isinstance(child, Element) and child.tag in tags
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
