"""Layout-preserving conversion of HTML pages to plain text."""

import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.blocks import Columns, add_computed_columns
from playmart.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PREFORMATTED_TAGS,
    ROW_GROUP_TAGS,
    SPACED_BLOCK_TAGS,
    Element,
    parse_visible_tree,
)

_WHITESPACE_PATTERN = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
# CSS `display` values rendered as blocks, and `white-space` values that preserve whitespace.
_BLOCK_DISPLAYS = frozenset(
    {"block", "flex", "grid", "flow-root", "list-item", "table", "table-row"}
)
_PRESERVE_WHITESPACE_VALUES = frozenset({"pre", "pre-wrap", "break-spaces"})
_GUTTER = 2
# Cap column width and colspan so that one oversized cell cannot add excessive padding to all other rows.
# Longer cells are still rendered in full, but do not widen their column beyond the cap.
_WIDEST_COLUMN, _WIDEST_SPAN = 80, 64


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _display_width(line: str) -> int:
    if line.isascii():
        return len(line)
    return sum(
        1 + (east_asian_width(char) in "WF") for char in line if not combining(char)
    )


def _parse_int_attribute(
    element: Element, attribute: str, default: int | None
) -> int | None:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _preserves_whitespace(element: Element, inherited: bool) -> bool:
    white_space = element.style.get(
        "white-space", "pre" if element.tag in PREFORMATTED_TAGS else "inherit"
    )
    return (
        inherited
        if white_space in ("inherit", "unset")
        else white_space in _PRESERVE_WHITESPACE_VALUES
    )


class _Flow:
    """Line buffer that defers line breaks until the next write, so breaks between adjacent blocks collapse."""

    def __init__(self, in_item: bool = False) -> None:
        self.rows: list[list[str]] = []
        self.breaks, self.space = 0, False
        self.in_item = in_item
        self.item_number: int | None = None

    def lines(self) -> list[str]:
        return ["".join(row).rstrip(" ") for row in self.rows]

    def put(self, text: str) -> None:
        if self.breaks or not self.rows:
            self.rows += [[] for _ in range(self.breaks if self.rows else 1)]
        elif self.space:
            self.rows[-1].append(" ")
        self.rows[-1].append(text)
        self.breaks, self.space = 0, False

    def put_lines(self, lines: list[str], first_prefix: str = "") -> None:
        for index, line in enumerate(lines):
            self.breaks += index > 0
            if line:
                self.put((" " * len(first_prefix) if index else first_prefix) + line)

    def fill(self, nodes: list[Element | str], preformatted: bool = False) -> "_Flow":
        for node in nodes:
            if isinstance(node, Element):
                self.add(node, _preserves_whitespace(node, preformatted))
            elif preformatted:
                self.put_lines(node.split("\n"))
            else:
                collapsed = _WHITESPACE_PATTERN.sub(" ", node)
                self.space |= collapsed.startswith(" ")
                if stripped := collapsed.strip(" "):
                    self.put(stripped.replace("\xa0", " "))
                    self.space = collapsed.endswith(" ")
        return self

    def add(self, element: Element, preformatted: bool) -> None:
        tag = element.tag
        children = element.children
        display = element.style.get("display", "")
        if (
            display.startswith("inline")
            and tag in BLOCK_TAGS
            and tag not in LIST_TAGS
            and tag != "table"
        ):
            # Surround block elements displayed inline with spaces to approximate their margins.
            self.space = True
            self.fill(children, preformatted)
            self.space = True
            return
        is_block = tag in BLOCK_TAGS or display in _BLOCK_DISPLAYS and tag != "br"
        min_breaks = is_block + (
            tag in SPACED_BLOCK_TAGS and not (tag in LIST_TAGS and self.in_item)
        )
        self.breaks = max(self.breaks, min_breaks) + (tag == "br")
        if tag in PREFORMATTED_TAGS and children and isinstance(children[0], str):
            children = [children[0].removeprefix("\n"), *children[1:]]
        if tag in LIST_TAGS:
            outer_item_number, self.item_number = self.item_number, (
                _parse_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            self.fill(children, preformatted)
            self.item_number = outer_item_number
        elif tag == "li":
            self.put_lines(
                _Flow(in_item=True).fill(children, preformatted).lines(),
                self.marker(element),
            )
        elif tag in ("blockquote", "dd"):
            self.put_lines(_Flow().fill(children, preformatted).lines(), "  ")
        elif tag == "table":
            self.put_lines(_render_table(element))
        else:
            self.fill(children, preformatted)
        self.breaks = max(self.breaks, min_breaks)

    def marker(self, item: Element) -> str:
        if self.item_number is None:
            return "- "
        number = _parse_int_attribute(item, "value", self.item_number)
        self.item_number = number + 1
        return f"{number}. "


def _iter_children_by_tag(
    parent: Element,
    tags: frozenset[str] | set[str],
    unmatched_nodes: list[Element | str],
) -> Iterator[Element]:
    for child in parent.children:
        if isinstance(child, Element) and child.tag in tags:
            yield child
        else:
            unmatched_nodes.append(child)


def _layout_table_cells(
    table: Element, non_cell_nodes: list[Element | str]
) -> Iterator[list[_Cell]]:
    """Yield each row's non-empty cells, skipping columns occupied by rowspans from earlier rows."""
    for group in _iter_children_by_tag(table, ROW_GROUP_TAGS, non_cell_nodes):
        occupied_until: dict[int, int] = {}
        for row_index, row in enumerate(
            _iter_children_by_tag(group, {"tr"}, non_cell_nodes)
        ):
            cells, column = [], 0
            for cell in _iter_children_by_tag(row, CELL_TAGS, non_cell_nodes):
                while occupied_until.get(column, 0) > row_index:
                    column += 1
                colspan = min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), _WIDEST_SPAN
                )
                rowspan = max(_parse_int_attribute(cell, "rowspan", 1), 1)
                occupied_until.update(
                    dict.fromkeys(range(column, column + colspan), row_index + rowspan)
                )
                cells.append(
                    _Cell(column, colspan, _Flow().fill(cell.children).lines())
                )
                column += colspan
            yield [cell for cell in cells if cell.lines]


def _render_table(table: Element) -> list[str]:
    """Render the caption and any other non-cell content, followed by the rows with aligned columns."""
    non_cell_nodes: list[Element | str] = []
    rows = [cells for cells in _layout_table_cells(table, non_cell_nodes) if cells]
    widths = [0] * max((cells[-1].column + cells[-1].span for cells in rows), default=0)
    for column, colspan, lines in sorted(
        (cell for cells in rows for cell in cells), key=lambda cell: cell.span
    ):
        required_width = min(max(map(_display_width, lines)), _WIDEST_COLUMN) + _GUTTER
        widths[column + colspan - 1] += max(
            0, required_width - sum(widths[column : column + colspan])
        )
    column_offsets = list(accumulate(widths, initial=0))
    rendered = _Flow().fill(non_cell_nodes).lines()
    for cells in rows:
        height = max(len(cell.lines) for cell in cells)
        line_parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in cells:
            for line_index, line in enumerate(cell.lines):
                padding = max(
                    column_offsets[cell.column] - line_widths[line_index],
                    _GUTTER if line_widths[line_index] else 0,
                )
                line_parts[line_index].append(" " * padding + line)
                line_widths[line_index] += padding + _display_width(line)
        rendered += map("".join, line_parts)
    return rendered


def render_html(html: str | None) -> str:
    """Return the visible text of a single page. See `extract_text` for the layout rules."""
    return "\n".join(_Flow().fill(parse_visible_tree(html or "").children).lines())


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Replace the HTML in `column` with a `text` column containing each page's visible text.

    Paragraphs, headings, lists and tables are separated by a blank line, and other blocks by a line break. List
    items are prefixed with a dash or number and indented by depth, table cells are aligned in columns, and
    preformatted text keeps its whitespace. The page's own CSS can hide an element, make it block or inline, or
    preserve its whitespace. Visible boilerplate such as navigation and footers is retained.

    Pages are rendered independently without a shuffle, so ids may be null or duplicated. Malformed or truncated
    markup yields whatever text is visible, and a null or empty page yields an empty string. An existing `text`
    column is overwritten, and empty input produces an empty DataFrame.
    """

    def render_batch(html_array: pa.Array) -> Columns:
        return {"text": [render_html(html) for html in html_array.to_pylist()]}

    return add_computed_columns(
        pages, render_batch, "text string", column, keep_input=False
    )
