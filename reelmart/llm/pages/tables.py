"""Format table cells as aligned plain-text columns."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

_GUTTER = 2

# Cap padding to keep the output size bounded. Text is never truncated: a cell that exceeds these width or position
# limits shifts the rest of its own line to the right.
_MAX_PADDED_CELL_WIDTH = 60
_MAX_PADDED_LINE_WIDTH = 400
_MAX_ALIGNED_COLUMNS = 100


class Cell(NamedTuple):
    """A table cell's text lines, column span and row span."""

    lines: list[str]
    columns: int = 1
    rows: int = 1


def format_table(rows: list[list[Cell]]) -> list[str]:
    """Render a table as lines of text with left-aligned columns."""
    positioned_rows = list(_assign_cell_columns(rows))
    spans_by_end_column = defaultdict(set)
    for start_column, end_column, lines in (
        cell for row in positioned_rows for cell in row
    ):
        spans_by_end_column[end_column].add(
            (
                start_column,
                min(max(map(_display_width, lines)), _MAX_PADDED_CELL_WIDTH) + _GUTTER,
            )
        )
    column_offsets = [0]
    for column in range(1, max(spans_by_end_column, default=0)):
        required_offset = max(
            [
                column_offsets[-1],
                *(
                    column_offsets[start_column] + width
                    for start_column, width in spans_by_end_column[column]
                ),
            ]
        )
        column_offsets.append(min(required_offset, _MAX_PADDED_LINE_WIDTH))
    return [
        line for row in positioned_rows for line in _render_row(row, column_offsets)
    ]


def _assign_cell_columns(
    rows: list[list[Cell]],
) -> Iterator[list[tuple[int, int, list[str]]]]:
    """Yield each row's non-empty cells as (start column, exclusive end column, lines) tuples."""
    next_free_row = [0] * (_MAX_ALIGNED_COLUMNS + 1)
    for row_index, row in enumerate(rows):
        column, positioned_cells = 0, []
        for cell in row:
            while column < _MAX_ALIGNED_COLUMNS and next_free_row[column] > row_index:
                column += 1
            end_column = min(column + cell.columns, _MAX_ALIGNED_COLUMNS + 1)
            next_free_row[column:end_column] = [row_index + cell.rows] * (
                end_column - column
            )
            if cell.lines:
                positioned_cells.append((column, end_column, cell.lines))
            column = min(end_column, _MAX_ALIGNED_COLUMNS)
        yield positioned_cells


def _render_row(
    row: list[tuple[int, int, list[str]]], column_offsets: list[int]
) -> Iterator[str]:
    height = max((len(lines) for _, _, lines in row), default=0)
    parts = [[] for _ in range(height)]
    widths = [0] * height
    for column, _, lines in row:
        for line_index, line in enumerate(lines):
            if line:
                padding = max(
                    column_offsets[column] - widths[line_index],
                    _GUTTER if parts[line_index] else 0,
                )
                parts[line_index].append(" " * padding + line)
                widths[line_index] += padding + _display_width(line)
    return map("".join, parts)


def _display_width(line: str) -> int:
    """Return a line's monospace display width, counting wide characters as 2 and combining characters as 0."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )
