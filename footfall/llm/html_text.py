"""Extract visible text from web pages, with block spacing, lists and aligned tables."""

import re
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import Column

from footfall.llm.chunks import apply_chunked_udf
from footfall.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse,
)

COLUMN_GAP = 2
# Cap alignment so that one large cell cannot inflate every row. Text is never truncated.
MAX_COLUMN_WIDTH = 80
MAX_ALIGNED_WIDTH = 400
MAX_ROW_SPAN = 100

_PARAGRAPH_TAGS = HEADINGS | frozenset(
    "blockquote dl figure hr listing p pre table xmp".split()
)
_LINE_BREAK_TAGS = BLOCKS | ROW_GROUPS | CELLS | {"caption", "option", "tr"}
_BULLET = "* "
_INDENTS = {"blockquote": "  ", "dd": "  "}
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)
_COLLAPSIBLE_WHITESPACE_RE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
# CSS ``white-space`` values that preserve spaces.
_PRESERVE_WHITESPACE_MODES = ("pre", "pre-wrap", "break-spaces")
# Roman numerals for thousands, hundreds, tens and ones.
_ROMAN = (
    ("", "m", "mm", "mmm"),
    ("", "c", "cc", "ccc", "cd", "d", "dc", "dcc", "dccc", "cm"),
    ("", "x", "xx", "xxx", "xl", "l", "lx", "lxx", "lxxx", "xc"),
    ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix"),
)


def extract_visible_text(html: Column | str) -> Column:
    """Extract all text that a browser would display, including navigation and footers.

    Paragraphs and headings are separated by blank lines, and other blocks get their own lines.
    List items are indented after a ``*``, number, letter or Roman numeral, and table cells are
    padded into columns. Whitespace is collapsed unless the page preserves it. The head, scripts
    and comments are excluded, as is content hidden by attributes, inline styles or simple rules
    in embedded style sheets.

    Returns null for a null page and an empty string for a page with no visible text. Malformed
    markup of any length or depth is parsed on a best-effort basis.
    """

    def render_chunk(chunk: pa.RecordBatch) -> pa.Array:
        pages = chunk["html"].to_pylist()
        return pa.array([page and render(page) for page in pages], pa.string())

    return apply_chunked_udf(render_chunk, "string", html=html)


def render(html: str) -> str:
    """Render a single page as plain text. See :func:`extract_visible_text`."""
    return "\n".join(_render_lines(parse(html)))


def _render_lines(element: Element) -> list[str]:
    layout = _TextLayout()
    layout.add_content(element)
    layout.break_line()
    non_empty = [index for index, line in enumerate(layout.lines) if line]
    return layout.lines[non_empty[0] : non_empty[-1] + 1] if non_empty else []


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number for the given list ``type``, using digits if it cannot be represented."""
    if list_type in ("a", "A") and number > 0:
        rest, index = divmod(number - 1, len(ascii_lowercase))
        label = (
            _format_list_number(rest, list_type) if rest else ""
        ) + ascii_lowercase[index]
    elif list_type in ("i", "I") and 0 < number < 4000:
        label = "".join(
            numerals[int(digit)] for numerals, digit in zip(_ROMAN, f"{number:04}")
        )
    else:
        label = str(number)
    return label.upper() if list_type.isupper() else label


class _ListMarkers:
    """Generates the bullets or numbers for the items of one list."""

    def __init__(self, element: Element):
        self._kind = (
            element.attributes.get("type", "1") if element.tag == "ol" else None
        )
        self._step = -1 if "reversed" in element.attributes else 1
        num_items = sum(
            getattr(child, "tag", None) == "li" for child in element.children
        )
        self._next = _parse_int_attribute(
            element, "start", num_items if self._step < 0 else 1
        )

    def of(self, item: Element) -> str:
        """Return the marker for the next item and advance the numbering."""
        if self._kind is None:
            return _BULLET
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{_format_list_number(number, self._kind)}. "


class _TextLayout:
    """Accumulates completed ``lines`` and buffers the current line."""

    def __init__(self):
        self.lines: list[str] = []
        self._parts: list[str] = []
        self._wants_gap = False
        # ``_indent`` prefixes the current block's lines; ``_lead`` prefixes only the next line.
        self._indent = self._lead = ""
        self._open_lists: list[_ListMarkers] = []

    def add_content(self, element: Element) -> None:
        """Lay out all children of an element."""
        for child in element.children:
            self._add(child, element)

    def break_line(self, gap: bool = False) -> None:
        """End the line if it has text. With ``gap``, insert a blank line before the next text."""
        if self._parts:
            self._finish_line()
        self._wants_gap |= gap

    def _add(self, node: Element | str, parent: Element) -> None:
        if isinstance(node, str):
            self._add_text(node, parent.white_space)
        elif node.tag == "br":
            self._finish_line()
        elif node.tag == "table":
            self._add_table(node)
        elif (
            node.display in _BLOCK_DISPLAYS
            or node.tag in _LINE_BREAK_TAGS
            and not node.display
        ):
            self._add_block(node)
        else:
            self.add_content(node)

    def _add_text(self, text: str, white_space: str) -> None:
        preserve_spaces = white_space in _PRESERVE_WHITESPACE_MODES
        if preserve_spaces or white_space == "pre-line":
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._add_text(line, white_space)
                self._finish_line()
        if not preserve_spaces:
            text = _COLLAPSIBLE_WHITESPACE_RE.sub(" ", text)
            if not self._parts or self._parts[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._parts.append(text)

    def _finish_line(self) -> None:
        text = "".join(self._parts).replace("\xa0", " ").rstrip(" \t")
        self._parts.clear()
        if self._wants_gap and text and self.lines and self.lines[-1]:
            self.lines.append("")
        self.lines.append(text and self._lead + text)
        if text:
            self._wants_gap, self._lead = False, self._indent

    def _add_block(self, block: Element) -> None:
        is_list = block.tag in LISTS
        gap = block.tag in _PARAGRAPH_TAGS or is_list and not self._open_lists
        self.break_line(gap)
        marker = (
            self._marker(block) if block.tag == "li" else _INDENTS.get(block.tag, "")
        )
        outer_indent = self._indent
        self._indent, self._lead = outer_indent + " " * len(marker), self._lead + marker
        if is_list:
            self._open_lists.append(_ListMarkers(block))
        self.add_content(block)
        if is_list:
            self._open_lists.pop()
        self.break_line(gap)
        self._indent, self._lead = outer_indent, self._lead[: len(outer_indent)]

    def _marker(self, item: Element) -> str:
        return self._open_lists[-1].of(item) if self._open_lists else _BULLET

    def _add_table(self, table: Element) -> None:
        """Lay out the caption and any content outside cells before the rows, as browsers do."""
        self.break_line(gap=True)
        rows = {"thead": [], "tbody": [], "tfoot": []}
        self._gather_rows(table, rows, "tbody")
        self.break_line()
        for line in _render_table([row for group in rows.values() for row in group]):
            self._parts.append(line)
            self._finish_line()
        self.break_line(gap=True)

    def _gather_rows(self, parent: Element, rows: dict[str, list], group: str) -> None:
        for node in parent.children:
            tag = None if isinstance(node, str) else node.tag
            if tag in ROW_GROUPS:
                self._gather_rows(node, rows, tag)
            elif tag == "tr":
                rows[group].append([])
                self._gather_rows(node, rows, group)
            elif tag in CELLS and parent.tag == "tr":
                self.break_line()
                rows[group][-1].append(node)
            else:
                self._add(node, parent)


def _render_table(rows: list[list[Element]]) -> list[str]:
    """Render a table as lines of text, aligning each cell with its column."""
    grid = _assign_cell_columns(rows)
    cells = [cell for row in grid for cell in row]
    edges = sorted({edge for start, end, _ in cells for edge in (start, end)})
    # Offset each column boundary far enough to fit every cell that ends there.
    spans_by_end = {edge: [] for edge in edges}
    for start, end, lines in cells:
        width = min(max(map(len, lines), default=0), MAX_COLUMN_WIDTH)
        spans_by_end[end].append((start, width and width + COLUMN_GAP))
    offsets, offset = {}, 0
    for edge in edges:
        offset = max(
            [offset, *(offsets[start] + width for start, width in spans_by_end[edge])]
        )
        offsets[edge] = min(offset, MAX_ALIGNED_WIDTH)

    table_lines = []
    for row in grid:
        parts: list[list[str]] = [
            [] for _ in range(max((len(cell[2]) for cell in row), default=0))
        ]
        lengths = [0] * len(parts)
        for start, _, lines in row:
            for index, line in enumerate(lines):
                padding = max(
                    offsets[start] - lengths[index], COLUMN_GAP * bool(lengths[index])
                )
                parts[index].append(" " * padding + line)
                lengths[index] += padding + len(line)
        table_lines += map("".join, parts)
    return table_lines


def _assign_cell_columns(
    rows: list[list[Element]],
) -> list[list[tuple[int, int, list[str]]]]:
    """Return each row's cells as (start column, exclusive end column, rendered lines)."""
    grid, row_spans = [], {}
    for row_index, row in enumerate(rows):
        column, cells = 0, []
        for cell in row:
            while column in row_spans and row_spans[column][1] > row_index:
                column = row_spans[column][0]
            end = column + max(_parse_int_attribute(cell, "colspan", 1), 1)
            row_spans[column] = (
                end,
                row_index + min(_parse_int_attribute(cell, "rowspan", 1), MAX_ROW_SPAN),
            )
            cells.append((column, end, _render_lines(cell)))
            column = end
        grid.append(cells)
    return grid
