"""Extract visible text from HTML with browser-like layout of blocks, lists and tables."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from orderlake.llm.corpus import map_texts
from orderlake.llm.html_styles import Styles
from orderlake.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
    tags,
)

# Tag groups based on the default browser stylesheet: visibility, spacing and preformatting.
_INVISIBLE_TAGS = tags(
    "audio canvas datalist desc iframe metadata noembed noframes noscript rp script style template"
    " title video"
)
_PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | tags("blockquote dl figure hr listing p pre table xmp")
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | tags("caption legend option textarea tr")
_PREFORMATTED_TAGS = tags("listing pre textarea xmp")
_INDENTED_TAGS = tags("blockquote dd")

_INDENT = "  "
_COLUMN_GAP = "  "

# Wider cells are not truncated, but the rest of the column is not padded to match them.
_MAX_ALIGNED_WIDTH = 60
_MAX_CELL_SPAN = 64

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]+")

# A trampolined rendering generator: each child generator it yields must finish before it resumes.
_Steps = Iterator["_Steps"]


def with_visible_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's visible text, including navigation and footers.

    Paragraphs are separated by a blank line, list items are marked and indented, and table cells
    are aligned in columns. Scripts, comments, the head and content hidden by attributes or the
    page's own styles are omitted. External stylesheets are not fetched.

    Rows are rendered independently, with no shuffle or deduplication. Null pages and pages with no
    visible text produce an empty string, and malformed HTML is parsed on a best-effort basis.
    An existing ``text`` column is overwritten, and all other columns are preserved.
    """
    return pages.withColumn("text", map_texts(column, "string", lambda: visible_text))


def visible_text(markup: str) -> str:
    """Render one page as text, using an explicit stack to avoid the recursion limit."""
    root = parse(markup)
    renderer = _TextRenderer(Styles(root))
    stack = [renderer.children(root, _InheritedStyle())]
    while stack:
        if child_steps := next(stack[-1], None):
            stack.append(child_steps)
        else:
            stack.pop()
    return "\n".join(renderer.finish())


class _InheritedStyle(NamedTuple):
    shown: bool = True
    preformatted: bool = False
    in_list: bool = False


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _resolve_style(
    element: Element, parent_style: _InheritedStyle, styles: Styles
) -> tuple[int, _InheritedStyle] | None:
    """Return the number of line breaks around an element and the style its children inherit.

    Return None if the element is not rendered.
    """
    tag = element.tag
    attributes = element.attributes() if element.source else {}
    style = styles.of(tag, attributes)
    display = style.get("display", "")
    is_closed_dialog = tag == "dialog" and "open" not in attributes
    if (
        tag in _INVISIBLE_TAGS
        or display == "none"
        or is_closed_dialog
        or ("hidden" in attributes and not display)
    ):
        return None
    if display.startswith("inline"):
        line_breaks = 0
    elif tag in _PARAGRAPH_TAGS and not (tag in LIST_TAGS and parent_style.in_list):
        line_breaks = 2
    else:
        line_breaks = int(
            tag in _LINE_BREAK_TAGS
            or display in ("block", "flex", "grid", "list-item", "table")
        )
    visible = parent_style.shown
    preformatted = parent_style.preformatted or tag in _PREFORMATTED_TAGS
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        visible = style["visibility"] == "visible"
    if style.get("white-space"):
        preformatted = style["white-space"].startswith("pre")
    return line_breaks, _InheritedStyle(
        visible, preformatted, parent_style.in_list or tag in LIST_TAGS
    )


class _TextRenderer:
    """Renders elements as lines. Adjacent block breaks collapse to the largest, like CSS margins."""

    def __init__(self, styles: Styles) -> None:
        self._styles = styles
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._blank_line_due = False
        # Prefixes for the next line, one per open list item or indented block.
        self._margins: list[str] = []
        # Next item number for each open list, or None for unordered lists.
        self._numbers: list[int | None] = [None]

    def finish(self) -> list[str]:
        self._break(1)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def children(self, element: Element, style: _InheritedStyle) -> _Steps:
        for child in element.children:
            if not isinstance(child, str):
                yield self._element(child, style)
            elif style.shown:
                self._text(child, style.preformatted)

    def _element(self, element: Element, parent_style: _InheritedStyle) -> _Steps:
        if not (resolved := _resolve_style(element, parent_style, self._styles)):
            return
        line_breaks, style = resolved
        self._break(line_breaks)
        if element.tag == "br":
            self._end_line()
        elif element.tag == "table":
            yield from self._table(element, style)
        elif element.tag in LIST_TAGS:
            self._numbers.append(
                _number(element, "start", 1) if element.tag == "ol" else None
            )
            yield from self.children(element, style)
            self._numbers.pop()
        elif line_breaks and (element.tag == "li" or element.tag in _INDENTED_TAGS):
            self._margins.append(
                self._marker(element) if element.tag == "li" else _INDENT
            )
            yield from self.children(element, style)
            self._break(1)
            self._margins.pop()
        else:
            yield from self.children(element, style)
        self._break(line_breaks)

    def _marker(self, item: Element) -> str:
        if self._numbers[-1] is None:
            return "* "
        number = _number(item, "value", self._numbers[-1])
        self._numbers[-1] = number + 1
        return f"{number}. "

    def _text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self._end_line()
        else:
            if "  " in text or not text.isprintable():
                text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def _break(self, line_breaks: int) -> None:
        if line_breaks and self._pieces:
            self._end_line()
        self._blank_line_due |= line_breaks > 1

    def _end_line(self) -> None:
        content = "".join(self._pieces).replace("\N{NO-BREAK SPACE}", " ").rstrip()
        self._pieces = []
        if content:
            if self._blank_line_due and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines.append("".join(self._margins) + content)
            self._margins = [" " * len(margin) for margin in self._margins]
            self._blank_line_due = False
        elif self._lines and not self._blank_line_due:
            self._lines.append("")

    def _table(self, table: Element, style: _InheritedStyle) -> _Steps:
        """Render a table. Rows are buffered, so captions and other non-cell content come first."""
        rows, rowspan_ends = [], {}
        for row, row_style in self._parts(table, style, ("tr",)):
            if row.tag != "tr":
                yield from self.children(row, row_style)
                continue
            row_idx, cells, column = len(rows), [], 0
            for cell, cell_style in self._parts(row, row_style, CELL_TAGS):
                if cell.tag not in CELL_TAGS:
                    yield from self.children(cell, cell_style)
                    continue
                while rowspan_ends.get(column, 0) > row_idx:
                    column += 1
                colspan, rowspan = (
                    _get_cell_span(cell, name) for name in ("colspan", "rowspan")
                )
                cell_renderer = _TextRenderer(self._styles)
                yield from cell_renderer.children(cell, cell_style)
                cells.append(_Cell(column, colspan, cell_renderer.finish()))
                rowspan_ends.update(
                    dict.fromkeys(range(column, column + colspan), row_idx + rowspan)
                )
                column += colspan
            rows.append(cells)
        self._break(1)
        if lines := _align_columns(rows):
            # Apply any pending list marker and blank line to the first line.
            self._text(lines.pop(0) + "\n", preformatted=True)
            margin = "".join(self._margins)
            self._lines += (
                [line and margin + line for line in lines] if margin else lines
            )

    def _parts(
        self, parent: Element, style: _InheritedStyle, target_tags
    ) -> Iterator[tuple[Element, _InheritedStyle]]:
        """Yield rendered children matching ``target_tags``, with their styles.

        Row groups are flattened, and any other content is yielded wrapped in a ``span``.
        """
        for child in parent.children:
            if isinstance(child, str) or not (
                child.tag in target_tags or child.tag in ROW_GROUP_TAGS
            ):
                yield Element("span", children=[child]), style
            elif resolved := _resolve_style(child, style, self._styles):
                if child.tag in target_tags:
                    yield child, resolved[1]
                else:
                    yield from self._parts(child, resolved[1], target_tags)


def _align_columns(rows: list[list[_Cell]]) -> list[str]:
    """Format table rows as lines, padding each cell to start at its column's offset."""
    cells_by_end_column: dict[int, list[_Cell]] = {}
    for cell in (cell for cells in rows for cell in cells if cell.lines):
        cells_by_end_column.setdefault(cell.column + cell.span, []).append(cell)
    offsets = [0]
    for column in range(1, max(cells_by_end_column, default=0)):
        end_offsets = (
            offsets[cell.column]
            + min(max(map(_display_width, cell.lines)), _MAX_ALIGNED_WIDTH)
            for cell in cells_by_end_column.get(column, ())
        )
        offsets.append(
            max([offsets[-1], *(end + len(_COLUMN_GAP) for end in end_offsets)])
        )
    lines = []
    for cells in rows:
        if len(cells) == 1 and not cells[0].column:
            # Fast path: no padding is needed, which keeps nested wrapper tables cheap.
            lines += cells[0].lines
            continue
        line_idx = 0
        while cells := [cell for cell in cells if line_idx < len(cell.lines)]:
            segments, line_width = [], 0
            for cell in cells:
                segment = (
                    " " * (offsets[cell.column] - line_width)
                    + cell.lines[line_idx]
                    + _COLUMN_GAP
                )
                segments.append(segment)
                line_width += _display_width(segment)
            lines.append("".join(segments).rstrip())
            line_idx += 1
    return lines


def _display_width(text: str) -> int:
    """Return the monospace width. Wide East Asian characters count as 2, combining marks as 0."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _number(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes().get(attribute, ""))
    return int(match[1]) if match else default


def _get_cell_span(cell: Element, attribute: str) -> int:
    return min(max(_number(cell, attribute, 1), 1), _MAX_CELL_SPAN)
