"""Render an element tree as plain text, preserving the page layout."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from reelmart.llm.pages.styles import Styles
from reelmart.llm.pages.tables import Cell, format_table
from reelmart.llm.pages.tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    Page,
)

# Number of line breaks around an element. Blocks with a default browser margin get two, which leaves a blank line.
_MARGINS = {
    **dict.fromkeys(
        [*BLOCKS, *CELLS, "caption", "legend", "optgroup", "option", "tr"], 1
    ),
    **dict.fromkeys(
        [*HEADINGS, *LISTS, "blockquote", "dl", "figure", "hr", "p", "pre", "table"], 2
    ),
}
_BLOCK_DISPLAYS = frozenset(
    "block flex grid list-item table table-cell table-row".split()
)
_PREFORMATTED = frozenset("listing pre textarea xmp".split())
_INDENTED = frozenset(["blockquote", "dd"])
_INDENT = "  "
_BULLET = "- "

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f\r]+")
_NUMBER_PATTERN = re.compile(r"\s*+([-+]?[0-9]{1,9})", re.ASCII)


def render(page: Page) -> str:
    """Return all visible text of a page."""
    return "\n".join(_Renderer(Styles(page)).lines_of(page.body, _RenderContext()))


class _LineWriter:
    """Line buffer that defers spaces and breaks until text follows, collapsing adjacent ones and trimming both ends."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._breaks, self._space = 0, False

    def add_words(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self.add_verbatim(text.strip(" "))
        self._space |= text.endswith(" ")

    def add_verbatim(self, text: str) -> None:
        if content := text.rstrip("\n"):
            if self._parts:
                self._parts.append("\n" * self._breaks or " " * self._space)
            self._parts.append(content)
            self._breaks, self._space = 0, False
        self._breaks += len(text) - len(content)

    def keep_margin(self, min_breaks: int) -> None:
        self._breaks = max(self._breaks, min_breaks)

    def lines(self) -> list[str]:
        text = "\n".join(
            line.rstrip() for line in "".join(self._parts).split("\n")
        ).strip("\n")
        return text.split("\n") if text else []


@dataclass
class _ListNumbering:
    """Counter that generates list item markers. A step of 0 produces bullets."""

    number: int = 1
    step: int = 0

    def marker(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{number}. " if self.step else _BULLET


class _RenderContext(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    visible: bool = True
    preformatted: bool = False
    numbering: _ListNumbering | None = None


class _Renderer:
    def __init__(self, styles: Styles) -> None:
        self._styles = styles

    def lines_of(self, node: Element | str, context: _RenderContext) -> list[str]:
        writer = _LineWriter()
        self._write([node], context, writer)
        return writer.lines()

    def _enter(
        self, element: Element, context: _RenderContext
    ) -> tuple[str | None, _RenderContext]:
        """Return the element's `display` value, if set, and the render context for its children."""
        style = self._styles.of(element)
        if "visibility" in style and style["visibility"] != "inherit":
            context = context._replace(
                visible=style["visibility"] not in ("hidden", "collapse")
            )
        if "white-space" in style or element.tag in _PREFORMATTED:
            context = context._replace(
                preformatted=style.get("white-space", "pre").startswith(
                    ("pre", "break")
                )
            )
        return style.get("display"), context

    def _write(
        self,
        nodes: list[Element | str],
        parent_context: _RenderContext,
        writer: _LineWriter,
    ) -> None:
        for node in nodes:
            if isinstance(node, str):
                if not parent_context.visible:
                    writer.add_words(" ")
                elif parent_context.preformatted:
                    writer.add_verbatim(node)
                else:
                    writer.add_words(node)
                continue
            display, context = self._enter(node, parent_context)
            if display != "none":
                margin = _get_margin(node.tag, display, context)
                writer.keep_margin(margin)
                self._write_content(node, context, writer)
                writer.keep_margin(margin)

    def _write_content(
        self, element: Element, context: _RenderContext, writer: _LineWriter
    ) -> None:
        tag, children = element.tag, element.children
        if tag == "br":
            writer.add_verbatim("\n")
        elif tag == "table":
            writer.add_verbatim(
                "\n".join(format_table(list(self._rows(element, context))))
            )
        elif tag in LISTS:
            self._write(
                children,
                context._replace(numbering=_get_list_numbering(element)),
                writer,
            )
        elif tag == "li" or tag in _INDENTED:
            marker = (
                (context.numbering or _ListNumbering()).marker(element)
                if tag == "li"
                else _INDENT
            )
            nested_writer = _LineWriter()
            self._write(children, context, nested_writer)
            writer.add_verbatim(_apply_hanging_indent(marker, nested_writer.lines()))
        elif tag == "details" and "open" not in element.attributes:
            self._write(
                [
                    child
                    for child in children
                    if getattr(child, "tag", None) == "summary"
                ][:1],
                context,
                writer,
            )
        elif tag in _PREFORMATTED and children and isinstance(children[0], str):
            self._write(
                [children[0].removeprefix("\n"), *children[1:]], context, writer
            )
        else:
            self._write(children, context, writer)

    def _rows(
        self, parent: Element, parent_context: _RenderContext
    ) -> Iterator[list[Cell]]:
        """Yield the rows of a table or row group, header first and footer last. A caption spans a full row."""
        section_order = {"caption": 0, "thead": 1, "tfoot": 3}
        for node in sorted(
            parent.children,
            key=lambda child: section_order.get(getattr(child, "tag", None), 2),
        ):
            if isinstance(node, str) or node.tag not in {"tr", *ROW_GROUPS}:
                yield [Cell(self.lines_of(node, parent_context), columns=1000)]
                continue
            display, context = self._enter(node, parent_context)
            if display != "none":
                yield from (
                    [list(self._cells(node, context))]
                    if node.tag == "tr"
                    else self._rows(node, context)
                )

    def _cells(self, row: Element, context: _RenderContext) -> Iterator[Cell]:
        for node in row.children:
            if isinstance(node, str):
                yield Cell(self.lines_of(node, context))
            elif self._styles.of(node).get("display") != "none":
                spans = (
                    max(_parse_int_attribute(node, name, 1), 1)
                    for name in ("colspan", "rowspan")
                )
                yield Cell(self.lines_of(node, context), *spans)


def _get_margin(tag: str, display: str | None, context: _RenderContext) -> int:
    if tag in LISTS and context.numbering:
        return 1
    if display and display.startswith("inline") and tag not in ("li", "table"):
        return 0
    return _MARGINS.get(tag, int(display in _BLOCK_DISPLAYS))


def _get_list_numbering(list_element: Element) -> _ListNumbering:
    if list_element.tag != "ol":
        return _ListNumbering()
    if "reversed" not in list_element.attributes:
        return _ListNumbering(_parse_int_attribute(list_element, "start", 1), 1)
    return _ListNumbering(
        _parse_int_attribute(
            list_element,
            "start",
            sum(getattr(child, "tag", None) == "li" for child in list_element.children),
        ),
        -1,
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _apply_hanging_indent(marker: str, lines: list[str]) -> str:
    """Prefix the first line with `marker` and indent the remaining lines by its width."""
    indent = " " * len(marker)
    return "\n".join(
        line and (indent if line_index else marker) + line
        for line_index, line in enumerate(lines)
    )
