"""Layout-aware text extraction from HTML. Pages are rendered within their input partitions, with no shuffle."""

from pyspark.sql import DataFrame

from reelmart.llm.batches import with_kernel_columns, make_row_kernel
from reelmart.llm.columns import to_utf8_bytes
from reelmart.llm.pages.layout import render
from reelmart.llm.pages.tree import parse_page


def extract_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Add columns for each page's `title` and all its visible `text`, including navigation and footers.

    Paragraphs and headings are separated by blank lines and other blocks by line breaks. List items get bullets or
    numbers and are indented by depth, table cells are aligned in columns, and preformatted text keeps its whitespace.
    Scripts, comments and content hidden by attributes or styles are excluded.

    Any markup is accepted, regardless of length or nesting depth. `text` is empty for null or empty pages, and `title`
    is null for pages without one. Duplicate rows are preserved, and existing `title` and `text` columns are replaced.
    """
    return with_kernel_columns(
        pages,
        [to_utf8_bytes(html)],
        make_row_kernel(_extract_title_and_text),
        "title string, text string",
    )


def _extract_title_and_text(source: bytes) -> tuple[str | None, str]:
    page = parse_page(source.decode(errors="replace"))
    return page.title, render(page)
