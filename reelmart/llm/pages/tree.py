"""Parse arbitrary text into an HTML element tree in linear time, handling implied tags."""

import html
import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass, field

# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
MAX_DEPTH = 160

# Element categories that share parsing rules in the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
BLOCKS = frozenset(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr li listing main nav p pre search section summary table xmp""".split()
).union(HEADINGS, LISTS)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_TABLE_CONTAINER_TAGS = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
_TABLE_SCOPE = frozenset(["table", "template"])
_SCOPE = _TABLE_SCOPE | CELLS | {"button", "caption", "object"}
_ITEM_SCOPE = _SCOPE | BLOCKS - {"address", "div", "p"}
_INLINE_SCOPE = _SCOPE | BLOCKS

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _INLINE_SCOPE),
    "button": ({"button"}, _SCOPE),
    "li": ({"li"}, _ITEM_SCOPE),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _ITEM_SCOPE)),
    **dict.fromkeys(["optgroup", "option"], ({"option"}, {"select"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, {"ruby"})),
}

# Matches a tag, comment or declaration. Unterminated markup consumes the rest of the page, which avoids rescanning.
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)(>?)
    |!--(?:-?>|.*?(?:--!?>|\Z))
    |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{32,}+;?")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """A tree node whose children are elements and text nodes. It has at most `depth` ancestors."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    depth: int = 0


@dataclass
class Page:
    """A parsed page with its body, title and style sheets."""

    body: Element = field(default_factory=lambda: Element("body"))
    title: str | None = None
    style_sheets: list[str] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse HTML into a `Page`. Malformed input never raises an error."""
    source = (
        source.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(source, position):
        builder.add_text(_unescape(source[position : markup.start()]))
        position = markup.end()
        is_end_tag, tag, attribute_text, is_terminated = markup.groups()
        if not is_terminated:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif builder.start(tag, attribute_text) and tag in _RAW_TEXT_TAGS:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(source, position)
            builder.finish_raw_text(tag, source[position : end_match.start()])
            position = end_match.end()
    builder.add_text(_unescape(source[position:]))
    return builder.page


def _unescape(text: str) -> str:
    """Decode character references. Overlong numeric ones are replaced first to avoid Python's integer digit limit."""
    return (
        html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self._open = [self.page.body]
        self._open_tags: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if text and not (
            self._open[-1].tag in _TABLE_CONTAINER_TAGS and text.isspace()
        ):
            self._insert(text)

    def start(self, tag: str, attribute_text: str = "") -> bool:
        """Handle a start tag and return whether it leaves an element open."""
        attribute_matches = _ATTRIBUTE_PATTERN.findall(attribute_text)
        attributes = {
            name.lower(): _unescape("".join(value_groups))
            for name, *value_groups in reversed(attribute_matches)
        }
        if tag in ("html", "body"):
            self.page.body.attributes.update(attributes)
        if tag in ("html", "head", "body", "colgroup") or (
            tag in _TABLE_PARTS and not self._enter_table(tag)
        ):
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._pop()
        elif tag == "table" and self._open[-1].tag in _TABLE_CONTAINER_TAGS:
            self.end("table")

        self._push(Element(tag, attributes))
        if tag in _VOID_TAGS or (
            attribute_text.endswith("/")
            and self._open_tags["svg"] + self._open_tags["math"]
        ):
            self._pop()
            return False
        return True

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag == "p":
            if not self._close({"p"}, _SCOPE):
                self._insert(Element("p"))
        elif tag in HEADINGS:
            self._close(HEADINGS, _SCOPE)
        elif tag in _TABLE_PARTS or tag in _TABLE_SCOPE:
            self._close({tag}, set() if tag == "template" else _TABLE_SCOPE)
        elif tag in _INLINE_SCOPE:
            self._close({tag}, _SCOPE | LISTS if tag == "li" else _SCOPE)
        elif not self._close({tag}, _INLINE_SCOPE) and (
            depth := self._find({tag}, _SCOPE)
        ):
            # Closing an inline element from inside a nested block leaves that block open.
            self._pop(depth)

    def finish_raw_text(self, tag: str, content: str) -> None:
        """Add `content` to the current raw text element, without parsing it for tags, and close the element."""
        if tag == "style" and not self._open_tags["template"]:
            if self._open[-1].attributes.get("media", "all").lower() in (
                "",
                "all",
                "screen",
            ):
                self.page.style_sheets.append(content)
        elif tag == "title" and self.page.title is None and not self._open_tags["svg"]:
            self.page.title = " ".join(_unescape(content).split())
        self.add_text(_unescape(content) if tag == "textarea" else content)
        self._pop()

    def _enter_table(self, tag: str) -> bool:
        """Close and open elements to reach a valid parent for a table part. Return False if no table is in scope."""
        if not self._find({"table"}, _TABLE_SCOPE):
            return False
        parent_tags = (
            _TABLE_CONTAINER_TAGS
            if tag in CELLS
            else ROW_GROUPS | {"table"} if tag == "tr" else {"table"}
        )
        while self._open[-1].tag not in parent_tags:
            self._pop()
        if tag in CELLS and self._open[-1].tag != "tr":
            self._push(Element("tr"))
        return True

    def _insert(self, node: Element | str) -> None:
        """Append a node to the current element. Misplaced table content goes before the table (foster parenting)."""
        needs_foster_parent = (
            self._open[-1].tag in _TABLE_CONTAINER_TAGS
            and getattr(node, "tag", None) not in _TABLE_PARTS
        )
        if needs_foster_parent and (depth := self._find({"table"}, set())):
            self._open[depth - 1].children.insert(-1, node)
        else:
            self._open[-1].children.append(node)

    def _push(self, element: Element) -> None:
        # Misnested tags close ancestors of elements that stay open, so the tree can be deeper than the stack.
        if self._open[-1].depth == MAX_DEPTH:
            self._pop()
        element.depth = self._open[-1].depth + 1
        self._insert(element)
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self, depth: int = -1) -> None:
        self._open_tags[self._open.pop(depth).tag] -= 1

    def _find(self, tags: Set[str], scope_boundaries: Set[str]) -> int:
        """Return the stack depth of the innermost open element matching `tags`, or 0 if none is in scope."""
        if any(map(self._open_tags.get, tags)):
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag in tags:
                    return depth
                if self._open[depth].tag in scope_boundaries:
                    break
        return 0

    def _close(self, tags: Set[str], scope_boundaries: Set[str]) -> bool:
        depth = self._find(tags, scope_boundaries)
        while depth and len(self._open) > depth:
            self._pop()
        return depth > 0
