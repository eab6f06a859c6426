"""Resolve element visibility from browser defaults, style sheet rules and inline styles.

Declarations cascade by importance, then inline styles over style sheets, then specificity and source order. Only
selectors made of tags, classes, ids and attributes are supported (see `matching`). Rules with pseudo-classes and
rules inside at-rules such as `@media` are ignored, since most apply only to certain devices or interaction states.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

from reelmart.llm.pages.matching import Selector
from reelmart.llm.pages.tree import Element, Page

# Elements whose content browsers do not render.
_HIDDEN_TAGS = frozenset(
    """annotation audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template
    title video""".split()
)

_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)[^;!]*+(!\s*+important)?"
)


class Styles:
    """The style rules of one page."""

    def __init__(self, page: Page) -> None:
        # Maps selector -> property -> (cascade priority, value) of the winning declaration.
        self._rules: dict[Selector, dict[str, tuple[tuple, str]]] = defaultdict(dict)
        trie = Selector()
        rules = (
            rule
            for sheet in page.style_sheets
            for rule in _parse_top_level_rules(sheet)
        )
        for rule_index, (selectors, body) in enumerate(rules):
            for name, (is_important, value) in _parse_declarations(body).items():
                for selector in filter(
                    None, map(trie.add, _split_selector_list(selectors))
                ):
                    ranked_value = (
                        is_important,
                        False,
                        selector.specificity,
                        rule_index,
                    ), value
                    self._rules[selector][name] = max(
                        ranked_value, self._rules[selector].get(name, ranked_value)
                    )
        self._matches = trie.matches(page.body) if self._rules else {}

    def of(self, element: Element) -> dict[str, str]:
        """Return the `display`, `visibility` and `white-space` values set on an element, excluding inherited ones."""
        tag, attributes = element.tag, element.attributes
        if (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
        ):
            return {"display": "none"}
        if not self._rules and "style" not in attributes:
            return {}
        inline_style = _parse_declarations(attributes.get("style", ""))
        declarations = [
            (name, ((is_important, True), value))
            for name, (is_important, value) in inline_style.items()
        ]
        for selector in self._matches.get(element, ()):
            declarations += self._rules.get(selector, {}).items()
        return {name: value for name, (_, value) in sorted(declarations)}


def _parse_declarations(body: str) -> dict[str, tuple[bool, str]]:
    """Parse a rule body or inline style into the winning (is_important, value) pair for each property."""
    declarations = [
        (name, (bool(important_flag), value))
        for name, value, important_flag in _DECLARATION_PATTERN.findall(body.lower())
    ]
    return dict(sorted(declarations, key=lambda declaration: declaration[1][0]))


def _split_selector_list(selectors: str) -> Iterator[str]:
    """Split a selector list on commas, skipping parts that start inside brackets, such as `p` in `:not(a, p, b)`."""
    depth = 0
    for part in selectors.split(","):
        if not depth:
            yield part
        depth += sum(map(part.count, "([")) - sum(map(part.count, ")]"))


def _parse_top_level_rules(sheet: str) -> Iterator[tuple[str, str]]:
    parts = re.split("([{}])", _COMMENT_PATTERN.sub("", sheet))
    depth, selectors = 0, ""
    for text, brace in zip(parts[::2], parts[1::2]):
        if (brace, depth) == ("{", 0):
            selectors = text.rpartition(";")[2]
        elif (brace, depth) == ("}", 1) and "@" not in selectors:
            yield selectors, text
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)
