"""Match all CSS selectors of a page in a single top-down tree traversal.

A selector is a sequence of steps, each requiring a descendant or child to have certain features: a tag, an id, classes
and attributes. Selectors are stored in a trie. Each element passes the trie nodes matched by itself and its ancestors
to its children, so ancestors are never revisited.
"""

import re
from collections.abc import Iterator, Set
from dataclasses import dataclass, field

from reelmart.llm.pages.tree import Element

_DESCENDANT, _CHILD, _ANY = " ", ">", "*"
_SELECTOR_TOKEN_PATTERN = re.compile(
    r"""(?P<combinator>\s*+>\s*+|\s++)
    |(?P<tag>[\w-]++|\*)
    |(?P<class_or_id>[.#][\w-]++)
    |\[\s*+(?P<attribute>[\w-]++)\s*+(?:=\s*+(?P<value>"[^"]*+"|'[^']*+'|[\w-]++)\s*+)?\]""",
    re.VERBOSE,
)


@dataclass(eq=False)
class Selector:
    """A selector trie node. `specificity` is the count of (ids, classes and attributes, tags) across its steps."""

    specificity: tuple[int, int, int] = (0, 0, 0)
    # Child nodes, indexed by the next step's combinator and one of its features, then by its full feature set.
    _longer: dict[tuple[str, str], dict[frozenset[str], "Selector"]] = field(
        default_factory=dict
    )

    def add(self, selector_text: str) -> "Selector | None":
        """Insert a selector and return its node, or None if it has a pseudo-class or other unsupported syntax."""
        node = self
        for combinator, features in _parse_selector(selector_text.strip()):
            node = node._followed_by(combinator, frozenset(features))
        return None if node is self else node

    def matches(self, body: Element) -> dict[Element, set["Selector"]]:
        """Map each element of a page to the nodes it matches in this trie."""
        matches_by_element = {}
        stack = [(Element("html", children=[body]), {self}, set())]
        while stack:
            element, ancestor_matches, parent_matches = stack.pop()
            features = _get_element_features(element)
            matches_by_element[element] = element_matches = {
                *(
                    next_node
                    for node in ancestor_matches
                    for next_node in node._advance(_DESCENDANT, features)
                ),
                *(
                    next_node
                    for node in parent_matches
                    for next_node in node._advance(_CHILD, features)
                ),
            }
            inherited_matches = (
                ancestor_matches | element_matches
                if element_matches
                else ancestor_matches
            )
            stack += [
                (child, inherited_matches, element_matches)
                for child in element.children
                if isinstance(child, Element)
            ]
        return matches_by_element

    def _followed_by(self, combinator: str, features: frozenset[str]) -> "Selector":
        prefixes = [feature[0] for feature in features - {_ANY}]
        id_count, class_count = prefixes.count("#"), prefixes.count(
            "."
        ) + prefixes.count("[")
        specificity = tuple(
            map(
                sum,
                zip(
                    self.specificity,
                    (id_count, class_count, len(prefixes) - id_count - class_count),
                ),
            )
        )
        # Ids sort first, then classes, attributes and tags, so the minimum is the most selective feature.
        index_feature = min(features - {_ANY}, default=_ANY)
        return self._longer.setdefault((combinator, index_feature), {}).setdefault(
            features, Selector(specificity)
        )

    def _advance(self, combinator: str, features: Set[str]) -> Iterator["Selector"]:
        for feature in features if self._longer else ():
            for required_features, next_node in self._longer.get(
                (combinator, feature), {}
            ).items():
                if required_features <= features:
                    yield next_node


def _parse_selector(selector_text: str) -> list[tuple[str, set[str]]]:
    """Parse a selector into (combinator, features) steps. Return an empty list if it is invalid or unsupported."""
    steps, position = [(_DESCENDANT, set())], 0
    while token := _SELECTOR_TOKEN_PATTERN.match(selector_text, position):
        position, features = token.end(), steps[-1][1]
        if token["combinator"]:
            steps.append((token["combinator"].strip() or _DESCENDANT, set()))
        elif token["attribute"]:
            value = "" if token["value"] is None else "=" + token["value"].strip("\"'")
            features.add(f"[{token['attribute'].lower()}{value}]")
        else:
            features.add(token["class_or_id"] or token["tag"].lower())
    return (
        steps
        if position == len(selector_text) and all(features for _, features in steps)
        else []
    )


def _get_element_features(element: Element) -> set[str]:
    attributes = element.attributes
    features = {_ANY, element.tag, f"#{attributes.get('id', '')}"}
    features.update(f".{name}" for name in attributes.get("class", "").split())
    for name, value in attributes.items():
        features.update((f"[{name}]", f"[{name}={value}]"))
    return features
