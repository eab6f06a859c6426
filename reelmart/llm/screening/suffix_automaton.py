"""A word-level generalised suffix automaton that accepts every contiguous word sequence in a set of items.

Each state represents the sequences that share the same end positions in the items. These are suffixes of one another,
the longest has `_longest[state]` words, and the state's suffix link points to the state of the next shorter suffix.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

from reelmart.llm.spans import Span

_ROOT = 0


@dataclass
class Overlap:
    """A text's overlap with the items: the longest match length, the matched window spans and their item ids."""

    longest_match: int = 0
    windows: list[Span] = field(default_factory=list)
    items: set[str] = field(default_factory=set)


class WindowAutomaton:
    """Matches item windows in a text. A window is `window` consecutive words of an item, or an entire shorter item."""

    def __init__(
        self, items: Sequence[tuple[str | None, list[bytes]]], window: int
    ) -> None:
        self._next: list[dict[bytes, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        # Maps state -> window length -> ids of the items containing that window.
        self._windows: dict[int, dict[int, set[str]]] = {}
        for item_id, words in items:
            length = min(window, len(words))
            for state in self._window_states(words, length):
                self._windows.setdefault(state, {}).setdefault(length, set()).update(
                    {item_id} - {None}
                )

        # For each state, the nearest window state on its suffix-link path (including itself), or the root if none.
        self._nearest = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            self._nearest[state] = (
                state if state in self._windows else self._nearest[self._link[state]]
            )

    def scan(self, words: Iterable[bytes]) -> Overlap:
        """Stream a text through the automaton, tracking the longest match that ends at each word."""
        transitions = self._next
        suffix_links = self._link
        max_lengths = self._longest
        nearest_window = self._nearest
        overlap, matched_windows = Overlap(), set()
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if not (state := transitions[state].get(word, _ROOT)):
                continue
            match_length += 1
            if match_length > overlap.longest_match:
                overlap.longest_match = match_length
            window_state = nearest_window[state]
            while window_state:
                for length in self._windows[window_state]:
                    if length <= match_length:
                        overlap.windows.append((end - length, end))
                        matched_windows.add((window_state, length))
                window_state = nearest_window[suffix_links[window_state]]
        overlap.items.update(
            *(
                self._windows[window_state][length]
                for window_state, length in matched_windows
            )
        )
        return overlap

    def _window_states(self, words: list[bytes], length: int) -> Iterator[int]:
        state = _ROOT
        for end, word in enumerate(words, 1):
            state = self._next[state][word]
            while self._longest[self._link[state]] >= length:
                state = self._link[state]
            if end >= length:
                yield state

    def _extend(self, last: int, word: bytes) -> int:
        """Return the state for the longest sequence of `last` followed by `word`, creating it if needed."""
        if word in self._next[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, _ROOT, self._longest[last] + 1)
        while last >= 0 and word not in self._next[last]:
            self._next[last][word] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the successor of `state` on `word`, cloning it first if it also represents longer sequences."""
        target = self._next[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._next[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1
