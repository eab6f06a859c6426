"""Parse and score SPDX expressions, such as `MIT OR (GPL-2.0-only WITH Classpath-exception-2.0 AND BSD-3-Clause)`."""

import re
from collections.abc import Callable

from reelmart.llm.screening.license_catalog import (
    LINKING_EXCEPTIONS,
    RESTRICTION_WITH_EXCEPTION,
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# Stop at the next SPDX tag so that no part of the text is parsed twice.
_TOKEN_PATTERN = re.compile(
    rb"[ \t]*+([()]|(?!spdx-)[a-z0-9](?:[a-z0-9.:-]{0,200}[a-z0-9])?\+?)", re.IGNORECASE
)


def parse(text: bytes, position: int = 0) -> list[str] | None:
    """Parse the expression at `position` into lowercase postfix tokens, or return None if it is malformed.

    Uses the shunting-yard algorithm. WITH binds tighter than AND, and AND tighter than OR. Parsing stops at the first
    input that cannot continue the expression, such as a newline or a comment terminator.
    """
    output: list[str] = []
    operator_stack: list[str] = []
    previous, depth = "(", 0
    while match := _TOKEN_PATTERN.match(text, position):
        token = match[1].decode().lower()
        position = match.end()
        if previous == "(" or previous in _PRECEDENCE:
            if (
                token == ")"
                or token in _PRECEDENCE
                or (previous, token) == ("with", "(")
            ):
                return None
            (operator_stack if token == "(" else output).append(token)
        elif token in _PRECEDENCE:
            if token == "with" and (previous == ")" or operator_stack[-1:] == ["with"]):
                return None
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        elif token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
        else:
            break
        previous = token
        depth = depth + (token == "(") - (token == ")")
    return (
        None
        if depth or previous == "(" or previous in _PRECEDENCE
        else output + operator_stack[::-1]
    )


def extract_license_ids(postfix: list[str]) -> list[str]:
    """Return the license identifiers in an expression, excluding exception identifiers."""
    lookahead = [*postfix[1:], None]
    return [
        token
        for token, next_token in zip(postfix, lookahead)
        if token not in _PRECEDENCE and next_token != "with"
    ]


def evaluate(postfix: list[str], get_restriction: Callable[[str], float]) -> float:
    """Compute the restriction score: OR takes the minimum, AND the maximum, and WITH a linking exception caps it."""
    stack: list[float] = []
    for previous, token in zip([None, *postfix], postfix):
        if token == "with":
            stack.pop()
            if previous in LINKING_EXCEPTIONS:
                stack.append(min(stack.pop(), RESTRICTION_WITH_EXCEPTION))
        elif token in _PRECEDENCE:
            stack.append((min if token == "or" else max)(stack.pop(), stack.pop()))
        else:
            stack.append(get_restriction(token))
    return stack.pop()
