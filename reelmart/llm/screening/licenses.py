"""Scan documents for license notices and SPDX identifier tags.

A single Aho-Corasick automaton matches all notice phrases and the SPDX tag in one pass over each text. The expression
after each tag is then parsed and evaluated (see `license_expressions`). No shuffle is required.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from reelmart.llm.batches import with_kernel_columns, make_row_kernel
from reelmart.llm.columns import to_utf8_bytes
from reelmart.llm.screening.license_catalog import (
    NOTICES,
    RESTRICTION_SCORES,
    UNKNOWN,
    get_license_family,
)
from reelmart.llm.screening.license_expressions import (
    evaluate,
    extract_license_ids,
    parse,
)
from reelmart.llm.spans import normalize_ascii, word_spans

_SPDX_TAG = "SPDX-License-Identifier"
_TAG_SEPARATOR_PATTERN = re.compile(rb"""[ \t:="']*""")
_RESULT_SCHEMA = """n_words long,
    notices array<struct<start: long, end: long, phrase: string, label: string>>,
    tags array<struct<start: long, end: long, licences: array<string>, well_formed: boolean, restriction: double>>,
    labels array<string>, restriction double"""


class _Notice(NamedTuple):
    start: int
    end: int
    phrase: str
    label: str | None


class _SpdxTag(NamedTuple):
    start: int
    end: int
    licences: list[str]
    well_formed: bool
    restriction: float


def scan_licenses(
    docs: DataFrame,
    *,
    text: str = "text",
    notices: Mapping[str, str] = NOTICES,
    restrictions: Mapping[str, float] = RESTRICTION_SCORES,
) -> DataFrame:
    """Add `n_words`, the detected `notices` and `tags` with word offsets, their `labels` and a `restriction` score.

    `notices` maps phrases to labels. A phrase matches wherever its words appear consecutively, even inside a longer
    phrase. Matching ignores ASCII case and punctuation, and also accepts the fully uppercased phrase. `restriction` is
    the highest score in `restrictions` of any notice or tag. Phrases nested in a longer phrase or an expression are
    not scored separately, so `CC-BY-NC-4.0 OR MIT` scores the same as MIT. Text without license terms, including null
    or empty text, scores 0. Malformed expressions and unlisted licenses are treated as `unknown`.

    Duplicate rows are preserved, and existing columns with the same names as the outputs are overwritten.
    """
    if unscored_labels := sorted(
        {*notices.values()} - {*RESTRICTION_SCORES, *restrictions}
    ):
        raise ValueError(f"no restriction is given for {', '.join(unscored_labels)}")
    scanner = _LicenseScanner(notices, {**RESTRICTION_SCORES, **restrictions})
    return with_kernel_columns(
        docs, [to_utf8_bytes(text)], make_row_kernel(scanner.scan), _RESULT_SCHEMA
    )


class _LicenseScanner:
    def __init__(
        self, notices: Mapping[str, str], restrictions: Mapping[str, float]
    ) -> None:
        self._restrictions = restrictions
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, _SPDX_TAG: None}.items():
            for variant in (phrase, phrase.upper()):
                if words := normalize_ascii(variant.encode()).split():
                    self._automaton.add_word(
                        _join_padded_words(words), (len(words), phrase, label)
                    )
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        normalized = normalize_ascii(text)
        words = normalized.split()
        matches = sorted(self._matches(words), key=_span_sort_key)
        notices = [match for match in matches if match.label is not None]
        tags = []
        if len(notices) < len(matches):
            end_offsets = word_spans(normalized)[:, 1]
            tags = [
                self._read_tag(text, match, end_offsets[match.end - 1])
                for match in matches
                if match.label is None
            ]

        labels = {notice.label for notice in notices}
        labels.update(
            get_license_family(license_id)
            for tag in tags
            for license_id in tag.licences or [UNKNOWN]
        )
        restriction = max(
            map(self._restriction_of, _drop_nested_findings([*notices, *tags])),
            default=0.0,
        )
        return len(words), notices, tags, sorted(labels), restriction

    def _restriction_of(self, finding: _Notice | _SpdxTag) -> float:
        return (
            finding.restriction
            if isinstance(finding, _SpdxTag)
            else self._restrictions[finding.label]
        )

    def _matches(self, words: list[bytes]) -> Iterator[_Notice]:
        padded_text = _join_padded_words(words)
        position = end = 0
        for match_end, (n_words, phrase, label) in self._automaton.iter(padded_text):
            end += padded_text.count(" ", position, match_end)
            position = match_end
            yield _Notice(end - n_words, end, phrase, label)

    def _read_tag(self, text: bytes, tag: _Notice, end_byte: int) -> _SpdxTag:
        if (
            postfix := parse(text, _TAG_SEPARATOR_PATTERN.match(text, end_byte).end())
        ) is None:
            return _SpdxTag(tag.start, tag.end, [], False, self._restrictions[UNKNOWN])
        restriction = evaluate(
            postfix,
            lambda license_id: self._restrictions[get_license_family(license_id)],
        )
        n_words = len(normalize_ascii(" ".join(postfix).encode()).split())
        return _SpdxTag(
            tag.start,
            tag.end + n_words,
            extract_license_ids(postfix),
            True,
            restriction,
        )


def _join_padded_words(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, so that matches always fall on word boundaries."""
    return f" {b' '.join(words).decode('latin-1')} "


def _span_sort_key(found: _Notice | _SpdxTag) -> tuple[int, int]:
    return found.start, -found.end


def _drop_nested_findings(
    findings: list[_Notice | _SpdxTag],
) -> Iterator[_Notice | _SpdxTag]:
    max_end = 0
    for finding in sorted(findings, key=_span_sort_key):
        if finding.end > max_end:
            max_end = finding.end
            yield finding
