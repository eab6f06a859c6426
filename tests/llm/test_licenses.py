import pytest

from reelmart.llm import plans
from reelmart.llm.screening.license_catalog import (
    RESTRICTION_SCORES,
    get_license_family,
)
from reelmart.llm.screening.license_expressions import evaluate, parse
from reelmart.llm.screening.licenses import scan_licenses
from reelmart.llm.sql import load_crosscheck_sql
from tests.llm.corpora import (
    TEXTS,
    assert_extra_columns_preserved,
    query_corpus,
    with_colliding_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples


@pytest.mark.parametrize(
    ("expression", "postfix", "restriction"),
    [
        ("MIT. Other text", "mit", 0.1),
        ("MIT OR GPL-2.0+ AND Apache-2.0", "mit gpl-2.0+ apache-2.0 and or", 0.1),
        ("(MIT OR GPL-2.0+) AND Apache-2.0 */", "mit gpl-2.0+ or apache-2.0 and", 0.2),
        ("MIT and ISC or MPL-2.0\nAND AGPL-3.0", "mit isc and mpl-2.0 or", 0.1),
        (
            "0BSD AND GPL-2.0-only WITH Linux-syscall-note",
            "0bsd gpl-2.0-only linux-syscall-note with and",
            0.5,
        ),
        ("GPL-3.0 WITH Unheard-of", "gpl-3.0 unheard-of with", 0.7),
        (
            "CC-BY-NC-SA-4.0 OR LicenseRef-Own)",
            "cc-by-nc-sa-4.0 licenseref-own or",
            0.8,
        ),
        pytest.param(
            "(" * 5000 + "CC0-1.0" + ")" * 5000, "cc0-1.0", 0.0, id="deeply nested"
        ),
    ],
)
def test_expressions_follow_precedence(expression, postfix, restriction):
    assert parse(expression.encode()) == postfix.split()
    assert (
        evaluate(
            postfix.split(),
            lambda license_id: RESTRICTION_SCORES[get_license_family(license_id)],
        )
        == restriction
    )


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "()",
        "OR MIT",
        "MIT AND",
        "(MIT",
        "(MIT ISC)",
        "(MIT) WITH a",
        "MIT WITH (a)",
        "MIT WITH a WITH b",
    ],
)
def test_malformed_expressions_are_rejected(expression):
    assert parse(expression.encode()) is None


def test_notices_and_spdx_tags_yield_labels_and_highest_restriction(spark):
    # The notices are synthetic.
    cases = {
        "é // SPDX-License-Identifier: GPL-2.0 OR MIT\ncode": (["gpl", "mit"], 0.1),
        "SPDX-License-Identifier: MIT spdx-license-identifier: (ISC": (
            ["mit", "unknown"],
            0.8,
        ),
        "SPDX-License-Identifier": (["unknown"], 0.8),
        "GNU Lesser General\nPublic License": (["gpl", "lgpl"], 0.5),
        "CC BY-NC 4.0, parts under the MIT License": (
            ["cc-by", "cc-by-nc", "mit"],
            0.9,
        ),
        "SPDX-License-Identifier: (MIT OR CC-BY-NC-4.0)": (
            ["cc-by", "cc-by-nc", "mit"],
            0.1,
        ),
        "SPDX-License-Identifier: MIT OR CC-BY-NC-4.0\nCC BY": (
            ["cc-by", "cc-by-nc", "mit"],
            0.3,
        ),
        "Creative Commons Attribution-Non-Commercial": (["cc-by", "cc-by-nc"], 0.9),
        "Creative Commons Attribution-NoDerivs 3.0": (["cc-by", "cc-by-nd"], 0.9),
        "Tous droits réservés.": (["reserved"], 1.0),
        "TOUS DROITS RÉSERVÉS": (["reserved"], 1.0),
        "Submit license; acc by; cc bye; call rights reserved": ([], 0.0),
    }
    scanned = scan_licenses(
        with_colliding_columns(make_df(spark, TEXTS, enumerate(cases)), "labels")
    )
    assert collect_tuples(
        scanned.orderBy("doc_id").select("labels", "restriction")
    ) == list(cases.values())
    assert_extra_columns_preserved(scanned)


def test_supports_custom_notices(spark):
    docs = make_df(spark, TEXTS, [(1, "For staff: staff only")])
    notices = {"Staff only": "private"}
    scanned = scan_licenses(
        docs, notices=notices, restrictions={"private": 0.95}
    ).first()
    assert (tuple(scanned.notices[0]), scanned.restriction) == (
        (2, 4, "Staff only", "private"),
        0.95,
    )
    with pytest.raises(ValueError, match="private"):
        scan_licenses(docs, notices=notices)


def test_report_matches_sql(spark, corpus):
    expected = query_corpus(corpus, load_crosscheck_sql("base_notices"))
    assert_same_rows(
        plans.license_scan(spark, corpus).select(*expected.column_names), expected
    )
