import random
import re

import pytest

from statloom.llm import licenses
from tests.support import rows


def test_to_postfix_respects_operator_precedence():
    assert (
        licenses.to_postfix("a or b and c with d".split())
        == "a b c d with and or".split()
    )
    assert (
        licenses.to_postfix("( a or b ) and c and d".split())
        == "a b or c and d and".split()
    )


@pytest.mark.parametrize(
    "expression, restriction, labels",
    [
        ("MIT", 0.1, {"mit"}),
        ("GPL-3.0-or-later OR Apache-2.0", 0.1, {"gpl", "apache-2"}),
        ("MIT OR CC0-1.0 AND CC-BY-NC-SA-4.0", 0.1, {"mit", "cc0", "cc-by-nc"}),
        ("(MIT OR CC0-1.0) AND CC-BY-NC-SA-4.0", 0.8, {"mit", "cc0", "cc-by-nc"}),
        ("GPL-2.0+ WITH Classpath-exception-2.0", 0.4, {"gpl"}),
        ("LicenseRef-Mine and mitre", 0.9, {"licenseref-mine", "mitre"}),
    ],
)
def test_evaluate_expression_returns_restriction_and_labels(
    expression, restriction, labels
):
    assert licenses.evaluate_expression(expression) == (restriction, labels)


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "AND MIT", "(MIT", "MIT)", "MIT ISC", "()", "(a OR b) WITH x"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        licenses.evaluate_expression(expression)


def test_phrases_and_spdx_tags_match_on_word_boundaries(texts):
    docs = texts(
        "Released UNDER the\nMIT-License; cc by nc CC_BY_NC",
        "thunder the mit license, under the mit licenseé, cc by ncx",
        "/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */ code\n# spdx-license-identifier: MPL-2.0\n",
        "Use it under the MIT license or, if you like, the GNU General Public License.",
        "Under the MIT license. Parts: GNU General Public License.",
        "SPDX-License-Identifier: MIT OR\néspdx license identifier: ISC",
    )
    actual = sorted(licenses.scan_licenses(docs).collect())
    assert [(word_index, label) for word_index, _, label in actual[0].notices] == [
        (1, "mit"),
        (5, "cc-by-nc"),
        (8, "cc-by-nc"),
    ]
    assert [(row.labels, row.expression, row.restriction) for row in actual] == [
        (["cc-by-nc", "mit"], "mit and cc-by-nc", 0.8),
        ([], None, 0.0),
        (["gpl", "mit", "mpl"], "((gpl-2.0-only or mit)) and mpl-2.0", 0.4),
        (["gpl", "mit"], "(mit or gpl)", 0.1),
        (["gpl", "mit"], "mit and gpl", 0.6),
        (["unknown"], "unknown", 0.9),
    ]


def test_classifies_common_license_headers(texts):
    expected_by_header = {
        "Copyright (c) 2020. All rights reserved.\nRedistribution and use in source and binary forms": (
            "bsd",
            0.1,
        ),
        "SPDX-License-Identifier: MIT Copyright 2020 Foo and Bar": ("mit", 0.1),
        "SPDX-License-Identifier: MIT AND (ISC OR MPL-2.0). See (below) or ask": (
            "(mit and (isc or mpl-2.0))",
            0.1,
        ),
        "SPDX-License-Identifier: 0BSD": ("0bsd", 0.0),
        "SPDX-License-Identifier: Zlib AND BSL-1.0 (see the notice)": (
            "(zlib and bsl-1.0)",
            0.1,
        ),
        "All rights reserved. SPDX-License-Identifier: Own-1.0": (
            "all-rights-reserved and own-1.0",
            1.0,
        ),
    }
    actual = sorted(licenses.scan_licenses(texts(*expected_by_header)).collect())
    assert [(row.expression, row.restriction) for row in actual] == list(
        expected_by_header.values()
    )
    assert [actual[0].labels, actual[-1].labels] == [
        ["all-rights-reserved", "bsd"],
        ["all-rights-reserved", "own-1.0"],
    ]


def test_automaton_matches_brute_force_phrase_search(texts):
    rng = random.Random(0)
    fragments = [
        *licenses.NOTICE_PHRASES,
        *" ".join(licenses.NOTICE_PHRASES).split(),
        "é",
        "CC-BY",
    ]
    corpus = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", "_", ".\n", ""]) for _ in range(80)
        )
        for _ in range(30)
    ]
    for text, row in zip(
        corpus, sorted(licenses.scan_licenses(texts(*corpus)).collect()), strict=True
    ):
        words = re.findall("[0-9a-zé]+", text.lower())
        expected = [
            (start, phrase, label)
            for start in range(len(words))
            for phrase, label in licenses.NOTICE_PHRASES.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        assert row.n_words == len(words) and sorted(map(tuple, row.notices)) == sorted(
            expected
        )


def test_detects_notice_at_end_of_long_text(texts):
    actual = licenses.scan_licenses(
        texts("word " * 500_000 + "All rights reserved")
    ).first()
    assert (actual.n_words, actual.notices[0].word, actual.restriction) == (
        500_003,
        500_000,
        1.0,
    )


def test_handles_edge_case_rows_and_empty_input(awkward, empty):
    actual = rows(licenses.scan_licenses(awkward), "doc_id", "n_words", "restriction")
    assert len(actual) == awkward.count() and {
        (1, 0, 0.0),
        (2, 0, 0.0),
        (6, 1, 0.0),
        (None, 40, 0.0),
    } < set(actual)
    assert rows(licenses.scan_licenses(empty)) == []
