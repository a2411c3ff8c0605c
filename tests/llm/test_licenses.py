"""Tests for license signatures, prefilter keywords and resolution of overlapping matches."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislecast.llm.license_signatures import SIGNATURES, build_signature
from aislecast.llm.licenses import LicenseScanner
from aislecast.llm.queries import license_notices
from tests.llm.corpus import column, make_documents, random_text

SCANNER = LicenseScanner()


@settings(max_examples=600, deadline=None)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    signature = data.draw(st.sampled_from(SIGNATURES))
    example = data.draw(st.from_regex(signature.pattern, fullmatch=True))
    assert signature.keyword.decode() in example.split(" ")


def test_signatures_are_unique_and_have_no_nested_groups():
    assert len({signature.pattern for signature in SIGNATURES}) == len(SIGNATURES) > 200
    assert not any(
        re.search(r"\([^)]*\(", signature.pattern) for signature in SIGNATURES
    )


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
        ("CC BY-NC-SA, not CC-BY", ["cc-by", "cc-by-nc-sa"]),
        ("the GNU General Public License, version 3.", ["gpl-3.0"]),
        ("GNU Lesser General Public License v3", ["lgpl-3.0"]),
        (" * Apache\n * License, Version 2.0", ["apache-2.0"]),
        ("SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
        ("https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa"]),
        ("Tous droits réservés.", ["all-rights-reserved"]),
        ("Er kam mit Licensen. They submit license plates to an apache.", []),
        (random_text(1, 500), []),
    ],
    ids=range(10),
)
def test_detects_license_notices(text, labels):
    _, _, detected, score = SCANNER.scan(text.encode())
    assert detected == labels and (0.5 < score <= 1 if labels else score == 0)


def test_only_enclosing_match_with_equal_or_higher_priority_suppresses():
    def scan_labels(*rules: tuple) -> list[str]:
        return LicenseScanner([build_signature(*rule, 0.5) for rule in rules]).scan(
            b"a b c d"
        )[2]

    assert scan_labels(("outer", "a b c", 1), ("inner", "b c", 1)) == ["outer"]
    assert scan_labels(("outer", "a b c", 1), ("inner", "b c", 2)) == ["inner", "outer"]
    assert scan_labels(("left", "a b c", 2), ("right", "c d", 1)) == ["left", "right"]
    assert scan_labels(("first", "a b", 1), ("second", "a b", 1)) == ["first"]


def test_license_family_matches_are_counted_even_if_suppressed(spark, tmp_path):
    texts = ["x CC_BY-NC é, MIT  License; cc by", None, "acc by"]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = license_notices(spark, str(tmp_path))
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    assert column(result, *columns) == [
        (9, 3, 1, 7, "cc-by,mit", "cc-by,cc-by-nc,mit"),
        (0, 0, None, None, "", ""),
        (2, 0, None, None, "", ""),
    ]
