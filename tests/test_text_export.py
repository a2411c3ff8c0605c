"""Tests that text exports round-trip losslessly."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from aislecast.sources.text_export import read_text, write_text
from tests.building import make_df
from tests.comparing import assert_rows_equal

SCHEMA = "n int, zone string, label double"
TEXT_FRAGMENTS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\0",
    " ",
    "\t",
    "N",
    "n",
    "0",
    "#",
    "é",
    "\ufeff",
    "\x85",
]
LABELS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.1 + 0.2,
    5e-324,
    1.7976931348623157e308,
]


def assert_round_trip(spark, folder, rows, **options):
    write_text(make_df(spark, rows, SCHEMA), f"{folder}/text", **options)
    assert_rows_equal(read_text(spark, f"{folder}/text", SCHEMA), rows, tolerance=0)


def test_special_character_combinations_round_trip(spark, tmp_path):
    suffixes = ["", *TEXT_FRAGMENTS]
    zones = [
        None,
        "",
        "None",
        *{a + b + c for a in TEXT_FRAGMENTS for b in suffixes for c in suffixes},
    ]
    rows = [(n, zone, LABELS[n % len(LABELS)]) for n, zone in enumerate(zones)]
    assert_round_trip(spark, tmp_path, rows * 2, single_file=True)
    (csv_file,) = tmp_path.glob("text/*.csv")
    assert csv_file.read_bytes().count(b"\n") == 2 * len(rows)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.tuples(st.just(1), st.none() | st.text(), st.floats()), min_size=30))
def test_arbitrary_text_and_numbers_round_trip(spark, tmp_path_factory, rows):
    assert_round_trip(spark, tmp_path_factory.mktemp("export"), rows)
