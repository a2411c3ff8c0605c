"""Tests for reports on four items, checked against hand-calculated expected rows.

A moves from TV to Till, is sold, is returned with a null zone and is sold again. B stays unsold.
C is sold in the zone of its first read. D is sold and then read with a null status.
January 30, 2016 is a Saturday.
"""

from datetime import date, datetime

import pytest

from aislecast.plans.catalog import PLANS
from tests.building import HEADER, make_log_line, read, make_snapshot, write_tables
from tests.comparing import assert_rows_equal

JAN, FEB = date(2016, 1, 1), date(2016, 2, 1)
SAT = date(2016, 1, 30)
SUN = date(2016, 1, 31)
MON = date(2016, 2, 1)

READS = [
    read(1, "A", "2016-01-30 09:00"),
    read(2, "A", "2016-01-30 10:00"),
    read(3, "A", "2016-01-30 11:00", "Sold", "Till"),
    read(3, "A", "2016-01-30 11:00", "Sold", "Till"),
    read(4, "A", "2016-02-01 09:00", "Returned", None),
    read(5, "A", "2016-02-01 09:00", "Sold", "Till"),
    read(6, "B", "2016-01-31 09:00"),
    read(7, "B", "2016-02-01 09:00", zone="Till"),
    read(8, "C", "2016-02-01 12:00", "Sold", item_group="G2"),
    read(9, "D", "2016-01-31 09:00", "Sold", "Audio"),
    read(10, "D", "2016-01-31 10:00", None, "Audio"),
]
SNAPSHOTS = [
    make_snapshot(1, "A", "2016-01-30 09:00", "Active"),
    make_snapshot(2, "A", "2016-02-01 09:00", "Sold", "Till"),
    make_snapshot(3, "B", "2016-01-31 09:00", "Sold"),
    make_snapshot(4, "E", "2016-01-30 09:00", "Sold", None),
    make_snapshot(5, "E", "2016-01-31 09:00", "Returned", None),
]
L, M, N = (
    make_log_line(serial, f"1/30/16 {hour}:00")
    for serial, hour in zip("LMN", (9, 10, 11))
)
FILES = {1: [L, M, L, M], 2: [HEADER, L, N, "cut", HEADER], 3: [HEADER, N], 4: [HEADER]}


def datetime_at_hour(day: date, hour: int) -> datetime:
    return datetime(day.year, day.month, day.day, hour)


EXPECTED = {
    # L is the first line of file 1, so it counts as the header, not as a read shared with file 2.
    "read_log_file_audit": [
        (1, 4, 2, 0, 2, 1, 0, datetime_at_hour(SAT, 10), datetime_at_hour(SAT, 10)),
        (2, 5, 2, 1, 2, 0, 1, datetime_at_hour(SAT, 9), datetime_at_hour(SAT, 11)),
        (3, 2, 1, 0, 1, 0, 1, datetime_at_hour(SAT, 11), datetime_at_hour(SAT, 11)),
        (4, 1, 1, 0, 0, 0, 0, None, None),
    ],
    "zone_stays": [
        (
            "A",
            1,
            "TV",
            datetime_at_hour(SAT, 9),
            datetime_at_hour(SAT, 10),
            2,
            datetime_at_hour(SAT, 11),
        ),
        (
            "A",
            2,
            "Till",
            datetime_at_hour(SAT, 11),
            datetime_at_hour(SAT, 11),
            1,
            datetime_at_hour(MON, 9),
        ),
        (
            "A",
            3,
            None,
            datetime_at_hour(MON, 9),
            datetime_at_hour(MON, 9),
            1,
            datetime_at_hour(MON, 9),
        ),
        ("A", 4, "Till", datetime_at_hour(MON, 9), datetime_at_hour(MON, 9), 1, None),
        (
            "B",
            1,
            "TV",
            datetime_at_hour(SUN, 9),
            datetime_at_hour(SUN, 9),
            1,
            datetime_at_hour(MON, 9),
        ),
        ("B", 2, "Till", datetime_at_hour(MON, 9), datetime_at_hour(MON, 9), 1, None),
        ("C", 1, "TV", datetime_at_hour(MON, 12), datetime_at_hour(MON, 12), 1, None),
        ("D", 1, "Audio", datetime_at_hour(SUN, 9), datetime_at_hour(SUN, 10), 2, None),
    ],
    "zone_transitions": [
        ("TV", "Till", 2, 2, 1),
        ("Till", None, 1, 1, 1),
        (None, "Till", 1, 1, 1),
    ],
    "reversed_sales": [
        (
            3,
            "A",
            datetime_at_hour(SAT, 11),
            datetime_at_hour(MON, 9),
            "Returned",
            None,
            True,
        ),
        (
            9,
            "D",
            datetime_at_hour(SUN, 9),
            datetime_at_hour(SUN, 10),
            None,
            "Audio",
            False,
        ),
    ],
    "presence_by_current_zone": [
        (SAT, "TV", 0, 1),
        (SAT, "Till", 1, 0),
        (SUN, "TV", 1, 2),
        (SUN, "Till", 1, 0),
        (SUN, "Audio", 1, 1),
        (MON, "TV", 1, 3),
        (MON, "Till", 2, 0),
    ],
    "stock_ageing": [(SUN, "TV", 0, 2, 1), (SUN, "Audio", 0, 1, 0)],
    "top_groups_per_zone": [(MON, "TV", 1, "G1", 1, 0.5), (MON, "TV", 2, "G2", 1, 0.5)],
    "sell_through_by_brand": [("D1", "B1", 4, 2, 0.5, 2.75, 1.0)],
    "conversion_rollup": [
        (JAN, "zone_group", "TV", "G1", 0, 3, 0.0, None),
        (JAN, "zone_group", "Audio", "G1", 0, 1, 0.0, None),
        (JAN, "zone", "TV", None, 0, 3, 0.0, None),
        (JAN, "zone", "Audio", None, 0, 1, 0.0, None),
        (JAN, "group", None, "G1", 0, 4, 0.0, None),
        (JAN, "all", None, None, 0, 4, 0.0, None),
        (FEB, "zone_group", "TV", "G1", 1, 2, 0.5, 0.5),
        (FEB, "zone_group", "TV", "G2", 1, 1, 1.0, 1.0),
        (FEB, "zone", "TV", None, 2, 3, 2 / 3, 0.75),
        (FEB, "group", None, "G1", 1, 2, 0.5, 0.5),
        (FEB, "group", None, "G2", 1, 1, 1.0, 1.0),
        (FEB, "all", None, None, 2, 3, 2 / 3, 0.75),
    ],
    "rolling_week_conversion": [
        (SAT, "TV", "G1", 0, 1, 0.0),
        (SUN, "TV", "G1", 0, 3, 0.0),
        (MON, "TV", "G1", 1, 5, 0.2),
        (MON, "TV", "G2", 1, 1, 1.0),
        (SUN, "Audio", "G1", 0, 1, 0.0),
    ],
    "sold_count_reconciliation": [
        (MON, "Till", 1, 0, 1),
        (MON, "TV", 0, 1, -1),
        (SUN, "TV", 1, 1, 0),
        (SAT, None, 1, 0, 1),
    ],
    "read_snapshot_reconciliation": [
        ("A", "TV", "G1", 1, "TV", "G1", 1, "agree"),
        ("B", "TV", "G1", 0, "TV", "G1", 1, "differ"),
        ("C", "TV", "G2", 1, None, None, None, "reads_only"),
        ("D", "Audio", "G1", 0, None, None, None, "reads_only"),
        ("E", None, None, None, None, "G1", 0, "snapshots_only"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    log_rows = [
        (file_id, *line)
        for file_id, file_lines in FILES.items()
        for line in enumerate(file_lines, 1)
    ]
    folder = tmp_path_factory.mktemp("worked")
    return write_tables(
        folder, tag_reads=READS, tag_snapshots=SNAPSHOTS, read_log_lines=log_rows
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    assert_rows_equal(PLANS[name](spark, data_dir), EXPECTED[name])


def test_presence_with_nulls_and_duplicate_ids(spark, tmp_path):
    # Synthetic bad data: nulls, and an id that appears in two zones. The zone is the tiebreaker.
    dirty_rows = [
        (1, None, datetime_at_hour(SAT, 9), "TV"),
        (2, None, datetime_at_hour(SUN, 9), None),
        *[
            (3, "", datetime_at_hour(SUN, 9), zone)
            for zone in ("Till", "Audio", "Till")
        ],
        (4, "A", None, "Exit"),
        (None, "B", datetime_at_hour(MON, 9), "Till"),
        (5, "B", datetime_at_hour(MON, 9), ""),
    ]
    reads = [dict(zip(("read_id", "serial", "ts", "zone"), row)) for row in dirty_rows]
    assert_rows_equal(
        PLANS["presence_by_current_zone"](
            spark, write_tables(tmp_path, tag_reads=reads)
        ),
        [
            (SAT, "TV", 1, 1),
            (SUN, "TV", 0, 1),
            (SUN, None, 1, 0),
            (SUN, "Audio", 0, 1),
            (SUN, "Till", 1, 0),
            (MON, "Till", 0, 1),
            (MON, "", 1, 0),
        ],
    )
