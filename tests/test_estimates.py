"""Tests that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import reverse

from aislecast.operators import sketches
from aislecast.plans import accuracy, estimates, feed
from tests.comparing import assert_rows_equal, fetch_records


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowded(spark):
    """Reads whose tag cardinality exceeds sketch capacity. The top tags have 2%, 1.2% and 0.9%."""
    return spark.range(200_000).selectExpr(
        "CASE WHEN id % 1000 < 20 THEN '' WHEN id % 1000 < 32 THEN 'between'"
        " WHEN id % 1000 < 41 THEN 'quiet' ELSE string(id) END AS serial",
        "CAST(NULL AS string) AS zone",
        "make_timestamp_ntz(2016, 1, 1 + id % 2, 0, 0, 0) AS ts",
    )


def assert_quantiles(
    quantiles_df, values_by_key: dict[str, list[float]], n_levels: int
):
    rows = quantiles_df.collect()
    assert Counter(row[0] for row in rows) == dict.fromkeys(values_by_key, n_levels)
    for key, level, n, estimate in rows:
        sorted_values = sorted(values_by_key[key])
        assert (
            n == len(sorted_values)
            and sorted_values[0] <= estimate <= sorted_values[-1]
        )
        assert bisect_left(sorted_values, estimate) <= (level + 0.01) * n
        assert bisect_right(sorted_values, estimate) >= (level - 0.01) * n


def test_low_cardinality_distinct_counts_are_exact(spark, data_dir):
    serials_by_key = defaultdict(list)
    for row in fetch_records(data_dir, "FROM tag_reads"):
        for period in (f"{row['ts']:%Y-%m-%d}", f"{row['ts']:%Y-%m}", "all"):
            serials_by_key[row["zone"], period].append(row["serial"])
    expected = [
        (*key, len(serials), len(set(serials)))
        for key, serials in serials_by_key.items()
    ]
    assert_rows_equal(estimates.approx_items_seen(spark, data_dir), expected)


def test_high_cardinality_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    crowded,
):
    counts_df = sketches.estimate_distinct_items(crowded).select(
        "period", "approx_items"
    )
    assert dict(counts_df.collect())["all"] == pytest.approx(200 * 959 + 3, rel=0.04)
    duplicated_df = crowded.union(crowded).repartition(7, reverse("serial"))
    assert_rows_equal(
        sketches.estimate_distinct_items(duplicated_df).select(
            "period", "approx_items"
        ),
        counts_df,
    )


def test_time_to_sale_quantiles(spark, data_dir):
    durations = defaultdict(list)
    for item in fetch_records(data_dir, f"{feed.ITEM_LIFECYCLE_SQL} WHERE sold = 1"):
        durations[item["item_group"]].append(
            (item["last_ts"] - item["first_ts"]).total_seconds()
        )
    assert_quantiles(estimates.approx_time_to_sale(spark, data_dir), durations, 4)


def test_residual_quantiles(spark, data_dir):
    residuals = defaultdict(list)
    for row in fetch_records(data_dir, f"{accuracy.WITH_ERRORS} FROM scored"):
        residuals[row["zone"]].append(row["residual"])
    assert_quantiles(estimates.approx_error_quantiles(spark, data_dir), residuals, 5)


def test_frequent_tags_are_within_error_bounds(spark, data_dir):
    reads = fetch_records(data_dir, "FROM tag_reads")
    tag_counts = Counter((row["zone"], row["serial"]) for row in reads)
    zone_totals = Counter(row["zone"] for row in reads)
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_chatty_tags(spark, data_dir).collect()
    }
    assert {
        key for key, n in tag_counts.items() if n >= 0.02 * zone_totals[key[0]]
    } <= set(actual)
    for key, (total, estimate) in actual.items():
        assert total == zone_totals[key[0]] and tag_counts[key] >= 0.01 * total
        assert abs(estimate - tag_counts[key]) <= 0.01 * total


def test_frequent_tags_with_high_cardinality(crowded):
    actual = {
        row.serial: row.approx_reads
        for row in sketches.find_frequent_tags(crowded).collect()
    }
    assert set(actual) <= {"", "between"}
    assert actual[""] == pytest.approx(4000, abs=400)
