"""Tests that skew helpers match standard windows and joins and spread hot keys over partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, length, spark_partition_id, struct

from aislecast.operators.joins import join_null_safe, lookup
from aislecast.operators.measuring import checkpoint_and_measure
from aislecast.operators.ordering import SlicedWindow
from tests.building import make_df
from tests.comparing import assert_rows_equal


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["busy", None, str(n % 500)]),
            rng.choice([None, 1, 1, 2]),
            n,
            n % 7,
        )
        for n in rng.sample(range(10**6), 6000)
    ]
    return make_df(spark, rows, "key string, ts int, id bigint, amount int")


@pytest.fixture
def many_tasks(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def test_sliced_window_matches_standard_window(skewed):
    sliced_window = SlicedWindow(skewed, "key", ["ts", "id"])
    actual_df = sliced_window.with_next("amount", highest=col("id"))
    actual_df = sliced_window.with_running_total(actual_df, "total", col("amount"))

    key_window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {
            "next": lead(struct("ts", "id", "amount")).over(
                key_window.orderBy("ts", "id")
            ),
            "total": F.sum("amount").over(key_window.orderBy("ts", "id")),
            "highest": F.max("id").over(key_window),
        }
    )
    assert_rows_equal(actual_df.select(*expected_df.columns), expected_df)


def test_row_number_spreads_hot_key_across_partitions(skewed, many_tasks):
    numbered_df = SlicedWindow(skewed, "key", ["ts", "id"]).with_row_number("n")
    assert max_partition_fraction(numbered_df.filter("n > 0")) < 0.15


def test_with_next_deduplicates_identical_rows(spark):
    rows = [("a", 1)] * 3000 + [("a", 0), ("a", 2), ("b", 1), ("b", 1)]
    actual_df = SlicedWindow(
        make_df(spark, rows, "key string, id int"), "key", ["id"]
    ).with_next()
    expected = [("a", 0, 1), ("a", 1, 2), ("a", 2, None), ("b", 1, None)]
    assert_rows_equal(
        actual_df.selectExpr("key", "id", "next.id AS following"), expected
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_above_broadcast_limit_matches_null_safe_join(
    spark, skewed, nothing_broadcast, how
):
    lookup_df = make_df(
        spark, [(None, -1), *[(str(n), n) for n in range(300)]], "key string, found int"
    )
    measured = checkpoint_and_measure(lookup_df)
    assert not measured.fits_broadcast
    assert_rows_equal(
        lookup(skewed, measured, ["key"], how),
        join_null_safe(skewed, lookup_df, ["key"], how),
    )


def test_lookup_avoids_partition_skew_on_hot_key(skewed, nothing_broadcast, many_tasks):
    lookup_table = checkpoint_and_measure(skewed.groupBy("key").count())
    joined_df = lookup(skewed.repartition(16, "id"), lookup_table, ["key"])
    assert max_partition_fraction(joined_df.filter("count > 0")) < 0.15


def test_size_estimate_includes_nested_string_bytes(spark):
    df = make_df(spark, [({"text": "é" * 500},), (None,)], "outer struct<text: string>")
    measured = checkpoint_and_measure(df, longest=F.max(length("outer.text")))
    assert (measured.n_rows, measured.statistics) == (2, {"longest": 500})
    assert 1000 < measured.n_bytes < 1100
