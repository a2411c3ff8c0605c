"""Tests for incremental tables: atomic commits, upserts, out-of-order batches, month overwrites."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, pmod

from aislecast.incremental.conversion_table import ConversionTable
from aislecast.incremental.item_table import ItemLifecycles
from aislecast.incremental.keyed_table import KeyedTable
from aislecast.incremental.ledger import VersionedTableStore
from aislecast.incremental.monthly_features import MonthlyFeatures
from aislecast.jobs.zone_training import load_zone_cleaning
from aislecast.operators.measuring import checkpoint_and_measure
from aislecast.plans import features, feed, inputs
from aislecast.session import preferred_settings
from aislecast.sources.tables import read_table
from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_rows_equal


def test_failed_step_is_not_committed_and_can_be_retried(spark, tmp_path):
    store = VersionedTableStore(spark, str(tmp_path))
    with pytest.raises(InterruptedError), store.step("first") as step:
        step.append("ids", spark.range(5))
        raise InterruptedError

    reopened_store = VersionedTableStore(spark, str(tmp_path))
    assert (
        not reopened_store.has("first")
        and reopened_store.read("ids", "id bigint").isEmpty()
    )
    with reopened_store.step("first") as step:
        step.append("ids", spark.range(2))
    assert_rows_equal(
        VersionedTableStore(spark, str(tmp_path)).read("ids", "id bigint"), [(0,), (1,)]
    )
    for invalid_name in ("first", "../outside"):
        with pytest.raises(ValueError), reopened_store.step(invalid_name):
            pass


def test_cleanup_only_deletes_versions_from_current_run(spark, tmp_path):
    for run, n_steps in (("earlier", 1), ("later", 4)):
        store = VersionedTableStore(spark, str(tmp_path))
        for step_no in range(n_steps):
            with store.step(f"{run}{step_no}") as step:
                step.replace("ids", spark.range(1))
    retained_versions = [
        path.parent.name.split("-")[1] for path in sorted(tmp_path.glob("*/ids"))
    ]
    assert retained_versions == ["earlier0", "later2", "later3"]


def test_keyed_sums_are_correct_after_deletes_and_compaction(spark, tmp_path):
    batches = [
        [("a", 1), (None, 2), ("a", 1), *[(str(n), 1) for n in range(20)]],
        [("a", -2), ("b", 1)],
        [(None, 1)],
        [("a", 5), ("b", -1)],
        [(None, -3)],
    ]
    expected = Counter()
    for batch_id, batch in enumerate(batches):
        store = VersionedTableStore(spark, str(tmp_path))
        table = KeyedTable(
            store, "sums", "key string", "n bigint", "n > 0", max_parts=2
        )
        with store.step(str(batch_id)) as step:
            table.add(step, make_df(spark, batch, "key string, n bigint"))
        for key, n in batch:
            expected[key] += n
        assert len(store.parts("sums_recent")) <= 2
        assert_rows_equal(table.read(), list((+expected).items()))
    # The final batches are too small to trigger a rewrite of the base table.
    assert [path.parent.name[-1] for path in tmp_path.glob("*/sums")] == ["2"]


@pytest.mark.parametrize(
    "key, kind, n_new",
    [
        ("md5(string(id))", "string", 1),
        ("date_from_unix_date(int(id))", "date", 1),
        ("format_string('tag-%06d', id)", "string", 1000),
        ("date_from_unix_date(int(id))", "date", 1000),
    ],
)
def test_small_batch_lookup_avoids_full_table_scan(spark, tmp_path, key, kind, n_new):
    store = VersionedTableStore(spark, str(tmp_path))
    table = KeyedTable(store, "sums", f"key {kind}", "n bigint")
    history_df = spark.range(0, 100_000, numPartitions=2).selectExpr(
        f"{key} AS key", "id AS n"
    )
    with store.step("history") as step:
        table.upsert(step, history_df)

    with preferred_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        batch_df = history_df.filter(f"n IN (5, 40000) OR n >= {100_000 - n_new}")
        matched_df = table.rows_of(checkpoint_and_measure(batch_df), ["key"])
        expected = [5, 40_000, *range(100_000 - n_new, 100_000)]
        assert sorted(row.n for row in matched_df.collect()) == expected
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "parquet" in scan.nodeName()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 4000


def test_lookup_finds_all_keys_across_wide_key_range(spark, tmp_path):
    store = VersionedTableStore(spark, str(tmp_path))
    table = KeyedTable(store, "sums", "key string", "n bigint")
    keys = [None, "", *(f"{chr(0x4E00 + n % 90)}{n}" for n in range(2000))]
    rows = [(key, n) for n, key in enumerate(keys)]
    with store.step("history") as step:
        table.upsert(step, make_df(spark, rows, "key string, n bigint"))
    lookup_keys = checkpoint_and_measure(
        make_df(spark, rows[:900], "key string, n bigint")
    )
    assert_rows_equal(table.rows_of(lookup_keys, ["key"]), rows[:900])


def test_batch_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    reads_df = read_table(spark, awkward_dir, "tag_reads")
    for batch_id in (2, 0, 2, 1):
        batch_df = reads_df.filter(pmod("read_id", 3) == batch_id)
        ItemLifecycles(spark, str(tmp_path)).merge_delivery(
            f"part-{batch_id}", batch_df
        )
    merged_df = ItemLifecycles(spark, str(tmp_path)).read()
    assert_matches_sql(merged_df, awkward_dir, feed.ITEM_LIFECYCLE_SQL)


def test_incremental_refresh_matches_full_recompute_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    reads_df = read_table(spark, awkward_dir, "tag_reads")
    store = VersionedTableStore(spark, str(tmp_path))
    rates_table = ConversionTable(store)
    rates_table.refresh("old", reads_df.filter("read_id < 2500"))
    changes_df = rates_table.refresh("new", reads_df.filter("read_id >= 2500"))
    assert_rows_equal(
        changes_df.select("action").distinct(), [("insert",), ("update",), ("delete",)]
    )
    assert_matches_sql(rates_table.read(), awkward_dir, feed.DAILY_CONVERSION_RATE_SQL)

    assert_rows_equal(rates_table.refresh("new", reads_df), changes_df)
    with store.step("again") as step:
        rates_table.apply_changes(step, changes_df)
    assert_matches_sql(rates_table.read(), awkward_dir, feed.DAILY_CONVERSION_RATE_SQL)


def test_saving_existing_month_overwrites_only_that_month(spark, awkward_dir, tmp_path):
    history_df = read_table(spark, awkward_dir, "zone_history")
    table = MonthlyFeatures(spark, str(tmp_path))
    table.save(history_df)
    assert table.periods == ["2014-11", "2014-12", "2015-01", "2015-02"]
    support_df = load_zone_cleaning(
        spark, table.paths(), inputs.CHAIN_CLEANING_RULES
    ).zone_support()
    assert_matches_sql(support_df, awkward_dir, features.ZONE_SUPPORT_SQL)

    december_df = history_df.filter("month = 12 AND day_of_month < 9").withColumn(
        "label", lit(7.0)
    )
    table = MonthlyFeatures(spark, str(tmp_path))
    table.save(december_df)
    assert_rows_equal(table.load(["2014-12"]).drop("period"), december_df)
    assert_rows_equal(
        table.load().drop("period"), history_df.filter("month <> 12").union(december_df)
    )
    with pytest.raises(LookupError):
        table.load(["2014-12", "2020-01"])
