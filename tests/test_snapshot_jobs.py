"""Tests for jobs that ingest snapshots, using small inputs with hand-computed results."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislecast.errors import BadInputError
from aislecast.functions.json_members import parse_json_members
from aislecast.jobs.extraction import (
    extract_dump_features,
    extract_zone_features,
    load_snapshot_dump,
)
from aislecast.operators.documents import validate_documents, profile_fields
from aislecast.plans.inputs import get_snapshot_source
from aislecast.schemas import SNAPSHOT_DOCS
from aislecast.sources.snapshots import SnapshotSource
from aislecast.sources.text_export import read_text
from tests.building import make_df, make_snapshot, write_tables
from tests.comparing import assert_rows_equal

SNAPSHOTS = [
    make_snapshot(1, "A", "2016-01-01 09:00", "Active", "TV"),
    make_snapshot(2, "A", "2016-01-02 10:00", "Sold", "Exit"),
    make_snapshot(3, "B", "2016-01-01 00:00", "Sold", None, None),
    make_snapshot(4, "C", "2016-01-02 12:00", None, "Audio", "G2"),
    make_snapshot(5, "D", "2016-01-02 13:00", "Sold", "TV", group_id=1),
    make_snapshot(6, "E", "2016-01-01 14:00", "Sold", "TV", "G2"),
    make_snapshot(7, "E", "2016-01-02 15:00", "Active", "Audio", "G2"),
    make_snapshot(8, "C", "2016-01-03 00:00", "Sold", "Audio", "G2"),
]
TWO_DAY_RANGE = {"start": date(2016, 1, 1), "end": date(2016, 1, 3)}
JSON_VALUES = st.recursive(
    st.sampled_from([None, True, 0, -1.5e30, "", 'a"\n']),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text("ab", max_size=1), inner),
)


@pytest.fixture(params=["parquet", "json"])
def source(request, spark, tmp_path):
    if request.param == "parquet":
        return get_snapshot_source(
            write_tables(tmp_path / "data", tag_snapshots=SNAPSHOTS)
        )
    json_path = tmp_path / "snapshots.json"
    json_path.write_text(
        "\n".join(json.dumps(row, default=datetime.isoformat) for row in SNAPSHOTS)
    )
    return SnapshotSource(str(json_path), "json", {"mode": "FAILFAST"})


def test_sold_only_counts_items_ever_sold(spark, source, tmp_path):
    result = extract_zone_features(
        spark, source, f"{tmp_path}/out", sold_only=True, **TWO_DAY_RANGE
    )
    assert_rows_equal(
        result.features.select("day_of_month", "zone", "label"),
        [(1, None, 1.0), (1, "TV", 1.0), (2, "Exit", 1.0)],
    )
    assert_rows_equal(
        result.group_sales.select("zone", "item_group", "n_sold"),
        [(None, None, 1), ("TV", "G2", 1), ("Exit", "G1", 1)],
    )


def test_default_counts_items_whose_latest_status_is_sold(spark, source, tmp_path):
    text_dir = f"{tmp_path}/text"
    result = extract_zone_features(
        spark, source, f"{tmp_path}/out", text_output=text_dir, **TWO_DAY_RANGE
    )
    assert_rows_equal(
        result.features.select("day_of_month", "zone", "label"),
        [(1, None, 1.0), (2, "Audio", 0.0), (2, "TV", 1.0)],
    )
    assert_rows_equal(
        result.stage_counts.select("stage", "n_rows"),
        [("snapshots", 6), ("items", 4), ("zone_days", 3), ("zone_group_days", 4)],
    )
    assert len(list(tmp_path.glob("text/*.csv"))) == 1
    assert_rows_equal(
        read_text(spark, text_dir, result.features.schema), result.features
    )


def test_snapshots_are_queryable_as_sql_view(spark, source):
    source.create_view(spark, "things")
    other_groups_df = spark.sql(
        "SELECT value.serialNumber FROM things WHERE value.groupId <> 3"
    )
    assert_rows_equal(other_groups_df, [("D",)])


def test_load_dump_writes_valid_documents_and_quarantines_invalid(spark, tmp_path):
    # The malformed documents are synthetic.
    offset_doc = '{"time": "2016-02-01T01:00:00+02:00", "value": {"groupId": "3", "serialNumber": "A"}}'
    docs = [
        offset_doc,
        offset_doc.replace("+02:00", "Z"),
        offset_doc + "x",
        '{"time": 5}',
        None,
    ]
    load_snapshot_dump(
        make_df(spark, list(enumerate(docs)), SNAPSHOT_DOCS), f"{tmp_path}/out"
    )

    january_sql = f"""
        SELECT doc_id, ts, group_id, serial, doc FROM parquet.`{tmp_path}/out/verdict=ok`
        WHERE month = DATE '2016-01-01' AND ts >= TIMESTAMP '2016-01-31T00:00:00Z'
    """
    assert_rows_equal(
        spark.sql(january_sql), [(0, datetime(2016, 1, 31, 23), None, "A", None)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out")
        .filter("verdict <> 'ok'")
        .select("verdict", "doc"),
        [("not_object", docs[2]), ("bad_time", docs[3]), ("not_object", None)],
    )
    metadata = pq.read_metadata(next(tmp_path.glob("out/verdict=ok/*/*.parquet")))
    assert (
        metadata.row_group(0)
        .column(metadata.schema.names.index("ts"))
        .statistics.has_min_max
    )


def test_long_and_deeply_nested_documents_are_fully_parsed(spark):
    note = "x" * 200_000
    nested_doc = '{"a":' * 12 + "true" + "}" * 12
    long_doc = f'{{"note": "{note}", "time": "2016-01-01T00:00:00Z", "value": {{"groupId": 3}}}}'
    docs_df = make_df(spark, [(1, nested_doc), (2, long_doc)], SNAPSHOT_DOCS)
    validated_df = validate_documents(docs_df).select("verdict", "group_id")
    assert_rows_equal(validated_df, [("bad_time", None), ("ok", 3)])
    boolean_fields_df = profile_fields(docs_df).filter("json_type = 'boolean'")
    assert_rows_equal(boolean_fields_df, [(".".join("a" * 12), "boolean", 1, 0.5)])


@pytest.mark.parametrize(
    "extra, kind",
    [
        ('"x": ' + "9" * 5000, "number"),
        ('"' + "x" * 60_000 + '": null', "null"),
        ('"x": ' + "[" * 20_000 + "]" * 20_000, "array"),
        ('"x": {' * 1100 + '"x": true' + "}" * 1100, "boolean"),
    ],
    ids=["number", "name", "arrays", "objects"],
)
def test_oversized_extra_field_does_not_affect_parsing(spark, extra, kind):
    value = '{"groupId": 3, "serialNumber": "\\u00e9", "zone": {"value": {"name": 7}}}'
    large_doc = f'{{"time": "2016-01-01T01:00:00+01:00", {extra}, "value": {value}}}'
    docs_df = make_df(
        spark,
        list(enumerate([large_doc, large_doc[:-1], large_doc + "}"])),
        SNAPSHOT_DOCS,
    )
    assert_rows_equal(
        validate_documents(docs_df).select(
            "verdict", "ts", "group_id", "serial", "zone"
        ),
        [
            ("ok", datetime(2016, 1, 1), 3, "é", None),
            *[("not_object", *[None] * 4)] * 2,
        ],
    )
    profile_df = profile_fields(docs_df)
    profile_df = profile_df.filter(
        f"path LIKE 'x%' AND json_type = '{kind}' OR path = 'time'"
    )
    assert_rows_equal(profile_df.drop("path"), [(kind, 1, 1.0), ("string", 1, 1.0)])


@settings(max_examples=1000)
@given(
    JSON_VALUES,
    st.integers(0, 60),
    st.integers(0, 2),
    st.text('{}[],:" 0-.e\\', max_size=2),
)
def test_fallback_parser_matches_stdlib_json(value, offset, n_deleted, inserted):
    def reject_duplicate_keys(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("a repeated name")
        return dict(pairs)

    def list_paths(parent: tuple, node: object) -> list[tuple]:
        keys = node if isinstance(node, dict) else ()
        return [
            path
            for k in keys
            for path in [(*parent, k), *list_paths((*parent, k), node[k])]
        ]

    text = json.dumps({"a": value})
    text = text[:offset] + inserted + text[offset + n_deleted :]
    try:
        parsed = json.loads(text, object_pairs_hook=reject_duplicate_keys)
    except ValueError:
        parsed = None
    members = parse_json_members(text)
    actual_paths = members and [path for path, _, _ in members]
    assert actual_paths == (
        list_paths((), parsed) if isinstance(parsed, dict) else None
    )


def test_extracts_zone_features_from_dump(spark, tmp_path):
    docs = [json.dumps(row, default=datetime.isoformat) for row in SNAPSHOTS] + ["{cut"]
    docs_df = make_df(spark, list(enumerate(docs)), SNAPSHOT_DOCS)
    direct_result = extract_dump_features(
        docs_df, f"{tmp_path}/direct", **TWO_DAY_RANGE
    )
    expected = [(1, None, 1.0), (2, "Audio", 0.0), (2, "TV", 1.0)]
    assert_rows_equal(
        direct_result.features.select("day_of_month", "zone", "label"), expected
    )
    doc_counts_df = direct_result.stage_counts.filter("stage LIKE 'documents%'").drop(
        "variant"
    )
    assert_rows_equal(doc_counts_df, [("documents_ok", 8), ("documents_not_object", 1)])

    documents_path = f"{tmp_path}/direct/documents"
    source = SnapshotSource(documents_path, "dump")
    reloaded_result = extract_zone_features(
        spark, source, f"{tmp_path}/later", **TWO_DAY_RANGE
    )
    assert_rows_equal(reloaded_result.features, direct_result.features)
    with pytest.raises(BadInputError, match="value"):
        extract_zone_features(
            spark, SnapshotSource(documents_path), f"{tmp_path}/wrong"
        )
    with pytest.raises(BadInputError, match="doc"):
        extract_dump_features(docs_df.drop("doc"), f"{tmp_path}/wrong")


def test_rejects_json_without_snapshot_fields(spark, tmp_path):
    (tmp_path / "flat.json").write_text('{"ts": "2016-01-01T00:00:00Z", "serial": "A"}')
    with pytest.raises(BadInputError, match="members"):
        SnapshotSource(f"{tmp_path}/flat.json", "json").read(spark)
