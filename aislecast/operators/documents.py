"""Validate and profile a JSON dump of snapshots, with the raw text in the ``doc`` column."""

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    ltrim,
    monotonically_increasing_id,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from aislecast.functions import json_members
from aislecast.functions.json_values import json_int, json_string, json_type
from aislecast.functions.parsing import prevent_filter_pushdown, parse_iso_timestamp
from aislecast.operators.measuring import checkpoint_and_measure

cloudpickle.register_pickle_by_value(json_members)

OK = "ok"
SNAPSHOT_COLUMNS = ("ts", "group_id", "serial", "zone", "item_group", "status")

# Leaf fields stay variants to prevent coercion between numbers and strings.
_DOCUMENT_SCHEMA = (
    "struct<time: variant, value: struct<groupId: variant, serialNumber: variant, "
    "zone: struct<value: struct<name: variant>>, sGroup: struct<value: variant>, "
    "status: struct<value: variant>>>"
)

# JSON paths of the fields that must be strings, keyed by output column.
_STRING_FIELD_PATHS = {
    "time": "time",
    "serial": "value.serialNumber",
    "zone": "value.zone.value.name",
    "item_group": "value.sGroup.value",
    "status": "value.status.value",
}

# Recursively flattens nested objects. Nesting beyond the recursion limit is also too deep for
# Spark's parser, so those documents go through the fallback parser.
_MEMBERS_SQL = """
    WITH RECURSIVE members (shape_id, n_docs, path, member) MAX RECURSION LEVEL 1002 AS (
        SELECT shape_id, n_docs, CAST(NULL AS string), example FROM {shapes}
        UNION ALL
        SELECT shape_id, n_docs, concat_ws('.', path, child.key), child.value
        FROM members, LATERAL variant_explode(member) AS child
        WHERE child.key IS NOT NULL
    )
    SELECT * FROM members LIMIT ALL
"""


def validate_documents(docs: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each document and, where it is ``ok``, the snapshot's typed columns.

    A missing or mistyped leaf under ``value`` becomes null and does not invalidate the document.
    """
    strings = [
        json_string(col(f"parsed.{path}")).alias(name)
        for name, path in _STRING_FIELD_PATHS.items()
    ]
    has_value = col("parsed.value").isNotNull().alias("has_value")
    leaves = struct(
        has_value, json_int(col("parsed.value.groupId")).alias("group_id"), *strings
    )
    leaves = when(col("parsed").isNotNull(), leaves).otherwise(_parse_leaves_fallback())
    parsed = _with_parsed_object(docs, _DOCUMENT_SCHEMA).withColumn(
        "leaves", prevent_filter_pushdown(leaves)
    )
    with_ts = parsed.withColumn(
        "ts", prevent_filter_pushdown(parse_iso_timestamp(col("leaves.time")))
    )
    validated = with_ts.withColumn(
        "verdict",
        when(col("leaves.has_value").isNull(), "not_object")
        .when(col("ts").isNull(), "bad_time")
        .when(~col("leaves.has_value"), "no_value")
        .otherwise(OK),
    )
    values = [col("ts"), *[col("leaves")[name] for name in SNAPSHOT_COLUMNS[1:]]]
    is_ok = col("verdict") == OK
    return validated.select(
        *docs.columns,
        "verdict",
        *[
            when(is_ok, value).alias(name)
            for name, value in zip(SNAPSHOT_COLUMNS, values)
        ],
    )


def profile_fields(docs: DataFrame) -> DataFrame:
    """Return the count and share of documents for each field path and JSON type.

    Documents with the same fields and types have the same shape. They are counted per shape
    first, so only one example of each shape is traversed.
    """
    parsed = _with_parsed_object(docs, "variant").withColumn(
        "listed", _parse_members_fallback()
    )
    shape_counts = parsed.groupBy(
        schema_of_variant("parsed").alias("shape"), "listed"
    ).agg(count("*").alias("n_docs"), any_value("parsed").alias("example"))
    shapes = checkpoint_and_measure(
        shape_counts.drop("shape").withColumn(
            "shape_id", monotonically_increasing_id()
        ),
        total=expr(
            "sum(n_docs) FILTER (WHERE example IS NOT NULL OR listed IS NOT NULL)"
        ),
    )
    members = docs.sparkSession.sql(_MEMBERS_SQL, shapes=shapes.rows).dropna(
        subset="path"
    )
    fields = members.withColumn("json_type", json_type(col("member"))).drop("member")
    # A dotted key can have the same path as nested keys; deduplicate to count the document once.
    fields = fields.union(
        shapes.rows.select("shape_id", "n_docs", inline("listed"))
    ).distinct()
    profile = fields.groupBy("path", "json_type").agg(F.sum("n_docs").alias("n_docs"))
    return profile.withColumn("share", col("n_docs") / lit(shapes.statistics["total"]))


def _with_parsed_object(docs: DataFrame, target_type: str) -> DataFrame:
    """Add ``parsed``, which is null unless the text is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array, followed by its own hash as a sentinel. The sentinel is parsed as the
    second element only if there is no trailing content.
    """
    text, sentinel = col("doc"), xxhash64("doc")
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    pair = try_parse_json(when(_starts_with_brace(), wrapped))
    is_single_object = try_variant_get("pair", "$[1]", "long") == sentinel
    parsed = when(is_single_object, try_variant_get("pair", "$[0]", target_type))
    with_pair = docs.withColumn("pair", prevent_filter_pushdown(pair))
    return with_pair.select(
        *docs.columns, prevent_filter_pushdown(parsed).alias("parsed")
    )


def _starts_with_brace() -> Column:
    return ltrim("doc", lit(" \t\r\n")).startswith("{")


def _parse_leaves_fallback() -> Column:
    paths = [tuple(path.split(".")) for path in _STRING_FIELD_PATHS.values()]

    def parse_leaves(text: str) -> tuple | None:
        members = json_members.parse_json_members(text, max_depth=max(map(len, paths)))
        if members is None:
            return None
        literals = {(path, type_name): literal for path, type_name, literal in members}
        group_id = literals.get((("value", "groupId"), "number"), "")
        is_int = (
            re.fullmatch("-?[0-9]{1,10}", group_id)
            and -(2**31) <= int(group_id) < 2**31
        )
        raw_strings = (literals.get((path, "string")) for path in paths)
        strings = [
            literal and json_members.decode_json_string(literal)
            for literal in raw_strings
        ]
        return (
            (("value",), "object") in literals,
            int(group_id) if is_int else None,
            *strings,
        )

    string_ddl = ", ".join(f"{name}: string" for name in _STRING_FIELD_PATHS)
    return _apply_fallback_parser(
        parse_leaves, f"struct<has_value: boolean, group_id: int, {string_ddl}>"
    )


def _parse_members_fallback() -> Column:
    def parse_members(text: str) -> list[tuple] | None:
        members = json_members.parse_json_members(text)
        return members and [
            (".".join(path), type_name) for path, type_name, _ in members
        ]

    return _apply_fallback_parser(
        parse_members, "array<struct<path: string, json_type: string>>"
    )


def _apply_fallback_parser(parse: Callable[[str], object], return_type: str) -> Column:
    """Apply ``parse`` to documents that start with a brace but that Spark failed to parse.

    No other text is sent from the JVM to Python.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [doc and parse(doc.decode(errors="replace")) for doc in batch.to_pylist()],
            arrow_type,
        )

    unparsed = when(
        col("parsed").isNull() & _starts_with_brace(), col("doc").cast("binary")
    )
    return arrow_udf(parse_batch, return_type)(unparsed)
