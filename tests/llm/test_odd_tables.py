"""Edge-case tests for every operator: nulls, duplicate rows, column name conflicts and empty input."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from aislecast.llm import stages
from aislecast.llm.decontamination import find_contamination
from aislecast.llm.jaccard_join import jaccard_join
from aislecast.llm.licenses import scan_licenses
from aislecast.llm.line_dedup import deduplicate_lines
from aislecast.llm.packing import pack_documents
from aislecast.llm.personal_data import find_personal_data, fit_span_classifier
from aislecast.llm.quality_rules import apply_cascade, plan_cascade
from aislecast.llm.repeated_spans import remove_repeated_spans
from aislecast.llm.site_quality import Sites, classify_quality
from aislecast.llm.stages import skew_aware_join, stored
from aislecast.llm.text_classifier import fit_text_classifier
from aislecast.session import preferred_settings
from aislecast.sources.folders import exists
from tests.building import make_df
from tests.llm.corpus import random_text

TEXT = f"{random_text(1, 60)} MIT License"
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (1, random_text(2, 50_000)),
    (2, None),
    (3, ""),
    (None, TEXT),
    (None, None),
]
CONFLICTING_COLUMN_NAMES = "id tag row key count size line words found kept n_words n_links spans _salt a.b".split()


def classified(docs):
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    return classify_quality(
        docs, fit_text_classifier(docs, labels), Sites.from_columns()
    )


def decontaminated(docs):
    benchmark = make_df(
        docs.sparkSession, [(9, "mit license")], "item_id bigint, text string"
    )
    return find_contamination(docs, benchmark)


# Case name -> (operator, SQL expression, expected value for each row in ROWS).
CASES = {
    "rules": (
        lambda df: apply_cascade(df, plan_cascade(df)),
        "int(kept)",
        [1, 1, 1, 0, 0, 1, 0],
    ),
    "licenses": (scan_licenses, "size(licenses)", [1, 1, 0, 0, 0, 1, 0]),
    "classifier": (classified, "int(kept)", [1, 1, 1, 0, 0, 1, 0]),
    "spans": (remove_repeated_spans, "size(removed_spans)", [0, 0, 0, 0, 0, 1, 0]),
    "lines": (deduplicate_lines, "n_removed", [0, 0, 0, 0, 0, 1, 0]),
    "jaccard": (
        jaccard_join,
        "10 * component_id + n_links",
        [12, 12, 10, 20, 30, 12, None],
    ),
    "benchmark": (decontaminated, "n_hit", [2, 2, 0, 0, 0, 2, 0]),
    "personal": (
        lambda df: find_personal_data(df, fit_span_classifier(df)),
        "size(spans)",
        [0] * 7,
    ),
}


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(*row, None, None, index) for index, row in enumerate(ROWS)]
    docs = make_df(
        spark, rows, "doc_id bigint, text string, source string, lang string, place int"
    )
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


@pytest.mark.parametrize("name", CASES)
def test_handles_edge_case_rows_and_preserves_columns(odd, name):
    operator, expression, expected = CASES[name]
    result = operator(odd)
    assert set(odd.columns) <= set(result.columns)
    assert len(set(result.columns)) == len(result.columns)
    rows = sorted(result.selectExpr("place", expression, "id", "`a.b`").collect())
    assert rows == [
        (index, value, "extra", "extra") for index, value in enumerate(expected)
    ]


@pytest.mark.parametrize("name", CASES)
def test_handles_empty_input(odd, name):
    operator, expression, _ = CASES[name]
    assert operator(odd.limit(0)).selectExpr(expression).collect() == []


@pytest.mark.parametrize("name", ["lines", "benchmark"])
def test_avoids_python_udfs_and_cleans_up_intermediate_tables(
    odd, monkeypatch, capsys, name
):
    paths, original_write = [], stages.write_parquet

    def spy_write(df, path):
        df.explain()
        paths.append(path)
        return original_write(df, path)

    monkeypatch.setattr(stages, "write_parquet", spy_write)
    CASES[name][0](odd).explain()
    plans = capsys.readouterr().out
    assert "Generate" in plans and not re.search(
        "Python|InArrow|InPandas|NestedLoop", plans
    )
    assert [path for path in paths if exists(odd.sparkSession, path)] == paths[-1:]


def test_packing_handles_edge_case_rows_and_empty_input(odd):
    last_chunks = pack_documents(odd).where("start + length = doc_tokens").collect()
    assert [np.frombuffer(chunk.ids, "<u4")[-1] for chunk in last_chunks] == [0] * len(
        ROWS
    )
    assert pack_documents(odd.limit(0)).isEmpty()


def test_skewed_join_key_is_spread_across_partitions(spark):
    df = spark.range(9000).withColumn("key", when(col("id") < 1000, col("id")))
    with preferred_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = skew_aware_join(
            df, stored(df.groupBy("key").count()), ["key"], "count"
        )
        partition_sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 4500
