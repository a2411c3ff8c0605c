"""Tests that each pipeline stage removes its injected defects and that clean documents pass through."""

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from aislecast.llm.queries import read_corpus_table
from aislecast.llm.stages import stored
from aislecast.llm.token_ids import read_vocabulary
from tests.building import make_df
from tests.llm.corpus import column

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def planted(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    high_quality_docs = docs.join(labels, "doc_id").filter(
        "quality = 1 AND toxic = 0 AND lang = 'en'"
    )
    # Reverse the word order so the text stays realistic but shares no passage with the benchmark.
    words = max(column(high_quality_docs, "text"), key=len).split()[::-1]
    a, b, c, d, e = (" ".join(words[n : n + 150]) for n in range(0, 750, 150))
    benchmark_text = read_corpus_table(spark, sample_dir, "benchmark").first().text
    texts = {
        1: a,
        2: b.replace(" ", "### "),
        3: None,
        4: f"{b}\n{a}!",
        5: a,
        6: f"{a} and so on",
        7: f"{c} {benchmark_text}",
        8: d,
        None: e,
    }
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in (*texts.items(), (8, d))
    ]
    return make_df(spark, rows, SCHEMA), {1: a, 4: b, 8: d, None: e}


def test_each_stage_removes_expected_documents(spark, sample_dir, planted):
    docs, clean_texts = planted
    docs = docs.withColumns(
        {name: lit("extra") for name in ("id", "kept", "n_removed", "rest")}
    )
    columns, doc_ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sample_dir))
        assert docs.columns == columns
        doc_ids_by_stage.append(column(docs, "doc_id"))
    assert doc_ids_by_stage == [
        [1, 4, 5, 6, 7, 8, 8, None],
        [1, 4, 6, 7, 8, 8, None],
        [1, 4, 7, 8, None],
        [1, 4, 8, None],
    ]
    expected = [(text, len(text), "extra") for text in clean_texts.values()]
    assert column(docs, "text", "n_chars", "n_removed") == expected


def test_packed_ids_decode_to_clean_documents(spark, sample_dir, planted, tmp_path):
    docs, clean_texts = planted
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.selectExpr("doc_id", "int(doc_id <> 2) AS quality", "0 AS toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, sample_dir, "benchmark").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()

    def decode_document(doc_id: int | None) -> str:
        ids = b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id)
        return tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())

    tokenizer = Tokenizer.from_str(read_vocabulary())
    assert {
        chunk.doc_id: decode_document(chunk.doc_id) for chunk in chunks
    } == clean_texts


def test_stages_handle_empty_input(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_df(spark, [], SCHEMA), sample_dir).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    def run_with_filters(first_filter: str, second_filter: str) -> list[int]:
        stages = [
            ("first", lambda spark, docs, sf_dir: docs.filter(first_filter)),
            ("second", lambda spark, docs, sf_dir: docs.filter(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return column(
            corpus_pipeline.run_resumably(spark, sample_dir, str(tmp_path)), "doc_id"
        )

    failing_filter = "raise_error(concat('stopped at ', doc_id)) IS NULL"
    with pytest.raises(Exception, match="stopped at"):
        run_with_filters("doc_id < 5", failing_filter)
    assert run_with_filters(failing_filter, "doc_id > 2") == [3, 4]


def test_cli_reports_row_count_per_stage(
    spark, sample_dir, tmp_path, monkeypatch, capsys
):
    stages = [("early", lambda spark, docs, sf_dir: docs.filter("doc_id IN (3, 4)"))]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_pipeline.main(["--data-dir", sample_dir, "--work-folder", str(tmp_path)])
    n_documents = read_corpus_table(spark, sample_dir, "documents").count()
    assert capsys.readouterr().out.splitlines() == [
        f"documents {n_documents}",
        "early 2",
    ]
