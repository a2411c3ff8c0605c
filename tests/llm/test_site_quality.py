"""Tests for held-out text classifier accuracy and site-level quality priors. All sites are fictional."""

import pytest
from pyspark.sql.functions import col

from aislecast.llm.queries import read_corpus_table
from aislecast.llm.site_quality import Sites, classify_quality
from aislecast.llm.text_classifier import fit_text_classifier
from tests.building import make_df
from tests.llm.corpus import column


def test_held_out_accuracy(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    classifier = fit_text_classifier(docs, labels.filter(~is_held_out))
    ground_truth = labels.filter(is_held_out).toDF("doc_id", "is_good", "is_toxic")
    rows = (
        classify_quality(docs, classifier, Sites.from_columns())
        .join(ground_truth, "doc_id")
        .collect()
    )
    assert sum((row.quality > 0.5) == row.is_good for row in rows) > 0.97 * len(rows)
    assert sum((row.toxic > 0.5) == row.is_toxic for row in rows) > 0.93 * len(rows)
    assert all(row.kept for row in rows if row.is_good and not row.is_toxic)


def test_site_prior_shifts_ambiguous_scores_according_to_site_size(spark):
    class StubClassifier:
        def logits(self, text: bytes) -> tuple[float, float]:
            return float(text), -5.0

    rows = [
        ("https://WWW.good.example/news/1", "3"),
        ("https://good.example/spam/1", "-3"),
    ] * 20
    rows += [("https://good.example/blog/1", "3")] * 200 + [
        ("http://bad.example/a", "-3")
    ] * 200
    rows += [("https://sparse.example/a", "-3")]
    probe_urls = [
        "good.example/news/2",
        "good.example/spam/2",
        "good.example/new",
        "bad.example/new",
    ]
    rows += [
        (f"https://{url}", "0")
        for url in (*probe_urls, "sparse.example/b", "unknown.example")
    ]
    rows += [("http://bad.example/a", "8")]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    docs = make_df(spark, rows_with_ids, "doc_id bigint, url string, text string")
    result = classify_quality(docs, StubClassifier(), Sites.from_url("url"))
    news, spam, new_path, bad_host, sparse, unknown, high_confidence = column(
        result, "quality"
    )[-7:]
    assert spam < 0.2 < 0.8 < new_path < news
    assert bad_host < sparse < unknown == pytest.approx(0.5)
    assert high_confidence > 0.9


def test_rejects_only_blank_texts_without_labels(spark):
    rows = [(1, "some text", None, None), (2, " ", "a", "en"), (3, None, "a", None)]
    docs = make_df(
        spark, rows, "doc_id bigint, text string, source string, lang string"
    )
    labels = make_df(
        spark, [(None, 0, 1), (1, None, None)], "doc_id bigint, quality int, toxic int"
    )
    result = classify_quality(
        docs, fit_text_classifier(docs, labels), Sites.from_columns()
    )
    assert column(result, "kept") == [True, False, False]
