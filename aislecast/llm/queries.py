"""Queries that run each operator on a full table in a data directory and return compact rows.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from aislecast.llm.decontamination import find_contamination
from aislecast.llm.html_extraction import extract_main_text, fit_token_weights
from aislecast.llm.jaccard_join import jaccard_join
from aislecast.llm.license_signatures import FAMILY_PHRASES
from aislecast.llm.licenses import scan_licenses
from aislecast.llm.line_dedup import deduplicate_lines
from aislecast.llm.packing import pack_documents
from aislecast.llm.personal_candidates import HIGH_CONFIDENCE_PII_TYPES
from aislecast.llm.personal_data import find_personal_data, fit_span_classifier
from aislecast.llm.quality_rules import (
    MAX_REPEAT_PERCENT,
    MIN_WORDS,
    apply_cascade,
    plan_cascade,
)
from aislecast.llm.repeated_spans import remove_repeated_spans
from aislecast.llm.rows import text_or_empty
from aislecast.llm.site_quality import Sites, classify_quality
from aislecast.llm.text_classifier import (
    LABEL_COLUMNS,
    TextClassifier,
    fit_text_classifier,
)
from aislecast.sources.folders import file_size
from aislecast.sources.tables import table_path

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema.

    A single file that may contain only one row group is repartitioned to avoid running as one task.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    size_bytes = file_size(spark, path)
    n_tasks = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and size_bytes <= _ROW_GROUP_BYTES
        else df
    )


def fit_corpus_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Fit the text classifier on the labelled documents in the data directory."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_text_classifier(docs, labels)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    articles = extract_main_text(pages, fit_token_weights(pages))
    return articles.select(
        "page_id", "url", "text", _cast_long(length("text"), "n_chars")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, a too-short-or-repetitive flag, and ``kept``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    evaluated = apply_cascade(docs, plan_cascade(docs), report=metric_cols)
    return evaluated.select(
        "doc_id", *metric_cols, expr(base_failed).alias("base_failed"), "kept"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and where it mentions common license families.

    Families suppressed by a more specific detection are still reported, except in ``licenses``.
    """
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    families = F.filter(
        "detections", lambda detection: detection["pattern"].isin(*FAMILY_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _cast_long(size(families), "n_base"),
        array_min(families["start"]).alias("first_word"),
        array_max(families["start"]).alias("last_word"),
        _join_sorted_distinct(families["label"]).alias("base_labels"),
        _join_sorted_distinct(concat(families["label"], "licenses")).alias("labels"),
        "score",
        _join_sorted_distinct(col("licenses")).alias("licenses"),
    )


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``kept`` and each document's quality and toxicity probabilities by text and source."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classified = classify_quality(
        docs, fit_corpus_classifier(spark, data_dir), Sites.from_columns()
    )
    detail_cols = [
        f"{label}_{level}"
        for label in LABEL_COLUMNS
        for level in ("text", "host", "path")
    ]
    return classified.select(
        "doc_id",
        "kept",
        *[F.round(c, 6).alias(c) for c in (*LABEL_COLUMNS, *detail_cols)],
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing every occurrence of repeated 200-byte substrings."""
    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), keep_first=False
    )
    n_bytes = octet_length(text_or_empty())
    return deduplicated.select(
        "doc_id",
        _cast_long(n_bytes, "n_bytes"),
        _cast_long(n_bytes - length("kept_bytes"), "n_removed"),
        _cast_long(size("removed_spans"), "n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 1 of an earlier line."""
    deduplicated = deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    clustered = jaccard_join(read_corpus_table(spark, data_dir, "documents"))
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = _join_sorted_distinct(col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _cast_long(size("item_ids"), "n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_certain_spans(kind: str) -> Column:
        return _cast_long(
            size(F.filter(certain_spans, lambda span: span["kind"] == kind)),
            f"n_{kind}",
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *map(count_certain_spans, HIGH_CONFIDENCE_PII_TYPES),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all document chunks with a token ID checksum. Each chunk fills its sequence."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        _cast_long(lit(0), "offset"),
    )


def _cast_long(value: Column, name: str) -> Column:
    return value.cast("long").alias(name)


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
