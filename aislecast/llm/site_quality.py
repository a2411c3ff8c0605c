"""Score document quality from text and site-level priors using hierarchical empirical Bayes.

Classifier probabilities are aggregated per path and per host over the whole corpus. Each host mean
is shrunk toward the corpus mean, and each path mean toward its host's. The shrinkage strength is
estimated by comparing between-site and within-site variance. A site with few documents therefore
stays close to its parent, and sites have no effect when there is no between-site variance.

A path's posterior then replaces the corpus mean as the prior for its documents. Priors are
leave-one-out, so a document's own evidence is not counted twice.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atanh,
    col,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    substring_index,
    tanh,
    try_parse_url,
    xxhash64,
)

from aislecast.llm.rows import (
    DOC_KEY,
    semi_join_keys,
    row_key,
    text_or_empty,
    join_document_results,
)
from aislecast.llm.stages import Materializer, skew_aware_join, stored, temporary_tables
from aislecast.llm.tasks import apply_text_udf
from aislecast.llm.text_classifier import LABEL_COLUMNS, TextClassifier

# Bounds on the prior strength, as a pseudo-count of documents.
_MIN_PRIOR_STRENGTH = 2.0
_MAX_PRIOR_STRENGTH = 1e12
# Clip priors away from 0 and 1 so that strong text evidence can outweigh any site prior.
_PRIOR_FLOOR = 0.005


@dataclass(frozen=True)
class Sites:
    """Column expressions for a document's host and its path within that host."""

    host: Column
    path: Column

    @classmethod
    def from_url(cls, url_col: str) -> "Sites":
        """Extract the lowercased host, without a leading ``www.``, and the first path segment."""
        host, path = (try_parse_url(url_col, lit(part)) for part in ("HOST", "PATH"))
        return cls(
            regexp_replace(lower(host), r"^www\.", ""), substring_index(path, "/", 2)
        )

    @classmethod
    def from_columns(cls, host_col: str = "source", path_col: str = "lang") -> "Sites":
        """Use existing columns (source and language by default) for corpora without URLs."""
        return cls(col(host_col), col(path_col))

    def hashed(self) -> list[Column]:
        """Return fixed-width hash keys for host and path, treating null as a distinct value."""
        host, path = ([level.isNull(), level] for level in (self.host, self.path))
        return [xxhash64(*host).alias("host"), xxhash64(*host, *path).alias("path")]


def classify_quality(
    docs: DataFrame, classifier: TextClassifier, sites: Sites
) -> DataFrame:
    """Add the posterior probabilities ``quality`` and ``toxic``, and a ``kept`` flag.

    Each label also gets ``<label>_text``, the text-only probability, and the priors
    ``<label>_host`` and ``<label>_path``. A document is kept if ``quality > 0.5`` and
    ``toxic < 0.5``, unless its text is null, empty or blank. A null host or path is treated as a
    separate site, and every duplicate row counts toward its site's statistics.
    """
    scores = _score_documents(docs, classifier, sites)
    return join_document_results(
        docs, scores, lambda result: result.dropFields(*DOC_KEY), sites.hashed()
    )


def filter_by_quality(
    docs: DataFrame, classifier: TextClassifier, sites: Sites
) -> DataFrame:
    """Return the documents that ``classify_quality`` marks as ``kept``, without adding columns."""
    return semi_join_keys(
        docs, _score_documents(docs, classifier, sites).filter("kept"), sites.hashed()
    )


def _score_documents(
    docs: DataFrame, classifier: TextClassifier, sites: Sites
) -> DataFrame:
    logits = apply_text_udf(
        classifier.logits,
        ", ".join(f"{label} double" for label in LABEL_COLUMNS),
        "text",
    )
    has_words = text_or_empty().rlike(r"\S").alias("has_words")
    columns = [
        *row_key(*sites.hashed()),
        *sites.hashed(),
        has_words,
        logits.alias("logit"),
    ]
    with temporary_tables(docs.sparkSession) as store:
        logits_df = store(docs.select(*columns))
        site_stats, corpus_stats = _aggregate_site_stats(logits_df, store)
        joined = skew_aware_join(
            logits_df.distinct(), site_stats, ["host", "path"], "path_n"
        )
        prob_cols = [
            column
            for label in LABEL_COLUMNS
            for column in _build_probability_columns(label, corpus_stats)
        ]
        scores = joined.select(*DOC_KEY, "has_words", *prob_cols)
        is_kept = F.expr("has_words AND quality > 0.5 AND toxic < 0.5")
        return stored(
            scores.withColumn("kept", is_kept).drop("has_words").dropDuplicates(DOC_KEY)
        )


def _aggregate_site_stats(
    logits_df: DataFrame, store: Materializer
) -> tuple[DataFrame, Row]:
    """Return counts and sums per path and host, and corpus-wide sums of squares for each level."""

    def build_aggs(*templates: str) -> list[Column]:
        exprs = dict.fromkeys(
            template.format(t=label)
            for template in templates
            for label in LABEL_COLUMNS
        )
        return [F.expr(expr) for expr in exprs]

    probs = logits_df.select(
        "host", "path", *[_sigmoid(col("logit")[c]).alias(c) for c in LABEL_COLUMNS]
    )
    path_aggs = build_aggs(
        "count(*) AS path_n", "sum({t}) AS {t}_path", "sum({t} * {t}) AS {t}_squares"
    )
    path_stats = store(probs.groupBy("host", "path").agg(*path_aggs))
    host_aggs = build_aggs(
        "sum(path_n) AS host_n",
        "sum(pow(path_n, 2)) / sum(path_n) AS path_lumps",
        "count(*) AS n_paths",
        "sum({t}_path) AS {t}_host",
        "sum({t}_squares) AS {t}_squares",
        "sum(pow({t}_path, 2) / path_n) AS {t}_by_path",
    )
    host_stats = store(path_stats.groupBy("host").agg(*host_aggs))
    corpus_aggs = build_aggs(
        "sum(host_n) AS n",
        "sum(n_paths) AS n_paths",
        "count(*) AS n_hosts",
        "sum(path_lumps) AS path_lumps",
        "sum(pow(host_n, 2)) / sum(host_n) AS host_lumps",
        "sum({t}_host) / sum(host_n) AS {t}_mean",
        "sum({t}_squares) AS {t}_squares",
        "sum({t}_by_path) AS {t}_by_path",
        "sum(pow({t}_host, 2) / host_n) AS {t}_by_host",
    )
    host_totals = host_stats.select(
        "host", "n_paths", "host_n", *[f"{label}_host" for label in LABEL_COLUMNS]
    )
    site_stats = store(skew_aware_join(path_stats, host_totals, ["host"], "n_paths"))
    return site_stats, host_stats.agg(*corpus_aggs).fillna(0).first()


def _estimate_prior_strengths(label: str, corpus_stats: Row) -> tuple[float, float]:
    """Estimate the host and path prior strengths (pseudo-counts) by the method of moments."""

    def estimate_strength(
        child_ss: float,
        parent_ss: float,
        n_children: int,
        n_parents: int,
        size_term: float,
    ) -> float:
        if n_children <= n_parents or corpus_stats.n <= n_children:
            return _MAX_PRIOR_STRENGTH
        within_var = max(corpus_stats[f"{label}_squares"] - child_ss, 0) / (
            corpus_stats.n - n_children
        )
        between_var = (child_ss - parent_ss - (n_children - n_parents) * within_var) / (
            corpus_stats.n - size_term
        )
        if between_var * _MAX_PRIOR_STRENGTH <= within_var:
            return _MAX_PRIOR_STRENGTH
        return max(within_var / between_var, _MIN_PRIOR_STRENGTH)

    path_ss = corpus_stats[f"{label}_by_path"]
    host_ss = corpus_stats[f"{label}_by_host"]
    grand_mean_ss = corpus_stats.n * corpus_stats[f"{label}_mean"] ** 2
    return (
        estimate_strength(
            host_ss, grand_mean_ss, corpus_stats.n_hosts, 1, corpus_stats.host_lumps
        ),
        estimate_strength(
            path_ss,
            host_ss,
            corpus_stats.n_paths,
            corpus_stats.n_hosts,
            corpus_stats.path_lumps,
        ),
    )


def _build_probability_columns(label: str, corpus_stats: Row) -> list[Column]:
    logit = col("logit")[label]
    mean = lit(corpus_stats[f"{label}_mean"])
    columns = [_sigmoid(logit).alias(f"{label}_text")]
    prior = mean
    for level, strength in zip(
        ("host", "path"), _estimate_prior_strengths(label, corpus_stats)
    ):
        leave_one_out_sum = col(f"{label}_{level}") - _sigmoid(logit)
        prior = (leave_one_out_sum + strength * prior) / (
            col(f"{level}_n") - 1 + strength
        )
        columns.append(prior.alias(f"{label}_{level}"))
    return [*columns, _sigmoid(logit + _logit(prior) - _logit(mean)).alias(label)]


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _logit(prob: Column) -> Column:
    clipped = least(greatest(prob, lit(_PRIOR_FLOOR)), lit(1 - _PRIOR_FLOOR))
    return 2 * atanh(2 * clipped - 1)
