"""Predict document quality and toxicity from text alone, using two logistic regressions.

Both use surface features such as symbol, uppercase and repetition ratios. The toxicity model also
uses the frequency of *cue words*: words that occur almost only in toxic training documents.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    length,
    sqrt,
    xxhash64,
)

from aislecast.llm.logistic import fit_logistic
from aislecast.llm.rows import text_or_empty
from aislecast.llm.stages import temporary_tables
from aislecast.llm.tasks import apply_text_udf
from aislecast.llm.text_measures import TextMetrics
from aislecast.llm.words import tokenize_words

LABEL_COLUMNS = ("quality", "toxic")
# Fallback log-odds for a label that has no training examples.
_PRIOR_LOGITS = {"quality": 3.0, "toxic": -3.0}
_N_CUE_FEATURES = 3
_MAX_CUES = 5000
_MAX_CUE_BYTES = 64
_CONFIDENCE_Z = 1.64
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model: cue words and one row of weights per label."""

    cues: frozenset[bytes]
    weights: np.ndarray

    def logits(self, text: bytes) -> tuple[float, ...]:
        """Return the log-odds for each label in ``LABEL_COLUMNS``."""
        return tuple((self.weights @ _features(text, self.cues)).tolist())


def fit_text_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> TextClassifier:
    """Fit the classifier on at most ``max_examples`` labeled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and the 0/1 columns ``quality`` and ``toxic``. Null labels and ids are
    ignored. Identical texts are deduplicated and their labels averaged. If there are no labels,
    every text is classified as high quality and non-toxic.
    """
    label_means = [
        avg(col(label).cast("double")).alias(label) for label in LABEL_COLUMNS
    ]
    doc_labels = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(*label_means)
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    with temporary_tables(docs.sparkSession) as store:
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        examples = store(
            texts.join(broadcast(sampled_labels), "doc_id")
            .groupBy("text")
            .agg(*label_means)
        )
        cues = _select_cue_words(examples.filter("toxic IS NOT NULL"))
        features_col = apply_text_udf(
            lambda text: (_features(text, cues),), "values array<double>", "text"
        )
        train_df = examples.select(
            xxhash64("text").alias("draw"), *LABEL_COLUMNS, features_col["values"]
        )
        # Reapply the limit because different texts may share an id.
        train_table = train_df.orderBy("draw").limit(max_examples).toArrow()

    n_features = len(_features(b"", cues))
    features = (
        train_table.columns[-1]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    feature_indices = {
        "quality": np.arange(n_features - _N_CUE_FEATURES),
        "toxic": np.arange(n_features),
    }
    weights = np.zeros((len(LABEL_COLUMNS), n_features))
    for i, label in enumerate(LABEL_COLUMNS):
        targets = train_table[label].to_numpy()
        is_labeled = ~np.isnan(targets)
        if is_labeled.any():
            train_features = features[is_labeled][:, feature_indices[label]]
            weights[i, feature_indices[label]] = fit_logistic(
                train_features, targets[is_labeled], _RIDGE_PENALTY
            )
        else:
            weights[i, 0] = _PRIOR_LOGITS[label]
    return TextClassifier(cues, weights)


def _select_cue_words(examples: DataFrame) -> frozenset[bytes]:
    """Select words whose toxic rate has a Wilson lower bound closer to 1 than to the base rate."""
    base_rate = examples.agg(avg("toxic")).first()[0] or 0.0
    words_col = apply_text_udf(
        lambda text: (list(set(tokenize_words(text))),), "words array<binary>", "text"
    )
    doc_words = examples.select("toxic", words_col["words"].alias("words"))
    word_stats = doc_words.select("toxic", explode("words").alias("word")).groupBy(
        "word"
    )
    word_stats = word_stats.agg(count("*").alias("n"), F.sum("toxic").alias("hits"))
    n = col("n")
    n_toxic = col("hits")
    z = _CONFIDENCE_Z
    wilson_bound = (
        n_toxic + z**2 / 2 - z * sqrt(n_toxic * (n - n_toxic) / n + z**2 / 4)
    ) / (n + z**2)
    cues = word_stats.filter(
        (wilson_bound > (1 + base_rate) / 2) & (length("word") <= _MAX_CUE_BYTES)
    )
    top_cues = cues.orderBy(n_toxic.desc(), "word").limit(_MAX_CUES)
    return frozenset(bytes(row.word) for row in top_cues.collect())


def _features(text: bytes, cues: frozenset[bytes]) -> list[float]:
    metrics = TextMetrics(text)
    n_words = max(metrics.n_words, 1)
    n_chars = max(metrics.word_chars, 1)
    n_repeated_bigrams = n_words - 1 - len(set(zip(metrics.words, metrics.words[1:])))
    n_cues = sum(map(cues.__contains__, tokenize_words(text)))
    ratios = [
        metrics.n_symbols / n_chars,
        metrics.n_punctuation / n_chars,
        metrics.n_capitals / n_chars,
        metrics.n_digits / n_chars,
        metrics.n_stutters / n_words,
        n_repeated_bigrams / n_words,
        metrics.n_dup_lines / max(len(metrics.lines), 1),
    ]
    return [
        1.0,
        math.log(n_words) / 10,
        math.log(n_chars / n_words) / 3,
        *ratios,
        *map(math.sqrt, ratios),
        float(n_cues >= 1),
        float(n_cues >= 2),
        math.log1p(100 * n_cues / n_words),
    ]
