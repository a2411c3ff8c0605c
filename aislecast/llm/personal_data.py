"""Detect and redact PII without manual labels, using weak supervision (Ratner et al., 2016).

Pattern, gazetteer and context labeling functions vote on every candidate span in the corpus. Spark
counts each combination of kind, shape and votes; the number of combinations is bounded regardless
of corpus size. Expectation-maximisation estimates each labeling function's accuracy from these
counts, and the resulting soft labels train the span classifier. The classifier also uses span shape
as a feature, so it can classify spans on which every labeling function abstains.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from aislecast.llm.logistic import fit_logistic, sigmoid
from aislecast.llm.personal_candidates import (
    LABELING_FUNCTIONS,
    Candidate,
    find_candidates,
    votes,
)
from aislecast.llm.rows import text_or_empty, with_struct_fields
from aislecast.llm.tasks import map_partitions, apply_text_udf

# Prior accuracy of each labeling function, and the prior's weight as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 20
# Log-odds that a candidate is PII when every labeling function abstains.
_PRIOR_LOG_ODDS = -0.5
_MAX_ITERATIONS = 100_000
_RIDGE_PENALTY = 0.05
_SPANS_SCHEMA = """spans array<struct<
    kind: string, start: long, end: long, certain: boolean, probability: double>>"""


@dataclass(frozen=True)
class SpanClassifier:
    """Feature weights, with the estimated labeling function accuracies used to train them."""

    weights: Mapping[str, float]
    accuracies: Mapping[str, float]

    def spans(self, text: str) -> list[tuple]:
        """Return accepted spans, dropping nested spans unless they are high-confidence."""
        scored = [
            (candidate, self._probability(candidate))
            for candidate in find_candidates(text)
        ]
        accepted = [
            (*c[:3], c.is_certain, p) for c, p in scored if c.is_certain or p > 0.5
        ]
        nested, max_end = set(), 0
        for span in sorted(accepted, key=lambda span: (span[1], -span[2], not span[3])):
            _, _, end, is_certain, _ = span
            if end <= max_end and not is_certain:
                nested.add(span)
            max_end = max(max_end, end)
        return [span for span in accepted if span not in nested]

    def _probability(self, candidate: Candidate) -> float:
        names = _feature_names(*_featurize_candidate(candidate))
        return float(sigmoid(sum(self.weights.get(name, 0.0) for name in names)))


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit on all candidates in ``docs``. With none, only high-confidence spans are detected."""

    def featurize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (text,) in rows:
            yield from map(
                _featurize_candidate, find_candidates(text.decode(errors="replace"))
            )

    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    candidates = map_partitions(
        texts, featurize_partition, "kind string, shape string, votes array<int>"
    )
    patterns = sorted(
        candidates.groupBy("kind", "shape", "votes").agg(count("*")).collect()
    )
    vote_matrix = np.array([pattern.votes for pattern in patterns]).reshape(
        -1, len(LABELING_FUNCTIONS)
    )
    counts = np.array([pattern[-1] for pattern in patterns], float)
    accuracies, soft_labels = estimate_accuracies(vote_matrix, counts)

    active_features = [_feature_names(*pattern[:-1]) for pattern in patterns]
    names = sorted({name for active in active_features for name in active})
    features = np.array(
        [[name in active for name in names] for active in active_features], float
    )
    weights = (
        fit_logistic(features, soft_labels, _RIDGE_PENALTY, counts).tolist()
        if patterns
        else []
    )
    return SpanClassifier(
        dict(zip(names, weights)), dict(zip(LABELING_FUNCTIONS, accuracies.tolist()))
    )


def estimate_accuracies(
    vote_matrix: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeling function's accuracy and the PII probability for each row of votes.

    Assumes labeling functions make independent errors and are better than chance but imperfect.
    """
    accuracies = np.full(vote_matrix.shape[1], _PRIOR_ACCURACY)
    # Ignore rows with fewer than two votes: they carry no evidence about accuracy.
    counts = counts * (np.count_nonzero(vote_matrix, axis=1) > 1)
    for _ in range(_MAX_ITERATIONS):
        posteriors = sigmoid(
            _PRIOR_LOG_ODDS + vote_matrix @ np.log(accuracies / (1 - accuracies))
        )
        n_correct = (counts * posteriors) @ (vote_matrix > 0) + (
            counts * (1 - posteriors)
        ) @ (vote_matrix < 0)
        updated = (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (vote_matrix != 0) + _PRIOR_VOTES
        )
        accuracies, previous = np.clip(updated, 0.55, 0.98), accuracies
        if np.abs(accuracies - previous).max() < 1e-5:
            return accuracies, posteriors
    raise ArithmeticError(f"the accuracies did not settle in {_MAX_ITERATIONS} steps")


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add a ``spans`` column (code point offsets, end exclusive), sorted by kind, then start.

    Email addresses are marked ``certain`` and always included, as are IPv4 addresses, 16- to
    19-digit card numbers and international phone numbers that pass validation. Other spans are
    included only if the classifier accepts them. Null or empty text has no spans.
    """

    def detect_spans(text: bytes) -> tuple:
        return (classifier.spans(text.decode(errors="replace")),)

    return with_struct_fields(docs, apply_text_udf(detect_spans, _SPANS_SCHEMA, "text"))


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``<email>``, and add ``n_redacted``.

    Overlapping spans are merged into one replacement. Null text becomes an empty string.
    """

    def redact(encoded: bytes) -> tuple:
        text = encoded.decode(errors="replace")
        parts = []
        cursor = 0
        for kind, start, end, *_ in sorted(
            classifier.spans(text), key=lambda span: span[1]
        ):
            if start >= cursor:
                parts.append(f"{text[cursor:start]}<{kind}>")
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:], len(parts)

    return with_struct_fields(
        docs, apply_text_udf(redact, "text string, n_redacted long", "text")
    )


def _featurize_candidate(candidate: Candidate) -> tuple[str, str, list[int]]:
    value = candidate.value
    length_bucket = (
        "short" if len(value) < 16 else "medium" if len(value) < 32 else "long"
    )
    char_class = (
        "digits" if value.isdigit() else "unbroken" if value.isalnum() else "separated"
    )
    return candidate.kind, f"{length_bucket} {char_class}", votes(candidate)


def _feature_names(kind: str, shape: str, vote_vector: Sequence[int]) -> list[str]:
    vote_features = [
        f"{name} {vote:+d}"
        for name, vote in zip(LABELING_FUNCTIONS, vote_vector)
        if vote
    ]
    return ["any", kind, f"{kind}, {shape}", *vote_features]
