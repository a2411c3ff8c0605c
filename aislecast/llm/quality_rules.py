"""Flag low-quality documents with a rule cascade that short-circuits on the first rejection.

Rule order affects cost, never whether a document is kept. The order is planned greedily on a
sample: each step picks the rule that rejects the most remaining documents per unit of CPU time.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from aislecast.llm.rows import (
    DOC_KEY,
    hash_sample,
    select_key_and_text,
    with_struct_fields,
)
from aislecast.llm.tasks import map_partitions, apply_text_udf
from aislecast.llm.text_measures import TextMetrics


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns True if a text should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


def _exceeds_line_fraction(
    metrics: TextMetrics, threshold: float, predicate: Callable[[bytes], bool]
) -> bool:
    return len(metrics.lines) >= 5 and sum(
        map(predicate, metrics.lines)
    ) > threshold * len(metrics.lines)


_BULLETS = (b"- ", b"* ", "•".encode())
_ELLIPSES = (b"...", "…".encode())

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
RULES = (
    Rule("too_few_words", lambda t: t.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda t: 100 * t.n_repeat_words > MAX_REPEAT_PERCENT * t.n_words,
    ),
    Rule("repeated_words", lambda t: t.n_stutters > 0.3 * t.n_words),
    Rule("repeated_lines", lambda t: t.n_dup_lines > 0.5 * len(t.lines)),
    Rule(
        "odd_word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words
    ),
    Rule("symbols", lambda t: t.n_symbols > 0.04 * t.word_chars),
    Rule("capitals", lambda t: t.n_capitals > 0.5 * t.n_letters),
    Rule("few_letters", lambda t: t.n_letters < 0.4 * t.word_chars),
    Rule(
        "bullet_list",
        lambda t: _exceeds_line_fraction(
            t, 0.9, lambda s: s.lstrip().startswith(_BULLETS)
        ),
    ),
    Rule(
        "cut_off_lines",
        lambda t: _exceeds_line_fraction(
            t, 0.3, lambda s: s.rstrip().endswith(_ELLIPSES)
        ),
    ),
    Rule("placeholder_text", lambda t: b"lorem ipsum" in t.text.lower()),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
) -> list[Rule]:
    """Order the rules by rejections per unit cost, profiled on about ``sample_size`` documents.

    Each rule is timed in isolation. Rules that add no rejections go last, cheapest first.
    """

    def profile_rules(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (text,) in rows:
            rejections, costs = [], []
            for rule in rules:
                start_ns = time.thread_time_ns()
                rejections.append(bool(rule.rejects(TextMetrics(text))))
                costs.append(time.thread_time_ns() - start_ns)
            yield rejections, costs

    sample = hash_sample(select_key_and_text(docs), sample_size, *DOC_KEY).select(
        col("text").cast("binary")
    )
    profiles = map_partitions(
        sample, profile_rules, "verdicts array<boolean>, costs array<long>"
    )
    rule_indices = range(len(rules))
    cost_sums = array(*[F.sum(col("costs")[i]) for i in rule_indices])
    outcomes = profiles.groupBy("verdicts").agg(F.count("*"), cost_sums).collect()
    costs = [
        1 + sum(group_costs[i] for _, _, group_costs in outcomes) for i in rule_indices
    ]
    outcome_counts = {tuple(rejections): count for rejections, count, _ in outcomes}
    return [rules[i] for i in order_by_rejections_per_cost(outcome_counts, costs)]


def order_by_rejections_per_cost(
    outcome_counts: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Return rule indices in cascade order, given text counts per combination of rule results."""
    order, pending, remaining = [], list(range(len(costs))), dict(outcome_counts)

    def score_rule(rule_index: int) -> tuple[float, float]:
        n_rejected = sum(
            count for rejections, count in remaining.items() if rejections[rule_index]
        )
        return n_rejected / costs[rule_index], -costs[rule_index]

    while pending:
        order.append(max(pending, key=score_rule))
        pending.remove(order[-1])
        remaining = {
            rejections: count
            for rejections, count in remaining.items()
            if not rejections[order[-1]]
        }
    return order


def apply_cascade(
    docs: DataFrame, cascade: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the name of the first rule that rejects the document.

    ``report`` lists ``TextMetrics`` counts to add as columns for every document, whether or not a
    rule used them. Null and empty texts have no words, so the default rules reject them.
    """

    def evaluate_rules(text: bytes) -> tuple:
        metrics = TextMetrics(text)
        rejected_by = next(
            (rule.name for rule in cascade if rule.rejects(metrics)), None
        )
        return (
            rejected_by is None,
            rejected_by,
            *(getattr(metrics, name) for name in report),
        )

    schema_fields = [
        "kept boolean",
        "rejected_by string",
        *(f"{name} long" for name in report),
    ]
    return with_struct_fields(
        docs, apply_text_udf(evaluate_rules, ", ".join(schema_fields), "text")
    )
