"""Tests for text metrics, quality rules and cascade ordering. The low-quality texts are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aislecast.llm.quality_rules import (
    RULES,
    Rule,
    apply_cascade,
    order_by_rejections_per_cost,
    plan_cascade,
)
from aislecast.llm.queries import read_corpus_table, rule_verdicts
from aislecast.llm.text_measures import TextMetrics
from tests.llm.corpus import column, make_documents, random_text

CLEAN_TEXT = random_text(1, 80)
LOW_QUALITY_TEXTS = {
    "too_few_words": random_text(1, 9),
    "repeated_phrases": f"{CLEAN_TEXT} {random_text(1, 10)}",
    "repeated_words": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "repeated_lines": "menu\n" * 3 + "home\n" * 3 + CLEAN_TEXT,
    "odd_word_length": CLEAN_TEXT.replace(" ", ""),
    "symbols": CLEAN_TEXT.replace(" ", " | "),
    "capitals": CLEAN_TEXT.upper(),
    "few_letters": " ".join(map(str, range(100, 150))),
    "bullet_list": "\n".join(f"- {word}" for word in CLEAN_TEXT.split()),
    "cut_off_lines": CLEAN_TEXT.replace(" ", "...\n"),
    "placeholder_text": f"Lorem ipsum {CLEAN_TEXT}",
}


@given(
    st.lists(
        st.sampled_from(["a ", "a ", "é", "|", "\n", "\r\n", "\x0b", "\xa0", "\x1c"])
    )
)
def test_text_metrics_match_reference(parts):
    text = "".join(parts * 2)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [words[n : n + 5] for n in range(len(words) - 4)]
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for k in range(5)
    }
    metrics = TextMetrics(text.encode())
    assert (metrics.n_words, metrics.word_chars) == (len(words), sum(map(len, words)))
    assert metrics.n_symbols == text.count("|")
    assert metrics.n_dup_lines == sum(line in lines[:n] for n, line in enumerate(lines))
    assert metrics.n_repeat_words == len(repeated_positions)


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.name)
def test_rule_rejects_low_quality_text_and_accepts_clean_text(rule):
    assert rule.rejects(TextMetrics(LOW_QUALITY_TEXTS[rule.name].encode()))
    assert not rule.rejects(TextMetrics(CLEAN_TEXT.encode()))


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcomes = {
        (True, True, False): 50,
        (False, False, True): 10,
        (False, False, False): 40,
    }
    assert order_by_rejections_per_cost(outcomes, costs=[2, 1, 4]) == [1, 2, 0]


def test_plan_puts_cheap_and_selective_rules_first(spark):
    slow = Rule(
        "slow", lambda metrics: sum(range(100_000)) > 0 and metrics.n_words < 10
    )
    noop = Rule("idle", lambda metrics: False)
    fast = Rule("quick", lambda metrics: metrics.n_words < 10)
    docs = make_documents(spark, [random_text(n, n % 20) for n in range(100)])
    assert plan_cascade(docs, [slow, noop, fast], sample_size=50) == [fast, noop, slow]


def test_cascade_short_circuits_on_first_rejection(spark):
    fails_without_words = Rule(
        "ratio", lambda metrics: metrics.word_chars / metrics.n_words > 50
    )
    result = apply_cascade(
        make_documents(spark, [None, "", CLEAN_TEXT]), [RULES[0], fails_without_words]
    )
    assert column(result, "kept", "rejected_by") == [(False, "too_few_words")] * 2 + [
        (True, None)
    ]


def test_rule_results_match_sample_labels(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    rows = rule_verdicts(spark, sample_dir).join(labels, "doc_id").collect()
    assert not any(row.kept and row.base_failed for row in rows)
    label_matches = [row.kept == row.quality for row in rows if not row.base_failed]
    assert sum(label_matches) > 0.99 * len(label_matches)
