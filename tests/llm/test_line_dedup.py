"""Tests for line deduplication against a brute-force pairwise edit distance reference."""

import random

import pytest

from aislecast.llm import line_dedup
from aislecast.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from aislecast.llm.stages import temporary_tables
from tests.llm.corpus import column, make_documents, apply_random_edits, random_text


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    candidates = ((a[1:], b[1:]), (a[1:], b), (a, b[1:]))
    return a == b or (
        max_edits > 0
        and any(is_within_edit_distance(x, y, max_edits - 1) for x, y in candidates)
    )


def brute_force_line_dedup(texts: list[str], max_edits: int) -> list[str]:
    seen, results = [], []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_within_edit_distance(line, other, max_edits) for other in seen
            ):
                kept_lines.append(line)
            seen += [line] if line.strip() else []
        results.append("\n".join(kept_lines))
    return results


@pytest.mark.parametrize("max_edits, longest", [(0, 20), (1, 150), (2, 14)])
def test_matches_brute_force(spark, max_edits, longest):
    rng = random.Random(max_edits)
    alphabet = list("aab é😀")
    base_lines = [
        rng.choices(alphabet, k=rng.randint(0, rng.choice([4, longest])))
        for _ in range(90)
    ]
    lines = [
        "".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3), alphabet)
        )
        for _ in range(500)
    ]
    texts = ["\n".join(lines[n : n + 5]) for n in range(0, len(lines), 5)]
    result = deduplicate_lines(make_documents(spark, texts), max_edits)
    assert column(result, "text") == brute_force_line_dedup(texts, max_edits)


def test_matches_brute_force_around_long_line_threshold(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_LONG_CORE", 12)
    rng, alphabet = random.Random(7), list("aaab é")
    base_lines = [
        rng.choices(alphabet, k=size) for size in [*range(10, 16), *range(94, 108)] * 3
    ]
    texts = [
        "".join(apply_random_edits(rng, base, rng.randint(0, 2), alphabet))
        for base in base_lines * 6
    ]
    assert column(
        deduplicate_lines(make_documents(spark, texts)), "text"
    ) == brute_force_line_dedup(texts, 1)


def test_duplicate_rows_match_brute_force(spark):
    # The notices and the randomly edited lines are synthetic test data.
    rng, alphabet = random.Random(3), list("aab é")
    base_lines = [rng.choices(alphabet, k=rng.randint(1, 60)) for _ in range(20)]
    lines = [
        "".join(apply_random_edits(rng, base, rng.randint(0, 2), alphabet))
        for base in base_lines * 4
    ]
    texts = ["Copyright 2023 Acme\nPage 1 of 9", "Copyright 2024 Acme\nPage 2 of 9"]
    texts += ["\n".join(lines[n : n + 4]) for n in range(0, len(lines), 4)]
    docs = make_documents(spark, texts)
    expected = [text for text in brute_force_line_dedup(texts, 1) for _ in range(2)]
    assert column(deduplicate_lines(docs.union(docs)), "text") == expected


def test_shared_keys_remain_distinct_with_duplicate_rows(spark):
    df = spark.range(4).selectExpr("id AS place", "id DIV 2 AS key")
    with temporary_tables(spark) as materialize:
        shared_keys_df = line_dedup._filter_shared_keys(df.union(df), materialize)
        assert {row.key for row in shared_keys_df.collect()} == {0, 1}


def test_removes_exact_and_near_duplicate_lines(spark):
    long_line = random_text(1, 40_000)
    texts = [
        "Copyright 2023 Acme\n\nfirst line\nfirst line",
        "Copyright 2024 Acme\n\nfrist line\n",
        None,
        "",
        long_line,
        f"{long_line[:90_000]}!{long_line[90_000:]}\nown line",
        *["Copyright 2023 Acme."] * 300,
    ]
    assert column(
        deduplicate_lines(make_documents(spark, texts)), "text", "n_lines", "n_removed"
    ) == [
        ("Copyright 2023 Acme\n\nfirst line", 4, 1),
        ("\nfrist line\n", 4, 1),
        (None, 0, 0),
        ("", 1, 0),
        (long_line, 1, 0),
        ("own line", 2, 1),
        *[("", 1, 1)] * 300,
    ]


def test_large_near_duplicate_group_keeps_first_occurrence(spark):
    texts = [f"item {chr(0x4E00 + n)} of many" for n in range(600)]
    assert column(drop_repeated_lines(make_documents(spark, texts)), "doc_id") == [0]


def test_very_long_single_character_runs(spark):
    texts = ["x" * length for length in (1_000_000, 1_000_001, 1_000_003)]
    assert column(deduplicate_lines(make_documents(spark, texts)), "n_removed") == [
        0,
        1,
        0,
    ]


def test_skips_lines_below_min_chars_and_drops_emptied_documents(spark):
    docs = make_documents(spark, ["}\nsome code\n}", "some code\n", " ", None, "}"])
    result = drop_repeated_lines(docs, max_edits=0, min_chars=2)
    expected = [(0, "}\nsome code\n}"), (2, " "), (3, None), (4, "}")]
    assert column(result, "doc_id", "text") == expected
