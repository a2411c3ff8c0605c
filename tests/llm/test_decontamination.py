"""Test decontamination against a brute-force lookup of every n-gram in every document."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from aislecast.llm import decontamination
from aislecast.llm.decontamination import drop_contaminated, find_contamination
from aislecast.llm.queries import benchmark_overlap, read_corpus_table
from tests.building import make_df
from tests.llm.corpus import column, make_documents, random_text


def items(spark, rows: list):
    return make_df(spark, rows, "item_id bigint, text string")


def brute_force(texts: list, benchmark: list, window_size: int = 10) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index, results = defaultdict(set), []
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in benchmark if tokenize(text)
    ):
        for start in range(max(len(words) - window_size + 1, 1)):
            ngram_index[words[start : start + window_size]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for words in map(tokenize, texts):
        hit_positions, matched_item_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= ngram_index[words[start : start + size]]
        results.append((len(words), len(hit_positions), sorted(matched_item_ids)))
    return results


def assert_equals_brute_force(spark, gram: int) -> None:
    # A tiny vocabulary produces many tied and duplicate fingerprints.
    rng = random.Random(gram)
    texts = [
        " ".join(rng.choices(["a", "A,", "b"], k=rng.randint(0, 90)))
        for _ in range(150)
    ]
    texts += ["a " * 40, "a b " * 40, None]
    benchmark = [
        (n, " ".join(rng.choices("ab", k=rng.randint(10, 14)))) for n in range(12)
    ]
    benchmark += [(20, "b b b a b b b"), (21, "a " * 10), (22, "b a " * 6)]
    result = find_contamination(
        make_documents(spark, texts), items(spark, benchmark), gram=gram
    )
    assert column(result, "n_words", "n_hit", "item_ids") == brute_force(
        texts, benchmark
    )


@pytest.mark.parametrize("gram", [1, 5, 12])
def test_matches_brute_force(spark, gram):
    assert_equals_brute_force(spark, gram)


def test_matches_brute_force_without_broadcast(spark, nothing_broadcast):
    assert_equals_brute_force(spark, 4)


def test_flags_and_drops_contaminated_documents(spark):
    ten_gram = "one two three four five six seven eight nine ten"
    rows = [
        (1, f"{ten_gram} eleven"),
        (1, ten_gram),
        (2, "Été"),
        (None, "no id"),
        (3, "?"),
    ]
    benchmark = items(spark, rows)
    texts = [
        f"x {ten_gram.upper()}! y z Été",
        ten_gram[:-4],
        "été",
        "No-ID",
        f"{random_text(1, 60_000)} {ten_gram}",
    ]
    docs = make_documents(spark, texts)
    assert column(
        find_contamination(docs, benchmark), "hit_spans", "item_ids", "contaminated"
    ) == [
        ([(1, 11), (13, 14)], [1, 2], True),
        ([], [], False),
        ([], [], False),
        ([(0, 2)], [], True),
        ([(60_000, 60_010)], [1], True),
    ]
    assert column(drop_contaminated(docs, benchmark), "doc_id") == [1, 2]


def test_detects_benchmark_items_of_varying_length(spark):
    texts = [random_text(n, 300) for n in range(30)] + [random_text(0, 50_000)]
    benchmark = [(n, " ".join(texts[n].split()[-n:])) for n in range(1, 13)]
    benchmark += [(20 + n, random_text(0, n)) for n in range(2, 13)]
    result = find_contamination(make_documents(spark, texts), items(spark, benchmark))
    assert column(result, "n_words", "n_hit", "item_ids") == brute_force(
        texts, benchmark
    )


def test_prefilters_fingerprints_for_large_benchmark(
    spark, nothing_broadcast, monkeypatch
):
    row_counts = []
    original_lookup = decontamination.lookup

    def lookup_spy(df, *args):
        row_counts.append(df.count())
        return original_lookup(df, *args)

    texts = [None, "short", *(random_text(n, 1000) for n in range(40))]
    benchmark = [
        (n, " ".join(random_text(n, 1000).split()[500:520])) for n in range(30, 400)
    ]
    monkeypatch.setattr(decontamination, "lookup", lookup_spy)
    result = find_contamination(make_documents(spark, texts), items(spark, benchmark))
    assert column(result, "n_words", "n_hit", "item_ids") == brute_force(
        texts, benchmark
    )
    # The texts have over 10,000 fingerprints before filtering.
    assert row_counts[0] < 200


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(
        make_documents(spark, ["some text"]), items(spark, [(1, None)])
    )
    assert column(result, "n_words", "contaminated") == [(2, False)]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = column(read_corpus_table(spark, sample_dir, "documents"), "text")
    benchmark = read_corpus_table(spark, sample_dir, "benchmark").collect()
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
        )
        for n_words, n_hit, ids in brute_force(texts, benchmark)
    ]
    result = benchmark_overlap(spark, sample_dir)
    assert column(result, "n_words", "n_hit", "n_items", "items_sha256") == expected
    assert any(n_hit for _, n_hit, _, _ in expected)
