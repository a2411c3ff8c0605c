"""Tests for repeated span removal against a brute-force reference that hashes every window."""

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aislecast.llm.queries import read_corpus_table, repeated_passages
from aislecast.llm.repeated_spans import remove_repeated_spans
from aislecast.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from tests.llm.corpus import column, make_documents, apply_random_edits, random_text


def brute_force_span_removal(
    texts: list, length: int, keep_first: bool
) -> list[tuple[bytes, int]]:
    """Return the retained bytes and the number of removed spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [hash(t[n : n + length]) for n in range(len(t) - length + 1)] for t in encoded
    ]
    counts = Counter(h for hashes in hashes_by_doc for h in hashes)
    seen = set()
    results = []
    for text, hashes in zip(encoded, hashes_by_doc):
        removed = np.zeros(len(text), bool)
        for start, window_hash in enumerate(hashes):
            if window_hash in seen if keep_first else counts[window_hash] > 1:
                removed[start : start + length] = True
            seen.add(window_hash)
        n_spans = int(np.count_nonzero(np.diff(removed.astype(int), prepend=0) == 1))
        results.append((np.frombuffer(text, np.uint8)[~removed].tobytes(), n_spans))
    return results


def collect_bytes_and_span_counts(df) -> list[tuple[bytes, int]]:
    return [
        (kept_bytes, len(spans))
        for kept_bytes, spans in column(df, "kept_bytes", "removed_spans")
    ]


@given(st.text("ab\0", min_size=6, max_size=60))
def test_longest_previous_factors(text):
    starts = range(len(text) - 5)
    suffix_array, lcp = build_suffix_array(text.encode(), np.array(starts), 6)
    lpf_by_start = dict(zip(suffix_array, longest_previous_factors(suffix_array, lcp)))
    for n in starts:
        match_lengths = [
            len(commonprefix([text[n : n + 6], text[k : k + 6]])) for k in range(n)
        ]
        assert lpf_by_start[n] == max(match_lengths, default=0)


@pytest.mark.parametrize(
    "length, keep_first, pieces_per_anchor",
    [(200, True, 1000), (200, False, 2), (30, True, 2), (8, False, 1000)],
)
def test_matches_brute_force(spark, length, keep_first, pieces_per_anchor):
    rng = random.Random(5)
    passage = random_text(1, 60)
    long_text = random_text(2, 14_000)
    texts = [
        f"{random_text(n, n)} {passage[n % 7 :]} {random_text(-n, 40)}"
        for n in range(10, 50)
    ]
    texts += [
        " ".join(apply_random_edits(rng, random_text(3, 300).split(), n, ["x"]))
        for n in range(8)
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "xyz" * 900,
        "\0" * 300,
    ]
    texts += [
        long_text,
        long_text[30_000:36_000],
        passage + passage,
        random_text(4, 99),
        random_text(4, 99),
    ]
    result = remove_repeated_spans(
        make_documents(spark, texts), length, keep_first, pieces_per_anchor
    )
    assert collect_bytes_and_span_counts(result) == brute_force_span_removal(
        texts, length, keep_first
    )


def test_keeps_first_occurrence_and_respects_document_boundaries(spark):
    rows = [(7, "..0123456789é"), (2, "0123456789è"), (3, "01234"), (4, "56789")]
    result = remove_repeated_spans(
        make_documents(spark, [*rows, (None, "0123456789")]), length=10
    )
    assert column(result, "kept_text") == ["0123456789è", "01234", "56789", "..�", ""]
    assert column(result, "removed_spans")[3] == [(2, 13)]


def test_duplicate_rows_count_as_repeated_spans(spark):
    rows = [(1, "0123456789"), (1, "0123456789"), (1, "another text")]
    result = remove_repeated_spans(
        make_documents(spark, rows), length=10, keep_first=False
    )
    assert sorted(column(result, "kept_text")) == ["", "", "another text"]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = column(read_corpus_table(spark, sample_dir, "documents"), "text")
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            n,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (kept_bytes, n) in zip(
            texts, brute_force_span_removal(texts, 200, keep_first=False)
        )
    ]
    result = repeated_passages(spark, sample_dir)
    assert column(result, "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected
