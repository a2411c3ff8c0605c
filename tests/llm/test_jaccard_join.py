"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aislecast.llm import jaccard_join as joining
from aislecast.llm.components import find_connected_components
from aislecast.llm.jaccard_join import drop_near_duplicates, jaccard_join
from aislecast.llm.queries import read_corpus_table, near_duplicate_classes
from aislecast.llm.skip_join import PrefixIndex, find_similar_sets
from aislecast.llm.stages import stored
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import column, make_documents, apply_random_edits, random_text

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")


def is_similar(a: set, b: set, percent: int) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)


def brute_force(texts: list, n_words: int = 5, percent: int = 80) -> list[tuple]:
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    sets = [
        {
            b" ".join(w[n : n + n_words])
            for n in range(max(len(w) - n_words + 1, bool(w)))
        }
        for w in tokenized_texts
    ]
    roots, degrees = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        sizes = sorted((len(sets[a]), len(sets[b])))
        if 100 * sizes[0] >= percent * sizes[1] and is_similar(
            sets[a], sets[b], percent
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((roots[a], roots[b]))
            roots = (
                [low if root == high else root for root in roots]
                if low < high
                else roots
            )
    return list(zip(map(len, sets), roots, degrees))


def collect_similar_sets(sets: list[set], percent: int) -> dict[int, list[int]]:
    tokens = np.array([t for s in sets for t in s])
    sizes = np.array([len(s) for s in sets])
    matches = find_similar_sets(tokens, sizes, np.ones(len(sets), bool), percent)
    return {set_id: list(similar_ids) for set_id, similar_ids in matches}


@given(
    st.lists(st.sets(st.integers(0, 14), max_size=9), min_size=1, max_size=25),
    st.sampled_from([1, 30, 50, 80, 100]),
)
def test_finds_all_similar_sets_within_tile(exclusions, percent):
    sets = [set(range(15)) - excluded for excluded in exclusions]
    expected = {
        set_id: [
            n
            for n, candidate in enumerate(sets)
            if is_similar(query, candidate, percent)
        ]
        for set_id, query in enumerate(sets)
    }
    assert collect_similar_sets(sets, percent) == expected


def test_highly_similar_sets_share_one_index_probe(monkeypatch):
    calls, probe = [], PrefixIndex.candidates
    monkeypatch.setattr(
        PrefixIndex, "candidates", lambda *args: calls.append(1) or probe(*args)
    )
    matches = collect_similar_sets([set(range(50)) - {n} for n in range(30)], 80)
    assert len(calls) == 1 and all(
        len(similar_ids) == 30 for similar_ids in matches.values()
    )


@pytest.mark.parametrize(
    "n_words, percent, block_shingles", [(5, 80, 20_000), (2, 50, 400_000)]
)
def test_matches_brute_force(spark, n_words, percent, block_shingles):
    rng = random.Random(percent)
    vocab = random_text(0, 30).split()
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "É",
        "é",
        random_text(8, 30_000),
        random_text(8, 29_000),
    ]
    texts += [
        " ".join(apply_random_edits(rng, random_text(1, 90).split(), n % 6, vocab))
        for n in range(260)
    ]
    texts += [f"{random_text(2, 40)} {random_text(n, n % 25)}" for n in range(100, 160)]
    edited_words = random_text(3, 80).split()
    for _ in range(40):
        edited_words = apply_random_edits(rng, edited_words, 1, vocab)
        texts.append(" ".join(edited_words))
    rng.shuffle(texts)
    result = jaccard_join(
        make_documents(spark, texts), n_words, percent, block_shingles
    )
    assert column(result, *RESULT_COLUMNS) == brute_force(texts, n_words, percent)


@pytest.fixture
def tiled_rows(monkeypatch):
    """Record the number of rows that each join assigns to tiles."""
    row_counts = []
    original_cut_into_tiles = joining.cut_into_tiles

    def cut_into_tiles_spy(*args):
        tiles = original_cut_into_tiles(*args)
        row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(joining, "cut_into_tiles", cut_into_tiles_spy)
    return row_counts


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, tiled_rows):
    words = random_text(1, 120).split()
    texts = [
        " ".join([*words[: n % 120], str(n), *words[n % 120 + 1 :]])
        for n in range(6000)
    ]
    result = jaccard_join(make_documents(spark, texts), block_shingles=20_000)
    assert set(column(result, *RESULT_COLUMNS)) == {(116, 0, 5999)} and tiled_rows == [
        0
    ]


def make_templated_texts(seed: int, n_words: int, n_pages: int) -> list[str]:
    """Generate ``n_pages`` copies of a template, each with one word replaced by a unique token."""
    words = random_text(seed, n_words).split()
    return [" ".join([*words[:15], f"page{n}", *words[16:]]) for n in range(n_pages)]


def test_templated_pages_skip_pairwise_comparison(spark, tiled_rows):
    # With 5 of its 47 shingles unique, a page is too dissimilar to the template to join a core.
    texts = make_templated_texts(1, 51, 6000)
    result = jaccard_join(make_documents(spark, texts), block_shingles=20_000)
    assert set(column(result, *RESULT_COLUMNS)) == {(47, 0, 5999)} and tiled_rows == [0]


def test_template_variants_link_directly_transitively_or_not_at_all(spark):
    texts = [page for n in range(44, 53) for page in make_templated_texts(n, n, 4)]
    texts += [
        f"{random_text(seed, 30)} {random_text(100 * seed + n, 5)}"
        for seed in (1, 2)
        for n in range(4)
    ]
    texts += [random_text(2, 30), *texts[::3]]
    random.Random(0).shuffle(texts)
    assert column(
        jaccard_join(make_documents(spark, texts)), *RESULT_COLUMNS
    ) == brute_force(texts)


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    rows = [(3, "a b c d e f g h i"), (2, "a b c d e f g h"), (2, "a b c d e f g h")]
    rows += [(1, "a b c d e f g"), (None, "A B C D E F G"), (5, None), (6, None)]
    assert column(drop_near_duplicates(make_documents(spark, rows)), "doc_id") == [
        1,
        2,
        5,
        6,
    ]


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(12)]
        + [(500, n) for n in range(100, 400)]
        + [(900, 900)]
    )
    roots = find_connected_components(
        make_df(spark, edges, "a bigint, b bigint"), stored
    )
    assert_rows_equal(
        roots,
        [(n, 0) for n in range(1, 13)] + [(n, 100) for n in (*range(101, 400), 500)],
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = column(read_corpus_table(spark, sample_dir, "documents"), "text")
    assert column(
        near_duplicate_classes(spark, sample_dir), *RESULT_COLUMNS
    ) == brute_force(texts)
