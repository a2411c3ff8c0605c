"""Exact Jaccard similarity join within one tile, with two kinds of skipping (Wang et al., 2017).

Index-level skipping: each token's posting list is split into blocks by set size, and each block is
sorted by the token's position in the set. A block scan stops at the first entry whose position is
too late to reach the required overlap.

Answer-level skipping: a set that is very similar to an already processed one does not probe the
index. It reuses that set's overlaps, adjusted for the few tokens in which the two differ.
"""

from collections.abc import Iterator

import numpy as np

from aislecast.llm.tasks import concat_ranges


def find_similar_sets(
    tokens: np.ndarray, sizes: np.ndarray, query_mask: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query set with all sets at least ``threshold_pct`` similar, including itself.

    ``tokens`` holds the concatenated sets, which must be non-empty. ``query_mask`` selects the
    sets to query.
    """
    # Jaccard distance is a metric. By the triangle inequality, the matches of a set within
    # ``slack`` of the pivot are a subset of the pivot's matches at a threshold lowered by ``slack``.
    slack = min(100 - threshold_pct, threshold_pct // 2)
    index = PrefixIndex(tokens, sizes, threshold_pct - slack)
    pending = query_mask.copy()

    def meets_threshold(
        set_id: int, other_ids: np.ndarray, overlaps: np.ndarray, min_pct: int
    ) -> np.ndarray:
        return 100 * overlaps >= min_pct * (sizes[set_id] + sizes[other_ids] - overlaps)

    for pivot in np.flatnonzero(query_mask):
        if not pending[pivot]:
            continue
        candidates = index.candidates(pivot)
        overlaps = index.overlaps(pivot, candidates)
        is_neighbor = meets_threshold(
            pivot, candidates, overlaps, threshold_pct - slack
        )
        neighbors, overlaps = candidates[is_neighbor], overlaps[is_neighbor]
        for query in neighbors[
            meets_threshold(pivot, neighbors, overlaps, 100 - slack)
            & pending[neighbors]
        ]:
            query_overlaps = (
                overlaps
                if query == pivot
                else overlaps + index.change(pivot, query)[neighbors]
            )
            pending[query] = False
            yield query, neighbors[
                meets_threshold(query, neighbors, query_overlaps, threshold_pct)
            ]


class PrefixIndex:
    """Inverted index over set prefixes, with tokens ordered by ascending frequency."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, threshold_pct: int):
        self._sizes, self._percent = sizes, threshold_pct
        self._starts = np.cumsum(sizes) - sizes
        self._prefixes = sizes * (100 - threshold_pct) // 100 + 1
        _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        ranks = np.argsort(np.argsort(counts, kind="stable"))[codes]
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        self._tokens = np.sort(set_ids * len(counts) + ranks) - set_ids * len(counts)
        self._marks = np.zeros(len(counts), np.int8)

        self._holders = np.sort(ranks * len(sizes) + set_ids) % len(sizes)
        self._n_holders = np.sort(counts)
        self._first_holder = np.cumsum(self._n_holders) - self._n_holders

        prefix_indices = concat_ranges(self._starts, self._prefixes)
        prefix_tokens = self._tokens[prefix_indices]
        prefix_set_ids = set_ids[prefix_indices]
        positions = prefix_indices - self._starts[prefix_set_ids]
        self._span = int(sizes.max()) + 1
        block_keys, block_ids = np.unique(
            prefix_tokens * self._span + sizes[prefix_set_ids], return_inverse=True
        )
        self._block_tokens, self._block_sizes = np.divmod(block_keys, self._span)
        keys = block_ids * self._span + positions
        order = np.argsort(keys)
        self._entry_keys = keys[order]
        self._entry_sets = prefix_set_ids[order]

    def candidates(self, probe_id: int) -> np.ndarray:
        """Return the sets that pass the prefix, length and position filters for ``probe_id``."""
        prefix = self._set(probe_id)[: self._prefixes[probe_id]]
        first_blocks = np.searchsorted(self._block_tokens, prefix)
        n_blocks = np.searchsorted(self._block_tokens, prefix, "right") - first_blocks
        block_ids = concat_ranges(first_blocks, n_blocks)
        positions = np.repeat(np.arange(len(prefix)), n_blocks)

        probe_size = self._sizes[probe_id]
        other_sizes = self._block_sizes[block_ids]
        min_overlap = -(
            -self._percent * (probe_size + other_sizes) // (100 + self._percent)
        )
        is_feasible = (probe_size - positions >= min_overlap) & (
            other_sizes >= min_overlap
        )
        keys = block_ids[is_feasible] * self._span
        max_positions = (other_sizes - min_overlap)[is_feasible]
        starts = np.searchsorted(self._entry_keys, keys)
        ends = np.searchsorted(self._entry_keys, keys + max_positions, "right")
        return np.flatnonzero(
            np.bincount(self._entry_sets[concat_ranges(starts, ends - starts)])
        )

    def overlaps(self, probe_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the intersection size of ``probe_id`` with each set in ``other_ids``."""
        sizes = self._sizes[other_ids]
        in_probe = self._holds(
            probe_id, self._tokens[concat_ranges(self._starts[other_ids], sizes)]
        )
        return np.add.reduceat(in_probe, np.cumsum(sizes) - sizes, dtype=np.int64)

    def change(self, old_id: int, new_id: int) -> np.ndarray:
        """Return each set's overlap with ``new_id`` minus its overlap with ``old_id``."""
        return self._overlaps_with_rest(new_id, old_id) - self._overlaps_with_rest(
            old_id, new_id
        )

    def _overlaps_with_rest(self, set_id: int, excluded_id: int) -> np.ndarray:
        difference = self._set(set_id)[self._holds(excluded_id, self._set(set_id)) == 0]
        postings = self._holders[
            concat_ranges(self._first_holder[difference], self._n_holders[difference])
        ]
        return np.bincount(postings, minlength=len(self._sizes))

    def _holds(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self._marks[self._set(set_id)] = 1
        in_set = self._marks[tokens]
        self._marks[self._set(set_id)] = 0
        return in_set

    def _set(self, set_id: int) -> np.ndarray:
        return self._tokens[
            self._starts[set_id] : self._starts[set_id] + self._sizes[set_id]
        ]
