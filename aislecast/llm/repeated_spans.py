"""Remove long repeated substrings using longest previous factors in a partitioned suffix array.

Shuffling every suffix of a corpus is infeasible, so the array is partitioned by anchor. Identical
windows have the same anchor, and roughly seventy consecutive windows share one anchor.

1. Count anchors. Windows whose anchor occurs once are unique, and therefore safe to keep.
2. Extract every other run of windows as a text segment (``piece``) and deduplicate the segments.
3. Sort the segments' suffixes for each anchor. A window is safe if its longest previous factor
   is shorter than the window length.
4. Remove every byte covered by a window that is not safe.

Only safe windows are joined back, each to one document, so from step 3 onward a passage's cost is
independent of how many documents contain it. Hashes are only used for partitioning; windows are
compared byte for byte.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    flatten,
    inline,
    make_valid_utf8,
    struct,
)

from aislecast.llm.rows import DOC_KEY, select_key_and_text, join_document_results
from aislecast.llm.stages import Materializer, stored, temporary_tables
from aislecast.llm.suffix_arrays import (
    MAX_LENGTH,
    MIN_LENGTH,
    find_anchor_runs,
    anchor_gram_sizes,
    longest_previous_factors,
    find_run_bounds,
    build_suffix_array,
)
from aislecast.llm.tasks import map_partitions, apply_text_udf, concat_ranges
from aislecast.operators.joins import lookup
from aislecast.operators.measuring import checkpoint_and_measure

# A run of windows is encoded as one integer: start * _MAX_RUN_LENGTH + window count.
_MAX_RUN_LENGTH = 2**16
_SEGMENTS_PER_SORT = 128
_ANCHORS_SCHEMA = "anchor array<long>, run array<long>"
_SEGMENT_SCHEMA = (
    "anchor long, id long, tag long, start long, copies long, piece binary"
)
_RESULT_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start: long, end: long>>"
)


def remove_repeated_spans(
    docs: DataFrame,
    length: int = 200,
    keep_first: bool = True,
    pieces_per_anchor: int = 1000,
) -> DataFrame:
    """Remove every ``length``-byte substring that also starts earlier in the corpus.

    If ``keep_first`` is False, the first occurrence is removed too. Matches may overlap or occur
    within one document, but never cross document boundaries. Nothing is removed from null texts or
    texts shorter than ``length``. Rows with the same ID and text are duplicates of each other, and
    neither counts as earlier.

    Adds ``removed_spans`` (maximal byte ranges, end exclusive), ``kept_bytes`` and ``kept_text``,
    in which a split multi-byte character becomes U+FFFD. ``pieces_per_anchor`` bounds the memory
    used by each sort and does not affect the result.
    """
    if not MIN_LENGTH <= length <= MAX_LENGTH:
        raise ValueError(f"length must be from {MIN_LENGTH} to {MAX_LENGTH}")
    texts = select_key_and_text(docs)
    with temporary_tables(docs.sparkSession) as materialize:
        unique_runs = materialize(_find_unique_anchor_runs(texts, length))
        texts_with_runs = texts.join(unique_runs, DOC_KEY, "left").select(
            *DOC_KEY, col("text").cast("binary"), "runs"
        )
        segments = map_partitions(
            texts_with_runs,
            partial(_extract_candidate_segments, length=length),
            _SEGMENT_SCHEMA,
        )
        segments = _split_skewed_anchors(
            materialize(_deduplicate_segments(segments)),
            length,
            pieces_per_anchor,
            materialize,
        )
        by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
        find_retained = partial(
            _find_retained_runs, length=length, keep_first=keep_first
        )
        unmatched_runs = _group_runs_by_document(
            map_partitions(by_anchor, find_retained, "id long, tag long, run long")
        )
        runs_by_doc = unique_runs.unionByName(unmatched_runs).groupBy(*DOC_KEY)
        safe_runs = stored(runs_by_doc.agg(flatten(collect_list("runs")).alias("runs")))
    remove_duplicates = partial(_remove_duplicate_bytes, length=length)
    result = join_document_results(
        docs,
        safe_runs,
        lambda row: apply_text_udf(
            remove_duplicates, _RESULT_SCHEMA, "text", row["runs"]
        ),
    )
    return result.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def _find_unique_anchor_runs(texts: DataFrame, length: int) -> DataFrame:
    anchors_col = apply_text_udf(
        partial(_compute_anchors, length=length), _ANCHORS_SCHEMA, "text"
    )
    doc_anchors = texts.select(*DOC_KEY, anchors_col.alias("listed")).select(
        *DOC_KEY, "listed.*"
    )
    runs = doc_anchors.select(*DOC_KEY, inline(arrays_zip("anchor", "run")))
    location_aggs = [F.min(name).alias(name) for name in (*DOC_KEY, "run")]
    anchor_counts = runs.groupBy("anchor").agg(
        count("*").alias("n_runs"), *location_aggs
    )
    return _group_runs_by_document(anchor_counts.filter("n_runs = 1"))


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*DOC_KEY).agg(collect_list("run").alias("runs"))


def _deduplicate_segments(pieces: DataFrame) -> DataFrame:
    """Deduplicate segments, keeping the earliest position and summing ``copies``."""
    deduplicated = pieces.groupBy("anchor", "piece").agg(
        F.min(struct(*DOC_KEY, "start")).alias("place"), F.sum("copies").alias("copies")
    )
    return deduplicated.select("anchor", "place.*", "copies", "piece")


def _split_skewed_anchors(
    pieces: DataFrame, length: int, max_segments: int, materialize: Materializer
) -> DataFrame:
    """Split anchors with more than ``max_segments`` segments by re-anchoring on longer n-grams.

    Skew arises at the boundaries of a common passage, whose surrounding text differs in each
    document. A longer n-gram includes that context and so distinguishes the documents.
    """
    balanced_dfs = []
    for gram in anchor_gram_sizes(length)[1:]:
        skewed_anchors = checkpoint_and_measure(
            pieces.groupBy("anchor").count().filter(col("count") > max_segments)
        )
        if skewed_anchors.n_rows == 0:
            break
        balanced_dfs.append(lookup(pieces, skewed_anchors, ["anchor"], "anti"))
        reanchor = partial(_reanchor_segments, length=length, gram=gram)
        reanchored = map_partitions(
            lookup(pieces, skewed_anchors, ["anchor"], "semi"),
            reanchor,
            _SEGMENT_SCHEMA,
        )
        pieces = materialize(_deduplicate_segments(reanchored))
    return reduce(DataFrame.union, balanced_dfs, pieces)


def _compute_anchors(text: bytes, length: int) -> tuple:
    """Return the text's anchors and encoded runs.

    A run whose anchor recurs within it may contain duplicates, so its window count is set to zero
    to avoid marking any of its windows safe.
    """
    batches = [
        (runs.anchors, runs.starts * _MAX_RUN_LENGTH + runs.counts * ~runs.recurs)
        for runs in find_anchor_runs(text, length, anchor_gram_sizes(length)[0])
    ]
    return tuple(map(np.concatenate, zip(*batches))) or ([], [])


def _find_duplicate_windows(
    text: bytes, safe_runs: list[int] | None, length: int
) -> np.ndarray:
    is_duplicate = np.ones(max(len(text) - length + 1, 0), bool)
    is_duplicate[
        concat_ranges(*np.divmod(np.array(safe_runs or [], np.int64), _MAX_RUN_LENGTH))
    ] = False
    return np.flatnonzero(is_duplicate)


def _extract_candidate_segments(
    documents: Iterator[tuple], length: int
) -> Iterator[tuple]:
    gram = anchor_gram_sizes(length)[0]
    for *key, text, safe_runs in documents:
        first_windows, last_windows = find_run_bounds(
            _find_duplicate_windows(text, safe_runs, length)
        )
        for first, last in zip(first_windows.tolist(), last_windows.tolist()):
            for anchor, offset, segment in _split_into_segments(
                text[first : last + length], length, gram
            ):
                yield anchor, *key, first + offset, 1, segment


def _reanchor_segments(
    pieces: Iterator[tuple], length: int, gram: int
) -> Iterator[tuple]:
    for _, *key, start, copies, text in pieces:
        for anchor, offset, segment in _split_into_segments(text, length, gram):
            yield anchor, *key, start + offset, copies, segment


def _split_into_segments(
    text: bytes, length: int, gram: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield each run's anchor, start offset and bytes.

    Periodic text produces unbounded runs, so runs are split every ``length`` windows.
    """
    for runs in find_anchor_runs(text, length, gram):
        bounds = np.column_stack([runs.anchors, runs.starts, runs.starts + runs.counts])
        for anchor, start, end in bounds.tolist():
            for offset in range(start, end, length):
                yield anchor, offset, text[
                    offset : min(offset + length, end) + length - 1
                ]


def _find_retained_runs(
    pieces: Iterator[tuple], length: int, keep_first: bool
) -> Iterator[tuple]:
    """Yield runs to keep, batching anchors as most have too few segments to justify a sort."""
    batch = []
    for _, group in groupby(pieces, itemgetter(0)):
        batch.extend(segment[1:] for segment in group)
        if len(batch) >= _SEGMENTS_PER_SORT:
            yield from _find_unmatched_runs(batch, length, keep_first)
            batch = []
    if batch:
        yield from _find_unmatched_runs(batch, length, keep_first)


def _find_unmatched_runs(
    pieces: list[tuple], length: int, keep_first: bool
) -> Iterator[tuple]:
    # Concatenate segments in corpus order so that a smaller offset means an earlier occurrence.
    *metadata, texts = zip(*sorted(pieces))
    ids, tags, starts, copies = map(np.array, metadata)
    sizes = np.array([len(text) for text in texts])
    offsets = np.cumsum(sizes) - sizes
    n_windows = sizes - length + 1
    windows = concat_ranges(offsets, n_windows)

    order, lcp = build_suffix_array(b"".join(texts), windows, length)
    matched = np.empty(len(windows), bool)
    matched[order] = longest_previous_factors(order, lcp, length) >= length
    if not keep_first:
        matched[order] |= longest_previous_factors(-order, lcp, length) >= length
        matched |= np.repeat(copies > 1, n_windows)

    first, last = find_run_bounds(windows[~matched])
    segment_idx = np.searchsorted(offsets, first, "right") - 1
    runs = (
        (starts[segment_idx] + first - offsets[segment_idx]) * _MAX_RUN_LENGTH
        + last
        - first
        + 1
    )
    return zip(ids[segment_idx].tolist(), tags[segment_idx].tolist(), runs.tolist())


def _remove_duplicate_bytes(
    text: bytes, safe_runs: list[int] | None, length: int
) -> tuple:
    first, last = find_run_bounds(
        _find_duplicate_windows(text, safe_runs, length), max_step=length
    )
    starts = first.tolist()
    ends = (last + length).tolist()
    kept_bytes = b"".join(
        text[left:right] for left, right in zip([0, *ends], [*starts, len(text)])
    )
    return kept_bytes, list(zip(starts, ends))
