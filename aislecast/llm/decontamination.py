"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

The fingerprint of a word window is the minimum hash of its k-grams. Identical windows have the same
fingerprint, and adjacent windows usually share one, so each document has few. These are joined with
the benchmark fingerprints, and each hit is expanded to the full windows that selected it for an
exact comparison. No shared window is missed, and hash collisions cannot cause false positives.

An item shorter than a window is fingerprinted by its first one, two or four words. Its *span* is
that prefix length, or the window size for all other items. One corpus scan covers all spans.

If the benchmark is too large to broadcast, a fixed-size Bloom filter is broadcast first, so that
only candidate fingerprints are shuffled.

This module uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from aislecast.llm.rows import (
    DOC_KEY,
    select_key_and_text,
    anti_join_keys,
    text_or_empty,
    join_document_results,
)
from aislecast.llm.stages import Materializer, stored, temporary_tables
from aislecast.llm.words import tokenize_words_column
from aislecast.operators.joins import lookup
from aislecast.operators.measuring import Measured, checkpoint_and_measure

# The Bloom filter has at most 2 ** 20 rows of 64 bits. Each fingerprint sets three bits in one row.
_FILTER_ROW = f"fingerprint & {2**20 - 1}"
_FILTER_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
    for shift in (20, 26, 32)
)
# Always keep a document's first row so its word count survives filtering.
_IS_FIRST = "coalesce(start, 0) = 0"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, gram: int = 5
) -> DataFrame:
    """Find every sequence of ``window_size`` words that a document shares with a benchmark item.

    See the ``words`` module for tokenization. ``benchmark`` has ``item_id`` and ``text``. A shorter
    item is treated as one window, and an item with no words matches nothing. Items with a null id
    still match but are omitted from ``item_ids``; duplicate ids are listed once.

    Adds ``n_words``, ``n_hit`` (words inside a shared window), ``hit_spans`` (their merged ranges, as
    0-based word offsets, end exclusive), ``item_ids`` (sorted) and ``contaminated``. A larger ``gram``
    produces more fingerprints and fewer false candidates; it does not affect the result.
    """

    def build_result(summary: Column) -> Column:
        return summary.dropFields(*DOC_KEY).withField(
            "contaminated", summary["n_hit"] > 0
        )

    return join_document_results(
        docs, _compute_contamination(docs, benchmark, window_size, gram), build_result
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the rest unchanged."""
    return anti_join_keys(
        docs,
        _compute_contamination(docs, benchmark, window_size, gram).filter("n_hit > 0"),
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int, gram: int
) -> DataFrame:
    if window_size < 1 or gram < 1:
        raise ValueError("window and gram must be positive")
    texts = select_key_and_text(docs)
    windows = checkpoint_and_measure(
        _build_benchmark_windows(benchmark, window_size, gram),
        spans=collect_set("span"),
    )
    spans = sorted(windows.statistics["spans"]) or [window_size]
    with temporary_tables(docs.sparkSession) as materialize:
        hits = materialize(
            _match_fingerprints(texts, windows, spans, gram, materialize)
        )
        candidates = _expand_hits_to_windows(
            texts, materialize(hits.filter(size("hits") > 0)), gram
        )
        phrase_lookup = windows.narrowed_to(
            windows.rows.select("phrase", "width", "item_ids")
        )
        matches = lookup(candidates, phrase_lookup, ["phrase", "width"], "inner")
        return stored(_summarize_matches(hits.drop("hits"), matches))


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, gram: int
) -> DataFrame:
    """Return each distinct benchmark window with its fingerprint and item ids."""
    width = col("width")
    items = benchmark.select(
        "item_id", tokenize_words_column(text_or_empty()).alias("words")
    )
    items = items.withColumn("width", least(size("words"), lit(window_size))).filter(
        width > 0
    )
    slices = transform(
        _starts("words", width), lambda start: F.slice("words", start + 1, width)
    )
    windows = items.select("item_id", "width", explode(slices).alias("words"))
    windows = windows.groupBy("words", "width").agg(
        collect_set("item_id").alias("item_ids")
    )
    span = (
        when(width == window_size, window_size)
        .when(width >= 4, 4)
        .otherwise(least(width, lit(2)))
    )
    windows = windows.withColumns(
        {
            "phrase": array_join("words", " "),
            "span": span,
            "words": F.slice("words", 1, span),
        }
    )
    fingerprint = array_min(_ngram_hashes(least("span", lit(gram))))
    return windows.withColumn("fingerprint", fingerprint).drop("words")


def _starts(array_col: str, width: Column | int) -> Column:
    """Return the 0-based start offset of every sliding window of ``width`` elements in the array."""
    last_start = size(array_col) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())


def _ngram_hashes(gram: Column | int) -> Column:
    return transform(
        _starts("words", gram), lambda i: xxhash64(F.slice("words", i + 1, gram))
    )


def _winnow(texts: DataFrame, span: int, gram: int) -> DataFrame:
    """Add ``chosen_<span>``: each fingerprint with the offset of the first window that selected it."""
    n_grams = max(span - gram + 1, 1)
    hashes = col("hashes")
    min_hashes = col("least")

    def get_window_min(i: Column) -> Column:
        return array_min(F.slice(hashes, i + 1, n_grams))

    def is_new_fingerprint(i: Column) -> Column:
        return (
            (i == 0)
            | (min_hashes[i] != min_hashes[i - 1])
            | (min_hashes[i] == hashes[i - 1])
        )

    def build_entry(fingerprint: Column, i: Column) -> Column:
        return struct(
            fingerprint.alias("fingerprint"), lit(span).alias("span"), i.alias("start")
        )

    texts = texts.withColumn("hashes", _ngram_hashes(min(gram, span)))
    if n_grams == 1:
        selected = transform(hashes, build_entry)
    else:
        texts = texts.withColumn(
            "least", transform(_starts("hashes", n_grams), get_window_min)
        )
        starts = F.filter(_starts("least", 1), is_new_fingerprint)
        selected = transform(starts, lambda i: build_entry(min_hashes[i], i))
    return texts.withColumn(f"chosen_{span}", selected).drop("hashes", "least")


def _match_fingerprints(
    texts: DataFrame,
    windows: Measured,
    spans: list[int],
    gram: int,
    materialize: Materializer,
) -> DataFrame:
    """Return each document's word count and its fingerprint hits against the benchmark."""
    texts = texts.withColumn("words", tokenize_words_column(col("text")))
    texts = texts.withColumn("n_words", size("words"))
    for span in spans:
        texts = _winnow(texts, span, gram)
    selected = concat(*[f"chosen_{span}" for span in spans])
    fingerprints = texts.select(*DOC_KEY, "n_words", inline_outer(selected))

    join_keys = ["fingerprint", "span"]
    benchmark_index = checkpoint_and_measure(
        windows.rows.groupBy(*join_keys).agg(collect_set("width").alias("widths"))
    )
    if not benchmark_index.fits_broadcast:
        fingerprints = materialize(
            _prefilter_fingerprints(fingerprints, benchmark_index.rows)
        )
    filtered = lookup(fingerprints, benchmark_index, join_keys).filter(
        f"widths IS NOT NULL OR {_IS_FIRST}"
    )
    hits = collect_set(
        when(col("widths").isNotNull(), struct("start", "span", "widths"))
    )
    return filtered.groupBy(*DOC_KEY, "n_words").agg(hits.alias("hits"))


def _prefilter_fingerprints(
    fingerprints: DataFrame, benchmark_index: DataFrame
) -> DataFrame:
    """Drop most fingerprints absent from ``benchmark_index`` using a Bloom filter (no false negatives)."""
    filter_row = expr(_FILTER_ROW).alias("filter_row")
    bloom_filter = benchmark_index.groupBy(filter_row).agg(
        bit_or(expr(_FILTER_BITS)).alias("bits")
    )
    probed = fingerprints.select("*", filter_row).join(
        broadcast(bloom_filter), "filter_row", "left"
    )
    return probed.filter(f"(~bits & ({_FILTER_BITS})) = 0 OR {_IS_FIRST}").select(
        fingerprints.columns
    )


def _expand_hits_to_windows(texts: DataFrame, hits: DataFrame, gram: int) -> DataFrame:
    """Return the text of every window that may have selected a matching fingerprint."""

    def build_window(start: Column, width: Column) -> Column:
        phrase = array_join(F.slice("words", start + 1, width), " ")
        return struct(
            start.alias("start"), width.alias("width"), phrase.alias("phrase")
        )

    def expand_hit(hit: Column) -> Column:
        starts = sequence(
            hit["start"], hit["start"] + greatest(hit["span"] - gram, lit(0))
        )
        return flatten(
            transform(
                hit["widths"], lambda w: transform(starts, lambda i: build_window(i, w))
            )
        )

    candidate_docs = texts.join(hits, DOC_KEY).withColumn(
        "words", tokenize_words_column(col("text"))
    )
    return candidate_docs.select(
        *DOC_KEY, inline(flatten(transform("hits", expand_hit)))
    )


def _summarize_matches(documents: DataFrame, matches: DataFrame) -> DataFrame:
    def union_arrays(arrays_col: str) -> Column:
        return sort_array(array_distinct(coalesce(flatten(arrays_col), array())))

    positions = sequence("start", col("start") + col("width") - 1)
    summary = matches.groupBy(*DOC_KEY).agg(
        collect_set(positions).alias("places"),
        collect_set("item_ids").alias("item_ids"),
    )
    summary = documents.join(summary, DOC_KEY, "left").withColumn(
        "hit", union_arrays("places")
    )
    starts = F.filter("hit", lambda pos, i: ~get("hit", i - 1).eqNullSafe(pos - 1))
    ends = F.filter("hit", lambda pos, i: ~get("hit", i + 1).eqNullSafe(pos + 1))
    spans = zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
    )
    return summary.select(
        *DOC_KEY,
        col("n_words").cast("long"),
        size("hit").cast("long").alias("n_hit"),
        spans.alias("hit_spans"),
        union_arrays("item_ids").alias("item_ids"),
    )
