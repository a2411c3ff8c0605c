"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

A variant of a line is the result of deleting zero or one character at each of ``max_edits``
positions, together with those positions. Two lines are within edit distance ``max_edits`` if and
only if they share a variant. All lines that share a variant are therefore near duplicates, and
each is compared only with the earliest, which avoids an all-pairs comparison.

A line has two variants per character, too many to shuffle for a whole corpus. However, a single
edit affects only one block of a line. Candidates are therefore matched first with half of the line
masked, then with progressively smaller blocks masked. Variants are generated only within the
remaining candidate blocks, without losing any shared variant.

This module uses only built-in Spark functions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    cbrt,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    md5,
    posexplode,
    right,
    sequence,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from aislecast.llm.rows import DOC_KEY, select_key_and_text, join_document_results
from aislecast.llm.stages import Materializer, skew_aware_join, stored, temporary_tables

# Each block requires a scan of its core, so cores above this length are split into few blocks.
_LONG_CORE = 2**17
_BLOCKS_OF_LONG_CORE = 8


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove each line that is within ``max_edits`` character edits of any earlier line.

    Lines are split on line feeds and ordered by document, then line number. An earlier line counts
    even if it is itself removed. Blank lines and lines shorter than ``min_chars`` are excluded from
    matching and always retained. Rows with the same id and text count as one document.

    Replaces ``text``, preserving nulls, and adds ``n_lines`` and ``n_removed``. A line of n
    characters generates roughly n ** max_edits variants, so ``max_edits > 1`` is only practical
    for short lines.
    """
    return join_document_results(
        docs,
        _find_retained_line_numbers(docs, max_edits, min_chars),
        lambda retained: _rebuild_text(retained["numbers"], min_chars),
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Apply ``deduplicate_lines`` without adding columns, and drop documents that become blank."""
    other_cols = [name for name in docs.columns if name != "text"]
    packed = docs.select(
        "doc_id", "text", struct(*[docs[f"`{c}`"] for c in other_cols]).alias("rest")
    )
    deduped = deduplicate_lines(packed, max_edits, min_chars)
    # Filter with explode: predicate pushdown of a plain filter would rebuild the text twice.
    should_keep = (col("n_removed") == 0) | col("text").rlike(r"\S")
    deduped = deduped.select(
        "rest", explode(when(should_keep, array("text"))).alias("text")
    )
    return deduped.select(
        [c if c == "text" else col("rest")[c].alias(c) for c in docs.columns]
    )


def _find_retained_line_numbers(
    docs: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return retained rather than removed line numbers, so a frequent line is listed only once."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    texts = select_key_and_text(docs)
    with temporary_tables(docs.sparkSession) as materialize:
        first_occurrences = materialize(_find_first_occurrences(texts, min_chars))
        retained = _group_line_numbers_by_document(first_occurrences)
        if max_edits:
            near_duplicates = _group_line_numbers_by_document(
                _find_near_duplicate_lines(
                    texts, first_occurrences, max_edits, materialize
                )
            )
            retained = retained.join(
                near_duplicates.withColumnRenamed("numbers", "near"), DOC_KEY, "left"
            )
            remaining = coalesce(array_except("numbers", "near"), "numbers")
            retained = retained.select(*DOC_KEY, remaining.alias("numbers"))
        return stored(retained)


def _is_eligible_line(line: Column, min_chars: int) -> Column:
    return (substring(line, max(min_chars, 1), 1) != "") & line.rlike(r"\S")


def _find_first_occurrences(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return each distinct line's first position and half-line hashes without shuffling text."""
    line = col("line")
    lines = texts.select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = lines.filter(_is_eligible_line(line, min_chars)).withColumn(
        "size", length(line)
    )
    half_hashes = []
    for shorter_len in (col("size"), col("size") - 1):
        midpoint = shiftright(shorter_len, 1)
        half_hashes.append(xxhash64(shorter_len, left(line, midpoint)))
        half_hashes.append(xxhash64(right(line, shorter_len - midpoint), shorter_len))
    occurrence = struct(
        struct(*DOC_KEY, "number").alias("place"), array(*half_hashes).alias("halves")
    )
    lines = lines.select(unhex(md5(line)).alias("digest"), occurrence.alias("found"))
    return lines.groupBy("digest").agg(F.min("found").alias("first")).select("first.*")


def _group_line_numbers_by_document(lines: DataFrame) -> DataFrame:
    return (
        lines.select("place.*")
        .groupBy(*DOC_KEY)
        .agg(collect_set("number").alias("numbers"))
    )


def _find_near_duplicate_lines(
    texts: DataFrame, candidates: DataFrame, max_edits: int, materialize: Materializer
) -> DataFrame:
    """Return the positions of distinct lines that are near duplicates of an earlier line."""
    if max_edits == 1:
        candidates = _filter_shared_keys(
            candidates.select("place", explode("halves").alias("key")), materialize
        )
    lines = materialize(_fetch_lines(texts, candidates))
    # A core is the substring that may contain the edit. The join key hashes the surrounding text.
    cores = lines.selectExpr(
        "place", "0L AS key", "0 AS head", "0 AS tail", "line AS core"
    )
    if max_edits == 1:
        cores = _shorten_long_cores(cores, materialize)
        for block_count_fn in (cbrt, sqrt):
            cores = _filter_shared_keys(
                materialize(_blocks(cores, block_count_fn)), materialize
            )
    variants = materialize(_generate_variants(cores, max_edits))
    earliest = variants.groupBy("key").agg(
        F.min("place").alias("witness"), count("*").alias("n")
    )
    matches = skew_aware_join(
        variants, materialize(earliest.filter("n > 1")), ["key"], "n"
    )
    # Deduplicate pairs: two lines can share many variants, but only one needs to be verified.
    pairs = matches.filter("witness < place").groupBy("place", "witness")
    pairs = pairs.agg(F.min(struct("head", "tail")).alias("ends"))
    return _verify_candidate_pairs(
        materialize(pairs.select("place", "witness", "ends.*")),
        lines,
        max_edits,
        materialize,
    )


def _filter_shared_keys(rows: DataFrame, materialize: Materializer) -> DataFrame:
    """Keep rows whose key is shared with another line, using one key per distinct set of lines.

    Common prefixes and suffixes do not affect edit distance, so any one shared key is enough to
    determine whether two lines match.
    """
    # Use an exact decimal sum so that the hashes of a line occurring twice cannot cancel out.
    position_hash = xxhash64("place")
    fingerprint = struct(
        F.min(position_hash), F.sum(position_hash.cast("decimal(19, 0)"))
    ).alias("members")
    shared_keys = (
        rows.groupBy("key").agg(count("*").alias("n"), fingerprint).filter("n > 1")
    )
    selected_keys = materialize(
        shared_keys.groupBy("members", "n")
        .agg(F.min("key").alias("key"))
        .drop("members")
    )
    return skew_aware_join(rows, selected_keys, ["key"], "n", "semi")


def _shorten_long_cores(cores: DataFrame, materialize: Materializer) -> DataFrame:
    """Iteratively split very long cores, in time linear in their length.

    A core just over the limit is treated as both short and long, because its match may fall on
    either side of the limit.
    """
    size = length("core")
    short_cores = cores.filter(size <= _LONG_CORE + 1)
    while not (long_cores := cores.filter(size > _LONG_CORE)).isEmpty():
        cores = _filter_shared_keys(
            materialize(_blocks(long_cores, lambda _: lit(_BLOCKS_OF_LONG_CORE))),
            materialize,
        )
        short_cores = short_cores.unionByName(cores.filter(size <= _LONG_CORE + 1))
    return short_cores


def _fetch_lines(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the line at each position once, even if its document has duplicate rows."""

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers", lambda n: struct(n.alias("number"), lines[n].alias("line"))
        )

    selected = _let(split("text", "\n"), select_lines).alias("picked")
    lines_by_doc = texts.join(
        _group_line_numbers_by_document(positions), DOC_KEY
    ).select(*DOC_KEY, selected)
    lines = lines_by_doc.dropDuplicates(DOC_KEY).select(*DOC_KEY, inline("picked"))
    return lines.select(struct(*DOC_KEY, "number").alias("place"), "line")


def _blocks(cores: DataFrame, block_count_fn: Callable[[Column], Column]) -> DataFrame:
    """Split each core into blocks and return each block as a new core.

    Block boundaries are based on the shorter core of a matching pair, which has the same length as
    this core or one character less. The suffix after a block is measured from the end, so an
    insertion does not shift it.
    """
    core, size, shorter_len, prefix_len = map(
        col, ("core", "size", "shorter", "before")
    )
    cores = cores.withColumn("size", length(core))
    cores = cores.withColumn(
        "shorter", explode(sequence(greatest(size - 1, lit(0)), size))
    )
    extent = greatest(shorter_len, lit(1))
    block_size = ceil(extent / block_count_fn(extent)).cast("int")
    cores = cores.withColumn(
        "before", explode(sequence(lit(0), extent - 1, block_size))
    )
    suffix_len = greatest(shorter_len - prefix_len - block_size, lit(0))
    return cores.select(
        "place",
        xxhash64(
            "key",
            shorter_len,
            prefix_len,
            left(core, prefix_len),
            right(core, suffix_len),
        ).alias("key"),
        (col("head") + prefix_len).alias("head"),
        (col("tail") + suffix_len).alias("tail"),
        substring(core, prefix_len + 1, size - prefix_len - suffix_len).alias("core"),
    )


def _generate_variants(cores: DataFrame, max_edits: int) -> DataFrame:
    core, edit_pos = col("core"), col("at")
    for _ in range(max_edits):
        cores = cores.withColumn("at", explode(sequence(lit(0), length(core))))
        suffix_starts = explode(sequence(edit_pos, least(edit_pos + 1, length(core))))
        key = xxhash64("key", left(core, edit_pos))
        suffix = substr(core, col("resume") + 1)
        cores = cores.withColumn("resume", suffix_starts).withColumns(
            {"key": key, "core": suffix}
        )
    return cores.select("place", xxhash64("key", core).alias("key"), "head", "tail")


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, max_edits: int, materialize: Materializer
) -> DataFrame:
    """Verify pairs against their text so that a variant hash collision cannot remove a line."""
    earlier_lines = (
        pairs.groupBy("witness").count().join(lines.toDF("witness", "other"), "witness")
    )
    line_pairs = skew_aware_join(
        pairs.join(lines, "place"), materialize(earlier_lines), ["witness"], "count"
    )
    prefix_len = col("head")
    suffix_len = col("tail")
    # Edit distance takes quadratic time, so only check the prefix and suffix for equality.
    cores = [
        substring(c, prefix_len + 1, length(c) - prefix_len - suffix_len)
        for c in ("line", "other")
    ]
    return line_pairs.filter(
        (left("line", prefix_len) == left("other", prefix_len))
        & (right("line", suffix_len) == right("other", suffix_len))
        & (levenshtein(*cores, max_edits) >= 0)
    )


def _rebuild_text(retained: Column, min_chars: int) -> Column:
    def rebuild(lines: Column) -> Column:
        exempt = transform(
            lines, lambda line, n: when(~_is_eligible_line(line, min_chars), n)
        )
        line_numbers = concat(coalesce(retained, array()), array_compact(exempt))
        return _let(
            sort_array(line_numbers), lambda indices: build_result(lines, indices)
        )

    def build_result(lines: Column, indices: Column) -> Column:
        n_lines, n_retained = (
            coalesce(array_size(a), lit(0)) for a in (lines, indices)
        )
        return struct(
            array_join(transform(indices, lambda n: lines[n]), "\n").alias("text"),
            n_lines.cast("long").alias("n_lines"),
            (n_lines - n_retained).cast("long").alias("n_removed"),
        )

    return _let(split("text", "\n"), rebuild)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func``, avoiding per-element re-evaluation in lambdas."""
    return transform(array(value), lambda x: func(x))[0]
