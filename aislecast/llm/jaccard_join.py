"""Find and cluster near-duplicate documents with a Jaccard similarity self-join on word shingles.

At most n * (1 - threshold) of a set's n shingles can be missing from a match (``max_missing``).

1. Deduplicate identical sets, then prune sets with more than ``max_missing`` shingles that occur
   nowhere else. The count uses only part of the hash range and eliminates most documents.
2. Apply a prefix filter. With shingles sorted by ascending frequency, similar sets must share one
   of their first ``max_missing + 1``, so common boilerplate generates no candidates.
3. ``twins`` merges sets that differ only in their unique shingles, such as templated pages.
4. Build a posting list for each prefix shingle and group lists that have the same leader set. Each
   set is shuffled once for each of its few groups instead of once per shingle or candidate pair.
5. ``tiling`` partitions the groups into tiles of bounded size, and ``skip_join`` joins each tile.
   A tile emits a link count and one tree edge per set instead of all matching pairs.

No step drops a true match. Shingles are compared by their 64-bit hashes.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
)

from aislecast.llm.components import find_connected_components
from aislecast.llm.rows import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    semi_join_keys,
    select_key_and_text,
    join_document_results,
)
from aislecast.llm.skip_join import find_similar_sets
from aislecast.llm.stages import Materializer, skew_aware_join, stored, temporary_tables
from aislecast.llm.tasks import apply_text_udf
from aislecast.llm.tiling import cut_into_tiles, find_cores, count_core_links
from aislecast.llm.twins import twin_fingerprint, expand_twin_links, merge_twins

BLOCK_SHINGLES = 400_000
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_PROFILE = "digest binary, size long, screened array<long>"
_ANSWERS = (
    "first struct<id: long, tag: long>, root struct<id: long, tag: long>, n_links long"
)


def jaccard_join(
    docs: DataFrame,
    n_words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link documents with a Jaccard similarity of at least ``percent / 100``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``n_words``
    words forms a single shingle. Null or blank text has no shingles and matches nothing. Rows with
    the same id and text are linked like any other duplicates.

    Adds ``n_shingles``, ``n_links`` (the number of other directly linked rows) and
    ``component_id`` (the smallest id in the connected component). ``block_shingles`` limits memory
    use per task and does not affect the result.
    """

    def build_result(cluster: Column) -> Column:
        min_id = least(
            nullif(cluster["root"]["id"], lit(NULL_ID_SENTINEL)), col("doc_id")
        )
        return struct(
            cluster["size"].alias("n_shingles"),
            min_id.alias("component_id"),
            cluster["n_links"].alias("n_links"),
        )

    return join_document_results(
        docs,
        _compute_duplicate_clusters(docs, n_words, percent, block_shingles),
        build_result,
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the earliest row of each ``jaccard_join`` component, unchanged."""
    clusters = _compute_duplicate_clusters(docs, n_words, percent, BLOCK_SHINGLES)
    return semi_join_keys(
        docs, clusters.filter(struct(*DOC_KEY) == col("root")), once=True
    )


def _compute_duplicate_clusters(
    docs: DataFrame, n_words: int, percent: int, block_shingles: int
) -> DataFrame:
    if n_words < 1 or not 0 < percent <= 100:
        raise ValueError("n_words must be positive, and percent from 1 to 100")
    texts = select_key_and_text(docs)
    max_missing = expr(f"size * {100 - percent} DIV 100")
    with temporary_tables(docs.sparkSession) as materialize:
        profiles = materialize(_build_shingle_profiles(texts, n_words, percent))
        sets = materialize(_deduplicate_shingle_sets(profiles))
        candidates = materialize(_filter_candidate_sets(sets, profiles, max_missing))
        candidates = materialize(_with_shingles(candidates, texts, n_words))
        prefixes = materialize(_compute_prefixes(candidates, max_missing, materialize))
        merged_sets = _linked(
            materialize(merge_twins(prefixes)),
            candidates,
            percent,
            block_shingles,
            materialize,
        )
        links = expand_twin_links(prefixes, merged_sets, percent, materialize)

        linked_sets = materialize(sets.join(links, "first", "left").drop("size"))
        rows = profiles.select(*DOC_KEY, "digest", "size").distinct()
        rows = skew_aware_join(rows, linked_sets, ["digest"], "copies")
        root = "if(size = 0, struct(id, tag), coalesce(root, first)) AS root"
        n_links = "if(size = 0, 0, coalesce(n_links, 0) + copies - 1) AS n_links"
        return stored(rows.selectExpr(*DOC_KEY, "size", root, n_links))


def _linked(
    merged_sets: DataFrame,
    candidates: DataFrame,
    percent: int,
    block_shingles: int,
    materialize: Materializer,
) -> DataFrame:
    """Add ``n_links`` and ``root`` to each merged set. Both may be null if it matches no other."""
    sets = candidates.drop("copies").join(
        merged_sets.select("set_id", "copies"), "set_id"
    )
    members = materialize(_explode_groups(merged_sets, materialize))
    cores = find_cores(members, sets, percent, block_shingles, materialize)
    tiles = cut_into_tiles(members, cores, block_shingles, materialize).join(
        sets, "set_id"
    )
    by_tile = tiles.drop("size").groupBy("group", "low", "high")
    edges = by_tile.applyInArrow(lambda tile: _cluster_tile(tile, percent), _ANSWERS)
    edges = materialize(edges.union(count_core_links(cores, materialize)))

    roots = find_connected_components(edges.select("first", "root"), materialize).toDF(
        "first", "root"
    )
    link_counts = edges.groupBy("first").agg(F.sum("n_links").alias("n_links"))
    return merged_sets.join(link_counts, "first", "left").join(roots, "first", "left")


def _hash_shingles(text: bytes, n_words: int) -> np.ndarray:
    """Return the sorted hashes of the text's distinct shingles."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(len(words) - n_words + 1, 1)
    shingles = hashes[:count]
    for offset in range(1, min(n_words, len(words))):
        shingles = shingles * _MIXER + hashes[offset : offset + count]
    shingles = np.sort(shingles.view(np.int64))
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def _build_shingle_profiles(texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    # Sample 1.5x the allowed missing fraction so texts with some boilerplate are still pruned.
    sample_fraction = min(1.5 * (100 - percent) / 100 + 0.01, 0.99)
    hash_cutoff = int((sample_fraction - 0.5) * 2**64)

    def build_profile(text: bytes) -> tuple:
        shingles = _hash_shingles(text, n_words)
        digest = xxhash.xxh3_128_digest(shingles.tobytes())
        return digest, len(shingles), shingles[shingles < hash_cutoff]

    profiles = texts.select(
        *DOC_KEY, apply_text_udf(build_profile, _PROFILE, "text").alias("found")
    )
    return profiles.select(
        *DOC_KEY, monotonically_increasing_id().alias("set_id"), "found.*"
    )


def _deduplicate_shingle_sets(profiles: DataFrame) -> DataFrame:
    earliest = F.min(struct(struct(*DOC_KEY).alias("first"), "set_id", "size")).alias(
        "earliest"
    )
    sets = profiles.groupBy("digest").agg(earliest, F.count("*").alias("copies"))
    return sets.select("digest", "earliest.*", "copies")


def _filter_candidate_sets(
    sets: DataFrame, profiles: DataFrame, max_missing: Column
) -> DataFrame:
    by_shingle = profiles.select(
        "set_id", explode("screened").alias("shingle")
    ).groupBy("shingle")
    unique = by_shingle.agg(
        F.min("set_id").alias("set_id"), F.count("*").alias("n")
    ).filter("n = 1")
    sets = sets.filter("size > 0").join(
        unique.groupBy("set_id").count(), "set_id", "left"
    )
    return sets.filter(coalesce("count", lit(0)) <= max_missing).drop("digest", "count")


def _with_shingles(candidates: DataFrame, texts: DataFrame, n_words: int) -> DataFrame:
    joined = (
        candidates.select("*", "first.*").join(texts, DOC_KEY).dropDuplicates(DOC_KEY)
    )
    hashed = apply_text_udf(
        lambda text: (_hash_shingles(text, n_words),), "shingles array<long>", "text"
    )
    return joined.select(*candidates.columns, hashed["shingles"].alias("shingles"))


def _compute_prefixes(
    candidates: DataFrame, max_missing: Column, materialize: Materializer
) -> DataFrame:
    """Return sets with a non-empty ``prefix``: those of their rarest shingles that are shared."""
    postings = candidates.select("set_id", "size", explode("shingles").alias("shingle"))
    shared = materialize(postings.groupBy("shingle").count().filter("count > 1"))
    by_set = skew_aware_join(postings, shared, ["shingle"], "count").groupBy(
        "set_id", "size"
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    sets = by_set.agg(rarest_first.alias("shared"), F.count("*").alias("n_shared"))
    prefix_length = (max_missing + 1 - col("size") + col("n_shared")).cast("int")
    sets = sets.filter(prefix_length > 0).select(
        "set_id",
        "size",
        "n_shared",
        F.slice("shared", 1, prefix_length).alias("prefix"),
        twin_fingerprint(col("size"), col("shared")).alias("likeness"),
    )
    return sets.join(candidates.select("set_id", "first", "copies"), "set_id")


def _explode_groups(sets: DataFrame, materialize: Materializer) -> DataFrame:
    """Return one row per set and group, with the set's lower group ids in ``earlier``."""
    sets = sets.withColumn("reach", size("prefix"))
    prefixes = sets.select(
        "set_id", "size", "reach", explode("prefix").alias("shingle")
    )
    leader = F.max(struct("reach", "set_id"))["set_id"].alias("group")
    shingle_groups = materialize(
        prefixes.groupBy("shingle").agg(leader, F.count("*").alias("n")).filter("n > 1")
    )
    by_set = skew_aware_join(prefixes, shingle_groups, ["shingle"], "n").groupBy(
        "set_id", "size"
    )
    sets = by_set.agg(sort_array(collect_set("group")).alias("groups"))
    members = sets.select("*", posexplode("groups").alias("place", "group"))
    return members.selectExpr(
        "set_id", "size", "group", "slice(groups, 1, place) AS earlier"
    )


def _cluster_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each linked set in a tile with its link count and the earliest set in its component.

    A pair of sets can occur in several groups. Its link is counted only in the lowest-numbered one.
    """
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    copies = tile["copies"].to_numpy()
    block = tile["block"].to_numpy()
    is_query = block == tile["low"][0].as_py()
    is_pending = block == tile["high"][0].as_py()
    earlier_groups = tile["earlier"].to_pylist()
    members_by_group = defaultdict(list)
    for member, groups in enumerate(earlier_groups):
        for group in groups:
            members_by_group[group].append(member)
    members_by_group = {
        group: np.array(members) for group, members in members_by_group.items()
    }

    doc_keys = tile["first"].combine_chunks()
    key_order = np.lexsort(
        [doc_keys.field(name).to_numpy() for name in reversed(DOC_KEY)]
    )
    roots = np.argsort(key_order)
    n_links = np.zeros(len(tile), np.int64)
    for query_idx, similar in find_similar_sets(
        shingles.flatten().to_numpy(), sizes, is_query, percent
    ):
        is_pending[query_idx] = False
        is_eligible = is_pending.copy()
        for group in earlier_groups[query_idx]:
            is_eligible[members_by_group[group]] = False
        matches = similar[is_eligible[similar]]
        n_links[query_idx] += copies[matches].sum()
        n_links[matches] += copies[query_idx]
        roots_to_merge = np.append(roots[matches], roots[query_idx])
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    edges = pa.table(
        {"first": doc_keys, "root": doc_keys.take(key_order[roots]), "n_links": n_links}
    )
    return edges.filter(n_links > 0)
