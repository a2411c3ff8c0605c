"""Partition groups of sets into task-sized join tiles, skipping comparisons within dense cores.

A large group is hash-partitioned into blocks, and each pair of blocks forms a tile. However, large
groups mostly consist of near-duplicates of one text. Jaccard distance is a metric, so all sets
within half the maximum distance of a center are pairwise linked. Such a *core* needs no internal
comparisons: its links are counted by aggregation, and only sets outside it are tiled against it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from aislecast.llm.stages import Materializer, skew_aware_join

# Fixed overhead added to each set's shingle count, which bounds the number of sets per block.
_SET_WEIGHT = 256


def find_cores(
    members: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    block_shingles: int,
    store: Materializer,
) -> DataFrame:
    """Return the sets in the ``core`` of a multi-block group, without their shingles."""
    n_blocks = _block_count(col("weight"), col("n"), block_shingles).alias("n_blocks")
    large_groups = store(
        _aggregate_weights(members, "group")
        .select("group", "n", n_blocks)
        .filter("n_blocks > 1")
    )
    if large_groups.isEmpty():
        return sets.select(
            "set_id", "first", "copies", col("set_id").alias("core")
        ).limit(0)
    candidates = store(
        skew_aware_join(members.select("set_id", "group"), large_groups, ["group"], "n")
    )
    candidates = candidates.join(sets, "set_id")

    # Any center gives correct results. The majority shingles of the first block make a good one.
    first_block = candidates.filter(pmod(xxhash64("set_id"), "n_blocks") == 0)
    shingles = first_block.select(
        "group", "n", "n_blocks", explode("shingles").alias("shingle")
    )
    majority_shingles = (
        shingles.groupBy(*shingles.columns).count().filter("2 * count * n_blocks > n")
    )
    centers = store(
        majority_shingles.groupBy("group", "n").agg(
            collect_list("shingle").alias("centre")
        )
    )

    with_centers = skew_aware_join(candidates.drop("n"), centers, ["group"], "n")
    overlap = size(array_intersect("shingles", "centre")).cast("long")
    # Equivalent to Jaccard similarity >= (1 + threshold) / 2.
    in_core = (300 + threshold_pct) * overlap >= (100 + threshold_pct) * (
        col("size") + size("centre")
    )
    by_set = with_centers.filter(in_core).groupBy("set_id", "first", "copies")
    return store(by_set.agg(F.max(struct("n", "group"))["group"].alias("core")))


def count_core_links(cores: DataFrame, store: Materializer) -> DataFrame:
    """Return each core member with its ``root`` (the core's earliest set) and in-core link count."""
    totals = cores.groupBy("core").agg(
        F.min("first").alias("root"),
        F.sum("copies").alias("total"),
        count("*").alias("n"),
    )
    joined = skew_aware_join(cores, store(totals), ["core"], "n")
    return joined.selectExpr("first", "root", "total - copies AS n_links")


def cut_into_tiles(
    members: DataFrame, cores: DataFrame, block_shingles: int, store: Materializer
) -> DataFrame:
    """Return one row per set and tile (``group``, ``low``, ``high``), with the set's ``block``.

    Most groups fit in one tile. The blocks of a group's largest core are numbered last and never
    paired with each other. A set's core is appended to its ``earlier`` groups as a negative id,
    because links within the core are counted separately.
    """
    members = members.join(cores.select("set_id", "core"), "set_id", "left")
    core_weights = _aggregate_weights(members, "group", "core")
    largest_core = F.max(when(col("core").isNotNull(), struct("weight", "n", "core")))
    groups = core_weights.groupBy("group").agg(
        F.sum("n").alias("n"),
        F.sum("weight").alias("weight"),
        largest_core.alias("largest"),
    )
    core_weight, core_size = (
        coalesce(f"largest.{name}", lit(0)) for name in ("weight", "n")
    )
    groups = groups.select(
        "group",
        "n",
        col("largest.core").alias("main_core"),
        _block_count(
            col("weight") - core_weight, col("n") - core_size, block_shingles
        ).alias("n_outer"),
        _block_count(core_weight, core_size, block_shingles).alias("n_inner"),
    )

    n_paired_blocks = "n_outer + if(core = main_core, 0, n_inner)"
    assignments = skew_aware_join(members, store(groups), ["group"], "n").selectExpr(
        "set_id",
        "group",
        "if(core IS NULL, earlier, array_append(earlier, -1 - core)) AS earlier",
        "if(core = main_core, n_outer + pmod(xxhash64(set_id), n_inner),"
        " pmod(xxhash64(set_id), n_outer)) AS block",
        f"explode(if(n_outer > 0, sequence(0, {n_paired_blocks} - 1), NULL)) AS other",
    )
    tile_cols = {"low": least("block", "other"), "high": greatest("block", "other")}
    return assignments.withColumns(tile_cols).drop("other")


def _aggregate_weights(members: DataFrame, *keys: str) -> DataFrame:
    weight = F.sum(col("size") + _SET_WEIGHT).alias("weight")
    return members.groupBy(*keys).agg(count("*").alias("n"), weight)


def _block_count(weight: Column, n_sets: Column, block_shingles: int) -> Column:
    return least(ceil(weight / block_shingles), n_sets)
