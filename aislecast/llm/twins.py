"""Collapse sets that differ only in globally unique shingles into one representative.

Such *twins* typically come from templated pages that differ only in a date or number. They have
the same size and the same shared shingles, so they are equally similar to any other set, and all
pairs of them have the same similarity. A *family* of twins therefore enters the similarity join as
one set, regardless of its size and of whether its members are linked to each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, xxhash64

from aislecast.llm.stages import Materializer, skew_aware_join


def twin_fingerprint(size: Column, shared_shingles: Column) -> Column:
    """Hash a set's size and sorted shared shingles into a 128-bit fingerprint common to twins."""
    return struct(
        xxhash64(size, shared_shingles).alias("high"),
        xxhash64(shared_shingles, size).alias("low"),
    )


def merge_twins(sets: DataFrame) -> DataFrame:
    """Keep the earliest set per ``likeness``, with total ``copies`` and member count ``n_twins``."""
    other_cols = [
        name for name in sets.columns if name not in ("likeness", "first", "copies")
    ]
    families = sets.groupBy("likeness").agg(
        F.min(struct("first", *other_cols)).alias("earliest"),
        F.sum("copies").alias("copies"),
        count("*").alias("n_twins"),
    )
    return families.select("likeness", "earliest.*", "copies", "n_twins")


def expand_twin_links(
    sets: DataFrame, families: DataFrame, threshold_pct: int, store: Materializer
) -> DataFrame:
    """Derive each set's ``root`` and ``n_links`` from its family, dropping sets with no links.

    Twins below the similarity threshold still share a root if their family has an external link.
    """
    family_links = families.selectExpr(
        "likeness",
        "n_twins",
        "copies AS n_rows",
        "coalesce(root, first) AS root",
        "coalesce(n_links, 0) AS n_outside",
        f"100 * n_shared >= {threshold_pct} * (2 * size - n_shared) AS mutual",
    )
    members = sets.select("likeness", "first", "copies")
    joined = skew_aware_join(members, store(family_links), ["likeness"], "n_twins")
    n_links_expr = "n_outside + if(mutual, n_rows - copies, 0) AS n_links"
    return joined.selectExpr("first", "root", n_links_expr).filter("n_links > 0")
