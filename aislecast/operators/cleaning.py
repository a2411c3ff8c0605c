"""Standardize zone sales for training, then drop low-support zones, denylisted zones and outliers.

The mean and standard deviation are computed over all rows with a finite label, before filtering.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping,
    lit,
    sequence,
    stddev_pop,
    struct,
    when,
)

from aislecast.functions.label_scale import LabelScale
from aislecast.functions.numeric import is_finite
from aislecast.operators.joins import lookup
from aislecast.operators.measuring import checkpoint_and_measure

_STAGES = ["finite", "supported", "allowed", "trimmed"]


@dataclass(frozen=True)
class CleaningRules:
    """Zones must have more than ``min_rows`` rows, and rows must have a z-score below ``max_z``.

    The z-score cutoff is one-sided: it removes sales spikes but never low-sales days.
    """

    min_rows: int = 20
    denied_zones: Sequence[str] = ()
    max_z: float = 0.25


DEFAULT_RULES = CleaningRules()


def filter_finite_labels(features: DataFrame) -> DataFrame:
    """Keep rows with a finite label, since only those can be used for training."""
    return features.filter(is_finite("label"))


class ZoneCleaning:
    """Applies cleaning rules, computing the label scale and per-zone row counts in one pass."""

    def __init__(self, features: DataFrame, rules: CleaningRules = DEFAULT_RULES):
        self._features = filter_finite_labels(features)
        self._rules = rules
        # Merging partial aggregates can give constant labels a standard deviation just above 0.
        has_variance = F.min("label") < F.max("label")
        totals = self._features.rollup("zone").agg(
            (grouping("zone") == 1).alias("is_overall"),
            count("*").alias("n_rows"),
            avg("label").alias("mean"),
            when(has_variance, stddev_pop("label")).alias("std"),
        )
        global_aggs = {
            name: coalesce(F.max(when(col("is_overall"), col(name))), lit(0.0))
            for name in ("mean", "std")
        }
        self._totals = checkpoint_and_measure(totals, **global_aggs)
        self.scale = LabelScale("zscore", **self._totals.statistics)

    def zone_support(self) -> DataFrame:
        """Return each zone's row count and its ``supported``, ``denied`` and ``kept`` flags."""
        is_supported = col("n_rows") > self._rules.min_rows
        is_denied = col("zone").isNotNull() & col("zone").isin(
            list(self._rules.denied_zones)
        )
        return self._totals.rows.filter(~col("is_overall")).select(
            "zone",
            "n_rows",
            is_supported.alias("supported"),
            is_denied.alias("denied"),
            (is_supported & ~is_denied).alias("kept"),
        )

    def kept_rows(self) -> DataFrame:
        """Return the rows that pass every rule, with their z-score in column ``z``."""
        valid_zones = self._totals.narrowed_to(
            self.zone_support().filter("kept").select("zone")
        )
        inliers = self._features.filter(self._z() < self._rules.max_z)
        return lookup(inliers, valid_zones, ["zone"], "semi").withColumn("z", self._z())

    def stage_statistics(self) -> DataFrame:
        """Return row and zone counts and label mean and stddev per stage, including empty stages."""
        labels = self._features.select("zone", "label")
        flagged = lookup(
            labels, self._totals.narrowed_to(self.zone_support()), ["zone"]
        )
        last_passed_stage = (
            when(~col("supported"), 0)
            .when(col("denied"), 1)
            .when(self._z() < self._rules.max_z, 3)
            .otherwise(2)
        )
        stage_rows = flagged.withColumn(
            "stage", explode(sequence(lit(0), last_passed_stage))
        )
        stage_stats = stage_rows.groupBy("stage").agg(
            count("*").alias("n_rows"),
            count_distinct(struct("zone")).alias("n_zones"),
            avg("label").alias("label_mean"),
            stddev_pop("label").alias("label_std"),
        )
        stages = labels.sparkSession.range(len(_STAGES)).toDF("stage")
        return (
            stages.join(stage_stats, "stage", "left")
            .fillna(0, ["n_rows", "n_zones"])
            .withColumn("stage", lit(_STAGES)[col("stage")])
        )

    def _z(self) -> Column:
        return self.scale.apply(col("label"))
