"""Aggregate training data into sufficient statistics for least squares in a single pass.

With binary features, X'X holds the feature co-occurrence counts and X'y the label sum for each
feature. These moments give the exact gradient and loss for any weights, so no iteration rescans
the training data. Their size scales with the vocabulary, not the row count.

Every table here has a ``model`` column, so multiple models can be fitted in the same pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, inline, lit, when

from aislecast.learning.kernels import INTERCEPT
from aislecast.learning.vocabulary import FEATURE_KEY, all_month_features
from aislecast.operators.measuring import Measured, checkpoint_and_measure
from aislecast.schemas import CALENDAR_FIELDS
from aislecast.session import get_shuffle_partitions

OTHER_FEATURE = ("other_field", "other_value")
_FEATURE_PAIR_COLUMNS = (*FEATURE_KEY, *OTHER_FEATURE)
_SUM_COLUMNS = ("n", "label_sum", "square_sum")


def is_intercept() -> Column:
    """Match rows for the intercept, the constant feature whose ``value`` is null."""
    return col("field") == INTERCEPT


@dataclass(frozen=True)
class Moments:
    """The ``n``, ``label_sum`` and ``square_sum`` per model and co-occurring feature pair.

    Each unordered pair is stored once. ``max_rows`` is an upper bound on the rows per model.
    """

    rows: DataFrame
    fields: tuple[str, ...]
    max_rows: int

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        fields: Sequence[str],
        model: Column,
        label: str = "label",
        train_filter: Column | None = None,
    ) -> "Moments":
        """Aggregate labelled rows. Rows failing ``train_filter`` only extend the vocabulary."""
        label_value = col(label).cast("double")
        label_value = (
            label_value if train_filter is None else when(train_filter, label_value)
        )
        aggregated_df = examples.groupBy(model.alias("model"), *fields).agg(
            count(label_value).alias("n"),
            F.sum(label_value).alias("label_sum"),
            F.sum(label_value * label_value).alias("square_sum"),
        )
        calendar_fields = [name for name in fields if name in CALENDAR_FIELDS]
        subsets = [subset for size in range(3) for subset in combinations(fields, size)]
        calendar_subsets = [
            subset for subset in subsets if set(subset) <= set(calendar_fields)
        ]
        # Most pairs depend only on the date, so pre-aggregate to one row per date for those.
        pairs = _aggregate_feature_pairs(
            _sum_moments(aggregated_df, calendar_fields),
            calendar_fields,
            calendar_subsets,
        )
        if other_subsets := [
            subset for subset in subsets if subset not in calendar_subsets
        ]:
            # Grouping sets multiply the rows, which AQE cannot anticipate. Range partitioning
            # spreads large models across tasks and co-locates small ones for map-side aggregation.
            n_partitions = get_shuffle_partitions(examples.sparkSession)
            partitioned_df = aggregated_df.repartitionByRange(
                n_partitions, "model", *fields
            ).sortWithinPartitions("model")
            pairs = pairs.union(
                _aggregate_feature_pairs(partitioned_df, fields, other_subsets)
            )
        measured = checkpoint_and_measure(pairs)
        return cls(measured.rows, tuple(fields), measured.n_rows)

    def totals(self) -> DataFrame:
        """Return one row per model with the sums over all of its training rows."""
        return self.rows.filter(is_intercept()).select("model", *_SUM_COLUMNS)

    def only(self, model: object) -> "Moments":
        """Filter the moments to a single model."""
        return replace(self, rows=self.rows.filter(col("model").eqNullSafe(model)))

    def named(self, name: str) -> "Moments":
        """Assign all moments to a single model with the given name."""
        return replace(self, rows=self.rows.withColumn("model", lit(name)))

    def pooled_into(self, target_models: Column) -> "Moments":
        """Aggregate each model's moments into every model in its ``target_models`` array."""
        return replace(
            self,
            rows=_sum_moments(
                self.rows.withColumn("model", explode(target_models)),
                _FEATURE_PAIR_COLUMNS,
            ),
        )

    def with_cold_start(self, intercept: Column | float) -> "Moments":
        """Add initial weights for a new model: the given intercept, and 0 for every month."""
        models = self.totals().select("model")
        initial_weights = models.withColumns(
            {"field": lit(INTERCEPT), "weight": lit(intercept)}
        )
        initial_weights = initial_weights.withColumn("value", lit(None).cast("string"))
        if "month" in self.fields:
            month_weights = models.select(
                "model", inline(all_month_features()), lit(0.0).alias("weight")
            )
            initial_weights = initial_weights.unionByName(month_weights)
        return self._with_weights(initial_weights, max_rows=12 + 1)

    def with_warm_start(self, weights: Measured) -> "Moments":
        """Add initial weights from a table of ``model``, ``field``, ``value`` and ``weight``."""
        return self._with_weights(weights.rows, weights.n_rows)

    def _with_weights(self, weights: DataFrame, max_rows: int) -> "Moments":
        other_feature_cols = [
            col(name).alias(other_name)
            for name, other_name in zip(FEATURE_KEY, OTHER_FEATURE)
        ]
        diagonal = weights.select("model", *FEATURE_KEY, *other_feature_cols, "weight")
        combined_df = self.rows.unionByName(diagonal, allowMissingColumns=True)
        return replace(self, rows=combined_df, max_rows=self.max_rows + max_rows)


def _aggregate_feature_pairs(
    df: DataFrame, fields: Sequence[str], subsets: Sequence[Sequence[str]]
) -> DataFrame:
    """Aggregate over grouping sets of up to two fields and emit a row per model and feature pair.

    A single-field grouping set pairs each feature with itself and with the intercept. The set
    with no fields pairs the intercept with itself.
    """
    grouped = df.groupingSets(
        [["model", *subset] for subset in subsets], "model", *fields
    )
    sums_df = grouped.agg(
        F.grouping_id().alias("subset"), *[F.sum(c).alias(c) for c in _SUM_COLUMNS]
    )
    when_clauses = []
    for subset in subsets:
        # The grouping ID has one bit per field, set if the field is not in the grouping set.
        grouping_id = int(
            "0" + "".join("0" if name in subset else "1" for name in fields), 2
        )
        field, *remaining_fields = [*subset, INTERCEPT]
        other_fields = (
            remaining_fields[:1] if len(subset) == 2 else [field, *remaining_fields]
        )
        pair_structs = ", ".join(
            f"struct('{field}' AS field, string({field}) AS value,"
            f" '{other_field}' AS other_field, string({other_field}) AS other_value)"
            for other_field in other_fields
        )
        when_clauses.append(f"WHEN {grouping_id} THEN array({pair_structs})")
    pairs_expr = f"inline(CASE subset {' '.join(when_clauses)} END)"
    return sums_df.withColumn(INTERCEPT, lit(None)).selectExpr(
        "model", pairs_expr, *_SUM_COLUMNS
    )


def _sum_moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy("model", *keys).agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )
