"""Save, load and apply linear models.

A model folder stores any number of models in two tables. ``saved_models`` has each model's
intercept and label scale. ``saved_weights`` has its features with their positions and weights,
so the vocabulary is stored with the model and scoring never needs the training data.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode_outer,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)

from aislecast.functions.label_scale import PLAIN, LabelScale
from aislecast.functions.numeric import finite_or_null
from aislecast.learning.kernels import INTERCEPT
from aislecast.learning.moments import is_intercept
from aislecast.learning.vocabulary import (
    FEATURE_KEY,
    FeatureLookup,
    assign_feature_indices,
)
from aislecast.operators.joins import lookup
from aislecast.operators.measuring import (
    Measured,
    checkpoint,
    checkpoint_and_measure,
    measure_stored,
)
from aislecast.schemas import CALENDAR_FIELDS, CONVERSION_FIELDS
from aislecast.sources.folders import publishing
from aislecast.sources.tables import single_row_df, read_table, table_path

CONVERSION_MODEL = "conversion"
ZONE_MODEL = "zone_z"

_MAX_LITERAL_BYTES = 2**18


def add_weights(
    df: DataFrame,
    weights: FeatureLookup,
    fields: Sequence[str],
    unseen_weight: float | None = None,
) -> DataFrame:
    """Look up each row's feature weights for ``fields`` and add them to ``prediction``."""
    scored_df, terms = weights.attach(df, fields)
    if unseen_weight is not None:
        terms = [coalesce(term, lit(unseen_weight)) for term in terms]
    scored_df = scored_df.withColumn("prediction", sum(terms, col("prediction")))
    return scored_df.select([f"`{name}`" for name in df.columns])


class FittedModels:
    """Fitted models, checkpointed so they can be scored and saved without refitting."""

    def __init__(self, fitted_df: DataFrame, fields: Sequence[str]):
        self.table = checkpoint_and_measure(
            fitted_df.drop("curve"), most_iterations=F.max("iterations")
        )
        self.fields = tuple(fields)
        self.most_iterations = self.table.statistics["most_iterations"]

    def predict(self, df: DataFrame, unseen_weight: float | None = None) -> DataFrame:
        """Add ``prediction`` and ``iterations``, dropping rows whose ``model`` was not fitted."""
        intercepts = self.table.rows.filter(is_intercept()).select(
            "model", "iterations", col("weight").alias("prediction")
        )
        df = lookup(df, self.table.narrowed_to(intercepts), ["model"], "inner")
        weights = FeatureLookup(self.table, "weight", per_model=True)
        return add_weights(df, weights, self.fields, unseen_weight)

    def save(
        self, folder: str, scale: LabelScale = PLAIN, label: str = "label"
    ) -> None:
        """Atomically write both model tables to a new folder."""
        df = self.table.rows.withColumn("model", col("model").cast("string"))
        models = df.filter(is_intercept()).select(
            "model",
            lit(scale.kind).alias("label_scale"),
            col("weight").alias("intercept"),
            lit(float(scale.mean)).alias("label_mean"),
            lit(float(scale.std)).alias("label_std"),
            "iterations",
            lit(label).alias("label_column"),
            lit(list(self.fields)).alias("feature_columns"),
        )
        features = self.table.narrowed_to(df.filter(~is_intercept()))
        # Sort by model so that loading one model can skip the other models' row groups.
        weights = assign_feature_indices(
            features, self.fields, "model", "position"
        ).sortWithinPartitions("model")
        with publishing(df.sparkSession, folder) as staging_dir:
            models.write.parquet(table_path(staging_dir, "saved_models"))
            weights.select("model", *FEATURE_KEY, "position", "weight").write.parquet(
                table_path(staging_dir, "saved_weights")
            )


@dataclass(frozen=True)
class LinearModel:
    """A saved linear model. A prediction is the intercept plus the row's feature weights."""

    name: str
    fields: tuple[str, ...]
    weights: Measured
    intercept: float | None
    scale: LabelScale = PLAIN
    iterations: int | None = None
    label: str = "label"

    def predict(self, df: DataFrame, unseen_weight: float | None = None) -> DataFrame:
        """Add an unclipped ``prediction`` in model units. Unseen values yield null by default."""
        df = df.withColumn("prediction", lit(self.intercept).cast("double"))
        return add_weights(
            df, FeatureLookup(self.weights, "weight"), self.fields, unseen_weight
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Run ``predict`` and add ``actual`` (the label) and ``predicted``, both in label units."""
        return self.predict(features).withColumns(
            {
                "actual": col(f"`{self.label}`"),
                "predicted": self.scale.undo(col("prediction")),
            }
        )

    def score_encoded(self, points: DataFrame) -> DataFrame:
        """Decode encoded points into field values and add ``actual`` and ``predicted``.

        Duplicate and unknown positions are ignored. If a field has several active positions, all
        of their weights are summed and the highest position determines the decoded value.
        """
        actual = self.scale.undo(finite_or_null("label")).alias("actual")
        points = points.select(
            "point_id", actual, array_distinct("positions").alias("positions")
        )
        if self.weights.fits_broadcast and self.weights.n_bytes <= _MAX_LITERAL_BYTES:
            return self._decode_in_place(points)
        return self._decode_by_joins(points)

    def weight_table(self, with_intercept: bool = False) -> DataFrame:
        """Return each feature's weight and the number of training iterations."""
        weights = self.weights.rows.select(*FEATURE_KEY, "weight")
        if with_intercept and self.intercept is not None:
            intercept_cols = [lit(INTERCEPT), lit(None), lit(self.intercept)]
            weights = weights.union(
                single_row_df(weights.sparkSession).select(*intercept_cols)
            )
        return weights.withColumn("iterations", lit(self.iterations).cast("int"))

    def as_start(self) -> Measured:
        """Return the weights in the format used to warm-start gradient descent."""
        initial_weights = self.weight_table(with_intercept=True).withColumn(
            "model", lit(self.name)
        )
        return replace(
            self.weights, rows=initial_weights, n_rows=self.weights.n_rows + 1
        )

    def _decode_in_place(self, points: DataFrame) -> DataFrame:
        """Decode by embedding a small model in the query plan as an array indexed by position."""
        entries = sort_array(collect_list(struct("position", *FEATURE_KEY, "weight")))
        schema = (
            "array<struct<position: int, field: string, value: string, weight: double>>"
        )
        lookup_array = from_json(
            lit(self.weights.rows.agg(to_json(entries)).first()[0]), schema
        )
        positions_desc = sort_array(coalesce("positions", array()), asc=False)
        active_features = array_compact(
            transform(positions_desc, lambda position: get(lookup_array, position))
        )
        weight_sum = aggregate(
            "ones", lit(0.0), lambda acc, feature: acc + feature["weight"]
        )

        def decode_field(name: str) -> Column:
            matches = F.filter("ones", lambda feature: feature["field"] == name)
            return _cast_field_value(get(matches, 0)["value"], name)

        predicted = self.scale.undo(weight_sum + self.intercept).alias("predicted")
        decoded_df = points.withColumn("ones", active_features)
        return decoded_df.select(
            "point_id", *map(decode_field, self.fields), "actual", predicted
        )

    def _decode_by_joins(self, points: DataFrame) -> DataFrame:
        exploded_df = points.select(
            "point_id", "actual", explode_outer("positions").alias("position")
        )
        weight_sum = coalesce(F.sum("weight"), lit(0.0))
        decoded_df = (
            lookup(exploded_df, self.weights, ["position"])
            .groupBy("point_id", "actual")
            .agg(
                self.scale.undo(weight_sum + self.intercept).alias("predicted"),
                *[
                    expr(
                        f"max(position) FILTER (WHERE field = '{name}') AS {name}_position"
                    )
                    for name in self.fields
                ],
            )
        )
        if not self.weights.fits_broadcast:
            # Checkpoint because a lookup against a large table scans its input more than once.
            decoded_df = checkpoint(decoded_df)
        for name in self.fields:
            field_values = self.weights.rows.filter(col("field") == name).select(
                col("position").alias(f"{name}_position"),
                _cast_field_value(col("value"), name),
            )
            decoded_df = lookup(
                decoded_df, self.weights.narrowed_to(field_values), [f"{name}_position"]
            )
        return decoded_df.select("point_id", *self.fields, "actual", "predicted")


def load_weights(spark: SparkSession, folder: str, name: str) -> Measured:
    """Load only a model's vocabulary and weights. The ``fields`` statistic lists its fields."""
    weights = read_table(spark, folder, "saved_weights").filter(col("model") == name)
    return measure_stored(weights, fields=sort_array(collect_set("field")))


def load_model(spark: SparkSession, folder: str, name: str | int) -> LinearModel:
    """Load a model by name, or by store ID from a folder of per-store models.

    A folder saved from an empty training set has no models and loads as a model that predicts null.
    """
    name = str(name)
    models = read_table(spark, folder, "saved_models")
    metadata = models.filter(col("model") == name).first()
    if metadata is None and not models.isEmpty():
        raise LookupError(f"{folder} has no model {name!r}")
    weights = load_weights(spark, folder, name)
    if metadata is None:
        return LinearModel(name, (), weights, None)
    stored_fields = weights.statistics["fields"]
    field_order = dict.fromkeys(
        [*(metadata.feature_columns or CONVERSION_FIELDS), *stored_fields]
    )
    fields = tuple(field for field in field_order if field in stored_fields)
    label = metadata.label_column or "label"
    scale = LabelScale(metadata.label_scale, metadata.label_mean, metadata.label_std)
    return LinearModel(
        name, fields, weights, metadata.intercept, scale, metadata.iterations, label
    )


def copy_model(
    spark: SparkSession, source_folder: str, name: str, target_folder: str
) -> None:
    """Copy only the named model, unchanged, to a new model folder."""
    with publishing(spark, target_folder) as staging_dir:
        for table in ("saved_models", "saved_weights"):
            model_df = read_table(spark, source_folder, table).filter(
                col("model") == name
            )
            model_df.write.parquet(table_path(staging_dir, table))


def read_all_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Read the weights and training iteration count of every model in a folder."""
    iterations = checkpoint_and_measure(
        read_table(spark, folder, "saved_models").select("model", "iterations")
    )
    return lookup(read_table(spark, folder, "saved_weights"), iterations, ["model"])


def _cast_field_value(value: Column, field: str) -> Column:
    return value.try_cast("int" if field in CALENDAR_FIELDS else "string").alias(field)
