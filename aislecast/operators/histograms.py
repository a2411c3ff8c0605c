"""Equal-width binning for charts, without collecting the data points to the driver."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from aislecast.functions.numeric import equal_width_bin
from aislecast.sources.tables import empty_table


def compute_histogram(df: DataFrame, value: Column, bins: int = 10) -> DataFrame:
    """Count rows per bin of ``value``, including empty bins. A constant value has a single bin."""
    spark = df.sparkSession
    values = df.select(value.cast("double").alias("value")).dropna()
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return empty_table(
            spark, "bin int, lower_edge double, upper_edge double, n_rows bigint"
        )

    def compute_edge(bin_index: Column) -> Column:
        return low + bin_index * (high - low) / bins

    binned = values.select(equal_width_bin(col("value"), low, high, bins), lit(1))
    all_bins = spark.range(0, bins if low < high else 1, numPartitions=1)
    counts = binned.union(all_bins.select(col("id").cast("int"), lit(0))).toDF(
        "bin", "n"
    )
    return counts.groupBy("bin").agg(
        compute_edge(col("bin")).alias("lower_edge"),
        compute_edge(col("bin") + 1).alias("upper_edge"),
        F.sum("n").alias("n_rows"),
    )


def bin_edges(
    spark: SparkSession, low: float | None, high: float | None, bins: int
) -> DataFrame:
    """Return each bin's edges. A zero-width range gives one bin, and missing bounds give none."""
    n_bins = 0 if low is None else bins if low < high else 1
    low, high = low or 0.0, high or 0.0
    return spark.range(0, n_bins, numPartitions=1).select(
        col("id").cast("int").alias("bin"),
        (low + col("id") * (high - low) / bins).alias("lower_edge"),
        (low + (col("id") + 1) * (high - low) / bins).alias("upper_edge"),
    )


def compute_scatter_grid(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """Count points on a square grid. Both axes share one range, so x = y is the diagonal."""
    low, high = df.agg(F.min(least(x, y)), F.max(greatest(x, y))).first()
    bin_cols = [
        equal_width_bin(col(axis), low, high, bins).alias(f"{axis}_bin")
        for axis in (x, y)
    ]
    return df.groupBy(*bin_cols).agg(
        count("*").alias("n_rows"),
        *[avg(axis).alias(f"mean_{axis}") for axis in (x, y)],
    )


def compute_fit_charts(
    scored: DataFrame, bins: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty cells and the bin edges of the ``residuals`` and ``scatter`` charts.

    One pass computes both value ranges, and a second bins the rows for both charts.
    """
    actual = col("actual")
    predicted = col("predicted")
    residual = actual - predicted
    bounds = scored.agg(
        F.min(residual),
        F.max(residual),
        F.min(least(actual, predicted)),
        F.max(greatest(actual, predicted)),
    ).first()
    ranges = {"residuals": bounds[:2], "scatter": bounds[2:]}

    def to_cell(chart: str, x: Column, y: Column | None = None) -> Column:
        x_bin = equal_width_bin(x, *ranges[chart], bins)
        y_bin = (
            lit(None).cast("int")
            if y is None
            else equal_width_bin(y, *ranges[chart], bins)
        )
        return struct(lit(chart).alias("chart"), x_bin.alias("x"), y_bin.alias("y"))

    cell_cols = inline(
        array(to_cell("residuals", residual), to_cell("scatter", actual, predicted))
    )
    means = [avg(name).alias(f"mean_{name}") for name in ("actual", "predicted")]
    cells = scored.select(cell_cols, actual, predicted).groupBy("chart", "x", "y")
    residual_edges, scatter_edges = (
        bin_edges(scored.sparkSession, *value_range, bins).select(
            lit(chart).alias("chart"), "*"
        )
        for chart, value_range in ranges.items()
    )
    return cells.agg(count("*").alias("n_rows"), *means), residual_edges.union(
        scatter_edges
    )
