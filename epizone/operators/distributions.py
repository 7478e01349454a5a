"""Per-metric distribution statistics. All functions take rows of ``metric`` and non-null ``value``.

The data may be heavily skewed towards one metric, so a metric's values are never moved to a single partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from epizone.operators.ranking import with_running_totals
from epizone.sources.folders import materialise
from epizone.sources.tables import create_small_table

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Bin width, in bandwidths. Values in the same bin are merged at their mean before smoothing.
_MERGE_BIN_WIDTH = 1 / 64
# Kernel truncation radius, in bandwidths. Beyond it the kernel is below 1e-17 of its peak.
_KERNEL_RADIUS = 9


def _compute_metric_ranges(df: DataFrame) -> DataFrame:
    """Return summary statistics with one row per metric, which is always small enough to broadcast."""
    return df.groupBy("metric").agg(
        count("*").alias("n_values"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def describe(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each listed metric.

    Metrics with no values are included. Quartiles are computed by counting each distinct value, then using the
    cumulative counts to find the value at a given sorted position.
    """
    df = materialise(df.select("metric", "value"))
    cumulative_df = with_running_totals(
        df.groupBy("metric", "value").count(),
        [col("value")],
        {"n_up_to": col("count")},
        ["metric"],
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("n_up_to") > position, col("value")))

    def quantile(q: float) -> Column:
        position = (col("n_values") - 1) * q
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    ranges_df = _compute_metric_ranges(df)
    stats_df = (
        cumulative_df.join(broadcast(ranges_df), "metric")
        .groupBy(*ranges_df.columns)
        .agg(*(quantile(q).alias(name) for name, q in QUARTILES.items()))
    )
    return (
        create_small_table(
            df.sparkSession, ([metric] for metric in metrics), "metric string"
        )
        .join(stats_df, "metric", "left")
        .fillna({"n_values": 0})
        .select(
            "metric",
            "n_values",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def approx_quartiles(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the exact count, min and max, and quartiles within ``rank_error``, in one pass with mergeable sketches."""
    estimates = percentile_approx(
        "value", list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    return df.groupBy("metric").agg(
        count("*").alias("n_values"),
        F.min("value").alias("min_value"),
        *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("value").alias("max_value"),
    )


def compute_histograms(df: DataFrame, n_bins: int) -> DataFrame:
    """Count values in equal-width bins between each metric's min and max, including empty bins."""
    margin = when(col("min_value") == col("max_value"), 0.5).otherwise(0.0)
    bounds_df = _compute_metric_ranges(df).select(
        "metric",
        (col("min_value") - margin).alias("low"),
        (col("max_value") + margin).alias("high"),
    )
    low = col("low")
    width = col("high") - col("low")
    bin_no = least(
        floor(try_divide((col("value") - low) * n_bins, width)) + 1, lit(n_bins)
    )
    counts_df = (
        df.join(broadcast(bounds_df), "metric")
        .groupBy("metric", bin_no.alias("bin_no"))
        .count()
    )
    return (
        bounds_df.withColumn("bin_no", explode(sequence(lit(1), lit(n_bins))))
        .join(counts_df, ["metric", "bin_no"], "left")
        .select(
            "metric",
            "bin_no",
            (low + width * (col("bin_no") - 1) / n_bins).alias("bin_low"),
            (low + width * col("bin_no") / n_bins).alias("bin_high"),
            zeroifnull("count").alias("n_values"),
        )
    )


def estimate_densities(df: DataFrame, n_points: int) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on an evenly spaced grid, for each non-constant metric.

    All values are used, without sampling. Nearby values are binned first, and each bin contributes only to grid
    points within the kernel radius, so smoothing is cheap regardless of row count. The error is below 0.3%.
    """
    bandwidth = col("bandwidth")
    low = col("min_value")
    step = col("step")
    grids_df = (
        _compute_metric_ranges(df)
        .filter(low < col("max_value"))
        .select(
            "metric",
            "n_values",
            low,
            ((col("max_value") - low) / (n_points - 1)).alias("step"),
            (col("std_value") * F.pow("n_values", -0.2)).alias("bandwidth"),
        )
    )
    x = low + step * (col("point_no") - 1)
    position = (col("centre") - low) / step + 1
    radius = _KERNEL_RADIUS * bandwidth / step
    points_in_radius = sequence(
        floor(greatest(position - radius, lit(1))),
        ceil(least(position + radius, lit(n_points))),
    )
    kernel_sums_df = (
        df.join(broadcast(grids_df), "metric")
        .groupBy(
            *grids_df.columns,
            floor((col("value") - low) / (bandwidth * _MERGE_BIN_WIDTH)),
        )
        .agg(count("*").alias("weight"), avg("value").alias("centre"))
        .withColumn("point_no", explode(points_in_radius))
        .groupBy("metric", "point_no")
        .agg(
            F.sum(
                col("weight") * exp(-0.5 * ((x - col("centre")) / bandwidth) ** 2)
            ).alias("mass")
        )
    )
    density = zeroifnull("mass") / (
        col("n_values") * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        grids_df.withColumn("point_no", explode(sequence(lit(1), lit(n_points))))
        .join(kernel_sums_df, ["metric", "point_no"], "left")
        .select(
            "metric", "point_no", x.alias("x"), "bandwidth", density.alias("density")
        )
    )
