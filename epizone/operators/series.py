"""Per-zone time series operations.

All inputs have at most one row per key and date, so the size of a window partition is bounded by the number of days.
Steps that partition by the same keys share one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    sequence,
    try_divide,
    unix_date,
)

from epizone.functions.numbers import finite_or_null

GROWTH_DAYS = 4


def date_ordered_window(keys: Sequence[str] = ("zone",)) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("date")


def non_negative_diff(cumulative: Column, keys: Sequence[str] = ("zone",)) -> Column:
    """Return the increase over the previous row, or 0 on the first row and after a downward revision."""
    return greatest(
        cumulative - lag(cumulative).over(date_ordered_window(keys)), lit(0)
    )


def get_latest_rows(df: DataFrame, keys: Sequence[str] = ("zone",)) -> DataFrame:
    """Return the row with the latest date for each key."""
    latest_values = (
        max_by(name, "date").alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*latest_values)


def carry_forward(
    panel: DataFrame, metrics: Sequence[str], keys: Sequence[str] = ("zone",)
) -> DataFrame:
    """Forward-fill each metric with its last non-null value. Leading nulls are left as they are."""
    expanding_window = date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return panel.withColumns(
        {name: last(name, ignorenulls=True).over(expanding_window) for name in metrics}
    )


def filter_by_min_history(
    reports: DataFrame, min_reports: int, keys: Sequence[str] = ("zone",)
) -> DataFrame:
    """Keep only the series that have at least ``min_reports`` non-null values."""
    with_counts = reports.withColumn(
        "_n_values", count("value").over(Window.partitionBy(*keys))
    )
    return with_counts.filter(col("_n_values") >= min_reports).drop("_n_values")


def resample_daily(reports: DataFrame, keys: Sequence[str] = ("zone",)) -> DataFrame:
    """Resample each series to one row per day from its first ``value`` to its last, forward-filling the gaps."""
    last_day = coalesce(
        date_sub(lead("date").over(date_ordered_window(keys)), 1), col("date")
    )
    return (
        reports.filter(col("value").isNotNull())
        .withColumn("days_held", datediff(last_day, "date"))
        .withColumn("age", explode(sequence(lit(0), "days_held")))
        .select(
            *keys,
            date_add("date", "age").alias("date"),
            col("value").alias("cumulative"),
            (col("age") == 0).alias("is_reported"),
        )
    )


def compute_daily_increments(
    reports: DataFrame, keys: Sequence[str] = ("zone",), days: int = GROWTH_DAYS
) -> DataFrame:
    """Convert cumulative reports to a gap-free daily series with ``new_cases`` and their ``trailing_sum`` over ``days``."""
    return (
        resample_daily(reports, keys)
        .withColumn("new_cases", non_negative_diff(col("cumulative"), keys))
        .withColumn(
            "trailing_sum",
            F.sum("new_cases").over(date_ordered_window(keys).rowsBetween(1 - days, 0)),
        )
    )


def compute_growth_ratios(reports: DataFrame, days: int = GROWTH_DAYS) -> DataFrame:
    """Compute ``rt_proxy`` per zone and day: new cases in the last ``days`` days divided by those of the previous period.

    Expects the reports of a single cumulative metric. Zones with fewer than ``2 * days`` reports are excluded.
    """
    daily = compute_daily_increments(
        filter_by_min_history(reports, 2 * days), days=days
    )
    ratio = try_divide(
        "trailing_sum", lag("trailing_sum", days).over(date_ordered_window())
    )
    return daily.select("zone", "date", ratio.alias("rt_proxy")).withColumn(
        "rt_proxy", finite_or_null(col("rt_proxy"))
    )


def with_future_max(
    df: DataFrame, reports: DataFrame, days: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, the maximum value reported for the row's zone 1 to ``days`` days after the row's date."""
    lookahead_window = (
        Window.partitionBy("zone").orderBy(unix_date("date")).rangeBetween(1, days)
    )
    reported_values = reports.select("zone", "date", col("value").alias("_reported"))
    return (
        df.withColumn("_is_asked", lit(True))
        .unionByName(reported_values, allowMissingColumns=True)
        .withColumn(output_col, F.max("_reported").over(lookahead_window))
        .filter("_is_asked")
        .select(*df.columns, output_col)
    )
