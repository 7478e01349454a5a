"""Daily totals and means across all zones. A day with no reported values is null, not 0."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, stddev_samp, try_divide, when

from epizone.columns import CONFIRMED, CONFIRMED_DEATHS

# Half-width of a 95% confidence interval, in standard errors.
Z_95 = 1.96


def compute_daily_totals(reports: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Sum each metric per date. Rows with an unlisted or null metric contribute only their dates."""
    totals = (
        F.sum(when(col("metric") == metric, col("value"))).alias(metric)
        for metric in metrics
    )
    return reports.groupBy("date").agg(*totals)


def compute_daily_fatality_ratio(reports: DataFrame) -> DataFrame:
    """Compute reported deaths as a percentage of reported cases on each date, and flag the latest date."""
    totals = compute_daily_totals(reports, [CONFIRMED, CONFIRMED_DEATHS]).toDF(
        "date", "cases", "deaths"
    )
    global_window = Window.partitionBy()
    return totals.withColumns(
        {
            "cfr_percent": try_divide(100 * col("deaths"), "cases"),
            "is_latest": col("date") == F.max("date").over(global_window),
        }
    )


def compute_daily_means(reports: DataFrame) -> DataFrame:
    """Compute the mean across reporting zones and its 95% confidence interval, per metric and date."""
    margin = Z_95 * stddev_samp("value") / sqrt(count("*"))
    return (
        reports.dropna(subset=["value"])
        .groupBy("metric", "date")
        .agg(
            count("*").alias("n_zones"),
            avg("value").alias("mean_value"),
            (avg("value") - margin).alias("band_low"),
            (avg("value") + margin).alias("band_high"),
        )
    )
