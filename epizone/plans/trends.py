"""Jobs that compute outbreak trends: growth ratios, daily totals and zone rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epizone.columns import (
    CONFIRMED,
    CONFIRMED_DEATHS,
    NEW_CONFIRMED,
    NEW_SUSPECTED,
    SUSPECTED,
)
from epizone.operators import reports, series, trends
from epizone.operators.ranking import get_top_rows
from epizone.plans.inputs import read_keyed_lines, read_reports
from epizone.plans.panel import PANEL_TABLE
from epizone.session import get_shuffle_partitions
from epizone.settings import DEFAULT_SETTINGS, Settings
from epizone.sources.outputs import OutputWriter

GROWTH_TABLE = "growth_ratio"
N_TOP_ZONES = 15


def read_growth_ratios(
    spark: SparkSession, data_dir: str, daily_build_dir: str | None = None
) -> DataFrame:
    """Return suspected-case growth ratios for all dates, from the daily build's panel if given, else the report lines."""
    if daily_build_dir:
        panel = OutputWriter(spark, daily_build_dir).published(PANEL_TABLE)
        return series.compute_growth_ratios(
            panel.select("zone", "date", col(SUSPECTED).alias("value"))
        )
    return series.compute_growth_ratios(read_reports(spark, data_dir, [SUSPECTED]))


def _rank_zones_by_latest_value(
    df: DataFrame, value_column: str, n_zones: int
) -> DataFrame:
    latest = series.get_latest_rows(df.dropna(subset=[value_column]))
    ranked = get_top_rows(latest, [col(value_column).desc(), col("zone")], n_zones)
    return ranked.select("zone", "rank_no", "date", value_column)


def growth_ratio(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the ratio of new suspected cases in the last four days to the preceding four days, per zone and day."""
    return OutputWriter(spark, out_dir).table(
        GROWTH_TABLE, read_growth_ratios(spark, data_dir)
    )


def fastest_growing_zones(
    spark: SparkSession, data_dir: str, n_zones: int = N_TOP_ZONES
) -> DataFrame:
    """Return the top zones ranked by their latest non-null growth ratio."""
    return _rank_zones_by_latest_value(
        read_growth_ratios(spark, data_dir), "rt_proxy", n_zones
    )


def top_zones(
    spark: SparkSession, data_dir: str, n_zones: int = N_TOP_ZONES
) -> DataFrame:
    """Return the top zones ranked by their latest cumulative confirmed case count."""
    confirmed_cases = read_reports(spark, data_dir, [CONFIRMED]).withColumnRenamed(
        "value", CONFIRMED
    )
    return _rank_zones_by_latest_value(confirmed_cases, CONFIRMED, n_zones)


def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the irregular cumulative case reports into gap-free daily series of new cases."""
    cumulative_cases = read_reports(spark, data_dir, [SUSPECTED, CONFIRMED])
    keys = ["zone", "metric"]
    # Set the partition count explicitly, or AQE would coalesce partitions based on their size before the date explode.
    daily_increments = series.compute_daily_increments(
        cumulative_cases.repartition(
            get_shuffle_partitions(cumulative_cases.sparkSession), *keys
        ),
        keys,
    )
    return daily_increments.withColumnRenamed(
        "trailing_sum", f"trailing_{series.GROWTH_DAYS}_days"
    )


def epidemic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the new confirmed and suspected cases per day across all zones."""
    metrics = [NEW_CONFIRMED, NEW_SUSPECTED]
    return trends.compute_daily_totals(
        reports.deduplicate_with_all_dates(read_keyed_lines(spark, data_dir), metrics),
        metrics,
    )


def fatality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily case-fatality ratio and flag the latest one."""
    counts = reports.deduplicate_with_all_dates(
        read_keyed_lines(spark, data_dir), [CONFIRMED, CONFIRMED_DEATHS]
    )
    return trends.compute_daily_fatality_ratio(counts)


def daily_mean_trend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    metrics: Sequence[str] = (CONFIRMED, NEW_CONFIRMED),
) -> DataFrame:
    """Compute each metric's daily mean across reporting zones in the training window, with a 95% confidence interval."""
    return trends.compute_daily_means(
        read_reports(spark, data_dir, metrics, settings.in_window())
    )
