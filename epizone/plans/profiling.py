"""Jobs that profile the reports and the training table to guide feature selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
)

from epizone.columns import (
    LATEST_MOBILITY,
    METRICS,
    MODELLING_COLUMNS,
    NEW_SUSPECTED,
    ZONE_DATE_KEY,
)
from epizone.operators import correlations, distributions, profiles, reports
from epizone.operators.missing_values import DEFAULT_MISSING_VALUE_POLICY
from epizone.operators.shaping import unpivot_metrics
from epizone.plans.anomalies import read_feature_rows
from epizone.plans.inputs import read_merged_reports, read_keyed_lines, read_reports
from epizone.plans.training import ATTACHED_SOURCES, read_training_rows
from epizone.settings import DEFAULT_SETTINGS, Settings
from epizone.sources.folders import materialise
from epizone.sources.outputs import OutputWriter

CHARTED_FEATURES = (
    *(name for name in MODELLING_COLUMNS if name not in LATEST_MOBILITY),
    "rt_proxy",
)
HISTOGRAM_BINS = 15
CURVE_POINTS = 200
# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def panel_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise the size, date range and target coverage of the reports at each cleaning stage."""
    stage_conditions = {
        "merged": lit(True),
        "zone_level": reports.has_zone_and_date(),
        "training_window": reports.has_zone_and_date() & settings.in_window(),
    }
    return profiles.summarize_stages(
        read_merged_reports(spark, data_dir), stage_conditions, METRICS, NEW_SUSPECTED
    )


def reporting_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reporting zones per date and metric, to distinguish drops in reporting from drops in cases."""
    sketch = hll_sketch_agg("zone", SKETCH_BITS)
    # A unioned sketch is estimated from its registers alone, so row order and duplicates cannot affect the result.
    n_zones = hll_sketch_estimate(hll_union(sketch, sketch))
    non_null_lines = read_keyed_lines(spark, data_dir).dropna(subset=["value"])
    return non_null_lines.groupBy("date", "metric").agg(
        count("*").alias("n_lines"), n_zones.alias("n_zones")
    )


def describe_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each standard metric in the training window."""
    values = read_reports(spark, data_dir, dated=settings.in_window()).dropna(
        subset=["value"]
    )
    return distributions.describe(values.filter(col("metric").isin(*METRICS)), METRICS)


def metric_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each metric over the whole outbreak, avoiding a full sort."""
    return distributions.approx_quartiles(
        read_reports(spark, data_dir).dropna(subset=["value"])
    )


def missingness_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the null count and percentage of each training column, ranked from most to fewest nulls."""
    return profiles.profile_missing_values(
        read_training_rows(spark, data_dir, settings)
    )


def join_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each joined source, count the training rows with no data from it and their distinct zones."""
    return profiles.count_source_gaps(
        read_training_rows(spark, data_dir, settings), ATTACHED_SOURCES
    )


def cleaning_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the rows, zones, columns and nulls remaining after each step of the missing-value policy."""
    table = read_training_rows(spark, data_dir, settings, stored=True)
    return profiles.summarize_cleaning_steps(
        DEFAULT_MISSING_VALUE_POLICY.steps(
            table, DEFAULT_MISSING_VALUE_POLICY.sparse_columns(table), share_work=True
        )
    )


def _compute_correlations(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, list[str]]:
    table = read_training_rows(spark, data_dir, settings)
    columns = [
        name
        for name in table.columns
        if name not in ZONE_DATE_KEY
        and not name.startswith(DEFAULT_MISSING_VALUE_POLICY.national_prefix)
    ]
    return correlations.pairwise_correlations(table, columns), columns


def correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute pairwise correlations of the zone-level training columns, and write the correlation matrix as CSV."""
    pairs, columns = _compute_correlations(spark, data_dir, settings)
    outputs = OutputWriter(spark, out_dir)
    written_pairs = outputs.table("correlations", pairs)
    outputs.csv(
        "correlation_matrix", correlations.to_correlation_matrix(written_pairs, columns)
    )
    return written_pairs


def collinear_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the highly correlated pairs of training columns, ranked by descending absolute correlation."""
    pairs, _ = _compute_correlations(spark, data_dir, settings)
    return correlations.find_collinear_pairs(pairs)


def collinear_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group collinear training columns and select one column to keep from each group."""
    pairs, _ = _compute_correlations(spark, data_dir, settings)
    return correlations.group_collinear_features(pairs)


def _read_charted_values(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    table = materialise(
        read_feature_rows(spark, data_dir, settings).select(*CHARTED_FEATURES)
    )
    return unpivot_metrics(table, [], CHARTED_FEATURES)


def feature_histograms(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    n_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a histogram with equal-width bins for each of the main model features."""
    histograms = distributions.compute_histograms(
        _read_charted_values(spark, data_dir, settings), n_bins
    )
    return histograms.withColumnRenamed("metric", "feature")


def feature_density(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    n_points: int = CURVE_POINTS,
) -> DataFrame:
    """Estimate a smooth density curve for each of the main model features."""
    densities = distributions.estimate_densities(
        _read_charted_values(spark, data_dir, settings), n_points
    )
    return densities.withColumnRenamed("metric", "feature")
