"""Jobs that backtest the served probabilities against subsequently reported cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epizone.functions.risk import in_unit_range
from epizone.models import evaluation
from epizone.plans.inputs import read_snapshot
from epizone.plans.onset import read_labelled_rows, split_by_date
from epizone.settings import DEFAULT_SETTINGS, Settings
from epizone.sources.folders import materialise


def _join_served_scores_to_labels(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Join the label of each test row to the probability served for its zone."""
    _, test_df = split_by_date(
        read_labelled_rows(spark, data_dir, settings), settings.onset_split
    )
    served_df = read_snapshot(spark, data_dir).select(
        "zone", col("next7d_prob").alias("probability")
    )
    return test_df.join(
        served_df.filter(in_unit_range(col("probability"))), "zone"
    ).select("label", "probability")


def classification_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the per-class precision, recall and F1 of the served probabilities, with their averages."""
    return evaluation.class_report(
        _join_served_scores_to_labels(spark, data_dir, settings)
    )


def average_precision(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the average precision of the served probabilities in ranking the zone-days followed by new cases."""
    return evaluation.compute_average_precision(
        _join_served_scores_to_labels(spark, data_dir, settings)
    )


def probability_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the log loss, precision, recall and PR AUC of the served probabilities."""
    return evaluation.probability_quality(
        materialise(_join_served_scores_to_labels(spark, data_dir, settings))
    )
