"""Jobs that predict whether a zone will report new confirmed cases in the coming week."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from epizone.columns import CONFIRMED, ONSET_FEATURES, ONSET_LABEL, ZONE_DATE_KEY
from epizone.concurrency import run_concurrently
from epizone.functions.risk import percent_display, risk_label
from epizone.models import evaluation
from epizone.models.classifiers import (
    MODEL_NAMES,
    OnsetModels,
    balancing_weights,
    check_model_names,
)
from epizone.operators import onset, series
from epizone.operators.shaping import union_with_tag
from epizone.plans.inputs import read_reports, read_zone_table
from epizone.plans.travel import time_to_epicentre
from epizone.settings import DEFAULT_SETTINGS, Settings
from epizone.sources.folders import materialise
from epizone.sources.outputs import OutputWriter

MODEL_FOLDER = "onset_models"


def read_case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the confirmed-case reports, with the number of days since each zone's first case."""
    return onset.case_history(read_reports(spark, data_dir, [CONFIRMED]))


def read_zone_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read each zone's ``pop_density`` and ``travel_time_to_epicenter``, null where unknown."""
    density = read_zone_table(
        spark, data_dir, {"population__pop_density": "pop_density"}
    )
    return density.join(time_to_epicentre(spark, data_dir, settings), "zone", "full")


def _build_labelled_rows(history: DataFrame, zone_features: DataFrame) -> DataFrame:
    return onset.with_onset_features(onset.label_by_rows(history), zone_features)


def read_labelled_rows(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return the four features and the label for every zone-day that can be labelled."""
    return _build_labelled_rows(
        read_case_history(spark, data_dir),
        read_zone_features(spark, data_dir, settings),
    )


def split_by_date(
    dataset: DataFrame, test_start_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets by date, renaming the test set's target column to ``label``."""
    test = dataset.filter(col("date") >= test_start_date).withColumnRenamed(
        ONSET_LABEL, "label"
    )
    return dataset.filter(col("date") < test_start_date), test


def fit_on_history(
    history: DataFrame,
    zone_features: DataFrame,
    settings: Settings,
    model_names: Sequence[str],
) -> OnsetModels:
    """Label a case history and fit the named models on its training split."""
    train, _ = split_by_date(
        _build_labelled_rows(history, zone_features), settings.onset_split
    )
    return OnsetModels.fit(materialise(train), model_names)


def fit_forest_if_trainable(
    confirmed: DataFrame, zone_features: DataFrame, settings: Settings
) -> OnsetModels | None:
    """Fit the random forest on the confirmed-case reports, or return ``None`` if the training split is empty."""
    train = materialise(
        split_by_date(
            _build_labelled_rows(onset.case_history(confirmed), zone_features),
            settings.onset_split,
        )[0]
    )
    return None if train.isEmpty() else OnsetModels.fit(train, ["forest"])


def days_since_first_case(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the number of days since the zone's first case to each confirmed-case report."""
    return OutputWriter(spark, out_dir).table(
        "days_since_first_case", read_case_history(spark, data_dir)
    )


def onset_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the labelled dataset: four features per zone-day, and whether cases rise over the next seven reports."""
    return OutputWriter(spark, out_dir).table(
        "onset_dataset", read_labelled_rows(spark, data_dir, settings)
    )


def onset_label_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each report by whether new cases follow within seven calendar days, regardless of reporting frequency."""
    return onset.label_by_calendar(read_case_history(spark, data_dir))


def class_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure class imbalance in the training set and compute balanced class weights."""
    train, _ = split_by_date(
        read_labelled_rows(spark, data_dir, settings), settings.onset_split
    )
    return balancing_weights(train)


def _predict_test_rows(
    spark: SparkSession, data_dir: str, settings: Settings, model_name: str
) -> DataFrame:
    train, test = split_by_date(
        materialise(read_labelled_rows(spark, data_dir, settings)), settings.onset_split
    )
    return (
        OnsetModels.fit(train, [model_name])
        .predict(test, model_name)
        .select(*ZONE_DATE_KEY, "label", "probability", "prediction")
    )


def onset_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a class-balanced random forest on the training split and score the test split."""
    return _predict_test_rows(spark, data_dir, settings, "forest")


def onset_network(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a small class-balanced neural network on the training split and score the test split."""
    return _predict_test_rows(spark, data_dir, settings, "network")


def train_and_evaluate(
    dataset: DataFrame, test_start_date: date, model_dir: str
) -> DataFrame:
    """Fit both models on a labelled dataset, save them in ``model_dir``, and evaluate them on the test split.

    Returns one scorecard per model. The scorecards, per-class reports and log loss are also written to ``model_dir``.
    """
    spark = dataset.sparkSession
    train, test = split_by_date(dataset, test_start_date)
    models = OnsetModels.fit(train)
    models.save(spark, model_dir)
    predictions = {
        name: materialise(models.predict(test, name).select("label", "probability"))
        for name in MODEL_NAMES
    }
    writer = OutputWriter(spark, model_dir)
    train_row_count = lit(models.scaler.n_rows).cast("bigint").alias("train_rows")

    def write_metrics(
        table_name: str, metric_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return writer.table(
            table_name,
            union_with_tag(
                "model", {model: metric_fn(df) for model, df in predictions.items()}
            ),
        )

    scorecards, _, _ = run_concurrently(
        spark,
        lambda: write_metrics(
            "scorecard",
            lambda df: evaluation.compute_evaluation_metrics(df).select(
                train_row_count, "*"
            ),
        ),
        lambda: write_metrics("class_report", evaluation.class_report),
        lambda: write_metrics("probability_quality", evaluation.probability_quality),
    )
    return scorecards


def onset_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the training job: fit, save and evaluate the random forest and the neural network."""
    writer = OutputWriter(spark, out_dir)
    dataset = onset_dataset(spark, data_dir, writer.folder, settings)
    return train_and_evaluate(dataset, settings.onset_split, writer.path(MODEL_FOLDER))


def onset_batch_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    model_dir: str | None = None,
    models: Sequence[str] = MODEL_NAMES,
) -> DataFrame:
    """Score every zone's current outbreak risk with each of the saved ``models``.

    Models are loaded from ``model_dir``. If it is not set, they are first trained and saved in the output directory.
    """
    check_model_names(models)
    zone_features = read_zone_features(spark, data_dir, settings)
    history = materialise(read_case_history(spark, data_dir))
    if model_dir is None:
        model_dir = OutputWriter(spark, out_dir).path(MODEL_FOLDER)
        fit_on_history(history, zone_features, settings, models).save(spark, model_dir)
    loaded_models = OnsetModels.load(spark, model_dir, models)
    latest_features = onset.with_onset_features(
        series.get_latest_rows(history), zone_features
    )
    probability = col("probability")
    return union_with_tag(
        "model", {name: loaded_models.predict(latest_features, name) for name in models}
    ).select(
        "zone",
        "model",
        "date",
        *ONSET_FEATURES,
        probability,
        percent_display(probability).alias("probability_display"),
        risk_label(probability).alias("risk"),
    )
