"""Tests for the onset models on held-out rows and for their evaluation metrics."""

import math
import random

import numpy as np
import pytest

from epizone.columns import ONSET_FEATURES, ONSET_LABEL
from epizone.models import evaluation
from epizone.plans import onset, onset_sql
from tests.awkward import day
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql

PREDICTIONS_SCHEMA = "label int, probability double"


def compute_roc_auc(predictions):
    n_positives = predictions.label.sum()
    rank_sum = predictions.probability.rank()[predictions.label == 1].sum()
    return (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(predictions) - n_positives)
    )


@pytest.fixture(scope="module")
def planted(table):
    """Return an imbalanced dataset in which only zones near the epicentre are positive, with 40% probability."""
    rng = random.Random(6)
    travel_times = [rng.uniform(0, 1000) for _ in range(2000)]
    rows = [
        (f"Z{n}", day(n % 4), n % 7, 0, 5.0, t, int(t < 100 and rng.random() < 0.4))
        for n, t in enumerate(travel_times)
    ]
    feature_schema = ", ".join(f"{name} double" for name in ONSET_FEATURES)
    return table(f"zone string, date date, {feature_schema}, {ONSET_LABEL} int", rows)


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("trained")
    return (
        onset.onset_training(spark, medium_dir, out_dir).toPandas().set_index("model"),
        f"{out_dir}/onset_models",
    )


def test_trained_models_beat_base_rate_on_held_out_rows(spark, trained):
    model_cards, model_dir = trained
    assert sorted(model_cards.index) == ["forest", "network"]
    assert (
        model_cards.average_precision
        > model_cards.test_positives / model_cards.test_rows + 0.25
    ).all()
    assert spark.read.parquet(f"{model_dir}/class_report").count() == 10


def test_forest_job_reproduces_trained_forest_metrics(spark, medium_dir, trained):
    predictions = onset.onset_forest(spark, medium_dir).toPandas()
    model_card = trained[0].loc["forest"]
    assert compute_roc_auc(predictions) > 0.8
    assert (len(predictions), (predictions.label * predictions.prediction).sum()) == (
        model_card.test_rows,
        model_card.true_positives,
    )
    assert (predictions.label == predictions.prediction).mean() == pytest.approx(
        model_card.accuracy
    )


def test_network_job_has_high_roc_auc_on_held_out_rows(spark, medium_dir):
    assert compute_roc_auc(onset.onset_network(spark, medium_dir).toPandas()) > 0.8


def test_saved_models_score_latest_row_per_zone(spark, awkward_dir, trained):
    scored_df = onset.onset_batch_predict(spark, awkward_dir, model_dir=trained[1])
    latest_rows_sql = f"""
        SELECT unnest(['forest', 'network']) AS model, *
        FROM (FROM ({onset_sql.ONSET_FEATURE_ROWS}) QUALIFY date = max(date) OVER (PARTITION BY zone))"""
    assert_same_rows(
        scored_df.select("model", "zone", "date", *ONSET_FEATURES),
        run_sql(awkward_dir, latest_rows_sql),
    )
    for row in scored_df.collect():
        assert float(row.probability_display.removesuffix("%")) == pytest.approx(
            100 * row.probability, abs=0.0501
        )
        assert row.risk == ("HIGH RISK" if row.probability >= 0.5 else "LOW RISK")


def test_rejects_unknown_model(spark, small_dir):
    with pytest.raises(ValueError, match="Unknown model svm"):
        onset.onset_batch_predict(spark, small_dir, models=["svm"])


def test_average_precision_matches_hand_computed_value(table):
    scored_df = table(PREDICTIONS_SCHEMA, [(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.1)])
    assert to_sorted_rows(evaluation.compute_average_precision(scored_df)) == [
        (4, 2, 4, pytest.approx(5 / 6))
    ]


def test_metrics_match_brute_force(table, many_partitions):
    rng = np.random.default_rng(8)
    scores = np.concatenate(
        [rng.random(300), rng.integers(0, 200, 300) / 199, [0.0, 1.0, 0.5]]
    )
    labels = (rng.random(len(scores)) < scores).astype(int)
    scored_df = table(PREDICTIONS_SCHEMA, zip(labels, scores))

    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    assert evaluation.compute_average_precision(
        scored_df
    ).first().average_precision == pytest.approx(np.mean(precisions))

    above_threshold = scores > np.array([2, *np.arange(198, 0, -1) / 199, -1])[:, None]
    predicted_positives = np.linspace(0, len(scores), 200 * len(scores) + 1)
    true_positives = np.interp(
        predicted_positives, above_threshold.sum(axis=1), above_threshold @ labels
    )
    expected_pr_auc = (
        np.diff(true_positives)
        @ (
            (true_positives[1:] + true_positives[:-1])
            / (predicted_positives[1:] + predicted_positives[:-1])
        )
        / labels.sum()
    )
    assert evaluation.probability_quality(scored_df).first().pr_auc == pytest.approx(
        expected_pr_auc, rel=1e-6
    )


def test_undefined_metrics_default_to_zero(table):
    empty_df = table(PREDICTIONS_SCHEMA, [])
    assert to_sorted_rows(evaluation.compute_average_precision(empty_df)) == [
        (0, 0, 0, 0.0)
    ]
    assert to_sorted_rows(evaluation.probability_quality(empty_df)) == [
        (0, None, 0.0, 0.0, 0.0)
    ]
    assert [row[-2:] for row in to_sorted_rows(evaluation.class_report(empty_df))] == [
        (0.0, 0)
    ] * 5
    worst_case_metrics = evaluation.probability_quality(
        table(PREDICTIONS_SCHEMA, [(1, 0.0)])
    ).first()
    assert worst_case_metrics.log_loss == pytest.approx(-math.log(1e-7))
