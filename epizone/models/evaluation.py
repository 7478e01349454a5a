"""Binary classification metrics. Inputs need a ``label`` of 0 or 1 and the predicted ``probability`` of label 1."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
    rint,
    when,
    zeroifnull,
)

from epizone.functions.numbers import divide_or_zero
from epizone.models.classifiers import PREDICT_ABOVE
from epizone.operators.ranking import with_running_totals
from epizone.operators.shaping import aggregate_summary_rows

N_THRESHOLDS = 200
# Probabilities are clipped so that one confident misclassification cannot make the log loss infinite.
MIN_PROBABILITY = 1e-7


def _support(label: int) -> Column:
    return count_if(col("label") == label)


def _confusion_count(label: int, prediction: int) -> Column:
    predicted = (col("probability") > PREDICT_ABOVE).cast("int")
    return count_if((col("label") == label) & (predicted == prediction))


def _accuracy() -> Column:
    return divide_or_zero(_confusion_count(0, 0) + _confusion_count(1, 1), F.count("*"))


def _class_metrics(label: int) -> dict[str, Column]:
    true_positives = _confusion_count(label, label)
    predicted_positives = true_positives + _confusion_count(1 - label, label)
    return {
        "precision_score": divide_or_zero(true_positives, predicted_positives),
        "recall_score": divide_or_zero(true_positives, _support(label)),
        "f1_score": divide_or_zero(
            2 * true_positives, predicted_positives + _support(label)
        ),
    }


def class_report(scored: DataFrame) -> DataFrame:
    """Return per-class precision, recall, F1 and support, followed by accuracy and the macro and weighted averages."""
    neg_metrics = _class_metrics(0)
    pos_metrics = _class_metrics(1)
    n_rows = F.count("*")
    accuracy = {
        **dict.fromkeys(neg_metrics, lit(None).cast("double")),
        "f1_score": _accuracy(),
    }
    macro_avg = {
        name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in neg_metrics
    }
    weighted_avg = {
        name: divide_or_zero(
            neg_metrics[name] * _support(0) + pos_metrics[name] * _support(1), n_rows
        )
        for name in neg_metrics
    }
    rows = (
        ("0", neg_metrics, _support(0)),
        ("1", pos_metrics, _support(1)),
        ("accuracy", accuracy, n_rows),
        ("macro avg", macro_avg, n_rows),
        ("weighted avg", weighted_avg, n_rows),
    )
    return aggregate_summary_rows(
        scored,
        (
            {"row_name": lit(name), **metrics, "support": support}
            for name, metrics, support in rows
        ),
    )


def _precision_by_threshold(scored: DataFrame) -> DataFrame:
    """Return the row count and positive count for each distinct probability, and the precision at that threshold."""
    counts_df = scored.groupBy("probability").agg(
        F.count("*").alias("n_rows"), F.sum("label").alias("n_positive")
    )
    running_totals = {"claimed": col("n_rows"), "hits": col("n_positive")}
    cumulative_df = with_running_totals(
        counts_df, [col("probability").desc()], running_totals
    )
    return cumulative_df.withColumn("precision", col("hits") / col("claimed"))


def compute_average_precision(scored: DataFrame) -> DataFrame:
    """Return one row with the exact, non-interpolated ``average_precision``. Tied scores share a threshold."""
    n_positive = F.sum("n_positive")
    return _precision_by_threshold(scored).agg(
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        zeroifnull(n_positive).alias("n_positive"),
        F.count("*").alias("n_scores"),
        divide_or_zero(F.sum(col("n_positive") * col("precision")), n_positive).alias(
            "average_precision"
        ),
    )


def compute_evaluation_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the counts and metrics used to compare models."""
    pos_metrics = _class_metrics(1)
    metrics_df = scored.agg(
        F.count("*").alias("test_rows"),
        _support(1).alias("test_positives"),
        _confusion_count(1, 1).alias("true_positives"),
        _confusion_count(0, 1).alias("false_positives"),
        _accuracy().alias("accuracy"),
        pos_metrics["precision_score"].alias("precision_score"),
        pos_metrics["recall_score"].alias("recall_score"),
    )
    return metrics_df.withColumn(
        "average_precision",
        compute_average_precision(scored).select("average_precision").scalar(),
    )


def _count_thresholds_below(probability: Column, n_steps: int) -> Column:
    """Count the thresholds from ``1 / n_steps`` to ``(n_steps - 1) / n_steps`` strictly below the probability."""
    nearest = rint(probability * n_steps)
    count = when(probability > nearest / n_steps, nearest).otherwise(nearest - 1)
    return greatest(count, lit(0.0))


def _compute_pr_auc(scored: DataFrame, n_thresholds: int) -> DataFrame:
    """Compute the area under the precision-recall curve using evenly spaced thresholds.

    Between two thresholds, true positives are interpolated linearly in the number of predicted positives (Davis
    and Goadrich, 2006), so the area of each segment has a closed form with a logarithmic term.
    """
    # At most one row per threshold.
    buckets_df = scored.groupBy(
        _count_thresholds_below(col("probability"), n_thresholds - 1).alias("band")
    ).agg(F.count("*").alias("n_rows"), F.sum("label").alias("n_positive"))
    preceding_window = Window.orderBy(col("band").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    predicted_positives = F.sum("n_rows").over(preceding_window)
    true_positives = F.sum("n_positive").over(preceding_window)
    slope = col("n_positive") / col("n_rows")
    log_term = zeroifnull(
        (true_positives - slope * predicted_positives)
        * log1p(col("n_rows") / predicted_positives)
    )
    segments_df = buckets_df.withColumn("area", slope * (col("n_positive") + log_term))
    return segments_df.agg(divide_or_zero(F.sum("area"), F.sum("n_positive")))


def probability_quality(
    scored: DataFrame, n_thresholds: int = N_THRESHOLDS
) -> DataFrame:
    """Return one row with the log loss, the precision and recall of label 1, and the PR AUC."""
    clipped = least(
        greatest("probability", lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
    )
    true_class_probability = when(col("label") == 1, clipped).otherwise(1 - clipped)
    pos_metrics = _class_metrics(1)
    metrics_df = scored.agg(
        F.count("*").alias("n_rows"),
        avg(-log(true_class_probability)).alias("log_loss"),
        pos_metrics["precision_score"].alias("precision_score"),
        pos_metrics["recall_score"].alias("recall_score"),
    )
    return metrics_df.withColumn(
        "pr_auc", _compute_pr_auc(scored, n_thresholds).scalar()
    )
