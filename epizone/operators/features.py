"""Build the training table and the anomaly model's features."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from epizone.columns import RATE_COUNT_COLUMNS, ZONE_DATE_KEY
from epizone.functions.numbers import rate_per_100k
from epizone.operators.shaping import move_keys_first

# The growth ratio of an outbreak that neither grows nor shrinks.
NEUTRAL_GROWTH = 1.0


def join_context(panel_df: DataFrame, *context_dfs: DataFrame) -> DataFrame:
    """Left join tables that are unique by zone, or by zone and date. Row count is preserved and nulls are not filled."""
    for context_df in context_dfs:
        panel_df = panel_df.join(
            context_df,
            [key for key in ZONE_DATE_KEY if key in context_df.columns],
            "left",
        )
    return move_keys_first(panel_df, ZONE_DATE_KEY)


def join_growth_ratios(df: DataFrame, ratios_df: DataFrame) -> DataFrame:
    """Add ``rt_proxy``, imputing missing values with ``NEUTRAL_GROWTH`` and flagging them in ``rt_proxy_is_imputed``."""
    return (
        df.join(ratios_df, list(ZONE_DATE_KEY), "left")
        .withColumn("rt_proxy_is_imputed", col("rt_proxy").isNull())
        .fillna({"rt_proxy": NEUTRAL_GROWTH})
    )


def temporal_split(test_start_date: date) -> Column:
    """Label rows ``train`` before ``test_start_date`` and ``test`` on or after it, to prevent temporal leakage."""
    return when(col("date") < test_start_date, "train").when(
        col("date") >= test_start_date, "test"
    )


def with_anomaly_features(
    df: DataFrame, ratios_df: DataFrame, test_start_date: date
) -> DataFrame:
    """Add the growth ratio, case rates per 100,000 population, and the train/test ``split``."""
    rates = {
        f"{count_col}_rate": rate_per_100k(col(count_col), col("pop_count"))
        for count_col in RATE_COUNT_COLUMNS
    }
    return join_growth_ratios(df, ratios_df).withColumns(
        {**rates, "split": temporal_split(test_start_date)}
    )
