"""Data profiling: table sizes, coverage and missing-value statistics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from epizone.functions.numbers import rounded_percent
from epizone.operators.missing_values import (
    DEFAULT_MISSING_VALUE_POLICY,
    MissingValuePolicy,
)
from epizone.operators.ranking import get_top_rows
from epizone.operators.shaping import aggregate_summary_rows


def profile_missing_values(
    df: DataFrame, policy: MissingValuePolicy = DEFAULT_MISSING_VALUE_POLICY
) -> DataFrame:
    """Return null statistics per column, ranked by descending null count. Empty input yields no rows."""
    null_counts = aggregate_summary_rows(
        df,
        (
            {
                "column_name": lit(name),
                "n_rows": count("*"),
                "n_null": count("*") - count(name),
            }
            for name in df.columns
        ),
    )
    n_null, n_rows = col("n_null"), col("n_rows")
    return get_top_rows(
        null_counts.filter(n_rows > 0),
        [n_null.desc(), col("column_name")],
        len(df.columns),
    ).select(
        "column_name",
        "rank_no",
        "n_null",
        rounded_percent(n_null, n_rows).cast("double").alias("null_percent"),
        policy.is_too_sparse(n_null, n_rows).alias("too_sparse"),
    )


def summarize_stages(
    merged: DataFrame,
    stage_filters: Mapping[str, Column],
    metrics: Sequence[str],
    target: str,
) -> DataFrame:
    """Return the size, date range and target coverage of each stage, defined by a filter on ``merged``."""
    matching_stages = array_compact(
        array(*(when(condition, stage) for stage, condition in stage_filters.items()))
    )
    zone_stats = (
        merged.withColumn("stage", explode(matching_stages))
        .groupBy("stage", "zone")
        .agg(
            count("*").alias("n_rows"),
            count(target).alias("n_targets"),
            bool_or(coalesce(*metrics).isNotNull()).alias("has_values"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )

    def build_stage_aggregates(stage: str) -> dict[str, Column]:
        def stage_col(name: str) -> Column:
            return when(col("stage") == stage, col(name))

        return {
            "stage": lit(stage),
            "n_rows": zeroifnull(F.sum(stage_col("n_rows"))),
            "n_zones": count(stage_col("zone")),
            "n_zones_with_values": count(when(col("has_values"), stage_col("zone"))),
            "first_date": F.min(stage_col("first_date")),
            "last_date": F.max(stage_col("last_date")),
            "target_share": try_divide(
                F.sum(stage_col("n_targets")), F.sum(stage_col("n_rows"))
            ),
        }

    return aggregate_summary_rows(
        zone_stats, map(build_stage_aggregates, stage_filters)
    )


def count_source_gaps(
    df: DataFrame, columns_by_source: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For each source, count the rows where all of its columns are null, and the zones that have such rows."""
    gap_counts = (
        count_if(coalesce(*columns).isNull()).alias(source)
        for source, columns in columns_by_source.items()
    )
    zone_stats = df.groupBy("zone").agg(count("*").alias("n_rows"), *gap_counts)
    return aggregate_summary_rows(
        zone_stats,
        (
            {
                "source": lit(source),
                "n_rows": zeroifnull(F.sum("n_rows")),
                "n_uncovered": zeroifnull(F.sum(source)),
                "n_zones_uncovered": count_if(col(source) > 0),
            }
            for source in columns_by_source
        ),
    )


def summarize_cleaning_steps(steps: Sequence[DataFrame]) -> DataFrame:
    """Return the row, zone, column and null cell counts of each step's DataFrame, numbered from 0."""

    def summarize_step(step_no: int, df: DataFrame) -> DataFrame:
        n_null = sum(col(name).isNull().cast("int") for name in df.columns)
        zone_stats = df.groupBy("zone").agg(
            count("*").alias("n_rows"), F.sum(n_null).alias("n_null")
        )
        return zone_stats.agg(
            lit(step_no).alias("step_no"),
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            count("zone").alias("n_zones"),
            lit(len(df.columns)).alias("n_columns"),
            zeroifnull(F.sum("n_null")).alias("n_null_cells"),
        )

    return reduce(
        DataFrame.unionByName, (summarize_step(*step) for step in enumerate(steps))
    )
