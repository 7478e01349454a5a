"""Correlation and collinearity analysis. Output size depends on the number of columns, not the number of rows."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    count,
    covar_pop,
    explode,
    isnan,
    lit,
    posexplode_outer,
    row_number,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from epizone.operators.shaping import pivot_metrics
from epizone.sources.tables import create_small_table

COLLINEARITY_THRESHOLD = 0.9


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns, over the ``n_rows`` where both are non-null.

    Runs in one pass with partial aggregation, so each task shuffles one small row per column pair. Nulls are
    dropped first, so sparse columns add very little cost.
    """
    indexed_values = (
        when(
            col(name).isNotNull(),
            struct(lit(index).alias("index"), col(name).alias("value")),
        )
        for index, name in enumerate(columns)
    )
    x, y = col("a.value"), col("b.value")
    # Compare min and max, because floating-point error can give a constant column a variance slightly above 0.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    pair_stats_df = (
        df.select(array_compact(array(*indexed_values)).alias("cells"))
        .select("cells", posexplode_outer("cells").alias("offset", "a"))
        .select(
            "a", explode(F.slice("cells", col("offset") + 1, len(columns))).alias("b")
        )
        .groupBy(col("a.index").alias("low"), col("b.index").alias("high"))
        .agg(count("*").alias("n_rows"), when(both_vary & ~isnan(r), r).alias("r"))
    )
    all_pairs_df = create_small_table(
        df.sparkSession,
        (
            (a, b, min(i, j), max(i, j))
            for (i, a), (j, b) in product(enumerate(columns), repeat=2)
        ),
        "column_a string, column_b string, low int, high int",
    )
    clipped_r = when(F.abs("r") > 1, signum("r")).otherwise(col("r"))
    return all_pairs_df.join(pair_stats_df, ["low", "high"], "left").select(
        "column_a",
        "column_b",
        zeroifnull("n_rows").alias("n_rows"),
        clipped_r.alias("r"),
    )


def to_correlation_matrix(
    correlations_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Pivot pairwise correlations into a matrix whose rows and columns follow the order of ``columns``."""
    long_df = correlations_df.withColumnsRenamed(
        {"column_a": "column_name", "column_b": "metric", "r": "value"}
    )
    sort_key = array_position(lit(list(columns)), col("column_name"))
    return pivot_metrics(long_df, ["column_name"], columns).orderBy(sort_key)


def find_collinear_pairs(
    correlations_df: DataFrame, threshold: float = COLLINEARITY_THRESHOLD
) -> DataFrame:
    """Return the unique pairs whose absolute correlation exceeds ``threshold``, ranked strongest first."""
    rank_window = Window.orderBy(F.abs("r").desc(), "column_a", "column_b")
    return (
        correlations_df.filter(
            (col("column_a") < col("column_b")) & (F.abs("r") > threshold)
        )
        .select("column_a", "column_b", F.round("r", 3).alias("r"))
        .withColumn("rank_no", row_number().over(rank_window))
    )


def group_collinear_features(
    correlations_df: DataFrame, threshold: float = COLLINEARITY_THRESHOLD
) -> DataFrame:
    """Group collinear columns into connected components and keep the column with the fewest nulls in each.

    The graph has only one node per column, so it is processed on the driver.
    """
    is_diagonal = col("column_a") == col("column_b")
    edges = correlations_df.filter(is_diagonal | (F.abs("r") > threshold)).collect()
    non_null_counts = {
        edge.column_a: edge.n_rows for edge in edges if edge.column_a == edge.column_b
    }
    groups = {name: {name} for name in non_null_counts}
    for edge in edges:
        merged = groups[edge.column_a] | groups[edge.column_b]
        groups.update(dict.fromkeys(merged, merged))
    rows = (
        (name, max(sorted(group), key=non_null_counts.get), len(group))
        for name, group in groups.items()
    )
    return create_small_table(
        correlations_df.sparkSession,
        rows,
        "column_name string, kept_column string, group_size int",
    )
