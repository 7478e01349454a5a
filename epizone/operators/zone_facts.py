"""Static per-zone metrics: mobility and population."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, left, length

from epizone.functions import cells
from epizone.functions.file_names import path_contains_any, stem
from epizone.operators.shaping import pivot_metrics

MOBILITY_PREFIX = "mobility"
SHORT_TRIPS_PREFIX = "mobility_short_trips__"
DUPLICATE_FILE_SUFFIX = "__static"
MATRIX_SUFFIX = ".matrix"

# A value matches its duplicate if abs(value - duplicate) <= ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * abs(duplicate).
ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5


def parse_static_values(lines: DataFrame) -> DataFrame:
    """Parse the lines into one row per ``zone`` and file stem (``metric``), keeping the maximum value."""
    return (
        lines.filter(~cells.is_header(col("nom")))
        .groupBy(
            cells.as_zone(col("nom")).alias("zone"),
            stem(col("file_name")).alias("metric"),
        )
        .agg(F.max(cells.as_number(col("value_text"))).alias("value"))
    )


def build_zone_table(lines: DataFrame, columns_by_stem: Mapping[str, str]) -> DataFrame:
    """Build one row per zone found in the files with the given stems, with one column per stem."""
    values = parse_static_values(
        lines.filter(path_contains_any(col("file_name"), columns_by_stem))
    )
    return pivot_metrics(
        values.filter(col("metric").isin(*columns_by_stem)), ["zone"], columns_by_stem
    )


def is_short_trip_metric(file_stem: Column) -> Column:
    """Check whether a mobility file is a short-trip metric, excluding duplicate exports and matrix files."""
    is_excluded = file_stem.endswith(DUPLICATE_FILE_SUFFIX) | file_stem.endswith(
        MATRIX_SUFFIX
    )
    return file_stem.startswith(SHORT_TRIPS_PREFIX) & ~is_excluded


def compare_duplicate_metrics(values: DataFrame) -> DataFrame:
    """For each metric with a duplicate file, count the zones where both have a value and those where they differ."""
    metric = col("metric")
    duplicates = values.filter(metric.endswith(DUPLICATE_FILE_SUFFIX)).select(
        "zone",
        left(metric, length(metric) - len(DUPLICATE_FILE_SUFFIX)).alias("metric"),
        col("value").alias("twin"),
    )
    abs_diff = F.abs(col("value") - col("twin"))
    exceeds_tolerance = abs_diff > ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(
        "twin"
    )
    return (
        values.join(duplicates, ["zone", "metric"], "left")
        .groupBy("metric")
        .agg(
            count(abs_diff).alias("n_compared"),
            count_if(exceeds_tolerance).alias("n_different"),
        )
        .join(duplicates.select("metric").distinct(), "metric", "left_semi")
        .withColumn("passed", col("n_different") == 0)
    )
