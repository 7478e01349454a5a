"""Parse and deduplicate raw situation report lines, and pivot the reports into the zone-by-day panel.

A *report* is the record for one zone, date and metric after deduplicating across all deliveries. A zone has at
most one report per day and metric, regardless of how many lines it sends. Windows partitioned by zone are
therefore safe from skew: their size is bounded by the date range.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from epizone.columns import METRICS, REPORT_KEY, ZONE_DATE_KEY
from epizone.functions import cells
from epizone.functions.file_names import DEFAULT_METRIC, path_contains_any, named_metric
from epizone.operators.shaping import Metrics, collect_metric_names, pivot_metrics
from epizone.session import get_shuffle_partitions
from epizone.sources.folders import materialise

REPORT_SCHEMA = (
    "zone string, date date, metric string, received_at timestamp, value double"
)
GROUPS_PER_PARTITION = 4
# A task can sort about a million lines. This limit leaves headroom for key skew and the task's other processing.
MOST_LINES_PER_TASK = 300_000
MIN_LINES_PER_TASK = 50_000


def has_zone_and_date() -> Column:
    """Return a predicate that is true when both ``zone`` and ``date`` are non-null."""
    return col("zone").isNotNull() & col("date").isNotNull()


def _evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row. Spark inlines ordinary expressions into every filter, but not generators."""
    return explode(array(value))


def with_zone_and_date(lines: DataFrame) -> DataFrame:
    """Drop header lines and parse ``zone`` and ``date`` from the raw ``nom`` and ``date_text`` columns.

    The date is parsed first, so that a date filter can discard lines before any further processing.
    """
    zone_name = col("_name")
    return (
        lines.withColumn("date", _evaluate_once(cells.as_date(col("date_text"))))
        .withColumn("_name", _evaluate_once(cells.trim(col("nom"))))
        .filter(~cells.is_zone_header(zone_name))
        .select(*lines.columns, cells.zone_or_null(zone_name).alias("zone"), "date")
    )


def get_reported_dates(lines: DataFrame) -> DataFrame:
    """Return the ``date`` of data lines that have a zone and a date, with one row per distinct raw date string."""
    zone_name = col("_name")
    trimmed_df = lines.select(
        "date_text", _evaluate_once(cells.trim(col("nom"))).alias("_name")
    )
    raw_dates = (
        trimmed_df.filter(
            cells.zone_or_null(zone_name).isNotNull() & ~cells.is_zone_header(zone_name)
        )
        .select("date_text")
        .distinct()
    )
    return raw_dates.select(
        _evaluate_once(cells.as_date(col("date_text"))).alias("date")
    ).dropna()


def _metric_from_file_name() -> Column:
    return coalesce(named_metric(col("file_name")), lit(DEFAULT_METRIC))


def collect_file_metrics(lines: DataFrame) -> list[str]:
    """Collect the metric names derived from the source file names. Reads only the ``file_name`` column."""
    return collect_metric_names(
        lines.select("file_name")
        .distinct()
        .select(_metric_from_file_name().alias("metric"))
    )


def parse_lines(lines: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Add ``zone``, ``date``, ``metric`` and ``value`` to the data lines, optionally filtering to ``metrics``."""
    if metrics and DEFAULT_METRIC not in metrics:
        lines = lines.filter(
            path_contains_any(col("file_name"), (f"__{metric}" for metric in metrics))
        )
    parsed_df = with_zone_and_date(lines).withColumns(
        {
            "metric": _metric_from_file_name(),
            "value": cells.as_number(col("value_text")),
        }
    )
    return (
        parsed_df if metrics is None else parsed_df.filter(col("metric").isin(*metrics))
    )


def parse_selected_or_unkeyed_lines(
    lines: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Parse the lines for ``metrics``, plus lines of any metric that lack a zone or date, in a single scan."""
    is_selected = col("metric").isin(*metrics)
    if DEFAULT_METRIC not in metrics:
        # A cheap prefilter on the path avoids parsing the metric name for most lines.
        is_selected = (
            path_contains_any(col("file_name"), (f"__{metric}" for metric in metrics))
            & is_selected
        )
    return parse_lines(lines).filter(~has_zone_and_date() | is_selected)


def deduplicate_reports(
    parsed_df: DataFrame, keys: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Keep one row per zone, date and metric: the maximum value in the latest delivery, or null if it has none.

    Map-side partial aggregation keeps a zone's repeated restatements from inflating the shuffle.
    ``keys`` may add columns derived from those three. Input already partitioned by a key needs no further shuffle.
    """
    latest = F.max(struct("received_at", "value")).alias("latest")
    return parsed_df.groupBy(*keys).agg(latest).select(*keys, "latest.*")


class KeySkewStats(NamedTuple):
    """Statistics needed to partition lines evenly by a key.

    Attributes:
        n_tasks: Number of partitions to use.
        is_hot: Predicate that is true when a line's key may have too many lines for one task.
        files: Distinct ``file_name`` values in the input, if requested.
    """

    n_tasks: int
    is_hot: Column
    files: DataFrame | None


def compute_key_skew_stats(
    lines: DataFrame, raw_key_columns: Sequence[str], list_files: bool = False
) -> KeySkewStats:
    """Estimate key skew by counting lines per hash bucket of the raw key columns, with a few buckets per partition."""
    spark = lines.sparkSession
    n_buckets = GROUPS_PER_PARTITION * get_shuffle_partitions(spark)
    bucket = pmod(xxhash64(*raw_key_columns), n_buckets)
    bucketed_df = lines.withColumn("group", bucket)
    if list_files:
        combined_counts = materialise(
            bucketed_df.groupingSets(
                [["group"], ["file_name"]], "group", "file_name"
            ).count()
        )
        counts = combined_counts.select("group", "count").dropna()
        files = combined_counts.filter(col("group").isNull()).select("file_name")
    else:
        counts = bucketed_df.groupBy("group").count()
        files = None
    bucket_sizes = dict(counts.collect())
    n_lines = sum(bucket_sizes.values())
    target_lines_per_task = n_lines / (2 * spark.sparkContext.defaultParallelism)
    lines_per_task = min(
        max(target_lines_per_task, MIN_LINES_PER_TASK), MOST_LINES_PER_TASK
    )
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > n_lines / n_buckets + lines_per_task / 2
    ]
    return KeySkewStats(
        max(math.ceil(n_lines / lines_per_task), 1), bucket.isin(hot_buckets), files
    )


def parse_and_deduplicate_hot_keys(
    lines: DataFrame, skew_stats: KeySkewStats
) -> DataFrame:
    """Parse lines and pre-aggregate hot keys, ready to be repartitioned by the profiled key and fully deduplicated.

    A separate deduplication shuffle only pays off for keys with many restatements, so only hot keys are
    deduplicated here. If there are any, this requires a second scan.
    """
    deduplicated_df = deduplicate_reports(parse_lines(lines.filter(skew_stats.is_hot)))
    return (
        parse_lines(lines.filter(~skew_stats.is_hot))
        .select(*deduplicated_df.columns)
        .union(deduplicated_df)
    )


def deduplicate_with_all_dates(
    keyed_df: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return the reports for ``metrics``, plus one null-metric row per date of the other metrics, in a single scan."""
    is_selected = col("metric").isin(*metrics)
    detail_columns = ("zone", "metric", "received_at", "value")
    return deduplicate_reports(
        keyed_df.select(
            "date",
            *(when(is_selected, col(name)).alias(name) for name in detail_columns),
        )
    )


def pivot_to_panel(
    reports: DataFrame, metrics: Metrics = METRICS, dealt: bool = False
) -> DataFrame:
    """Pivot reports to one row per reported zone and date, with one column per metric.

    Set ``dealt`` to skip the shuffle when the reports for each zone and date are already in the same partition.
    """
    # Reports are already deduplicated, so pivoting before the shuffle would only make the rows larger.
    return pivot_metrics(
        reports if dealt else reports.repartition("zone"), ZONE_DATE_KEY, metrics
    )


class PanelParts(NamedTuple):
    """Three disjoint DataFrames that together contain every merged row."""

    zone_level: DataFrame
    national: DataFrame
    undated: DataFrame


def row_kind(rollup_names: Sequence[str] = ()) -> Column:
    """Classify a row by its ``PanelParts`` field. Rows whose zone is null or in ``rollup_names`` are national."""
    is_national = col("zone").isNull() | col("zone").isin(*rollup_names)
    return (
        when(is_national, "national")
        .when(col("date").isNull(), "undated")
        .otherwise("zone_level")
    )


def split_panel(merged: DataFrame, rollup_names: Sequence[str] = ()) -> PanelParts:
    """Split the merged panel into zone-level, national and undated rows."""
    return PanelParts(
        *(merged.filter(row_kind(rollup_names) == kind) for kind in PanelParts._fields)
    )
