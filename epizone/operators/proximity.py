"""Road travel time from each zone to the nearest zone with cases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_get,
    bit_or,
    col,
    collect_list,
    count,
    date_add,
    dayofmonth,
    element_at,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    sort_array,
    spark_partition_id,
    struct,
    trunc,
    try_element_at,
    when,
)

from epizone.columns import PROXIMITY
from epizone.operators.roads import RoadNetwork
from epizone.session import get_shuffle_partitions
from epizone.sources.folders import materialise

_DAYS_OF_MONTH = list(range(1, 32))


def filter_active_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Keep rows with a positive count. Null counts are treated as inactive and are not forward-filled."""
    return df.filter(col(count_column) > 0)


def _is_active_on(day: Column) -> Column:
    return bit_get("active_days", day) == 1


def _build_activity_bitmasks(active_df: DataFrame) -> DataFrame:
    """Encode each zone's active days as one bitmask per month, so the join does not repeat every edge per day."""
    mask = bit_or(expr("shiftleft(1L, dayofmonth(date))")).alias("active_days")
    return active_df.groupBy("zone", trunc("date", "month").alias("month")).agg(mask)


def _compute_monthly_min_minutes(
    network: RoadNetwork, activity_masks: DataFrame, exclude_self: bool
) -> DataFrame:
    """Return, per origin and month, an array of the minimum travel time to an active zone on each day."""
    edges = network.edges(towards=activity_masks)
    if exclude_self:
        edges = edges.filter(col("origin") != col("destination"))
    daily_minimums = (
        F.min(when(_is_active_on(lit(day)), col("minutes"))) for day in _DAYS_OF_MONTH
    )
    return edges.groupBy(col("origin").alias("zone"), "month").agg(
        array(*daily_minimums).alias("least_by_day")
    )


def compute_minutes_to_active(
    network: RoadNetwork,
    active_df: DataFrame,
    exclude_self: bool,
    share_work: bool = False,
) -> DataFrame:
    """Return the minutes from each network zone to the nearest active zone, for each day any network zone is active.

    The value is null if no direct edge leads to an active zone. The active days feed both the edge join and the
    calendar; set ``share_work`` to materialise them once when ``active_df`` costs more than a plain scan.
    """
    activity_masks = _build_activity_bitmasks(active_df)
    if share_work:
        activity_masks = materialise(activity_masks)
    # The collected list has only one entry per month of the outbreak.
    calendar = (
        activity_masks.join(network.zones, "zone", "left_semi")
        .groupBy("month")
        .agg(bit_or("active_days").alias("active_days"))
        .agg(collect_list(struct("month", "active_days")))
    )
    # Set the partition count explicitly, or AQE would coalesce partitions based on their size before the explode.
    return (
        network.zones.select("zone", inline(calendar.scalar()))
        .repartition(get_shuffle_partitions(active_df.sparkSession), "zone", "month")
        .join(
            _compute_monthly_min_minutes(network, activity_masks, exclude_self),
            ["zone", "month"],
            "left",
        )
        .withColumn("day", explode(lit(_DAYS_OF_MONTH)))
        .filter(_is_active_on(col("day")))
        .select(
            "zone",
            date_add("month", col("day") - 1).alias("date"),
            element_at("least_by_day", col("day")).alias(PROXIMITY),
        )
    )


def with_minutes_to_active(
    df: DataFrame, network: RoadNetwork, active_df: DataFrame, exclude_self: bool
) -> DataFrame:
    """Add the proximity column like a left join to ``compute_minutes_to_active``, using one lookup row per zone."""
    minutes_by_month = map_from_entries(
        collect_list(struct("month", "least_by_day"))
    ).alias("_months")
    lookup_df = (
        _compute_monthly_min_minutes(
            network, _build_activity_bitmasks(active_df), exclude_self
        )
        .groupBy("zone")
        .agg(minutes_by_month)
    )
    minutes = element_at(
        try_element_at("_months", trunc("date", "month")), dayofmonth("date")
    )
    return df.join(lookup_df, "zone", "left").select(
        *df.columns, minutes.alias(PROXIMITY)
    )


def find_unmatched_active_rows(network: RoadNetwork, active_df: DataFrame) -> DataFrame:
    """Return active rows whose zone is missing from the road network and so cannot affect other zones' proximity."""
    return active_df.join(network.zones, "zone", "left_anti")


def list_active_zones_by_date(active_df: DataFrame, separator: str = "|") -> DataFrame:
    """Return, per date, the number of active zones and their sorted names as a delimited string.

    Names are sorted and concatenated within range partitions, so the final aggregation only merges a few strings per
    date. Row size still grows with the number of zones. This output is for display; jobs should use the flat rows.
    """
    partial_aggregates = (
        active_df.select("date", "zone")
        .repartitionByRange("date", "zone")
        .withColumn("range", spark_partition_id())
        .groupBy("date", "range")
        .agg(
            count("*").alias("n_active"),
            F.min("zone").alias("first_zone"),
            array_join(sort_array(collect_list("zone")), separator).alias("names"),
        )
    )
    sorted_names = sort_array(collect_list(struct("first_zone", "names")))["names"]
    return partial_aggregates.groupBy("date").agg(
        F.sum("n_active").alias("n_active"),
        array_join(sorted_names, separator).alias("active_zones"),
    )
