"""Jobs that build the road edge list and compute each zone's travel time to active zones and to the epicentre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epizone.columns import SUSPECTED, ZONE_DATE_KEY
from epizone.concurrency import run_concurrently
from epizone.operators import aliases, proximity, roads
from epizone.plans.inputs import read_reports
from epizone.settings import DEFAULT_SETTINGS, Settings
from epizone.sources.folders import materialise
from epizone.sources.outputs import OutputWriter
from epizone.sources.tables import read_table


def read_roads(
    spark: SparkSession, data_dir: str, outputs: OutputWriter | None = None
) -> roads.RoadNetwork:
    """Build the road network from the valid travel matrices. Invalid ones are reported to ``outputs``, if provided."""
    matrices = read_table(spark, data_dir, "travel_matrix")
    zone_aliases = read_table(spark, data_dir, "zone_aliases")
    network = roads.MatrixNetwork(matrices, zone_aliases)
    if outputs:
        outputs.findings("unsound_matrices", network.unsound)
    return network


def _read_active_zone_days(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    suspected_cases = read_reports(spark, data_dir, [SUSPECTED], settings.in_window())
    return proximity.filter_active_rows(
        suspected_cases.select(*ZONE_DATE_KEY, col("value").alias(SUSPECTED)), SUSPECTED
    )


def _read_roads_and_active_zones(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    outputs: OutputWriter | None = None,
) -> tuple[roads.RoadNetwork, DataFrame]:
    network, active_zone_days = run_concurrently(
        spark,
        lambda: read_roads(spark, data_dir, outputs),
        lambda: materialise(_read_active_zone_days(spark, data_dir, settings)),
    )
    return network, active_zone_days


def publish_proximity(
    network: roads.RoadNetwork,
    active_zone_days: DataFrame,
    outputs: OutputWriter,
    exclude_self: bool = True,
) -> DataFrame:
    """Write the travel minutes to the nearest active zone, and report active zones missing from the road network."""
    proximity_df, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.table(
            "proximity",
            proximity.compute_minutes_to_active(
                network, active_zone_days, exclude_self
            ),
        ),
        lambda: outputs.findings(
            "unmatched_active",
            proximity.find_unmatched_active_rows(network, active_zone_days),
        ),
    )
    return proximity_df


def matrix_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate that each travel matrix is square with a zero diagonal. If ``strict``, raise on any invalid matrix."""
    checks = roads.validate_matrices(
        roads.index_matrix_rows(read_table(spark, data_dir, "travel_matrix"))
    )
    return OutputWriter(spark, out_dir).check(
        "matrix_check", checks, ~col("is_sound"), strict
    )


def alias_conflicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """List the aliases that map to more than one canonical zone name. If ``strict``, raise on any conflict."""
    conflicts = aliases.find_conflicting_aliases(
        read_table(spark, data_dir, "zone_aliases")
    )
    return OutputWriter(spark, out_dir).findings("alias_conflicts", conflicts, strict)


def travel_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the travel matrices to one edge list with canonical zone names, and report data quality issues."""
    outputs = OutputWriter(spark, out_dir)
    alias_conflicts(spark, data_dir, outputs.folder)
    return roads.get_fastest_edges(read_roads(spark, data_dir, outputs).edges())


def nearest_other_active(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the travel minutes to the nearest other zone with cases, per zone and day in the training window.

    This is the feature that the models use. Including the zone itself would make it 0 for every zone with cases.
    """
    outputs = OutputWriter(spark, out_dir)
    return publish_proximity(
        *_read_roads_and_active_zones(spark, data_dir, settings, outputs), outputs
    )


def nearest_active(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the travel minutes to the nearest zone with cases, including the zone itself, per zone and day."""
    return proximity.compute_minutes_to_active(
        *_read_roads_and_active_zones(spark, data_dir, settings), exclude_self=False
    )


def nearest_active_by_route(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the minutes to the nearest other zone with cases from the route list, as a fallback for invalid matrices."""
    network = roads.RouteNetwork(read_table(spark, data_dir, "route_times"))
    active_zone_days = materialise(_read_active_zone_days(spark, data_dir, settings))
    return proximity.compute_minutes_to_active(
        network, active_zone_days, exclude_self=True
    )


def unmatched_active(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the zones with cases that are missing from the travel matrices and so excluded from the proximity feature."""
    return proximity.find_unmatched_active_rows(
        *_read_roads_and_active_zones(spark, data_dir, settings)
    )


def active_zones_by_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the zones with suspected cases on each day of the training window."""
    return proximity.list_active_zones_by_date(
        _read_active_zone_days(spark, data_dir, settings)
    )


def time_to_epicentre(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the travel minutes from each zone to the epicentre. Raises if there are no routes to the epicentre."""
    return roads.compute_minutes_to_epicentre(
        read_table(spark, data_dir, "route_times"), settings.epicentre
    )
