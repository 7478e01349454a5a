"""Shared readers that load and prepare the input tables used by most jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from epizone.operators import reports, zone_facts
from epizone.sources import folders
from epizone.sources.tables import read_table

BUILT_SNAPSHOT_TABLE = "zone_snapshot"


def read_keyed_lines(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Read the parsed report lines from all deliveries, keeping those with a zone and a date."""
    parsed = reports.parse_lines(read_table(spark, data_dir, "sitrep_lines"), metrics)
    return parsed.filter(reports.has_zone_and_date())


def read_reports(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] | None = None,
    dated: Column | None = None,
) -> DataFrame:
    """Read the deduplicated reports, optionally filtered by ``metrics`` and the date predicate ``dated``."""
    lines = read_keyed_lines(spark, data_dir, metrics)
    return reports.deduplicate_reports(
        lines if dated is None else lines.filter(dated)
    ).drop("received_at")


def read_merged_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated reports as a wide table, including rows with a null zone or date."""
    return reports.pivot_to_panel(
        reports.deduplicate_reports(
            reports.parse_lines(read_table(spark, data_dir, "sitrep_lines"))
        )
    )


def read_zone_table(
    spark: SparkSession, data_dir: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read static metrics as one row per zone. ``columns`` maps each file stem to its output column."""
    return zone_facts.build_zone_table(
        read_table(spark, data_dir, "static_lines"), columns
    )


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the serving snapshot, keyed by ``zone``.

    Uses the ``zone_status`` table if it exists, and otherwise falls back to the output of ``zone_snapshot_build``.
    """
    built_path = f"{data_dir}/{BUILT_SNAPSHOT_TABLE}"
    if not folders.exists(
        spark, f"{data_dir}/zone_status.parquet"
    ) and folders.has_success_marker(spark, built_path):
        return spark.read.parquet(built_path)
    return read_table(spark, data_dir, "zone_status").withColumnRenamed(
        "zone_name", "zone"
    )


def read_known_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each known ``zone`` with its ``province`` and ``on_border`` flag.

    If no snapshot exists yet, returns the zones that have reported, with both attributes null.
    """
    if any(
        folders.exists(spark, f"{data_dir}/{name}")
        for name in ("zone_status.parquet", BUILT_SNAPSHOT_TABLE)
    ):
        return read_snapshot(spark, data_dir).select("zone", "province", "on_border")
    null_columns = {
        "province": lit(None).cast("string"),
        "on_border": lit(None).cast("boolean"),
    }
    return (
        read_keyed_lines(spark, data_dir)
        .select("zone")
        .distinct()
        .withColumns(null_columns)
    )
