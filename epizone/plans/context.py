"""Jobs for the contextual data sources: response indicators, mobility, population and case sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epizone.columns import (
    MOBILITY_COLUMNS,
    MOBILITY_STEMS,
    POPULATION_COLUMNS,
    RESPONSE_INDICATORS,
    ZONE_DATE_KEY,
)
from epizone.functions.file_names import stem
from epizone.operators import responses, sheets, zone_facts
from epizone.operators.shaping import build_column_groups, collect_metric_names
from epizone.plans.inputs import read_known_zones, read_zone_table
from epizone.plans.wide_tables import publish_wide_table
from epizone.settings import DEFAULT_SETTINGS, Settings
from epizone.sources.folders import materialise
from epizone.sources.outputs import OutputWriter
from epizone.sources.tables import read_table


def response_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot the text-valued response indicator files into one wide table keyed by zone and date.

    The written table has a column for every file stem found. The result has only the key and ``RESPONSE_INDICATORS``.
    """
    lines = read_table(spark, data_dir, "response_lines")
    stems = collect_metric_names(
        lines.select("file_name")
        .distinct()
        .select(stem(col("file_name")).alias("metric"))
    )
    parsed = responses.parse_responses(lines)
    column_groups = build_column_groups(stems, ZONE_DATE_KEY, RESPONSE_INDICATORS)
    merged = publish_wide_table(
        OutputWriter(spark, out_dir),
        "response_merged",
        parsed,
        ZONE_DATE_KEY,
        column_groups,
    )
    return merged.select(*ZONE_DATE_KEY, *RESPONSE_INDICATORS)


def response_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Normalise place names in the response indicators and separate zone-level rows from roll-ups.

    Province and national rows arrive in the same files as zone rows and would otherwise be double-counted.
    """
    writer = OutputWriter(spark, out_dir)
    parsed = responses.parse_responses(read_table(spark, data_dir, "response_lines"))
    aliases = read_table(spark, data_dir, "zone_aliases")
    known_zones = read_known_zones(spark, data_dir)
    writer.findings("response_undated", parsed.filter(col("date").isNull()))
    classified = materialise(
        responses.classify_places(parsed, aliases, known_zones, settings.country)
    )
    is_zone = col("place_level") == "zone"
    zone_level = writer.table("response_zone_level", classified.filter(is_zone))
    return zone_level.unionByName(
        writer.table("response_roll_ups", classified.filter(~is_zone))
    )


def _read_mobility_values(spark: SparkSession, data_dir: str) -> DataFrame:
    values = zone_facts.parse_static_values(read_table(spark, data_dir, "static_lines"))
    return materialise(
        values.filter(col("metric").startswith(zone_facts.MOBILITY_PREFIX))
    )


def _check_duplicate_metrics(
    values: DataFrame, writer: OutputWriter, strict: bool
) -> DataFrame:
    return writer.check(
        "twin_check",
        zone_facts.compare_duplicate_metrics(values),
        ~col("passed"),
        strict,
    )


def mobility_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a wide table keyed by zone with one column per mobility file, and return its non-null values in long format."""
    values = _read_mobility_values(spark, data_dir)
    column_groups = build_column_groups(collect_metric_names(values), ["zone"])
    publish_wide_table(
        OutputWriter(spark, out_dir), "mobility_merged", values, ["zone"], column_groups
    )
    return values.dropna(subset=["value"])


def twin_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Check that each mobility file matches its re-exported duplicate. If ``strict``, raise on a mismatch."""
    return _check_duplicate_metrics(
        _read_mobility_values(spark, data_dir), OutputWriter(spark, out_dir), strict
    )


def mobility_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Check that the re-exported mobility files match their originals, then keep only the original short-trip metrics."""
    writer = OutputWriter(spark, out_dir)
    values = _read_mobility_values(spark, data_dir)
    _check_duplicate_metrics(values, writer, strict)
    is_short_trip = zone_facts.is_short_trip_metric(col("metric"))
    writer.table(
        "mobility_dropped_columns",
        values.filter(~is_short_trip).select("metric").distinct().toDF("column_name"),
    )
    column_groups = build_column_groups(
        collect_metric_names(values.filter(is_short_trip)), ["zone"], MOBILITY_STEMS
    )
    column_groups = [
        {metric: name.replace("__", "_", 1) for metric, name in group.items()}
        for group in column_groups
    ]
    return publish_wide_table(
        writer, "mobility_clean", values, ["zone"], column_groups
    ).select("zone", *MOBILITY_COLUMNS.values())


def population_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the population count and density files into one zone table."""
    return OutputWriter(spark, out_dir).table(
        "population", read_zone_table(spark, data_dir, POPULATION_COLUMNS)
    )


def case_sheet_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the manually entered French case sheets: translate headers and statuses, normalise names and cast types."""
    case_sheets = read_table(spark, data_dir, "case_sheets")
    layout = sheets.infer_sheet_layout(
        case_sheets,
        numbers=["lits_occupes"],
        texts=["statut", "alerte_validee", "remarque"],
    )
    return sheets.clean_sheet(case_sheets, layout)
