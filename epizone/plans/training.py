"""Jobs that build the training tables, including the end-to-end daily build."""

from pyspark.sql import DataFrame, SparkSession

from epizone.columns import (
    MOBILITY_COLUMNS,
    MODELLING_COLUMNS,
    POPULATION_COLUMNS,
    PROXIMITY,
    SUSPECTED,
    ZONE_DATE_KEY,
)
from epizone.concurrency import run_concurrently
from epizone.operators import features, profiles, proximity, reports, sheets
from epizone.operators.missing_values import DEFAULT_MISSING_VALUE_POLICY
from epizone.operators.shaping import select_or_null, union_with_tag
from epizone.plans import context, panel, travel
from epizone.plans.inputs import read_reports, read_zone_table
from epizone.settings import DEFAULT_SETTINGS, Settings
from epizone.sources import database
from epizone.sources.folders import materialise
from epizone.sources.outputs import OutputWriter
from epizone.sources.tables import create_small_table, detect_table_format

DAILY_INPUTS = ("sitrep_lines", "static_lines", "travel_matrix", "zone_aliases")
TRAINING_TABLE = "training_table"
RAW_TABLE = "training_table_raw"
FINAL_TABLE = "training_table_final"
# Columns used to check whether a training row has any data from each joined source.
ATTACHED_SOURCES = {
    "proximity": [PROXIMITY],
    "mobility": list(MOBILITY_COLUMNS.values()),
    "population": ["pop_count"],
}


def _select_active_zone_days(training_panel: DataFrame) -> DataFrame:
    return proximity.filter_active_rows(training_panel, SUSPECTED).select(
        *ZONE_DATE_KEY, SUSPECTED
    )


def _build_training_rows(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    training_panel, network = run_concurrently(
        spark,
        lambda: materialise(
            reports.pivot_to_panel(
                read_reports(spark, data_dir, dated=settings.in_window())
            )
        ),
        lambda: travel.read_roads(spark, data_dir),
    )
    rows = proximity.with_minutes_to_active(
        training_panel,
        network,
        _select_active_zone_days(training_panel),
        settings.exclude_self,
    )
    zone_features = read_zone_table(
        spark, data_dir, MOBILITY_COLUMNS | POPULATION_COLUMNS
    )
    return features.join_context(rows, zone_features)


def read_training_rows(
    spark: SparkSession, data_dir: str, settings: Settings, stored: bool = False
) -> DataFrame:
    """Return the panel rows in the training window, joined with proximity, mobility and population.

    Set ``stored`` to materialise the result if it will be read more than once.
    """
    if settings.daily_build_dir:
        return (
            OutputWriter(spark, settings.daily_build_dir)
            .published(TRAINING_TABLE)
            .filter(settings.in_window())
        )
    rows = _build_training_rows(spark, data_dir, settings)
    return materialise(rows) if stored else rows


def _publish_training(rows: DataFrame, outputs: OutputWriter) -> DataFrame:
    table = outputs.table(TRAINING_TABLE, rows)
    outputs.table("join_coverage", profiles.count_source_gaps(table, ATTACHED_SOURCES))
    return table


def _publish_final(table: DataFrame, outputs: OutputWriter) -> DataFrame:
    sparse_columns = DEFAULT_MISSING_VALUE_POLICY.sparse_columns(table)
    sparse_columns_df = create_small_table(
        table.sparkSession, ([name] for name in sparse_columns), "column_name string"
    )
    outputs.findings("sparse_columns", sparse_columns_df.coalesce(1))
    return outputs.table(
        "final_training_table",
        DEFAULT_MISSING_VALUE_POLICY.apply(table, sparse_columns).orderBy(
            "date", "zone"
        ),
    )


def training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join proximity, mobility and population onto every zone-day in the training window."""
    return _publish_training(
        _build_training_rows(spark, data_dir, settings), OutputWriter(spark, out_dir)
    )


def final_training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Prune the training table and apply the missing-value policy so that no nulls remain.

    The written table has only the retained columns. The returned DataFrame has the columns that the models
    expect, with nulls in any that were dropped as too sparse.
    """
    final = _publish_final(
        read_training_rows(spark, data_dir, settings, stored=True),
        OutputWriter(spark, out_dir),
    )
    return select_or_null(final, ZONE_DATE_KEY, MODELLING_COLUMNS)


def daily_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    jdbc_url: str | None = None,
    catalog_schema: str | None = None,
) -> DataFrame:
    """Run the daily pipeline from the raw inputs to the two database-ready training tables.

    Each stage writes its output, and the next reads only this run's output; any failure aborts the job. The two
    tables replace the previous run's only after both are written. They are then refreshed in the database at
    ``jdbc_url`` and in Spark's ``catalog_schema``, if provided. Returns their union, tagged by ``table_name``.
    """
    # Fail fast on a missing input, before any output is overwritten.
    for name in DAILY_INPUTS:
        detect_table_format(spark, data_dir, name)
    outputs = OutputWriter(spark, out_dir)

    panels, network, mobility, population = run_concurrently(
        spark,
        lambda: panel.publish_panel(spark, data_dir, outputs, settings),
        lambda: travel.read_roads(spark, data_dir, outputs),
        lambda: context.mobility_clean(spark, data_dir, outputs.folder),
        lambda: context.population_merge(spark, data_dir, outputs.folder),
    )
    training_panel = panels["training_window"]
    proximity_df = travel.publish_proximity(
        network,
        _select_active_zone_days(training_panel),
        outputs,
        settings.exclude_self,
    )
    # Force sort-merge joins: these tables grow with the zone count, but their files are so small that Spark would broadcast them.
    context_tables = (
        source.hint("merge") for source in (proximity_df, mobility, population)
    )
    table = _publish_training(
        features.join_context(training_panel, *context_tables), outputs
    )
    stored = outputs.tables(
        {
            RAW_TABLE: lambda: sheets.prepare_for_database(table),
            FINAL_TABLE: lambda: sheets.prepare_for_database(
                _publish_final(table, outputs)
            ),
        }
    )

    if jdbc_url:
        database.refresh_jdbc_tables(stored, jdbc_url)
    if catalog_schema:
        for name, rows in stored.items():
            database.refresh_catalog_table(rows, catalog_schema, name)
    return union_with_tag("table_name", stored)
