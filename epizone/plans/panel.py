"""Jobs that build the zone-by-day panel from situation report lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc, when

from epizone.columns import METRICS, ZONE_DATE_KEY
from epizone.concurrency import run_concurrently
from epizone.operators import aliases, reports, series
from epizone.operators.shaping import build_column_groups, union_with_tag
from epizone.plans.inputs import read_reports, read_snapshot
from epizone.plans.wide_tables import publish_extra_column_groups
from epizone.settings import DEFAULT_SETTINGS, Settings
from epizone.sources.outputs import OutputWriter
from epizone.sources.tables import read_table

MERGED_TABLE = "sitrep_merged"
MERGED_PARTITION_COLUMNS = ("row_kind", "report_month")
PANEL_TABLE = "sitrep_zone_level"


def _merge(spark: SparkSession, data_dir: str, outputs: OutputWriter) -> DataFrame:
    """Pivot the reports into a wide table of the standard metrics plus any others found in the file names."""
    lines = read_table(spark, data_dir, "sitrep_lines")
    skew_stats = reports.compute_key_skew_stats(
        lines, ["nom", "date_text"], list_files=True
    )
    column_groups = build_column_groups(
        reports.collect_file_metrics(skew_stats.files),
        [*ZONE_DATE_KEY, *MERGED_PARTITION_COLUMNS],
        METRICS,
    )
    # Repartition once so that the deduplication and the pivot share a single shuffle.
    deduplicated = reports.deduplicate_reports(
        reports.parse_and_deduplicate_hot_keys(lines, skew_stats).repartition(
            skew_stats.n_tasks, *ZONE_DATE_KEY
        )
    )
    publish_extra_column_groups(
        outputs, MERGED_TABLE, deduplicated, ZONE_DATE_KEY, column_groups
    )
    return reports.pivot_to_panel(deduplicated, column_groups[0], dealt=True)


def sitrep_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the single-metric report files into one wide table, with later deliveries overriding earlier ones.

    Null keys are kept: lines with no zone are grouped into one row per date, and undated lines into one row per zone.
    The written table has a column for every metric found; the returned DataFrame has only the standard metrics.
    """
    outputs = OutputWriter(spark, out_dir)
    return outputs.table(MERGED_TABLE, _merge(spark, data_dir, outputs)).select(
        *ZONE_DATE_KEY, *METRICS
    )


def publish_panel(
    spark: SparkSession, data_dir: str, outputs: OutputWriter, settings: Settings
) -> dict[str, DataFrame]:
    """Write the merged reports and their subsets with all metrics, and return the subsets with the standard metrics.

    The merged table is partitioned by row kind and month, so each subset scans only its own partitions.
    """
    kind, month = map(col, MERGED_PARTITION_COLUMNS)
    partition_exprs = (
        reports.row_kind(),
        when(col("zone").isNotNull(), trunc("date", "month")),
    )
    rows = _merge(spark, data_dir, outputs).withColumns(
        dict(zip(MERGED_PARTITION_COLUMNS, partition_exprs))
    )
    merged = outputs.table(MERGED_TABLE, rows, MERGED_PARTITION_COLUMNS)
    in_window = (
        month.between(settings.window_start.replace(day=1), settings.window_end)
        & settings.in_window()
    )
    subsets = {
        "national": (outputs.table, "sitrep_national", kind == "national"),
        "undated": (outputs.findings, "sitrep_undated", kind == "undated"),
        "zone_level": (outputs.table, PANEL_TABLE, kind == "zone_level"),
        "training_window": (
            outputs.table,
            "sitrep_training_window",
            (kind == "zone_level") & in_window,
        ),
    }
    writes = (
        partial(write, name, merged.filter(condition).drop(*MERGED_PARTITION_COLUMNS))
        for write, name, condition in subsets.values()
    )
    return {
        name: subset.select(*ZONE_DATE_KEY, *METRICS)
        for name, subset in zip(subsets, run_concurrently(spark, *writes))
    }


def sitrep_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Split the merged reports into zone-level, national (no zone) and undated rows, and extract the training window.

    Returns the union of the four written tables, tagged by ``output_name``.
    """
    return union_with_tag(
        "output_name",
        publish_panel(spark, data_dir, OutputWriter(spark, out_dir), settings),
    )


def quarantine_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct value that a zone reported without a parseable date, for manual follow-up.

    Without a date there is no way to tell whether one line revises another, so every distinct value is kept, along
    with its line count and latest ``received_at``.
    """
    parsed = reports.parse_lines(read_table(spark, data_dir, "sitrep_lines"))
    grouped = (
        reports.split_panel(parsed)
        .undated.dropna(subset=["value"])
        .groupBy("zone", "metric", "value")
    )
    return grouped.agg(
        count("*").alias("n_lines"), F.max("received_at").alias("received_at")
    )


def panel_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the full panel as CSV, ordered by zone and date, and return the data read back from the export.

    The schema is fixed for downstream consumers. Reports of other metrics are written separately in long format.
    """
    outputs = OutputWriter(spark, out_dir)
    deduplicated = read_reports(spark, data_dir)
    exported, _ = run_concurrently(
        spark,
        lambda: outputs.csv(
            "panel_csv", reports.pivot_to_panel(deduplicated).orderBy(*ZONE_DATE_KEY)
        ),
        lambda: outputs.findings(
            "panel_other_metrics", deduplicated.filter(~col("metric").isin(*METRICS))
        ),
    )
    return exported


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null cumulative counts in the panel within each zone."""
    cumulative_metrics = [
        metric for metric in METRICS if metric.startswith("cumulative_")
    ]
    return series.carry_forward(
        reports.pivot_to_panel(read_reports(spark, data_dir), cumulative_metrics),
        cumulative_metrics,
    )


def latest_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value for each zone and metric."""
    return series.get_latest_rows(
        read_reports(spark, data_dir).dropna(subset=["value"]), ["zone", "metric"]
    )


def zone_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reported zone spelling to its canonical zone, to help find series split across spellings."""
    lines = read_table(spark, data_dir, "sitrep_lines")
    zone_aliases = read_table(spark, data_dir, "zone_aliases")
    return aliases.audit_zone_spellings(
        lines, zone_aliases, read_snapshot(spark, data_dir)
    )
