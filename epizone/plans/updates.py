"""Incremental jobs that load a new batch into existing tables without a full rebuild.

Lines received before the ``cutover`` seed the target table on the first run; the rest form the incoming batch.
Both jobs can safely be interrupted at any point and rerun with the same ``out_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from epizone.columns import REPORT_KEY
from epizone.operators import reports, updates
from epizone.plans.inputs import read_keyed_lines
from epizone.settings import DEFAULT_SETTINGS, Settings
from epizone.sources.growing_tables import AppendTable, UpsertTable
from epizone.sources.outputs import OutputWriter

PROCESSED_SCHEMA = "zone string, date date, metric string, value double, is_new boolean"


def _split_history_and_incoming(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    lines_df = read_keyed_lines(spark, data_dir)
    is_history = col("received_at") < settings.cutover
    return lines_df.filter(is_history), lines_df.filter(~is_history)


def incremental_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append the deduplicated incoming rows dated after the last processed date.

    Late-arriving and revised rows are skipped; use ``report_upsert`` to include them.
    """

    def normalize_lines(lines_df: DataFrame, is_new: bool) -> DataFrame:
        return lines_df.select(
            lower("zone").alias("zone"),
            "date",
            "metric",
            "value",
            lit(is_new).alias("is_new"),
        )

    history_df, incoming_df = _split_history_and_incoming(spark, data_dir, settings)
    target = AppendTable(
        spark, OutputWriter(spark, out_dir).path("processed"), PROCESSED_SCHEMA
    )
    if not target.exists():
        target.append(normalize_lines(history_df, is_new=False).distinct())
    target.append(
        updates.filter_after_last_stored_date(
            target.read(), normalize_lines(incoming_df, is_new=True)
        )
    )
    return target.read()


def report_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert the incoming batch, including late-arriving rows, into the reports table and return the change log."""
    history_df, incoming_df = _split_history_and_incoming(spark, data_dir, settings)
    outputs = OutputWriter(spark, out_dir)
    target = UpsertTable(
        spark, outputs.path("reports"), reports.REPORT_SCHEMA, REPORT_KEY
    )
    if not target.exists():
        target.append(reports.deduplicate_reports(history_df))
    changes_df = outputs.table(
        "report_changes",
        updates.compare_reports(
            target.versions(), reports.deduplicate_reports(incoming_df)
        ),
    )
    target.append(changes_df.filter("supersedes"))
    return changes_df.select(*REPORT_KEY, "value", "old_value", "change_kind")
