"""Jobs that validate and load the files in the drop folders.

Each job reads the ``<data_dir>/landing`` directory tree, falling back to the packed ``landing_files`` table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, octet_length, sha2, to_json

from epizone.columns import ZONE_DATE_KEY
from epizone.concurrency import run_concurrently
from epizone.errors import MissingInputError
from epizone.functions.file_names import stem
from epizone.functions.payloads import decode_text
from epizone.operators import csv_files, sheet_files
from epizone.operators.briefings import BULLETIN_SUFFIX
from epizone.operators.shaping import build_column_groups, collect_metric_names
from epizone.plans.inputs import read_snapshot
from epizone.plans.wide_tables import publish_wide_table
from epizone.sources.drop_folders import (
    list_delivered_files,
    list_landing_files,
    read_landing_files,
)
from epizone.sources.folders import materialise
from epizone.sources.outputs import OutputWriter
from epizone.sources.tables import read_table


def _parse_landing_files(
    spark: SparkSession, data_dir: str, patterns: Sequence[str], but: Sequence[str] = ()
) -> DataFrame:
    files = list_landing_files(spark, data_dir, patterns, stored=False)
    return csv_files.parse_files(
        files.filter(~csv_files.is_one_of(*but)) if but else files
    )


def _require_valid_files(parsed: DataFrame, file_type: str) -> DataFrame:
    valid_files = parsed.filter(col("status") == csv_files.OK)
    if valid_files.isEmpty():
        raise MissingInputError(f"No usable {file_type} file was delivered")
    return valid_files


def _filter_valid_files(
    parsed: DataFrame, file_type: str, writer: OutputWriter
) -> DataFrame:
    """Return the valid files and report the skipped ones with a reason. Raise if no file is valid."""
    writer.findings(f"skipped_{file_type}_files", csv_files.unusable_files(parsed))
    return _require_valid_files(parsed, file_type)


def landing_sitrep_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the situation report files from all folders and write a wide table with one column per metric found."""
    writer = OutputWriter(spark, out_dir)
    parsed = _parse_landing_files(spark, data_dir, [csv_files.REPORT_FILES])

    def load_reports() -> DataFrame:
        values = materialise(
            csv_files.report_values(_require_valid_files(parsed, "sitrep"))
        )
        publish_wide_table(
            writer,
            "landed_sitreps",
            values,
            ZONE_DATE_KEY,
            build_column_groups(collect_metric_names(values), ZONE_DATE_KEY),
        )
        return values

    return run_concurrently(
        spark,
        load_reports,
        lambda: writer.findings(
            "skipped_sitrep_files", csv_files.unusable_files(parsed)
        ),
    )[0]


def landing_response_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the response indicator files, handling French headers, day-first dates and quoted text."""
    parsed = _parse_landing_files(spark, data_dir, [csv_files.RESPONSE_FILES])
    records = csv_files.response_records(
        _filter_valid_files(parsed, "response", OutputWriter(spark, out_dir))
    )
    return records.drop("received_at").withColumnRenamed("metric", "indicator")


def landing_static_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the two-column mobility and population count files."""
    patterns = [csv_files.HEAD_COUNT_FILES, csv_files.MOBILITY_FILES]
    parsed = _parse_landing_files(
        spark, data_dir, patterns, but=[csv_files.LABELLED_MATRIX_FILES]
    )
    return csv_files.undated_values(
        _filter_valid_files(parsed, "static", OutputWriter(spark, out_dir))
    )


def landing_density_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the population density files, which have two or three columns and bracketed cells."""
    return csv_files.densities(
        _parse_landing_files(spark, data_dir, [csv_files.DENSITY_FILES])
    )


def landing_matrix_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot matrix files of any width into origin-destination rows, and report misaligned road files."""
    parsed = _parse_landing_files(
        spark, data_dir, [csv_files.ROAD_FILES, csv_files.LABELLED_MATRIX_FILES]
    )
    misaligned = OutputWriter(spark, out_dir).findings(
        "misaligned_road_files", csv_files.misaligned_road_files(parsed)
    )
    return csv_files.matrix_cells(parsed, misaligned)


def landing_bulletin_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load whole text files as bulletins, dropping invalid UTF-8 bytes."""
    return (
        read_landing_files(spark, data_dir, [f"*{BULLETIN_SUFFIX}"])
        .select(
            "file_path",
            stem(col("file_path")).alias("source"),
            decode_text(col("payload")).alias("body"),
        )
        .withColumn("n_chars", length("body").cast("bigint"))
    )


def landing_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Verify that every file listed in ``landing_files`` was received, and record its size and checksum.

    If ``strict``, raise on a missing file.
    """
    expected_files = read_table(spark, data_dir, "landing_files").select("file_path")
    received_files = read_landing_files(spark, data_dir).select(
        "file_path",
        lit(True).alias("present"),
        octet_length("payload").cast("bigint").alias("size_bytes"),
        sha2("payload", 256).alias("sha256"),
    )
    manifest = expected_files.join(received_files, "file_path", "left").fillna(
        {"present": False}
    )
    return OutputWriter(spark, out_dir).check(
        "landing_manifest", manifest, ~col("present"), strict
    )


def landing_shape_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Find the metric files that cannot be loaded because they have too few or too many columns.

    If ``strict``, raise when a file has multiple value columns or when no file is valid.
    """
    patterns = [
        csv_files.REPORT_FILES,
        csv_files.RESPONSE_FILES,
        csv_files.MOBILITY_FILES,
        csv_files.POPULATION_FILES,
    ]
    parsed = _parse_landing_files(
        spark, data_dir, patterns, but=[csv_files.LABELLED_MATRIX_FILES]
    )
    shapes = csv_files.shapes(parsed).select(
        "file_path", "n_records", "max_cells", "has_header", "status"
    )
    is_ambiguous = col("status") == csv_files.SEVERAL_VALUE_COLUMNS
    checked = OutputWriter(spark, out_dir).check(
        "landing_shape_check", shapes, is_ambiguous, strict
    )
    if strict:
        _require_valid_files(checked, "metric")
    return checked


def landing_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the headers of incoming French sheets to English, database-safe names, and flag collisions."""
    return csv_files.header_names(
        _parse_landing_files(spark, data_dir, [csv_files.SHEET_FILES])
    )


def landing_sheet_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load and clean the French case sheets from the initial and all later deliveries, using each file's headers.

    Columns outside the common schema are preserved in ``other_columns``, which is a map in the written table and
    JSON in the returned one. If two headers resolve to the same common column, the first is used and both are
    reported. If ``strict``, such a collision raises an error.
    """
    writer = OutputWriter(spark, out_dir)
    parsed = csv_files.parse_files(
        list_delivered_files(spark, data_dir, [csv_files.SHEET_FILES])
    )
    column_mapping = materialise(sheet_files.resolve_column_names(parsed))
    collisions = column_mapping.filter(
        col("collides") & col("meaning").isin(*sheet_files.COMMON_COLUMNS)
    )
    writer.findings("ambiguous_sheet_headers", collisions, strict)
    cleaned = writer.table(
        "landed_sheets",
        sheet_files.clean_rows(sheet_files.extract_sheet_rows(parsed, column_mapping)),
    )
    return cleaned.withColumn("other_columns", to_json("other_columns"))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each mobility file: dimensions, zone coverage, whether it is square and missing cell count."""
    return csv_files.file_coverage(
        _parse_landing_files(spark, data_dir, [csv_files.MOBILITY_FILES]),
        read_snapshot(spark, data_dir),
    )
