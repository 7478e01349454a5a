"""Ingest raw CSV and text files from the drop folders into the input tables, and run the daily build on them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, struct, when, xxhash64

from epizone.concurrency import run_concurrently
from epizone.functions.file_names import base_name, stem
from epizone.functions.payloads import decode_text
from epizone.operators import csv_files, file_tables
from epizone.operators.briefings import BULLETIN_SUFFIX
from epizone.operators.shaping import union_with_tag
from epizone.plans.training import daily_build
from epizone.settings import DEFAULT_SETTINGS, Settings
from epizone.sources.drop_folders import (
    FILE_KEY,
    list_delivered_files,
    read_whole_files,
)
from epizone.sources.outputs import OutputWriter
from epizone.sources.tables import read_table_or_empty

TABLES_FOLDER = "tables"
MAP_SUFFIX = ".geojson"


def _read_text_files(files: DataFrame, suffix: str, column: str) -> DataFrame:
    """Read the files ending in ``suffix`` as rows of ``file_name``, decoded text in ``column`` and ``file_path``.

    When several files share a name, the most recently received one keeps it. The others get a hash of their path
    and arrival time appended to the stem, separated by a space so that they sort just before the latest file.
    """
    files = files.filter(csv_files.is_one_of(f"*{suffix}"))
    name = base_name(col("file_path"))
    arrival_order = struct("received_at", "file_path")
    latest_files = (
        files.groupBy(name)
        .agg(F.max(arrival_order).alias("last"))
        .select("last.*", lit(True).alias("is_newest"))
    )
    hashed_name = format_string(
        f"%s (%016x){suffix}", stem(col("file_path")), xxhash64(*FILE_KEY)
    )
    contents = read_whole_files(files).join(latest_files, FILE_KEY, "left")
    file_name = when(col("is_newest"), name).otherwise(hashed_name)
    return contents.select(
        file_name.alias("file_name"),
        decode_text(col("payload")).alias(column),
        "file_path",
    )


def landing_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the initial and all later deliveries into input tables in ``<out_dir>/tables`` for downstream jobs.

    A later file overrides the keys it contains, even with lower values. Any ``zone_aliases`` table in ``data_dir``
    is ordered before the alias files. Every skipped file is reported. Returns each table's row count.
    """
    files = list_delivered_files(spark, data_dir)
    is_csv = file_tables.is_static_file() | csv_files.is_one_of(
        csv_files.REPORT_FILES,
        csv_files.RESPONSE_FILES,
        csv_files.ROAD_FILES,
        csv_files.LABELLED_ROAD_FILES,
        csv_files.ALIAS_FILES,
        csv_files.SHEET_FILES,
    )
    parsed = csv_files.parse_files(files.filter(is_csv))
    aliases = read_table_or_empty(spark, data_dir, "zone_aliases")
    builders = {
        "sitrep_lines": partial(file_tables.sitrep_lines, parsed),
        "response_lines": partial(file_tables.response_lines, parsed),
        "static_lines": partial(file_tables.static_lines, parsed),
        "travel_matrix": partial(file_tables.travel_matrix, parsed),
        "route_times": partial(file_tables.route_times, parsed),
        "zone_aliases": partial(file_tables.zone_aliases, parsed, aliases),
        "case_sheets": partial(file_tables.case_sheets, parsed),
        "bulletins": partial(_read_text_files, files, BULLETIN_SUFFIX, "body"),
        "map_files": partial(_read_text_files, files, MAP_SUFFIX, "geojson"),
    }
    writer = OutputWriter(spark, out_dir)

    def load_table(name: str) -> DataFrame:
        return writer.table(f"{TABLES_FOLDER}/{name}.parquet", builders[name]()).agg(
            count("*").alias("n_rows")
        )

    is_supported = is_csv | csv_files.is_one_of(f"*{BULLETIN_SUFFIX}", f"*{MAP_SUFFIX}")
    report_skipped = partial(
        writer.findings,
        "skipped_files",
        file_tables.files_not_loaded(files, is_supported, parsed),
    )
    _, *row_counts = run_concurrently(
        spark, report_skipped, *(partial(load_table, name) for name in builders)
    )
    return union_with_tag("table_name", dict(zip(builders, row_counts)))


def daily_build_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    jdbc_url: str | None = None,
    catalog_schema: str | None = None,
) -> DataFrame:
    """Ingest the raw files from the initial and all later deliveries, then run the daily build."""
    writer = OutputWriter(spark, out_dir)
    landing_ingest(spark, data_dir, writer.folder)
    return daily_build(
        spark,
        writer.path(TABLES_FOLDER),
        writer.folder,
        settings,
        jdbc_url,
        catalog_schema,
    )
