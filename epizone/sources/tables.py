"""Schemas and readers for the input tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from epizone.errors import MissingInputError
from epizone.functions.numbers import finite_or_null
from epizone.sources import folders

SCHEMAS = {
    "sitrep_lines": "nom string, date_text string, value_text string, file_name string, received_at timestamp",
    "response_lines": "nom string, date_text string, value_text string, file_name string",
    "static_lines": "nom string, value_text string, file_name string",
    "travel_matrix": "matrix_id bigint, row_index int, nom string, travel_minutes array<double>",
    "route_times": "origin string, destination string, travel_minutes double",
    "zone_aliases": "alias_id bigint, observed_name string, canonical_nom string",
    "case_sheets": (
        "sheet_id bigint, zone_de_sante string, province string, date_rapport string, cas_confirmes string, "
        "cas_suspects string, deces string, gueris string, lits_occupes string, statut string, "
        "alerte_validee string, remarque string"
    ),
    "zone_status": (
        "zone_name string, province string, on_border boolean, warning_score double, next7d_prob double, "
        "cumulative_cases bigint, new_cases_last7 bigint, days_since_first_case int, travel_time_min double, "
        "population_density double, updated date"
    ),
    "lookup_requests": "request_id bigint, requested_at timestamp, zone_name string",
    "map_files": "file_name string, geojson string",
    "bulletins": "file_name string, body string",
    "landing_files": "file_path string, payload binary",
    "landing_updates": "file_path string, received_at timestamp, payload binary",
}
# Tables with one row per CSV line, which can also be read directly from the raw CSV files.
LINE_TABLES = ("sitrep_lines", "response_lines", "static_lines")


def detect_table_format(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Detect the table's file format from its extension: ``parquet`` or, for ``LINE_TABLES`` only, ``csv``."""
    for file_format in (
        ("parquet", "csv") if table_name in LINE_TABLES else ("parquet",)
    ):
        if folders.exists(spark, f"{data_dir}/{table_name}.{file_format}"):
            return file_format
    raise MissingInputError(f"The input table {table_name} is not in {data_dir}")


def scan_table_files(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table_name: str,
    file_format: str,
) -> DataFrame:
    """Read the files at ``path`` with the named table's schema. NaN and infinite doubles are read as null."""
    if file_format == "csv" and table_name in LINE_TABLES:
        return _read_csv_lines(
            reader, path, StructType.fromDDL(SCHEMAS[table_name]).names
        )
    if file_format != "parquet":
        raise ValueError(
            f"The table {table_name} cannot be read from {file_format} files"
        )
    df = reader.schema(SCHEMAS[table_name]).parquet(path)
    return df.withColumns(
        {
            column: finite_or_null(col(column))
            for column, dtype in df.dtypes
            if dtype == "double"
        }
    )


def _read_csv_lines(
    reader: DataFrameReader | DataStreamReader, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the leading fields of each line of all CSV files under ``path``, with the file mtime as ``received_at``.

    Multiline parsing is off, so Spark can split a file of any size across tasks.
    """
    # The file name is percent-encoded. Escape plus signs first, since url_decode would turn them into spaces.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    metadata_columns = {
        "file_name": file_name,
        "received_at": col("_metadata.file_modification_time"),
    }
    csv_schema = ", ".join(
        f"{column} string" for column in columns if column not in metadata_columns
    )
    lines_df = (
        reader.schema(csv_schema)
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv", escape='"')
        .csv(path)
    )
    return lines_df.withColumns(metadata_columns).select(*columns)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<table_name>.parquet``, or the raw CSV folder ``<table_name>.csv``."""
    file_format = detect_table_format(spark, data_dir, table_name)
    path = f"{data_dir}/{table_name}.{file_format}"
    session = (
        folders.get_session_for_paths(spark, path)
        if table_name in LINE_TABLES
        else spark
    )
    return scan_table_files(session.read, path, table_name, file_format)


def read_table_or_empty(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an optional Parquet table, returning an empty DataFrame if it does not exist."""
    table_exists = folders.exists(spark, f"{data_dir}/{table_name}.parquet")
    return (
        read_table(spark, data_dir, table_name)
        if table_exists
        else create_small_table(spark, [], SCHEMAS[table_name])
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of parameters or column names. Uses Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
