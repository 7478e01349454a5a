"""Parsing and cleaning of manually entered French sheet files, each with its own headers and extra columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    format_string,
    get,
    lit,
    map_filter,
    map_from_arrays,
    nullif,
    posexplode,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from epizone.functions import cells
from epizone.functions.names import (
    clean_zone_name,
    fold,
    normalize_text_array,
    translate_header,
    translate,
)
from epizone.operators import csv_files
from epizone.operators.sheets import MISSING_NUMBER_CODES, STATUS_WORDS
from epizone.sources.drop_folders import FILE_KEY

COUNTS = ("confirmed_cases", "suspected_cases", "deaths", "recovered")
# The columns expected in every sheet, mapped to the functions that parse their cells.
COMMON_COLUMNS = {
    "health_zone": clean_zone_name,
    "province": fold,
    "date": cells.as_date,
    **dict.fromkeys(COUNTS, cells.as_number),
}


def resolve_column_names(parsed_df: DataFrame) -> DataFrame:
    """Return each header cell with its translation (``meaning``), a ``collides`` flag and a ``name`` unique in its file.

    If several columns in a file share a translation, the first is named after it. The others, and those without a
    header, are suffixed with a double underscore and their column number. No translation contains a double underscore.
    """
    headers = csv_files.shapes(parsed_df).select(
        *FILE_KEY, posexplode("first_record").alias("position", "raw_name")
    )
    header_window = Window.partitionBy(*FILE_KEY, "meaning")
    is_first = (col("meaning") != "") & (
        col("col_no") == F.min("col_no").over(header_window)
    )
    name = when(is_first, col("meaning")).otherwise(
        _indexed_column_name(nullif("meaning", lit("")), col("col_no"))
    )
    return (
        headers.select(*FILE_KEY, (col("position") + 1).alias("col_no"), "raw_name")
        .withColumn("meaning", translate_header(col("raw_name")))
        .withColumns({"name": name, "collides": count("*").over(header_window) > 1})
    )


def _indexed_column_name(base_name: Column, col_no: Column) -> Column:
    return format_string("%s__%d", coalesce(base_name, lit("column")), col_no)


def extract_sheet_rows(parsed_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return each file's data rows, numbered from 1, with their raw ``cells`` and the matching column ``names``."""
    ordered_names = sort_array(collect_list(struct("col_no", "name")))["name"]
    blocks = parsed_df.join(
        columns_df.groupBy(*FILE_KEY).agg(ordered_names.alias("names")), FILE_KEY
    )
    names = transform(
        "cells",
        lambda _, index: coalesce(
            get("names", index), _indexed_column_name(lit(None), index + 1)
        ),
    )
    return csv_files.rows_below_header(blocks, "names").withColumn("names", names)


def get_cell_by_name(name: str) -> Column:
    """Return the raw cell in column ``name`` of a row from ``extract_sheet_rows``, or null if there is none."""
    return get("cells", array_position("names", name).cast("int") - 1)


def get_cells_except(
    excluded_names: list[str], values: Column | str = "cells"
) -> Column:
    """Return a map from column name to ``values`` (the raw cells by default), without nulls and ``excluded_names``."""
    return map_filter(
        map_from_arrays("names", values),
        lambda name, value: ~name.isin(excluded_names) & value.isNotNull(),
    )


def clean_rows(rows: DataFrame) -> DataFrame:
    """Clean and cast the ``COMMON_COLUMNS``, and collect all other non-empty cells in the map ``other_columns``.

    A column that contains any status word is normalised and translated throughout that sheet. Other cells are
    only trimmed. Missing-number codes are treated as null.
    """
    rows = rows.withColumn("folded", normalize_text_array(col("cells")))
    status_indices = transform(
        "folded", lambda word, index: when(word.isin(*STATUS_WORDS), index)
    )
    status_indices_by_file = (
        rows.select(*FILE_KEY, explode(array_compact(status_indices)).alias("place"))
        .groupBy(*FILE_KEY)
        .agg(collect_set("place").alias("status_places"))
    )

    def clean_cell(cell: Column, index: Column) -> Column:
        status = when(
            array_contains("status_places", index),
            translate(get("folded", index), STATUS_WORDS),
        )
        return when(
            ~upper(cells.trim(cell)).isin(*MISSING_NUMBER_CODES),
            cells.trim_to_null(status.otherwise(cell)),
        )

    return rows.join(status_indices_by_file, FILE_KEY, "left").select(
        "file_path",
        "row_no",
        *(
            clean_fn(get_cell_by_name(name)).alias(name)
            for name, clean_fn in COMMON_COLUMNS.items()
        ),
        get_cells_except(list(COMMON_COLUMNS), transform("cells", clean_cell)).alias(
            "other_columns"
        ),
        "received_at",
    )
