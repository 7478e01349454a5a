"""Cleaning of manually entered French tables with arbitrary schemas."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, struct, upper

from epizone.functions import cells
from epizone.functions.names import (
    clean_zone_name,
    column_named,
    english_header,
    fold,
    safe_header,
    translate,
)
from epizone.operators.shaping import move_keys_first, rename_columns

# French status words mapped to English, both in the normalised form that ``fold`` produces.
STATUS_WORDS = {
    "Oui": "Yes",
    "Non": "No",
    "Vrai": "True",
    "Faux": "False",
    "Suspect": "Suspected",
    "Confirme": "Confirmed",
    "Decede": "Deceased",
}
# English headers of the columns that are always numeric.
NUMERIC_HEADERS = (
    "cases",
    "confirmed_cases",
    "count",
    "deaths",
    "density",
    "recovered",
    "suspected_cases",
    "value",
)
# Placeholders entered for missing numeric values.
MISSING_NUMBER_CODES = ("ND", "N/D", "NULL")


@dataclass(frozen=True)
class SheetLayout:
    """The English names of a sheet's string columns, grouped by semantic type. It can be reused for later sheets."""

    zone: tuple[str, ...]
    province: tuple[str, ...]
    dates: tuple[str, ...]
    numbers: tuple[str, ...]
    statuses: tuple[str, ...]


def infer_sheet_layout(
    sheet: DataFrame, numbers: Collection[str] = (), texts: Collection[str] = ()
) -> SheetLayout:
    """Infer each string column's semantic type from its name, falling back to a single pass over its values.

    A column that contains any status word is a status column. One that contains a missing-number code is numeric,
    unless it is listed in ``texts``. Columns listed in ``numbers`` are numeric regardless of their values.
    """
    sheet = rename_columns(sheet, english_header)
    string_cols = [name for name, dtype in sheet.dtypes if dtype == "string"]
    zone_cols = tuple(name for name in string_cols if "zone" in name)
    province_cols = tuple(
        name for name in string_cols if "province" in name and name not in zone_cols
    )
    date_cols = tuple(name for name in string_cols if name == "date")
    known_numeric_cols = tuple(
        name for name in string_cols if name in NUMERIC_HEADERS or name in numbers
    )
    remaining_cols = [
        name
        for name in string_cols
        if name not in (*zone_cols, *province_cols, *date_cols, *known_numeric_cols)
    ]
    status_cols, missing_code_cols = _find_status_and_missing_code_columns(
        sheet, remaining_cols
    )
    inferred_numeric_cols = tuple(
        name
        for name in missing_code_cols
        if name not in status_cols and name not in texts
    )
    return SheetLayout(
        zone_cols[:1],
        province_cols[:1],
        date_cols,
        known_numeric_cols + inferred_numeric_cols,
        status_cols,
    )


def _find_status_and_missing_code_columns(
    sheet: DataFrame, names: list[str]
) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Return the columns that contain a status word, and those that contain a missing-number code."""
    if not names:
        return (), ()
    aggregations = (
        struct(
            bool_or(fold(column).isin(*STATUS_WORDS)).alias("status"),
            bool_or(upper(cells.trim(column)).isin(*MISSING_NUMBER_CODES)).alias(
                "code"
            ),
        )
        for column in map(column_named, names)
    )
    flags = dict(zip(names, sheet.agg(*aggregations).first()))
    return tuple(name for name in names if flags[name].status), tuple(
        name for name in names if flags[name].code
    )


def clean_sheet(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """Translate headers and statuses to English, standardise place names, and parse dates and numbers."""
    cleaners = (
        (layout.zone, clean_zone_name),
        (layout.province, fold),
        (layout.dates, cells.as_date),
        (layout.numbers, cells.as_number),
        (layout.statuses, lambda word: translate(fold(word), STATUS_WORDS)),
    )
    cleaned_cols = {
        name: clean_fn(column_named(name))
        for names, clean_fn in cleaners
        for name in names
    }
    return rename_columns(sheet, english_header).withColumns(cleaned_cols)


def prepare_for_database(df: DataFrame) -> DataFrame:
    """Sanitise the column names of a zone-by-day table, and move a cleaned ``health_zone`` and ``date`` to the front.

    Distinct zone names can collide once cleaned, so this must run after all joins.
    """
    renamed_df = df.withColumn("zone", clean_zone_name(col("zone"))).withColumnRenamed(
        "zone", "health_zone"
    )
    return move_keys_first(
        rename_columns(renamed_df, safe_header), ["health_zone", "date"]
    )
