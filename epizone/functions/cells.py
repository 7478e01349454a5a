"""Parse raw string cells into zones, dates and numbers. Unparseable values become null, never 0."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    when,
)

from epizone.functions.numbers import finite_or_null

WHITESPACE = " \t\r\n"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Characters left around values by exports that serialized a list instead of its element.
ENCLOSING_CHARS = "[]'\""
# First-column values that identify a header row.
ZONE_HEADER_NAMES = (
    "nom",
    "zone",
    "zone_sante",
    "zone_de_sante",
    "health_zone",
    "province",
)
# Placeholders that reporters use for rows with no zone.
NULL_ZONE_VALUES = ("", "NA")

_DATE_PATTERN = r"\A(?:(?!0000)\d{4}-\d\d-\d\d|\d\d/\d\d/(?!0000)\d{4})\z"
_COUNT_PATTERN = r"\A\d{1,15}+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def trim(cell: Column) -> Column:
    """Strip whitespace and byte order marks from both ends."""
    return btrim(cell, lit(WHITESPACE + BOM))


def strip_enclosing_chars(cell: Column) -> Column:
    """Strip brackets, quotes, whitespace and byte order marks from both ends."""
    return btrim(cell, lit(WHITESPACE + BOM + ENCLOSING_CHARS))


def is_zone_header(trimmed: Column) -> Column:
    """Check whether a trimmed value is a known zone column header. Never returns null."""
    return coalesce(lower(trimmed).isin(*ZONE_HEADER_NAMES), lit(False))


def is_header(first_cell: Column) -> Column:
    """Check whether a row is a header, based on its first cell. Never returns null."""
    return is_zone_header(trim(first_cell))


def zone_or_null(trimmed: Column) -> Column:
    """Return the already trimmed value, or null if it is a missing-zone placeholder."""
    return when(~trimmed.isin(*NULL_ZONE_VALUES), trimmed)


def trim_to_null(cell: Column) -> Column:
    """Trim the cell, returning null if the result is empty."""
    trimmed = trim(cell)
    return when(trimmed != "", trimmed)


def as_zone(cell: Column) -> Column:
    """Return the trimmed zone name, preserving case and accents, or null if the zone is missing."""
    return zone_or_null(trim(cell))


def as_date(cell: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``dd/MM/yyyy`` date, ignoring brackets, quotes and whitespace."""
    cleaned = regexp_replace(cell, f"[{re.escape(ENCLOSING_CHARS)}{WHITESPACE}]", "")
    # Try the raw value first: most cells are already clean and can skip the regex replacement.
    return coalesce(
        _normalize_date_string(cell), _normalize_date_string(cleaned)
    ).try_cast("date")


def _normalize_date_string(text: Column) -> Column:
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(
        text.rlike(_DATE_PATTERN), when(text.contains("/"), iso_date).otherwise(text)
    )


def as_number(cell: Column) -> Column:
    """Parse the cell as a finite double. A plain cast would also accept ``NaN``, ``inf`` and ``2d``."""
    trimmed = trim(cell)
    # Fast path: most cells are plain counts, which parse three times faster as integers.
    fast_path = when(cell.rlike(_COUNT_PATTERN), cell.try_cast("bigint").cast("double"))
    return fast_path.when(
        trimmed.rlike(_DECIMAL_PATTERN), finite_or_null(trimmed.try_cast("double"))
    )
