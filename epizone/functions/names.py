"""Normalization of place names and column headers."""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    create_map,
    lit,
    lower,
    regexp_replace,
    try_element_at,
)
from pyspark.sql.types import ArrayType, StringType

from epizone.functions.cells import BOM, WHITESPACE, trim

# Maps French sheet headers to English column names.
HEADER_TRANSLATIONS = {
    "date_notification": "date",
    "date_rapport": "date",
    "jour": "date",
    "nom": "health_zone",
    "nom_zone": "health_zone",
    "nom_sante": "health_zone",
    "zone_sante": "health_zone",
    "zone_de_sante": "health_zone",
    "cas_confirmes": "confirmed_cases",
    "cas_suspects": "suspected_cases",
    "deces": "deaths",
    "gueris": "recovered",
}

_ZONE_PREFIX_PATTERN = f"(?iu)zone de sant[eé][{WHITESPACE}]*"
_UNSAFE_CHARS_PATTERN = "[^a-z0-9]+"


def _normalize_batch(texts: pa.Array) -> pa.Array:
    ascii_only = pc.replace_substring_regex(
        pc.utf8_normalize(texts, "NFKD"), "[^[:ascii:]]+", ""
    )
    return pc.ascii_title(pc.ascii_trim(ascii_only, WHITESPACE))


def fold(text: Column) -> Column:
    """Reduce text to trimmed, title-cased ASCII: ``nord-équateur`` becomes ``Nord-Equateur``.

    Spark has no Unicode decomposition, so this runs as Arrow kernels over whole batches.
    """
    return arrow_udf(_normalize_batch, StringType())(text)


def _normalize_lists(lists: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(lists.offsets, _normalize_batch(lists.values))


def normalize_text_array(texts: Column) -> Column:
    """Apply the ``fold`` normalization to each array element. A null array becomes empty."""
    return arrow_udf(_normalize_lists, ArrayType(StringType()))(texts)


def clean_zone_name(name: Column) -> Column:
    """Remove the "Zone de Santé" prefix and normalize the name with ``fold``."""
    return fold(regexp_replace(name, _ZONE_PREFIX_PATTERN, ""))


def translate(value: Column, mapping: dict[str, str]) -> Column:
    """Look up the value in a small mapping, leaving unmapped values unchanged."""
    lookup_map = create_map(*(lit(text) for entry in mapping.items() for text in entry))
    return coalesce(try_element_at(lookup_map, value), value)


def english_header(header: str) -> str:
    """Trim and lowercase a column name, and translate it to English if it is a known French header."""
    name = header.strip(WHITESPACE + BOM).lower()
    return HEADER_TRANSLATIONS.get(name, name)


def safe_header(header: str) -> str:
    """Sanitize a column name for unquoted SQL use: lowercase letters and digits, joined by single underscores."""
    return re.sub(_UNSAFE_CHARS_PATTERN, "_", header.lower()).strip("_")


def clean_header_cell(cell: Column) -> Column:
    """Apply the equivalent of ``english_header`` and then ``safe_header`` to headers stored as column values."""
    return _sanitize_name(translate(lower(trim(cell)), HEADER_TRANSLATIONS))


def _sanitize_name(name: Column) -> Column:
    return btrim(regexp_replace(name, _UNSAFE_CHARS_PATTERN, "_"), lit("_"))


def translate_header(cell: Column) -> Column:
    """Normalize a manually entered header, such as ``Décès`` or ``CAS-SUSPECTS``, and translate it to English."""
    return translate(
        _sanitize_name(lower(fold(cell))),
        HEADER_TRANSLATIONS | {"nom_province": "province"},
    )


def column_named(name: str) -> Column:
    """Reference a column by its literal name, which may come from a file and contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
