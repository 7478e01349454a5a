"""Extract counts and warning keywords from free-text bulletins."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    regexp_extract,
    regexp_replace,
    when,
)

from epizone.functions.cells import WHITESPACE
from epizone.functions.numbers import rounded_percent

# Phrases that indicate a severe or hard-to-control outbreak.
SEVERITY_TERMS = (
    "case fatality",
    "conflict",
    "cross-border",
    "displacement",
    "healthcare worker",
    "insecurity",
    "no approved treatment",
    "no licensed vaccine",
    "nosocomial",
    "pheic",
    "public health emergency",
    "under-reporting",
)
# Neighbouring countries and border crossings.
BORDER_TERMS = ("border", "burundi", "gisenyi", "goma", "rubavu", "rwanda", "uganda")


def extract_count_before(text: Column, phrase: str) -> Column:
    """Extract the first number directly preceding the phrase, or null if there is none or it overflows 64 bits.

    Commas and whitespace are treated as thousands separators. The regex scans each run of digits and separators
    only once and never backtracks, so matching takes linear time even on long numeric tables.
    """
    separators = "," + WHITESPACE
    number_pattern = f"(?<![0-9{separators}])[{separators}]*+([0-9][0-9{separators}]*+)(?<=[{WHITESPACE}])"
    raw_count = regexp_extract(text, rf"{number_pattern}(?i:\Q{phrase}\E)", 1)
    return regexp_replace(raw_count, "[^0-9]", "").try_cast("bigint")


def fatality_ratio(deaths: Column, cases: Column) -> Column:
    """Return deaths per 100 cases, to one decimal place. A count of 0 is treated as unreported and yields null."""
    return when((deaths > 0) & (cases > 0), rounded_percent(deaths, cases))


def find_terms(lower_text: Column, terms: Iterable[str]) -> Column:
    """Return a sorted array of the terms that occur as substrings of the text. Both inputs must be lowercase."""
    return array_compact(
        array(*(when(lower_text.contains(term), term) for term in sorted(set(terms))))
    )
