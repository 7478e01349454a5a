"""Column expressions for parsing and matching file names."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    substr,
    substring,
    substring_index,
    when,
)

# Fallback for report files whose name does not include a metric.
DEFAULT_METRIC = "value"

_DEFAULT_PREFIX = "sitrep__"
_DEFAULT_SUFFIX = ".csv"
# Matches text up to a double underscore or the last dot.
_SEGMENT_PATTERN = r"[^_.]*+(?:(?:_(?!_)|\.(?=[^.]*+\.))[^_.]*+)*+"


def base_name(path: Column) -> Column:
    """Return the file name without its directory."""
    return substring_index(path, "/", -1)


def stem(path: Column) -> Column:
    """Return the file name without its directory and last extension."""
    return regexp_replace(base_name(path), r"\.[^.]*+\z", "")


def named_metric(path: Column) -> Column:
    """Extract the metric, the second segment of a stem such as ``sitrep__hospitalised__daily``, or null if absent."""
    with_separator = regexp_extract(
        path, rf"\A(?:[^/]*+/)*+{_SEGMENT_PATTERN}(__{_SEGMENT_PATTERN})", 1
    )
    # This runs on every report row, so standard names are sliced by position, which is much faster than the regex.
    is_standard_name = (
        path.startswith(_DEFAULT_PREFIX)
        & path.endswith(_DEFAULT_SUFFIX)
        & ~path.contains("/")
    )
    n_bytes = octet_length(path) - len(_DEFAULT_PREFIX + _DEFAULT_SUFFIX)
    without_affixes = substring(
        path.cast("binary"), len(_DEFAULT_PREFIX) + 1, n_bytes
    ).cast("string")
    fast_path = when(is_standard_name, substring_index(without_affixes, "__", 1))
    return fast_path.when(with_separator != "", substr(with_separator, lit(3)))


def path_contains_any(path: Column, substrings: Iterable[str]) -> Column:
    """Check whether the path contains any of the substrings.

    Unlike the exact file name checks, this coarse predicate is pushed down to the Parquet scan.
    """
    return reduce(or_, map(path.contains, substrings), lit(False))


def matches_any_glob(path: Column, patterns: Sequence[str]) -> Column:
    """Check whether the file name matches any of the glob patterns. Only the ``*`` wildcard is supported."""
    alternatives = "|".join(
        ".*".join(rf"\Q{literal}\E" for literal in pattern.split("*"))
        for pattern in patterns
    )
    return base_name(path).rlike(rf"(?s)\A(?:{alternatives})\z")
