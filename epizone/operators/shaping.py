"""Schema and layout transformations that leave a table's values unchanged."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, inline, lit, struct, when

from epizone.errors import DataQualityError, MissingInputError
from epizone.functions.names import column_named

# Planning time and generated code size grow with the column count, so wider tables are written in groups of this size.
COLUMNS_PER_GROUP = 500

# Either metric names that are also the column names, or a mapping from metric to column name.
Metrics = Sequence[str] | Mapping[str, str]


def collect_metric_names(df: DataFrame) -> list[str]:
    """Collect the sorted distinct values of ``metric``, for use as pivot columns."""
    return sorted(row.metric for row in df.select("metric").distinct().collect())


def column_names(metrics: Iterable[str], keys: Sequence[str]) -> dict[str, str]:
    """Map each metric from the input files to a valid column name, keeping its own name where possible.

    Column names are case-insensitive, so one that collides with a key or an earlier metric gets a numeric suffix.
    """
    names = {}
    used_names = {key.lower() for key in keys}
    for metric in metrics:
        base_name = metric.replace("`", "'") or "unnamed"
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        names[metric] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(names[metric].lower())
    return names


def build_column_groups(
    found: Iterable[str], keys: Sequence[str], expected: Sequence[str] = ()
) -> list[dict[str, str]]:
    """Split the metric-to-column mapping into groups, each sorted by metric. The first holds all ``expected`` metrics."""
    metric_columns = list(
        column_names([*expected, *sorted(set(found) - set(expected))], keys).items()
    )
    group_size = max(COLUMNS_PER_GROUP, len(expected))
    return [
        dict(sorted(metric_columns[start : start + group_size]))
        for start in range(0, max(len(metric_columns), 1), group_size)
    ]


def _to_metric_mapping(metrics: Metrics) -> Mapping[str, str]:
    return (
        metrics
        if isinstance(metrics, Mapping)
        else {metric: metric for metric in metrics}
    )


def pivot_metrics(df: DataFrame, keys: Sequence[str], metrics: Metrics) -> DataFrame:
    """Pivot rows of ``metric`` and ``value`` into one row per key, with a column per listed metric.

    This is a full outer join of one table per metric, done as a single aggregation. Null keys match each
    other, duplicates resolve to the maximum value, and a key keeps its row even if all its metrics are null.
    """
    if not metrics:
        return df.select(*keys).distinct()
    aggregations = (
        F.max(when(col("metric") == metric, col("value"))).alias(name)
        for metric, name in _to_metric_mapping(metrics).items()
    )
    return df.groupBy(*keys).agg(*aggregations)


def unpivot_metrics(
    table: DataFrame, keys: Sequence[str], metrics: Metrics, kind: str = "double"
) -> DataFrame:
    """Unpivot metric columns of data type ``kind`` into rows of the keys, ``metric`` and ``value``, dropping nulls."""
    metric_structs = (
        struct(lit(metric).alias("metric"), column_named(name).alias("value"))
        for metric, name in _to_metric_mapping(metrics).items()
    )
    long_df = table.select(
        *keys,
        inline(
            array(*metric_structs).cast(f"array<struct<metric:string,value:{kind}>>")
        ),
    )
    return long_df.filter(col("value").isNotNull())


def aggregate_summary_rows(
    table: DataFrame, rows: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute several rows of aggregates in one pass. Every row is returned, even for an empty table."""
    row_structs = (
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return table.agg(array(*row_structs).alias("rows")).select(inline("rows"))


def union_with_tag(tag_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, prepending each table's name as ``tag_col``. Missing columns are null."""
    tagged_dfs = (
        df.select(lit(name).alias(tag_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def rename_columns(table: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    """Rename every column with ``rename_fn``. Raise ``DataQualityError`` if this produces duplicate names."""
    names = [rename_fn(name) for name in table.columns]
    if duplicates := sorted(
        name for name, occurrences in Counter(names).items() if occurrences > 1
    ):
        raise DataQualityError(
            f"Several columns would be named {', '.join(duplicates)}"
        )
    return table.toDF(*names)


def require_columns(table: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingInputError`` if a column is missing. ``DataFrame.drop`` would silently ignore it."""
    if missing := [name for name in names if name not in table.columns]:
        raise MissingInputError(f"The table lacks the columns {', '.join(missing)}")


def move_keys_first(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move the key columns to the front."""
    return table.select(
        *keys, *(column_named(name) for name in table.columns if name not in keys)
    )


def select_or_null(
    table: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Select exactly the keys and the metrics, adding a null column for each missing metric."""
    null_columns = {
        name: lit(None).cast("double") for name in metrics if name not in table.columns
    }
    return table.withColumns(null_columns).select(*keys, *metrics)


def join_array_columns(table: DataFrame, separator: str = "|") -> DataFrame:
    """Convert every string array column to a delimited string, for consumers that require a flat schema."""
    array_columns = [name for name, dtype in table.dtypes if dtype == "array<string>"]
    return table.withColumns(
        {name: array_join(name, separator) for name in array_columns}
    )
