"""Publish wide tables with any number of columns, as determined by the input files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epizone.operators.shaping import pivot_metrics
from epizone.sources.outputs import OutputWriter

ColumnGroups = Sequence[Mapping[str, str]]


def publish_extra_column_groups(
    outputs: OutputWriter,
    name: str,
    long_df: DataFrame,
    keys: Sequence[str],
    groups: ColumnGroups,
) -> None:
    """Write each column group after the first as ``<name>_2`` and so on, with only the keys present in that group."""
    for group_no, columns in enumerate(groups[1:], 2):
        outputs.table(
            f"{name}_{group_no}",
            pivot_metrics(long_df.filter(col("metric").isin(*columns)), keys, columns),
        )


def publish_wide_table(
    outputs: OutputWriter,
    name: str,
    long_df: DataFrame,
    keys: Sequence[str],
    groups: ColumnGroups,
) -> DataFrame:
    """Write all column groups and return the first, which has a row for every key."""
    publish_extra_column_groups(outputs, name, long_df, keys, groups)
    return outputs.table(name, pivot_metrics(long_df, keys, groups[0]))
