"""Scalable ranking and running totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from epizone.sources.folders import materialise


def get_top_rows(df: DataFrame, order_by: Sequence[Column], n_rows: int) -> DataFrame:
    """Return the top ``n_rows`` by ``order_by``, with ``rank_no``. Each task emits only its local top rows."""
    top_df = df.orderBy(*order_by).limit(n_rows)
    return top_df.withColumn("rank_no", row_number().over(Window.orderBy(*order_by)))


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum column for each entry in ``amounts``, computed per ``partition_by`` group.

    Intended for a few large groups, where a plain window would process each group in a single task. Rows are
    range-partitioned, summed within each partition, and offset by the totals of the preceding partitions. The
    partitioned data is materialised first, since Spark samples range boundaries and they vary between evaluations.
    """
    partitioned_df = materialise(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_key = [*partition_by, "_range"]
    offset_window = (
        Window.partitionBy(*partition_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Small enough to broadcast: the row count is at most the number of partitions plus the number of groups.
    offsets = (
        partitioned_df.groupBy(*range_key)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *range_key,
            *(
                zeroifnull(F.sum(name).over(offset_window)).alias(name)
                for name in amounts
            )
        )
    )
    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col(name) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned_df.join(broadcast(offsets), range_key)
        .withColumns(totals)
        .select(*df.columns, *amounts)
    )


def with_global_rank(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a 1-based global row number as ``rank_no``. The ordering must have no ties."""
    return with_running_totals(df, order_by, {"rank_no": lit(1)})
