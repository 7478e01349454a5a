"""Helpers for running vectorised text processing inside Spark tasks, in size-limited chunks."""

import pickle
import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    row_number,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from epizone.llm.arrays import from_binary, lengths_to_offsets, to_binary
from epizone.session import get_shuffle_partitions
from epizone.sources.folders import materialise

# Intermediate arrays use roughly 50 times as much memory as the input text.
CHUNK_BYTES = 2 << 20
# A reduce task sums at most FAN_IN segments of SEGMENT_LENGTH values at once.
SEGMENT_LENGTH = 1 << 15
FAN_IN = 256
# Each task emits a full array, so use only as many tasks as are needed to keep the cluster busy.
TASKS_PER_CORE = 4

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _PickleByValue:
    """Serialises an object and its code with cloudpickle, like a UDF, so executors do not need the package."""

    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and reuses it and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Set a byte limit on Arrow batches unless one is already configured. By default Spark limits only row count."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)


def text_or_empty(text_col: str) -> Column:
    """Normalise a text column for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def iter_text_chunks(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts. Each is at most ``n_bytes``, not counting its last text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(byte_offsets // n_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end]


def apply_text_udf(
    spark: SparkSession, text_col: str, schema: str, compute: Callable[[pa.Array], dict]
) -> Column:
    """Build a struct column with an Arrow UDF. ``compute`` maps a chunk of texts to per-text values by field name."""
    limit_arrow_batch_bytes(spark)
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in map(compute, iter_text_chunks(batch)):
                columns = [
                    _as_array(values[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    return arrow_udf(compute_batches, struct_type)(text_or_empty(text_col))


def _as_array(values: Any, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Flatten an expensive struct expression into top-level columns, replacing existing columns of the same names.

    Passing the struct through ``explode`` prevents Catalyst from re-evaluating it for a downstream filter.
    """
    temp_col = f"_{uuid.uuid4().hex}"
    exploded_df = rows.select("*", explode(array(struct)).alias(temp_col))
    fields = exploded_df.schema[temp_col].dataType.names
    return exploded_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def tree_aggregate_arrays(
    rows: DataFrame,
    shape: tuple[int, ...],
    kind: type,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    max_tasks: int = sys.maxsize,
) -> np.ndarray:
    """Accumulate each partition's batches in place into a zero-initialised array, and return the sum of the arrays.

    The arrays are split into segments and tree-reduced on the executors. Only the total is collected to the driver.
    """
    spark = rows.sparkSession
    limit_arrow_batch_bytes(spark)
    size = int(np.prod(shape))
    offsets = np.append(np.arange(0, size, SEGMENT_LENGTH), size)
    schema = "segment long, source long, numbers binary"

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            accumulate(total, batch)
        if total.any():
            segments = np.arange(len(offsets) - 1)
            partition_ids = np.full_like(segments, TaskContext.get().partitionId())
            values = to_binary(total.ravel(), offsets).cast(pa.binary())
            yield pa.record_batch(
                {"segment": segments, "source": partition_ids, "numbers": values}
            )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        values, _ = from_binary(partial_sums["numbers"].combine_chunks(), kind)
        total = values.reshape(len(partial_sums), -1).sum(axis=0, dtype=kind)
        return partial_sums[:1].set_column(2, "numbers", pa.array([total.tobytes()]))

    target_parallelism = max(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark),
    )
    n_sources = min(target_parallelism, max_tasks)
    total = np.zeros(size, kind)
    with _eager_shuffle_cleanup(spark):
        partial_sums_df = rows.coalesce(n_sources).mapInArrow(
            aggregate_partition, schema
        )
        while n_sources > 1:
            n_sources = -(-n_sources // FAN_IN)
            rekeyed_df = partial_sums_df.withColumn("source", col("source") % n_sources)
            partial_sums_df = rekeyed_df.groupBy("segment", "source").applyInArrow(
                merge_partial_sums, schema
            )
        for segment, _, values in partial_sums_df.collect():
            total[offsets[segment] : offsets[segment + 1]] += np.frombuffer(
                values, kind
            )
    return total.reshape(shape)


def apply_per_tile(
    rows: DataFrame,
    keys: list[str],
    compute: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each tile (a group of bounded size).

    Tiles are small but CPU-intensive, so they are explicitly repartitioned across all shuffle partitions.
    """
    repartitioned_df = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys
    )
    return repartitioned_df.groupBy(*keys).applyInArrow(
        lambda tile: compute(tile), schema
    )


def deduplicate_by_id(rows: DataFrame, id_col: str, order_by: Column) -> DataFrame:
    """Keep the first row per ID, sorted by ``order_by``. Each task deduplicates locally before the shuffle."""
    row_number_col = f"_{uuid.uuid4().hex}"
    ranked_df = rows.withColumn(
        row_number_col, row_number().over(Window.partitionBy(id_col).orderBy(order_by))
    )
    return ranked_df.where(col(row_number_col) == 1).drop(row_number_col)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make queries planned in this context delete their shuffle files on completion, not at garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint_to_storage(table: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage so it survives executor loss, and delete its upstream shuffle files."""
    with _eager_shuffle_cleanup(table.sparkSession):
        return materialise(table)
