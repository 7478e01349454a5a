"""Salted join for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from epizone.session import get_shuffle_partitions

HOT_KEY_THRESHOLD = 0.01
# Salts are hash-partitioned, so several per partition are needed for an even distribution.
SALTS_PER_PARTITION = 4


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "left",
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed on any key, to ``lookup_df``, which has few rows per key.

    A first pass finds the hot keys (at most 100), whose share of rows exceeds ``HOT_KEY_THRESHOLD``. It evaluates
    ``df`` an extra time, so if that is expensive, pass the underlying scan as ``count_in``.

    Rows with hot keys are salted across all partitions, and only their lookup rows are replicated. The salt is a
    hash of ``salt_columns``, so it is deterministic across task retries. Neither side is assumed to be small,
    but Spark may still broadcast one based on its measured size.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A salted join must be left or inner, not {how}")
    if df.schema[key].dataType != lookup_df.schema[key].dataType:
        raise TypeError(f"The key {key} must have the same type on both sides")
    # Count keys by hash, since hashes are fixed-size and also defined for null keys.
    key_source_df = df if count_in is None else count_in
    hot_hashes = (
        key_source_df.select(xxhash64(key).alias("hash"))
        .freqItems(["hash"], HOT_KEY_THRESHOLD)
        .first()[0]
    )
    n_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salts_per_key = when(xxhash64(key).isin(hot_hashes), n_salts).otherwise(1)
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(*salt_columns), salts_per_key).cast("int")
    )
    replicated_df = lookup_df.filter(col(key).isNotNull()).withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
