"""Size-limited stratified sampling of labelled texts for classifier training."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    octet_length,
    row_number,
    xxhash64,
)

from epizone.sources.tables import create_small_table

# Maximum fraction of the sample's byte budget that a single text may use.
MAX_TEXT_SHARE = 1 / 64


def stratified_sample(
    df: DataFrame, key: str, max_rows: int, max_bytes: int | None = None
) -> DataFrame:
    """Sample distinct pairs of ``key`` and a string ``label``, splitting the row and byte limits evenly across labels.

    Rows are selected by a hash of the key, so the sample is independent of row order and partitioning, and duplicate
    keys count only once.
    """
    hashed_df = df.select(
        key, "label", (xxhash64(key) / 2.0**64 + 0.5).alias("draw")
    ).filter(col("label").isNotNull())
    label_counts = hashed_df.groupBy("label").agg(
        approx_count_distinct("draw").alias("n_keys")
    )
    label_counts = (
        label_counts.orderBy(desc("n_keys"), "label").limit(max_rows).collect()
    )
    quota = max_rows // max(len(label_counts), 1)
    # Prefilter each label to slightly more than its quota, which bounds the size of the window partitions below.
    rates = [(label, (1.25 * quota + 20) / n_keys) for label, n_keys in label_counts]
    rates = create_small_table(df.sparkSession, rates, "label string, rate double")
    candidates_df = (
        hashed_df.join(broadcast(rates), "label")
        .filter(col("draw") <= col("rate"))
        .distinct()
    )
    label_window = Window.partitionBy("label").orderBy("draw", key)
    within_limits = row_number().over(label_window) <= quota
    if max_bytes is not None:
        within_limits &= (
            F.sum(octet_length(key)).over(label_window) * len(label_counts) <= max_bytes
        )
    return (
        candidates_df.withColumn("fits", within_limits)
        .filter("fits")
        .select(key, "label")
    )


def sample_texts(
    df: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, pa.Array]:
    """Collect a stratified sample of ``text`` and ``label`` in sorted order, excluding empty and oversized texts."""
    eligible_df = df.filter(
        octet_length("text").between(1, int(max_bytes * MAX_TEXT_SHARE))
    )
    sample = stratified_sample(eligible_df, "text", max_rows, max_bytes).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    return sample["text"].combine_chunks(), sample["label"].combine_chunks()
