"""SparkSession creation and tuning for the epizone jobs."""

import math
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# These must be set before the session starts.
STARTUP_CONFIG = {
    # A training run generates more classes than the default cache size of 100, and streams reuse theirs every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streams and caches run in cloned sessions. With isolation on, each would recompile and start its own workers.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Applied only when neither the cluster nor the caller has set a value.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast based on AQE runtime statistics only. Static size estimates are far too low after an explode.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Report lines compress to about four bytes each, so even a small split holds millions of rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # The merged panel has few partitions, so tasks can write them concurrently instead of sorting wide rows.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Listing a table's directories on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

# A report row takes about 4 bytes on disk and 30 in a shuffle, but over 100 in memory during a sort.
# These sizes give each task about a million rows.
FILE_BYTES_PER_PARTITION = 4 << 20
MAX_BYTES_CONFIG = {
    "spark.sql.files.maxPartitionBytes": FILE_BYTES_PER_PARTITION,
    "spark.sql.files.openCostInBytes": 256 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is assumed to be tuned to the data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session_with_config(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Return a new session on the same cluster with the config overrides applied. The original is not modified."""
    cloned_session = spark.newSession()
    # A session attached to a running application may have its own checkpoint directory, which must be copied too.
    cloned_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    initial_config = cloned_session.conf.getAll
    for key, value in {
        **spark.conf.getAll,
        "spark.sql.artifact.isolation.enabled": "false",
        **overrides,
    }.items():
        if initial_config.get(key) != value:
            # Static configs cannot be set at runtime, but all sessions share them anyway.
            with suppress(AnalysisException):
                cloned_session.conf.set(key, value)
    return cloned_session


def get_session_for_input_size(spark: SparkSession, n_bytes: int) -> SparkSession:
    """Return a session whose partition count scales with ``n_bytes`` of highly compressed input.

    Spark sizes partitions by compressed bytes, which would give each task tens of millions of reports to sort.
    Everything downstream of the scan also runs in this session. Settings that already yield smaller partitions
    are preserved.
    """
    if n_bytes <= FILE_BYTES_PER_PARTITION:
        return spark
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_config = {
        key: min(parse_bytes(spark.conf.get(key)), limit)
        for key, limit in MAX_BYTES_CONFIG.items()
    }
    n_partitions = max(
        get_shuffle_partitions(spark), math.ceil(n_bytes / FILE_BYTES_PER_PARTITION)
    )
    return clone_session_with_config(
        spark, size_config | {"spark.sql.shuffle.partitions": n_partitions}
    )


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``config`` overrides ``STARTUP_CONFIG`` and ``DEFAULT_CONFIG``.

    The jobs produce the same results in any session; these settings only improve performance and stability.
    """
    config = dict(config or {})
    builder = SparkSession.builder.appName("epizone").config(
        map=STARTUP_CONFIG | config
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_CONFIG.items():
        if key not in config and not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    return spark
