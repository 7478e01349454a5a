"""List and read delivered files from directory trees or packed tables, which store one file per row.

A file listing has one row per file, with ``file_path``, ``received_at``, and either ``location`` and ``size`` or
``payload``. Jobs filter the listing by file name before reading the files, either whole or in line-aligned blocks.

Spark's built-in readers silently skip empty files and names starting with . or _. These still count as delivered,
so the tasks list and read the directory tree directly.
"""

import io
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    substr,
    timestamp_micros,
    timestamp_seconds,
    when,
)

from epizone.errors import MissingInputError
from epizone.functions.file_names import matches_any_glob
from epizone.functions.payloads import decode_text, valid_text
from epizone.session import get_shuffle_partitions
from epizone.sources import folders
from epizone.sources.tables import read_table, scan_table_files

LANDING_FOLDER = "landing"
UPDATES_FOLDER = "landing_updates"
# Sidecar table, with the ``landing_updates`` schema, for files whose names cannot be stored in the directory tree.
PACKED_REMAINDER_TEMPLATE = "{tree}_rest.parquet"
# The same path can be redelivered later, and each delivery counts as a separate file.
FILE_KEY = ["file_path", "received_at"]

BLOCK_BYTES = 4 << 20
# Repartition after each of this many directory levels so that no single task has to list a large subtree.
LISTING_FANOUT_LEVELS = 2

_ENTRY_SCHEMA = pa.schema(
    {"location": pa.string(), "size": pa.int64(), "changed_ns": pa.int64()}
)


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root_uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry (identified by a null size) with its contents, passing file entries through."""
    file_system, _ = fs.FileSystem.from_uri(root_uri)
    for batch in batches:
        yield batch.filter(batch["size"].is_valid()).cast(_ENTRY_SCHEMA)
        for folder in batch["location"].filter(batch["size"].is_null()).to_pylist():
            file_infos = file_system.get_file_info(
                fs.FileSelector(folder, recursive=recursive)
            )
            entries = [
                entry
                for entry in file_infos
                if entry.is_file
                or entry.type == fs.FileType.Directory
                and not recursive
            ]
            columns = (
                [getattr(entry, field) for entry in entries]
                for field in ("path", "size", "mtime_ns")
            )
            yield pa.record_batch(list(columns), schema=_ENTRY_SCHEMA)


def _list_tree(spark: SparkSession, root: str) -> DataFrame:
    root_uri = folders.to_arrow_uri(spark, root)
    base_path = fs.FileSystem.from_uri(root_uri)[1].rstrip("/")
    null_bigint = lit(None).cast("bigint")
    entries_df = (
        spark.range(1, numPartitions=1)
        .select(lit(base_path), null_bigint, null_bigint)
        .toDF(*_ENTRY_SCHEMA.names)
    )
    schema = "location string, size bigint, changed_ns bigint"
    for _ in range(LISTING_FANOUT_LEVELS):
        entries_df = entries_df.mapInArrow(
            partial(_expand_folders, root_uri=root_uri, recursive=False), schema
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "location"
        )
    entries_df = entries_df.mapInArrow(
        partial(_expand_folders, root_uri=root_uri, recursive=True), schema
    )
    metadata_df = entries_df.select(
        substr("location", lit(len(base_path) + 2)).alias("file_path"),
        timestamp_micros(expr("changed_ns div 1000")).alias("received_at"),
        "size",
    )
    return build_located_file_listing(metadata_df, root)


def build_located_file_listing(metadata_df: DataFrame, root: str) -> DataFrame:
    """Build a file listing from the ``file_path``, ``received_at`` and ``size`` of files under ``root``."""
    location = lit(folders.to_arrow_uri(metadata_df.sparkSession, root))
    return metadata_df.select(
        *FILE_KEY,
        location.alias("location"),
        "size",
        lit(None).cast("binary").alias("payload"),
    )


def build_packed_file_listing(packed_df: DataFrame) -> DataFrame:
    """Build a file listing from the rows of a packed table that have a non-null payload.

    If the ``received_at`` column is missing, it defaults to the Unix epoch so these files sort before all others.
    """
    if "received_at" not in packed_df.columns:
        packed_df = packed_df.withColumn("received_at", timestamp_seconds(lit(0)))
    null_columns = (
        lit(None).cast("string").alias("location"),
        lit(None).cast("bigint").alias("size"),
    )
    return packed_df.filter(col("payload").isNotNull()).select(
        *FILE_KEY, *null_columns, "payload"
    )


def list_folder_tree(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` with relative paths, using each file's modification time as ``received_at``."""
    if not folders.exists(spark, root):
        raise MissingInputError(f"There is no folder {root}")
    files_df = _list_tree(spark, root)
    sidecar_path = PACKED_REMAINDER_TEMPLATE.format(tree=root.rstrip("/"))
    if not folders.exists(spark, sidecar_path):
        return files_df
    return files_df.unionByName(
        build_packed_file_listing(
            scan_table_files(spark.read, sidecar_path, "landing_updates", "parquet")
        )
    )


def _list_drop_files(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    table_name: str,
    patterns: Sequence[str],
    stored: bool,
) -> DataFrame:
    matches_pattern = matches_any_glob(col("file_path"), patterns)
    if not folders.exists(spark, f"{data_dir}/{folder}"):
        return build_packed_file_listing(
            read_table(spark, data_dir, table_name)
        ).filter(matches_pattern)
    files_df = list_folder_tree(spark, f"{data_dir}/{folder}").filter(matches_pattern)
    return folders.materialise(files_df) if stored else files_df


def list_landing_files(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = ("*",),
    stored: bool = True,
) -> DataFrame:
    """List the initial landing files whose names match any glob pattern.

    Uses the directory ``<data_dir>/landing`` if it exists, otherwise the ``landing_files`` table, which scales better
    to millions of small files. If ``stored``, a directory listing is materialised; otherwise each action recomputes it.
    """
    return _list_drop_files(
        spark, data_dir, LANDING_FOLDER, "landing_files", patterns, stored
    )


def list_delivered_files(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = ("*",)
) -> DataFrame:
    """List the initial landing files plus any later deliveries in the ``landing_updates`` directory or table."""
    initial_df = list_landing_files(spark, data_dir, patterns)
    if not any(
        folders.exists(spark, f"{data_dir}/{UPDATES_FOLDER}{suffix}")
        for suffix in ("", ".parquet")
    ):
        return initial_df
    return initial_df.unionByName(
        _list_drop_files(
            spark, data_dir, UPDATES_FOLDER, "landing_updates", patterns, stored=True
        )
    )


def _read_lines(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read the complete lines that begin within the byte range ``[start, end)``."""
    with io.BufferedReader(file) as reader:
        if start:
            reader.seek(start - 1)
            reader.readline()
        content = reader.read(max(end - reader.tell(), 0))
        return (
            content + reader.readline()
            if content and not content.endswith(b"\n")
            else content
        )


def _read_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots_by_uri = {
            uri: fs.FileSystem.from_uri(uri)
            for uri in batch["location"].unique().to_pylist()
        }
        slice_start, payloads, n_bytes = 0, [], 0
        for row_no, row in enumerate(
            batch.select(["location", "file_path", "start", "end"]).to_pylist(), 1
        ):
            file_system, base_path = roots_by_uri[row["location"]]
            file = file_system.open_input_file(f"{base_path}/{row['file_path']}")
            payloads.append(_read_lines(file, row["start"], row["end"]))
            n_bytes += len(payloads[-1])
            if n_bytes >= BLOCK_BYTES or row_no == len(batch):
                block_keys = batch[slice_start:row_no].select([*FILE_KEY, "block_no"])
                yield block_keys.append_column(
                    "payload", pa.array(payloads, pa.binary())
                )
                slice_start, payloads, n_bytes = row_no, [], 0


def _read_payloads(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Read the ``payload`` of each block of the files with a ``location``, distributing the blocks across tasks."""
    last_block = floor(greatest(col("size") - 1, lit(0)) / block_bytes)
    start = col("block_no") * block_bytes
    byte_ranges_df = (
        files_df.filter(col("location").isNotNull())
        .select(
            *FILE_KEY,
            "location",
            "size",
            explode(sequence(lit(0), last_block)).alias("block_no"),
        )
        .withColumns({"start": start, "end": least(start + block_bytes, "size")})
        .repartition(
            get_shuffle_partitions(files_df.sparkSession), "file_path", "block_no"
        )
    )
    return byte_ranges_df.mapInArrow(
        _read_byte_ranges,
        "file_path string, received_at timestamp, block_no bigint, payload binary",
    )


def read_whole_files(files_df: DataFrame) -> DataFrame:
    """Read the full ``payload`` of each listed file. Each file must be under 2 GB."""
    packed_df = files_df.filter(col("payload").isNotNull()).select(*FILE_KEY, "payload")
    return packed_df.unionByName(_read_payloads(files_df, 1 << 62).drop("block_no"))


def read_text_blocks(files_df: DataFrame) -> DataFrame:
    """Read listed files of any size as numbered, line-aligned ``text`` blocks. Every file has a block 0."""
    payload = col("payload")
    text = when(col("block_no") == 0, decode_text(payload)).otherwise(
        valid_text(payload)
    )
    split_blocks = regexp_extract_all(
        decode_text(payload), lit(rf"(?s)\A\z|.{{1,{BLOCK_BYTES}}}+[^\n]*+\n?"), 0
    )
    blocks = when(
        octet_length(payload) <= BLOCK_BYTES, array(decode_text(payload))
    ).otherwise(split_blocks)
    packed_df = files_df.filter(payload.isNotNull()).select(
        *FILE_KEY, posexplode(blocks).alias("block_no", "text")
    )
    return (
        _read_payloads(files_df, BLOCK_BYTES)
        .select(*FILE_KEY, "block_no", text.alias("text"))
        .unionByName(packed_df)
    )


def read_landing_files(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read the ``file_path`` and full ``payload`` of the initial landing files whose names match any glob pattern."""
    return read_whole_files(
        list_landing_files(spark, data_dir, patterns, stored=False)
    ).drop("received_at")
