"""Folder utilities for shared cluster storage, using the Hadoop FileSystem API to support any file system.

Only data written by this application is ever deleted.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from epizone.session import get_session_for_input_size

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
# Backup folder, next to an output, for versions written by earlier applications.
REPLACED_FOLDER = "_replaced"

_created_folders: set[str] = set()
_scratch_in_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_in_scope", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether the folder contains Spark's ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_session_for_paths(spark: SparkSession, *paths: str) -> SparkSession:
    """Return a session with partitions sized for the highly compressed files at or under the paths."""
    resolved_paths = (_resolve_hadoop_path(spark, path) for path in paths)
    return get_session_for_input_size(
        spark,
        sum(
            file_system.getContentSummary(hadoop_path).getLength()
            for file_system, hadoop_path in resolved_paths
        ),
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute, with scheme and host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert the path to a URI for PyArrow file systems, which can be used inside tasks."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return re.sub(
        r"\As3a:", "s3:", file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="epizone-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/epizone-{purpose}-{uuid.uuid4().hex}"


def register_created_folder(path: str) -> None:
    """Record that this application created the folder, making it eligible for deletion."""
    _created_folders.add(path)


def remove_if_owned(spark: SparkSession, path: str) -> None:
    """Delete the folder only if this application created it or its direct parent."""
    if path in _created_folders or path.rpartition("/")[0] in _created_folders:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)
        _created_folders.discard(path)


def _move(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, target = _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, path)[1], target):
        raise OSError(f"Could not move {path} to {new_path}")
    _created_folders.discard(path)


def _get_version_stamp(spark: SparkSession, path: str) -> str:
    """Return ``<path>@<mtime>``, which distinguishes this application's write from a later overwrite by another."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return f"{path}@{file_system.getFileStatus(hadoop_path).getModificationTime()}"


@contextmanager
def replacing(spark: SparkSession, *paths: str) -> Iterator[list[str]]:
    """Yield a staging folder for each path, and move them into place only after all writes succeed.

    A failed write leaves all existing folders unchanged. Folders written by an earlier application are backed up
    in ``REPLACED_FOLDER`` and must be cleaned up by their owner.
    """
    write_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    path_parts = [
        (parent or ".", name)
        for parent, _, name in (path.rpartition("/") for path in paths)
    ]
    staging_paths = [
        f"{parent}/_draft-{write_id}-{index}"
        for index, (parent, _) in enumerate(path_parts)
    ]
    _created_folders.update(staging_paths)
    try:
        yield staging_paths
        for path, staging_path, (parent, name) in zip(paths, staging_paths, path_parts):
            backup_path = f"{parent}/{REPLACED_FOLDER}/{name}-{write_id}"
            if exists(spark, path):
                if _get_version_stamp(spark, path) in _created_folders:
                    _created_folders.remove(_get_version_stamp(spark, path))
                    register_created_folder(backup_path)
                _move(spark, path, backup_path)
            _move(spark, staging_path, path)
            _created_folders.add(_get_version_stamp(spark, path))
            remove_if_owned(spark, backup_path)
    finally:
        for staging_path in staging_paths:
            remove_if_owned(spark, staging_path)


def materialise(df: DataFrame, dense: bool = False) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and return a scan of the result.

    Unlike a cache, the copy survives executor loss, and downstream steps read only the columns they need.
    It is written to a new scratch folder, which is deleted when the ``scratch_scope`` or the application exits.
    Set ``dense`` if the data is much larger in memory than on disk, to size downstream partitions accordingly.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, "scratch")
    df.write.mode("errorifexists").parquet(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    if (scope_paths := _scratch_in_scope.get()) is not None:
        register_created_folder(path)
        scope_paths.append(path)
    return (
        (get_session_for_paths(spark, path) if dense else spark)
        .read.schema(df.schema)
        .parquet(path)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialised within this context when it exits."""
    paths: list[str] = []
    token = _scratch_in_scope.set(paths)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for path in paths:
            remove_if_owned(spark, path)
