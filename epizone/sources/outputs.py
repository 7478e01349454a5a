"""Publish a job's tables, exports and data quality findings to its output folder."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import count_if, lit, struct, to_json

from epizone.concurrency import run_concurrently
from epizone.errors import DataQualityError, MissingInputError
from epizone.sources import folders

log = logging.getLogger(__name__)

# RFC 4180 quoting. Whitespace is not trimmed, so names are preserved exactly.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class OutputWriter:
    """Writes each output to a named subfolder, replacing the previous version only after the write completes.

    Write methods return a scan of the written data, so downstream stages neither recompute it nor read stale
    files. If ``out_dir`` is not given, a new folder in shared storage is used.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(out_dir).rstrip("/")
            if out_dir
            else folders.make_scratch_path(spark, "output")
        )
        if not out_dir:
            log.info("No output folder was given; writing to %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a Parquet table."""
        with folders.replacing(self.spark, self.path(name)) as [staging_path]:
            df.write.parquet(staging_path, partitionBy=list(partition_by) or None)
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))

    def tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and publish related tables concurrently. If any build or write fails, no table is replaced."""

        def stage_table(
            build: Callable[[], DataFrame], staging_path: str
        ) -> DataFrameReader:
            df = build()
            df.write.parquet(staging_path)
            return df.sparkSession.read.schema(df.schema)

        with folders.replacing(self.spark, *map(self.path, builders)) as staging_paths:
            readers = run_concurrently(
                self.spark,
                *(
                    partial(stage_table, *args)
                    for args in zip(builders.values(), staging_paths)
                ),
            )
        return {
            name: reader.parquet(self.path(name))
            for name, reader in zip(builders, readers)
        }

    def published(self, name: str) -> DataFrame:
        """Read a table published by an earlier run. Raises ``MissingInputError`` if it is missing or incomplete."""
        if not folders.has_success_marker(self.spark, self.path(name)):
            raise MissingInputError(f"No complete table {name} is in {self.folder}")
        return self.spark.read.parquet(self.path(name))

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Publish CSV files with headers. Sort order is preserved when the part files are read in name order."""
        with folders.replacing(self.spark, self.path(name)) as [staging_path]:
            df.write.options(**CSV_OPTIONS).csv(staging_path)
        return (
            self.spark.read.schema(df.schema)
            .options(**CSV_OPTIONS)
            .csv(self.path(name))
        )

    def lines(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a single string column as text files, one line per row."""
        with folders.replacing(self.spark, self.path(name)) as [staging_path]:
            df.write.text(staging_path)
        return self.spark.read.text(self.path(name)).toDF(*df.columns)

    def json_lines(self, name: str, df: DataFrame) -> DataFrame:
        """Publish rows as JSON Lines, including null fields, and return the lines in a ``json`` column."""
        record = to_json(struct("*"), {"ignoreNullFields": "false"})
        return self.lines(name, df.select(record.alias("json")))

    def findings(self, name: str, df: DataFrame, strict: bool = False) -> DataFrame:
        """Publish rows that need manual review. If there are any, log a warning, or raise if ``strict``."""
        return self.check(name, df, lit(True), strict)

    def check(
        self, name: str, df: DataFrame, failure_condition: Column, strict: bool = False
    ) -> DataFrame:
        """Publish data quality check results. If any row fails, log a warning, or raise if ``strict``."""
        observation = Observation()
        published_df = self.table(
            name,
            df.observe(observation, count_if(failure_condition).alias("n_findings")),
        )
        if n_findings := observation.get["n_findings"]:
            message = f"{name}: {n_findings} finding(s), listed in {self.path(name)}"
            if strict:
                raise DataQualityError(message)
            log.warning(message)
        return published_df
