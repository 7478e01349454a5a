"""Tests for the missing-value policy and the daily build."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter

from epizone.errors import DataQualityError, MissingInputError
from epizone.operators.missing_values import MissingValuePolicy
from epizone.plans import panel, training
from epizone.settings import Settings
from epizone.sources import database, folders
from epizone.sources.outputs import OutputWriter
from tests.awkward import day, write_tables
from tests.comparing import to_sorted_rows

POLICY = MissingValuePolicy(redundant=(), target="target")


def test_sparse_columns_exclude_target_and_exactly_seventy_percent_missing(table):
    rows = [
        ("A", day(n), None, 1.0 if n < 3 else None, 1.0 if n < 2 else None)
        for n in range(10)
    ]
    sparse_df = table(
        "zone string, date date, target double, seven double, eight double", rows
    )
    assert POLICY.sparse_columns(sparse_df) == ["eight"]


def test_cumulative_values_are_forward_filled_from_rows_with_null_target(table):
    schema = "zone string, date date, target double, cumulative_x double, mobility_short_trips_x double"
    rows = [
        ("A", day(1), None, 5, 1),
        ("A", day(2), 1, None, None),
        ("B", day(3), 1, None, 1),
    ]
    assert to_sorted_rows(POLICY.apply(table(schema, rows))) == [("A", day(2), 1, 5, 0)]


def test_missing_redundant_column_raises(table):
    with pytest.raises(MissingInputError, match="total_poe_passed"):
        MissingValuePolicy().trim(table("zone string, date date", []))


def test_window_end_before_start_raises():
    with pytest.raises(ValueError):
        Settings(window_start=day(2), window_end=day(1))


def test_daily_build_writes_nothing_if_an_input_is_missing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {"sitrep_lines": [], "static_lines": [], "travel_matrix": []}
    )
    with pytest.raises(MissingInputError, match="zone_aliases"):
        training.daily_build(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_failed_final_write_preserves_both_published_tables(
    spark, empty_dir, tmp_path, monkeypatch
):
    writer = OutputWriter(spark, tmp_path)
    table_names = (training.RAW_TABLE, training.FINAL_TABLE)
    for name in table_names:
        writer.table(name, spark.range(3))
    failing_df = spark.sql(
        "SELECT string(raise_error('made-up failure')) AS zone, current_date() AS date"
    )
    monkeypatch.setattr(training, "_publish_final", lambda *_: failing_df)
    with pytest.raises(PySparkException, match="made-up failure"):
        training.daily_build(spark, empty_dir, tmp_path)
    assert [writer.published(name).count() for name in table_names] == [3, 3]
    assert not list(tmp_path.glob("_draft*"))


def test_overwrite_backs_up_output_from_previous_application(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/table")
    for n_rows in (2, 3):
        assert (
            OutputWriter(spark, tmp_path).table("table", spark.range(n_rows)).count()
            == n_rows
        )
    assert [
        pq.read_table(path).num_rows
        for path in (tmp_path / folders.REPLACED_FOLDER).iterdir()
    ] == [1]


def test_training_window_read_uses_partition_pruning(spark, awkward_dir, written_plans):
    panel.sitrep_clean(spark, awkward_dir)
    partition_filters = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert (
        len(partition_filters) == 4
        and sum("report_month" in line for line in partition_filters) == 1
    )


def test_jdbc_refresh_truncates_nothing_if_any_table_lacks_a_column(table, monkeypatch):
    monkeypatch.setattr(
        DataFrameReader, "jdbc", lambda *_: SimpleNamespace(columns=["ZONE"])
    )
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda *_, **__: pytest.fail("nothing may be loaded")
    )
    tables = {
        "raw": table("zone string", []),
        "final": table("zone string, beds int", []),
    }
    with pytest.raises(DataQualityError, match="beds to the table final"):
        database.refresh_jdbc_tables(tables, "jdbc:made-up")
