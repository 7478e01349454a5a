"""Tests that partition count scales with the input while partition size stays bounded. All data is synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from epizone.columns import PROXIMITY, SUSPECTED
from epizone.plans import (
    inputs_sql,
    panel,
    panel_sql,
    profiling,
    profiling_sql,
    training,
    training_sql,
    trends,
    trends_sql,
    updates,
    updates_sql,
)
from epizone.session import (
    get_shuffle_partitions,
    get_session_for_input_size,
    clone_session_with_config,
)
from tests.awkward import line, write_tables
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr("epizone.session.FILE_BYTES_PER_PARTITION", 400)


def test_max_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path_factory, many_partitions, tiny_tasks
):
    def get_max_partition_size(n_zones):
        lines = [line(f"Z{i}", 1, SUSPECTED, 1) for i in range(n_zones)]
        filled_df = panel.forward_fill(
            spark,
            write_tables(tmp_path_factory.mktemp("lines"), {"sitrep_lines": lines}),
        )
        partition_sizes = [
            size
            for _, size in filled_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == n_zones
        return max(partition_sizes)

    assert get_max_partition_size(4000) < 2 * get_max_partition_size(1000)


def test_session_sizing_keeps_finer_settings_and_does_not_mutate_base_session(spark):
    base_session = clone_session_with_config(
        spark,
        {
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.files.openCostInBytes": "1k",
        },
    )
    original_conf = base_session.conf.getAll
    sized_session = get_session_for_input_size(base_session, 1 << 30)
    assert (
        base_session.conf.getAll == original_conf
        and get_session_for_input_size(base_session, 1000) is base_session
    )
    assert get_shuffle_partitions(sized_session) == 256
    assert sized_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert sized_session.conf.get("spark.sql.files.openCostInBytes") == "1024"


@pytest.mark.parametrize(
    "job, statement",
    [
        (panel.forward_fill, panel_sql.FORWARD_FILLED_PANEL),
        (updates.incremental_append, updates_sql.APPENDED_HISTORY),
        (panel.sitrep_merge, inputs_sql.MERGED_REPORTS),
        (profiling.panel_summary, profiling_sql.STAGE_SUMMARY),
        (panel.sitrep_clean, panel_sql.PANEL_PARTS),
        (trends.daily_new_cases, trends_sql.DAILY_NEW_CASES),
        (training.daily_build, training_sql.STORED_TRAINING_TABLES),
    ],
)
def test_job_results_use_sized_session_and_match_reference_sql(
    spark, awkward_dir, tiny_tasks, job, statement
):
    result_df = job(spark, awkward_dir)
    conf_key = "spark.sql.files.maxPartitionBytes"
    assert (
        result_df.sparkSession.conf.get(conf_key)
        == str(4 << 20)
        != spark.conf.get(conf_key)
    )
    assert_same_rows(result_df, run_sql(awkward_dir, statement))


def test_series_partitions_are_not_coalesced_before_gap_filling(
    spark, tmp_path_factory, tiny_tasks
):
    def get_max_partition_size(n_zones):
        lines = [
            line(f"Z{i}", day, SUSPECTED, day)
            for i in range(n_zones)
            for day in (1, 10)
        ]
        daily_df = trends.daily_new_cases(
            spark,
            write_tables(tmp_path_factory.mktemp("lines"), {"sitrep_lines": lines}),
        )
        partition_sizes = [
            size for _, size in daily_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 10 * n_zones
        return max(partition_sizes)

    assert get_max_partition_size(2000) < 2 * get_max_partition_size(500)


def test_daily_build_does_not_broadcast_joined_tables(
    spark, awkward_dir, written_plans
):
    training.daily_build(
        clone_session_with_config(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}
        ),
        awkward_dir,
    )
    join_plan = next(
        plan for plan in written_plans if PROXIMITY in plan and "pop_count" in plan
    )
    assert "SortMergeJoin" in join_plan and "Broadcast" not in join_plan
