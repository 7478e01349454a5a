"""Tests that streaming jobs match the batch results, regardless of micro-batch boundaries and restarts."""

import dataclasses
import os
import random
import re
from pathlib import Path

import pytest

from epizone.columns import SUSPECTED
from epizone.functions.cells import BOM
from epizone.plans import inputs_sql, onset_sql, trends_sql
from epizone.plans.inputs import read_reports
from epizone.session import clone_session_with_config
from epizone.sources.folders import materialise
from epizone.sources.tables import read_table
from epizone.streaming import jobs, jobs_sql
from tests.awkward import day, line, write_tables
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql


def test_upsert_reads_input_table_by_default_and_quarantines_invalid_lines(
    spark, awkward_dir, tmp_path
):
    assert_same_rows(
        jobs.stream_report_upsert(spark, awkward_dir, tmp_path),
        run_sql(awkward_dir, inputs_sql.REPORTS),
    )
    null_key_rows = run_sql(
        awkward_dir,
        f"FROM ({inputs_sql.PARSED_LINES}) WHERE zone IS NULL OR date IS NULL",
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/stream_reports/quarantine")
    assert_same_rows(quarantined_df.select(*null_key_rows.column_names), null_key_rows)


def test_dashboard_stream_refreshes_all_views(spark, awkward_dir):
    expected_sql = f"""
        FROM (FROM ({onset_sql.ONSET_FEATURE_ROWS}) QUALIFY date = max(date) OVER (PARTITION BY zone))
        LEFT JOIN ({trends_sql.GROWTH_RATIOS}) USING (zone, date)
        LEFT JOIN ({jobs_sql.PROXIMITY_ON_ALL_DATES}) USING (zone, date)"""
    dashboard_df = jobs.stream_dashboard_refresh(spark, awkward_dir)
    assert_same_rows(
        dashboard_df.dropna(subset=["risk"]).drop("probability", "risk"),
        run_sql(awkward_dir, expected_sql),
    )


def test_raw_csv_files_are_read_as_sitrep_lines(spark, tmp_path):
    files = {
        "z/sitrep__hospitalised.csv": f'{BOM}nom,date,n\r\n"Kita, ""R""",01/05/2026,9\r\n\r\nAba,2026-05-01,4,x\r\n',
        "a/sitrep__hospitalised__daily.csv": f'{BOM}"Kita, ""R""",2026-05-01,3\nAba,2026-05-02\n',
        "a/sitrep__lits occupés+.csv": "Aba,2026-05-01,1\n",
        "a/notes.txt": "Aba,2026-05-03,1\n",
    }
    for i, (name, text) in enumerate(files.items()):
        path = tmp_path / "sitrep_lines.csv" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        os.utime(path, (10**9 + i, 10**9 + i))
    expected = [
        ("Aba", day(1), "hospitalised", 4),
        ("Aba", day(1), "lits occupés+", 1),
        ("Aba", day(2), "hospitalised", None),
        ('Kita, "R"', day(1), "hospitalised", 3),
    ]
    assert to_sorted_rows(read_reports(spark, str(tmp_path))) == expected
    assert (
        to_sorted_rows(
            jobs.stream_report_upsert(spark, str(tmp_path)).drop("received_at")
        )
        == expected
    )


def test_stored_report_files_are_sorted_by_merge_key(spark, tmp_path):
    lines = [
        line(f"Z{n}", day_number, metric, 1)
        for n in range(20)
        for day_number in (1, 2)
        for metric in ("beds", "lab")
    ]
    stored_df = jobs.stream_report_upsert(
        spark, write_tables(tmp_path, {"sitrep_lines": lines})
    )
    assert stored_df.count() == len(lines)
    for file in stored_df.inputFiles():
        keys = spark.read.parquet(file).select("zone", "date", "metric").collect()
        assert keys == sorted(keys)


def test_growth_refresh_reuses_zone_shuffle_to_merge_reports(
    spark, tmp_path, written_plans
):
    data_dir = write_tables(
        tmp_path, {"sitrep_lines": [line("Aba", n, SUSPECTED, n) for n in range(1, 9)]}
    )
    broadcast_session = clone_session_with_config(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    )
    assert_same_rows(
        jobs.stream_growth_refresh(broadcast_session, data_dir),
        run_sql(data_dir, trends_sql.GROWTH_RATIOS),
    )
    [refresh_plan] = [plan for plan in written_plans if "rt_proxy" in plan]
    assert not re.search(r"hashpartitioning\([^)]*metric", refresh_plan)
