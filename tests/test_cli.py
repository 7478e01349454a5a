"""Tests for the command-line interface."""

import pytest

from epizone import cli
from epizone.catalog import JOBS
from epizone.errors import DataQualityError
from tests.awkward import day
from tests.comparing import to_sorted_rows


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_applies_options_to_settings_and_writes_result(spark, awkward_dir, tmp_path):
    window_args = ["--window-start", "2026-06-01", "--window-end", "2026-06-02"]
    cli.main(
        ["daily_mean_trend", awkward_dir, *window_args, "--result", f"{tmp_path}/means"]
    )
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/means").select("date").distinct()
    ) == [(day(32),), (day(33),)]


def test_prints_result_of_parameterised_query(spark, awkward_dir, capsys):
    sql = "SELECT upper(zone) FROM zones WHERE zone = :name"
    cli.main(
        [
            "snapshot_query",
            awkward_dir,
            "--sql",
            sql,
            "--parameters",
            '{"name": "Lome"}',
        ]
    )
    assert "LOME" in capsys.readouterr().out


def test_failed_check_raises_in_strict_mode(spark, awkward_dir):
    with pytest.raises(DataQualityError):
        cli.main(["matrix_check", awkward_dir, "--strict"])
