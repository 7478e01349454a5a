"""Tests for incrementally updated tables and the batch jobs that update them."""

import pytest
from epizone.operators.reports import REPORT_SCHEMA
from epizone.operators.updates import compare_reports
from epizone.plans import updates, updates_sql
from tests.awkward import day, moment
from tests.comparing import assert_same_rows, run_sql


def test_stale_report_does_not_overwrite_newer_report(table):
    stored_df = table(REPORT_SCHEMA, [("A", day(1), "m", moment(5), 1.0)])
    stale_df = table(REPORT_SCHEMA, [("A", day(1), "m", moment(4), 8.0)])
    change = compare_reports(stored_df, stale_df).first()
    assert (change.value, change.change_kind, change.supersedes) == (1.0, "kept", False)


def test_incremental_append_is_idempotent(spark, awkward_dir, tmp_path):
    updates.incremental_append(spark, awkward_dir, tmp_path)
    rerun_df = updates.incremental_append(spark, awkward_dir, tmp_path)
    assert_same_rows(rerun_df, run_sql(awkward_dir, updates_sql.APPENDED_HISTORY))
