"""Tests for per-zone time series operators, using hand-computed expected values."""

import pytest

from epizone.operators import series
from tests.awkward import day
from tests.comparing import to_sorted_rows

CUMULATIVE_CASES_BY_DAY = {1: 10, 2: 12, 4: 15, 5: 14, 6: 20, 7: 26, 8: 26, 9: 32}


@pytest.fixture
def reported(table):
    def make_series(values):
        by_day = values if isinstance(values, dict) else dict(enumerate(values, 1))
        return table(
            "zone string, date date, value double",
            [("A", day(n), value) for n, value in by_day.items()],
        )

    return make_series


def collect_column_by_date(df, column):
    return [row[column] for row in df.orderBy("date").collect()]


def test_daily_increments_fill_gaps_and_clip_decreases_to_zero(reported):
    daily_df = series.compute_daily_increments(
        reported(CUMULATIVE_CASES_BY_DAY | {3: None, 12: None})
    )
    assert (
        collect_column_by_date(daily_df, "is_reported")
        == [True, True, False] + [True] * 6
    )
    assert collect_column_by_date(daily_df, "new_cases") == [0, 2, 0, 3, 0, 6, 6, 0, 6]
    assert collect_column_by_date(daily_df, "trailing_sum") == [
        0,
        2,
        2,
        5,
        5,
        9,
        15,
        12,
        18,
    ]


def test_growth_ratio_compares_consecutive_windows(reported):
    assert collect_column_by_date(
        series.compute_growth_ratios(reported(CUMULATIVE_CASES_BY_DAY)), "rt_proxy"
    ) == [None] * 5 + [4.5, 7.5, 2.4, 3.6]


def test_growth_ratio_requires_eight_non_null_values(reported):
    assert series.compute_growth_ratios(
        reported(CUMULATIVE_CASES_BY_DAY | {5: None})
    ).isEmpty()


def test_growth_ratio_shuffles_once(reported, capsys):
    series.compute_growth_ratios(reported(CUMULATIVE_CASES_BY_DAY)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_forward_fill_preserves_zeros_and_leading_nulls(reported):
    filled_df = series.carry_forward(reported([None, 3, None, 0, None]), ["value"])
    assert collect_column_by_date(filled_df, "value") == [None, 3, 3, 0, 0]
    assert to_sorted_rows(series.carry_forward(filled_df, ["value"])) == to_sorted_rows(
        filled_df
    )


def test_future_max_uses_date_range_and_excludes_current_day(reported):
    keys_df = reported({1: 0, 2: 0, 9: 0}).drop("value")
    peaks_df = series.with_future_max(
        keys_df, reported({1: 99, 3: 5, 8: 4, 9: 7, 10: None, 17: 50}), 7, "peak"
    )
    assert collect_column_by_date(peaks_df, "peak") == [5, 7, None]
