"""Tests for deduplicating reports and pivoting metrics into columns."""

import random
import re
from datetime import date
from functools import reduce

import pytest
from pyspark.sql.functions import coalesce, col

from epizone.errors import DataQualityError, MissingInputError
from epizone.operators import reports, responses, shaping, sheets, zone_facts
from epizone.plans import context, panel, trends
from epizone.plans.inputs import read_reports
from epizone.sources.outputs import OutputWriter
from epizone.sources.tables import SCHEMAS
from tests.awkward import day, line, moment, write_tables
from tests.comparing import to_sorted_rows


def test_deduplication_keeps_latest_report_even_if_null(table):
    lines = [
        *(
            line("A", 1, "m", value, received)
            for value, received in [(9, 1), (3, 2), (5, 2), ("ND", 2)]
        ),
        *(
            line("A", 2, "m", value, received)
            for value, received in [(9, 2), ("ND", 3)]
        ),
    ]
    deduplicated_df = reports.deduplicate_reports(
        reports.parse_lines(table(SCHEMAS["sitrep_lines"], lines * 2))
    )
    assert to_sorted_rows(deduplicated_df.drop("received_at")) == [
        ("A", day(1), "m", 5.0),
        ("A", day(2), "m", None),
    ]


def test_metric_filter_is_pushed_down_to_scan(spark, small_dir, capsys):
    read_reports(spark, small_dir, ["hospitalised"]).explain("formatted")
    assert "StringContains(file_name,__hospitalised)" in capsys.readouterr().out


def test_pivot_matches_chained_null_safe_outer_joins(table):
    rng = random.Random(3)
    values_by_key = {
        (rng.choice([None, "A", "B", "C", "D"]), rng.choice("xyz")): rng.random()
        for _ in range(9)
    }
    long_df = table(
        "zone string, metric string, value double",
        [(*key, value) for key, value in values_by_key.items()],
    )

    def join_metric(left, metric):
        right = long_df.filter(col("metric") == metric).select(
            col("zone").alias("key"), col("value").alias(metric)
        )
        joined_df = left.join(right, col("zone").eqNullSafe(col("key")), "full")
        return joined_df.withColumn("zone", coalesce("zone", "key")).drop("key")

    expected_df = reduce(join_metric, "xyz", table("zone string", []))
    assert to_sorted_rows(
        shaping.pivot_metrics(long_df, ["zone"], list("xyz"))
    ) == to_sorted_rows(expected_df)


def test_static_files_are_merged_by_zone(table):
    lines = [
        ("nom", "inflow", "in.csv"),
        ("A", "10", "in.csv"),
        ("B", "20", "in.csv"),
        ("B", "7", "out.csv"),
    ]
    wide_df = zone_facts.build_zone_table(
        table(SCHEMAS["static_lines"], lines), {"in": "inflow", "out": "outflow"}
    )
    assert wide_df.columns == ["zone", "inflow", "outflow"]
    assert to_sorted_rows(wide_df) == [("A", 10.0, None), ("B", 20.0, 7.0)]


def test_response_files_with_different_keys_keep_both_rows(table):
    lines = [
        ("A", "01/05/2026", "ready", "lab.csv"),
        ("B", "02/05/2026", " ND ", "beds.csv"),
    ]
    parsed_df = responses.parse_responses(table(SCHEMAS["response_lines"], lines))
    wide_df = shaping.pivot_metrics(parsed_df, ["zone", "date"], ["beds", "lab"])
    assert to_sorted_rows(wide_df) == [
        ("A", day(1), None, "ready"),
        ("B", day(2), "ND", None),
    ]


def test_split_panel_treats_given_rollup_names_as_national(table):
    merged_df = table(
        "zone string, date date",
        [("A", day(1)), ("A", None), ("PAYS", day(1)), (None, None)],
    )
    assert [part.count() for part in reports.split_panel(merged_df)] == [2, 1, 1]
    assert [part.count() for part in reports.split_panel(merged_df, ["PAYS"])] == [
        1,
        2,
        1,
    ]


def test_empty_and_colliding_metric_names_are_renamed():
    column_by_metric = shaping.column_names(
        ["", "Beds", "Zone", "beds", "beds_2"], ["zone"]
    )
    assert list(column_by_metric.values()) == [
        "unnamed",
        "Beds",
        "Zone_2",
        "beds_2",
        "beds_2_2",
    ]


def test_csv_export_is_sorted_across_files_and_overwrites_previous_export(
    spark, small_dir, tmp_path, many_partitions
):
    panel.panel_csv_export(spark, small_dir, tmp_path)
    lines = [
        line(zone, day_number, "hospitalised", 0)
        for zone in ["é", "b", "Z", "a"]
        for day_number in (10, 9, 2)
    ]
    panel.panel_csv_export(
        spark, write_tables(tmp_path / "in", {"sitrep_lines": lines}), tmp_path
    )
    files = [
        path.read_text().splitlines()
        for path in sorted((tmp_path / "panel_csv").glob("*.csv"))
    ]
    assert len(files) > 1 and all(
        file[0].startswith("zone,date,contacts_seen,") for file in files
    )
    written_keys = [
        tuple(record.split(",")[:2]) for file in files for record in file[1:]
    ]
    assert written_keys == sorted(row[:2] for row in lines)


def test_csv_round_trip_preserves_strings_dates_and_numbers(spark, table, tmp_path):
    rng = random.Random(4)
    names = {
        "".join(rng.choices([*'a",#\\ \t\r\n\0é', "null"], k=rng.randrange(1, 6)))
        for _ in range(1500)
    }
    dates = [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31), None]
    rows = [
        (name, rng.choice(dates), rng.choice([None, 0.0, 5e-324, rng.random() * 1e300]))
        for name in names
    ]
    source_df = table("zone string, date date, value double", rows)
    assert to_sorted_rows(
        OutputWriter(spark, tmp_path).csv("odd", source_df)
    ) == to_sorted_rows(source_df)


def test_missing_input_table_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="sitrep_lines"):
        panel.sitrep_merge(spark, str(tmp_path))


def test_mobility_clean_reports_dropped_columns_and_strict_mode_rejects_mismatched_duplicates(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(DataQualityError, match="twin_check"):
        context.mobility_clean(spark, awkward_dir, tmp_path, strict=True)
    assert not (tmp_path / "mobility_clean").exists()

    context.mobility_clean(spark, awkward_dir, tmp_path)
    dropped = [
        name
        for (name,) in to_sorted_rows(
            spark.read.parquet(f"{tmp_path}/mobility_dropped_columns")
        )
    ]
    assert any(name.endswith(".matrix") for name in dropped) and any(
        name.endswith("__static") for name in dropped
    )
    assert (
        "mobility_short_trips_newer"
        in spark.read.parquet(f"{tmp_path}/mobility_clean").columns
    )


def test_response_rollups_and_undated_rows_are_written_separately(
    spark, awkward_dir, tmp_path
):
    context.response_clean(spark, awkward_dir, tmp_path)

    def read_distinct_values(table_name, column):
        return to_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{table_name}").select(column).distinct()
        )

    assert read_distinct_values("response_zone_level", "place_level") == [("zone",)]
    assert read_distinct_values("response_roll_ups", "place_level") == [
        ("national",),
        ("province",),
    ]
    assert read_distinct_values("response_undated", "date") == [(None,)]


def test_sheet_column_types_are_inferred_from_values(table):
    schema = "` Nom ` string, Jour string, lits string, `état.v2` string, note string"
    sheet_df = table(
        schema,
        [
            ("aba", "01/05/2026", "n/d", "décédé", "non vu"),
            (None, "?", "4", "guéri", "é"),
        ],
    )
    cleaned_df = sheets.clean_sheet(sheet_df, sheets.infer_sheet_layout(sheet_df))
    assert cleaned_df.columns == ["health_zone", "date", "lits", "état.v2", "note"]
    assert to_sorted_rows(cleaned_df) == [
        (None, None, 4.0, "Gueri", "é"),
        ("Aba", day(1), None, "Deceased", "non vu"),
    ]


def test_headers_mapping_to_same_column_raise(table):
    with pytest.raises(DataQualityError, match="date"):
        sheets.infer_sheet_layout(table("jour string, date_rapport string", []))


def test_new_metric_is_written_but_not_returned(spark, tmp_path):
    lines = [line("A", 14, "new_recovered", 3), line("A", 14, "hospitalised", 1)]
    data_dir = write_tables(tmp_path, {"sitrep_lines": lines})
    assert "new_recovered" not in panel.sitrep_clean(spark, data_dir, tmp_path).columns
    assert "new_recovered" not in panel.sitrep_merge(spark, data_dir, tmp_path).columns
    for table_name in ("sitrep_merged", "sitrep_zone_level", "sitrep_training_window"):
        written_df = spark.read.parquet(f"{tmp_path}/{table_name}")
        assert written_df.columns[2:] == sorted(written_df.columns[2:])
        assert to_sorted_rows(
            written_df.select("zone", "hospitalised", "new_recovered")
        ) == [("A", 1, 3)]
    panel.panel_csv_export(spark, data_dir, tmp_path)
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/panel_other_metrics")) == [
        ("A", day(14), "new_recovered", 3)
    ]


def test_new_indicators_are_split_across_column_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shaping, "COLUMNS_PER_GROUP", 9)
    lines = [
        ("A", "01/05/2026", "oui", "response__vaccination.csv"),
        ("B", "01/05/2026", "non", "response__water.csv"),
    ]
    assert (
        len(
            context.response_merge(
                spark, write_tables(tmp_path, {"response_lines": lines}), tmp_path
            ).columns
        )
        == 10
    )
    first_df, second_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("response_merged", "response_merged_2")
    )
    assert to_sorted_rows(first_df.select("zone", "response__vaccination")) == [
        ("A", "oui"),
        ("B", None),
    ]
    assert (second_df.columns[-1], to_sorted_rows(second_df)) == (
        "response__water",
        [("B", day(1), "non")],
    )


def test_mobility_clean_lists_any_number_of_dropped_files(spark, tmp_path):
    lines = [("A", "1", f"mobility__{i}.csv") for i in range(10_001)]
    lines.append(("B", "4", "mobility_short_trips__outflow_20260524.csv"))
    cleaned_df = context.mobility_clean(
        spark, write_tables(tmp_path, {"static_lines": lines}), tmp_path
    )
    assert to_sorted_rows(
        cleaned_df.select("zone", "mobility_short_trips_outflow_20260524")
    ) == [("A", None), ("B", 4)]
    assert spark.read.parquet(f"{tmp_path}/mobility_dropped_columns").count() == 10_001


def test_undated_values_do_not_overwrite_each_other(spark, tmp_path):
    lines = [
        ("A", "?", value, "sitrep__beds.csv", moment(n))
        for n, value in enumerate(["9", "2", "2.0", "ND"])
    ]
    quarantined_df = panel.quarantine_undated(
        spark, write_tables(tmp_path, {"sitrep_lines": lines})
    )
    assert to_sorted_rows(quarantined_df.drop("received_at")) == [
        ("A", "beds", 2, 2),
        ("A", "beds", 9, 1),
    ]


@pytest.mark.parametrize("job", [trends.epidemic_curve, trends.fatality_trend])
def test_trend_jobs_scan_input_once(spark, small_dir, capsys, job):
    job(spark, small_dir).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_deduplication_and_pivot_share_one_shuffle(spark, small_dir, written_plans):
    panel.sitrep_merge(spark, small_dir)
    [merge_plan] = [plan for plan in written_plans if "hospitalised" in plan]
    assert (
        len(re.findall(r"\) Exchange\n", merge_plan))
        == len(re.findall(r"\) Scan parquet", merge_plan))
        == 1
    )


@pytest.mark.parametrize(
    "lines_per_task, n_shuffles",
    [(20, 2), (10_000, 1)],
    ids=["with hot keys", "without"],
)
def test_merge_handles_null_fields_and_revised_lines(
    spark, tmp_path, monkeypatch, written_plans, lines_per_task, n_shuffles
):
    monkeypatch.setattr(reports, "MOST_LINES_PER_TASK", lines_per_task)
    # Synthetic data: set each field of a line to null in turn, and duplicate every resulting line.
    valid_line = line("B", 1, "beds", 3)
    lines_with_nulls = [
        (*valid_line[:i], None, *valid_line[i + 1 :]) for i in range(len(valid_line))
    ] * 2
    revised_lines = [
        line(zone, 2, "beds", 100 - n, received_on=n)
        for n in range(1, 51)
        for zone in ("A", "")
    ]
    header = ("nom", "date", "n", "sitrep__lab.csv", moment(1))
    lines = [
        *lines_with_nulls,
        *revised_lines,
        line(" A", 2, "beds", 77, received_on=50),
        header,
    ]
    panel.sitrep_merge(spark, write_tables(tmp_path, {"sitrep_lines": lines}), tmp_path)
    assert len(re.findall(r"\) Exchange\n", written_plans[-1])) == n_shuffles
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/sitrep_merged").select(
            "zone", "date", "beds", "value", "lab"
        )
    ) == [
        (None, day(1), 3, None, None),
        (None, day(2), 50, None, None),
        ("A", day(2), 77, None, None),
        ("B", None, 3, None, None),
        ("B", day(1), None, 3, None),
    ]
