"""Tests for loading raw files from a landing directory."""

import json
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from epizone.errors import DataQualityError, MissingInputError
from epizone.plans import bulletins, ingest, landing, landing_sql, travel
from epizone.plans.inputs import read_reports
from epizone.sources.drop_folders import (
    list_landing_files,
    read_text_blocks,
    read_landing_files,
)
from tests import awkward
from tests.awkward import day, write_files
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql


@pytest.fixture(scope="module")
def tree_dir(tmp_path_factory):
    return write_files(
        tmp_path_factory.mktemp("drops") / "é 100%", awkward.LANDING_FILES
    )


@pytest.mark.parametrize("patterns", [["*"], ["sitrep*.csv", "*.txt"], ["nothing"]])
def test_landing_directory_matches_landing_files_table(
    spark, tree_dir, awkward_dir, patterns
):
    assert_same_rows(
        read_landing_files(spark, tree_dir, patterns),
        read_landing_files(spark, awkward_dir, patterns),
    )


def test_sitrep_files_are_loaded_or_skipped_with_reason(
    spark, tree_dir, awkward_dir, tmp_path
):
    loaded_df = landing.landing_sitrep_load(spark, tree_dir, tmp_path)
    assert_same_rows(loaded_df, run_sql(awkward_dir, landing_sql.LANDED_REPORTS))
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/skipped_sitrep_files")) == [
        ("d1/sitrep__empty.csv", "too_few_columns"),
        ("d1/sitrep__narrow.csv", "too_few_columns"),
        ("d1/sitrep__wide.csv", "several_value_columns"),
    ]
    wide_df = spark.read.parquet(f"{tmp_path}/landed_sitreps").filter(
        "zone = 'Aba' AND date = '2026-05-14'"
    )
    assert to_sorted_rows(wide_df.select("new_suspected_cases", "value")) == [
        (5.0, 1.0)
    ]


@pytest.mark.parametrize(
    "job",
    [
        landing.landing_sitrep_load,
        landing.landing_response_load,
        landing.landing_static_load,
    ],
)
def test_load_raises_without_valid_files(spark, tmp_path, job):
    with pytest.raises(MissingInputError):
        job(
            spark,
            write_files(
                tmp_path, [("d/sitrep__a.csv", "A,1"), ("d/mobility__a.csv", "A")]
            ),
        )


def test_manifest_checks_expected_files_against_files_on_disk(spark, tmp_path):
    awkward.write_tables(
        tmp_path,
        {"landing_files": [("d/lost", b"abc"), ("d/late", None), ("d/empty", None)]},
    )
    data_dir = write_files(
        tmp_path, [("d/late", "abc"), ("d/empty", ""), ("d/unannounced", "x")]
    )
    actual = [
        (*row[:3], row[3] and row[3][:8])
        for row in to_sorted_rows(landing.landing_manifest(spark, data_dir))
    ]
    assert actual == [
        ("d/empty", True, 0, "e3b0c442"),
        ("d/late", True, 3, "ba7816bf"),
        ("d/lost", False, None, None),
    ]
    with pytest.raises(DataQualityError):
        landing.landing_manifest(spark, data_dir, strict=True)


def test_strict_shape_and_header_checks_raise(spark, awkward_dir, empty_dir):
    with pytest.raises(DataQualityError):
        landing.landing_shape_check(spark, awkward_dir, strict=True)
    with pytest.raises(MissingInputError):
        landing.landing_shape_check(spark, empty_dir, strict=True)
    with pytest.raises(DataQualityError):
        landing.landing_sheet_load(spark, awkward_dir, strict=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_initial_ingest_matches_landed_reports_after_deduplication(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    shutil.copy(f"{data_dir}/landing_files.parquet", tmp_path)
    row_counts = dict(ingest.landing_ingest(spark, str(tmp_path), tmp_path).collect())
    expected_sql = f"SELECT * EXCLUDE (n_records) FROM ({landing_sql.LANDED_REPORTS}) WHERE zone <> '' AND date = date"
    assert_same_rows(
        read_reports(spark, f"{tmp_path}/tables"), run_sql(data_dir, expected_sql)
    )
    assert (
        row_counts["bulletins"]
        == run_sql(data_dir, landing_sql.LANDED_BULLETINS).num_rows
    )
    assert (
        row_counts["response_lines"]
        == run_sql(data_dir, landing_sql.LANDED_RESPONSES).num_rows
    )


def test_daily_build_runs_from_raw_files(spark, tmp_path):
    files = {
        "sitrep__new_suspected_cases.csv": "nom,date,value\nzone de santé aba,14/05/2026,2\nLomé,14/05/2026,ND\n",
        "b/sitrep__cumulative_suspected_cases.csv": "zone de santé aba,2026-05-14,2\nLomé,2026-05-14,9\n",
        "b/road__travel_time.csv": ",nom,X1,X2\n1,zone de santé aba,0,25\n2,Old Lomé,40,0\n",
        "b/road__far.matrix.csv": ",['Zandoru']\nLomé,75\n",
        "b/aliases.csv": "canonical_nom,observed_name\nWrong,Old Lomé\nLomé,Old Lomé\n",
        "b/population__pop_count.csv": "zone de santé aba,1000\n",
        "b/population__pop_density.csv": "['zone de santé aba'],2026-05-01,['7.5']\n",
    }
    result_df = ingest.daily_build_from_files(
        spark, write_files(tmp_path, files.items()), tmp_path / "out"
    )
    columns = [
        "table_name",
        "health_zone",
        "date",
        "min_minutes_to_active_zone",
        "pop_count",
        "pop_density",
    ]
    assert to_sorted_rows(result_df.select(*columns)) == [
        ("training_table_final", "Aba", day(14), 25, 1000, 7.5),
        ("training_table_raw", "Aba", day(14), 25, 1000, 7.5),
        ("training_table_raw", "Lome", day(14), 40, None, None),
    ]
    assert to_sorted_rows(
        travel.time_to_epicentre(spark, f"{tmp_path}/out/tables")
    ) == [("Lomé", 75)]


def test_large_file_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("epizone.sources.drop_folders.BLOCK_BYTES", 1000)
    text = (
        "\n" * 1500
        + "nom,date,lits\r\n"
        + "".join(f"Zoné {n},2026-05-01,{n}\r\n" for n in range(999))
        + "x" * 2500
    )
    data_dir = write_files(tmp_path, [("a/b/c/d/sitrep_annex.csv", text)])
    blocks = to_sorted_rows(
        read_text_blocks(list_landing_files(spark, data_dir)).select(
            "block_no", "text", spark_partition_id()
        )
    )
    assert "".join(block[1] for block in blocks) == text
    assert len({block[2] for block in blocks}) >= 4
    totals_df = (
        landing.landing_sitrep_load(spark, data_dir)
        .groupBy("metric")
        .agg(F.sum("value"), F.sum("n_records"))
    )
    assert to_sorted_rows(totals_df) == [("lits", 998 * 999 / 2, 1000)]


def test_sheet_load_normalises_headers_and_preserves_all_columns(spark, awkward_dir):
    rows = (
        landing.landing_sheet_load(spark, awkward_dir)
        .orderBy("received_at", "row_no")
        .collect()
    )
    assert [row[2:9] for row in rows] == [
        ("Aba", None, day(32), None, None, 1, None),
        ("Lome", "Nord-Est", day(33), None, 4, None, None),
        ("Aba", "", None, None, 1, None, 2),
    ]
    assert [json.loads(row.other_columns) for row in rows] == [
        {"deaths__3": "2", "taux": "3"},
        {"etat_du_cas": "Deceased", "n_equipe": "007", "column__8": "en trop"},
        {"etat_du_cas": "A Verifier"},
    ]


def test_every_sample_sheet_has_deaths_and_suspected_cases(spark, medium_dir):
    sheets_by_file = landing.landing_sheet_load(spark, medium_dir).groupBy("file_path")
    counts_df = sheets_by_file.agg(count("deaths"), count("suspected_cases"))
    assert counts_df.count() >= 10 and all(
        row[1] and row[2] for row in counts_df.collect()
    )
