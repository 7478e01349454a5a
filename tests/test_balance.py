"""Tests for the utilities that prevent partition skew from hot keys and large tables."""

import random
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from epizone.concurrency import run_concurrently
from epizone.operators import reports
from epizone.operators.joins import skew_aware_join
from epizone.operators.ranking import with_global_rank, with_running_totals
from epizone.sources import folders
from epizone.sources.tables import SCHEMAS
from tests.awkward import line
from tests.comparing import assert_same_rows, to_sorted_rows


def get_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_aware_join_balances_hot_and_null_keys_and_matches_plain_join(
    spark, many_partitions, how
):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 5000)
    skewed_df = spark.range(30_000).withColumn("key", join_key)
    lookup_df = spark.range(4000).select(
        col("id").alias("key"), (col("id") * 2).alias("detail")
    )
    plain_df = skewed_df.join(lookup_df, "key", how)
    salted_df = skew_aware_join(skewed_df, lookup_df, "key", ["id"], how)
    assert_same_rows(salted_df, plain_df)
    assert get_max_partition_share(plain_df) > 0.33
    assert get_max_partition_share(salted_df) < 0.2


def test_hot_report_keys_are_deduplicated_before_repartitioning(table, monkeypatch):
    monkeypatch.setattr(reports, "MOST_LINES_PER_TASK", 500)
    hot_key_lines = [line("Aba", 1, "beds", i) for i in range(2000)]
    lines_df = table(
        SCHEMAS["sitrep_lines"],
        [*hot_key_lines, *(line(f"Z{i}", 1, "beds", 1) for i in range(4000))],
    )
    skew_stats = reports.compute_key_skew_stats(lines_df, ["nom"])
    repartitioned_df = reports.parse_and_deduplicate_hot_keys(
        lines_df, skew_stats
    ).repartition(skew_stats.n_tasks, "zone")
    assert skew_stats.n_tasks == 12
    assert get_max_partition_share(repartitioned_df) < 0.12
    assert_same_rows(
        reports.deduplicate_reports(repartitioned_df),
        reports.deduplicate_reports(reports.parse_lines(lines_df)),
    )


def test_global_rank_is_consecutive_across_partitions_with_ties(table, many_partitions):
    rng = random.Random(2)
    rows = [(rng.choice([0.5, 0.5, rng.random()]), f"Z{i}") for i in range(3000)]
    ranked_df = with_global_rank(
        table("score double, zone string", rows), [col("score").desc(), col("zone")]
    )
    expected = [
        (*row, rank)
        for rank, row in enumerate(sorted(rows, key=lambda row: (-row[0], row[1])), 1)
    ]
    assert to_sorted_rows(ranked_df) == sorted(expected)


def test_running_totals_reset_per_group(table, many_partitions):
    groups = {"large": range(1000), "small": range(3), "single": range(1)}
    df = table(
        "name string, amount bigint",
        [(name, n) for name, amounts in groups.items() for n in amounts],
    )
    totals_df = with_running_totals(
        df, [col("amount")], {"total": col("amount")}, ["name"]
    )
    expected = [
        (name, *pair)
        for name, amounts in groups.items()
        for pair in zip(amounts, accumulate(amounts))
    ]
    assert to_sorted_rows(totals_df) == sorted(expected)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = folders.materialise(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_stage_failure_is_raised_after_other_stages_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
