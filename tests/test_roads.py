"""Tests for travel-time matrices and proximity to active zones."""

import random

import pytest

from epizone.errors import DataQualityError, MissingInputError
from epizone.operators import proximity, roads
from epizone.plans import training, travel
from epizone.settings import Settings
from epizone.sources.tables import SCHEMAS
from tests.awkward import day
from tests.comparing import to_sorted_rows

THREE_ZONE_MATRIX = {"A": [0, 10, 30], "B": [10, 0, 15], "C": [30, 15, 0]}


def matrix_network(table, minutes):
    rows = [
        (1, 3 * index - 100, zone, times)
        for index, (zone, times) in enumerate(minutes.items())
    ]
    return roads.MatrixNetwork(
        table(SCHEMAS["travel_matrix"], rows), table(SCHEMAS["zone_aliases"], [])
    )


def route_network(table, minutes):
    routes = [
        (origin, *trip)
        for origin, times in minutes.items()
        for trip in zip(minutes, times)
    ]
    return roads.RouteNetwork(table(SCHEMAS["route_times"], routes))


@pytest.mark.parametrize("build", [matrix_network, route_network])
def test_minutes_to_active_with_and_without_exclude_self(table, build):
    network = build(table, THREE_ZONE_MATRIX)
    active_df = table(
        "zone string, date date",
        [(zone, day(int(n))) for zone, n in ["A1", "A2", "C2", "X2", "X3"]],
    )

    def collect_minutes(exclude_self):
        nearest_df = proximity.compute_minutes_to_active(
            network, active_df, exclude_self
        )
        return [row[-1] for row in nearest_df.orderBy("date", "zone").collect()]

    assert collect_minutes(exclude_self=False) == [0, 10, 30, 0, 10, 0]
    assert collect_minutes(exclude_self=True) == [None, 10, 30, 30, 10, 30]
    assert to_sorted_rows(proximity.find_unmatched_active_rows(network, active_df)) == [
        ("X", day(2)),
        ("X", day(3)),
    ]


def test_multi_block_matrix_matches_brute_force(table, many_partitions):
    rng = random.Random(5)
    zones = [f"Z{i}" for i in range(2 * roads.BLOCK_SIZE + 1)]
    minutes = {
        a: [0 if a == b else rng.choice([None, rng.random()]) for b in zones]
        for a in zones
    }
    active_by_date = {
        day(n): rng.sample(range(len(zones) - 1), 3) + [len(zones) - 1]
        for n in (1, 31, 32, 400)
    }
    expected = [
        (
            zone,
            date,
            min(
                (
                    times[j]
                    for j in indices
                    if zones[j] != zone and times[j] is not None
                ),
                default=None,
            ),
        )
        for zone, times in minutes.items()
        for date, indices in active_by_date.items()
    ]
    active_df = table(
        "zone string, date date",
        [(zones[j], date) for date, indices in active_by_date.items() for j in indices],
    )
    network = matrix_network(table, minutes)
    assert to_sorted_rows(
        proximity.compute_minutes_to_active(network, active_df, exclude_self=True)
    ) == sorted(expected)

    expected += [
        ("Z1", day(2), None),
        ("Z1", day(200), None),
        ("Elsewhere", day(1), None),
    ]
    keys_df = table("zone string, date date", [row[:2] for row in expected])
    assert to_sorted_rows(
        proximity.with_minutes_to_active(keys_df, network, active_df, exclude_self=True)
    ) == sorted(expected)


def test_active_zone_list_is_sorted_across_range_partitions(table, many_partitions):
    zones = [f"Z{i}" for i in range(500)] + ["é", "a", "A b", "A"]
    active_df = table(
        "zone string, date date", [(zone, day(1)) for zone in zones] + [("B", day(2))]
    )
    assert to_sorted_rows(proximity.list_active_zones_by_date(active_df)) == [
        (day(1), 504, "|".join(sorted(zones))),
        (day(2), 1, "B"),
    ]


def test_training_table_proximity_can_include_own_zone(spark, awkward_dir):
    training_df = training.training_table(
        spark, awkward_dir, settings=Settings(exclude_self=False)
    )
    with_cases_df = training_df.filter("cumulative_suspected_cases > 0").select(
        "min_minutes_to_active_zone"
    )
    assert to_sorted_rows(with_cases_df.dropna().distinct()) == [(0,)]


def test_proximity_job_reports_invalid_matrices_and_unmatched_zones(
    spark, awkward_dir, tmp_path
):
    travel.nearest_other_active(spark, awkward_dir, tmp_path)
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/unsound_matrices").select("matrix_id")
    ) == [(3,), (4,), (5,)]
    unmatched_df = spark.read.parquet(f"{tmp_path}/unmatched_active")
    # "aba" is unmatched because alias resolution maps it to its canonical name in the matrices.
    assert to_sorted_rows(unmatched_df.select("zone").distinct()) == [
        ("#1 Camp",),
        ("aba",),
        ("北区",),
    ]


@pytest.mark.parametrize("check", [travel.matrix_check, travel.alias_conflicts])
def test_strict_checks_raise_only_on_violations(spark, awkward_dir, empty_dir, check):
    assert check(spark, empty_dir, strict=True).isEmpty()
    with pytest.raises(DataQualityError):
        check(spark, awkward_dir, strict=True)


def test_unknown_epicentre_raises(spark, awkward_dir):
    with pytest.raises(MissingInputError, match="Zando"):
        travel.time_to_epicentre(spark, awkward_dir, Settings(epicentre="Zando"))
