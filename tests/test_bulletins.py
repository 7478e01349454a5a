"""Tests for zone name matching and bulletin briefings. All texts are synthetic."""

import random

import pytest

from epizone.operators.gazetteer import MAX_BROADCAST_CHARS, MAX_FILTER_WORDS, Gazetteer
from epizone.plans import bulletins


@pytest.mark.parametrize(
    "limit, filter_words",
    [(MAX_BROADCAST_CHARS, MAX_FILTER_WORDS), (0, MAX_FILTER_WORDS), (0, 1)],
    ids=["broadcast", "joined", "joined with a saturated filter"],
)
def test_gazetteer_matches_brute_force_search(
    table, many_partitions, monkeypatch, limit, filter_words
):
    monkeypatch.setattr("epizone.operators.gazetteer.MAX_FILTER_WORDS", filter_words)
    rng = random.Random(9)

    def generate_text(length):
        return "".join(rng.choices([*"aaAbbBéÉİ .\n", "\N{AMBULANCE}"], k=length))

    texts = {
        f"T{i}": generate_text(length)
        for i, length in enumerate([0, 1, 5, 4095, 4096, 4097, 600, 9000])
    }
    names_from_texts = [
        texts["T7"][4090:4102],
        texts["T7"][4000:4500],
        texts["T7"][-9:],
        texts["T2"] + "x",
    ]
    names = {generate_text(rng.randrange(9)) for _ in range(200)}.union(
        names_from_texts
    )
    gazetteer = Gazetteer(table("zone string", ([name] for name in names)), limit)
    tagged_df = gazetteer.tag(table("source string, body string", texts.items()))
    assert {row.source: row.affected_zones for row in tagged_df.collect()} == {
        source: sorted(name for name in names if name and name.lower() in text.lower())
        for source, text in texts.items()
    }


def test_written_briefings_preserve_array_columns(spark, awkward_dir, tmp_path):
    bulletins.bulletin_briefings(spark, awkward_dir, tmp_path)
    briefing = (
        spark.read.parquet(f"{tmp_path}/briefings").filter("source = 'NOTE10'").first()
    )
    assert briefing.severity_flags == ["cross-border"]
    assert briefing.summary == (
        "Latest bulletin (NOTE10) reports 51,200 confirmed cases; 300 deaths; case-fatality ratio 0.6%. "
        "Zones named: ABA, Aba, Aba Nord, a, aba. Cross-border risk flagged."
    )
