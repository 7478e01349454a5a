"""Test pigeonhole-based approximate matching against the full edit-distance matrix."""

import random

import numpy as np
import pyarrow as pa
import pytest

from epizone.llm.decontamination import ItemIndex, drop_contaminated, find_contamination
from tests.comparing import to_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS

BENCHMARK_SCHEMA = "item_id long, text string"
# A synthetic benchmark question.
QUESTION = "Which river crosses the old town of Valdoria, and how many bridges span it?"


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != char)))
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


@pytest.mark.parametrize("error_rate", [0, 0.01, 0.1, 0.25])
def test_finds_exactly_the_items_within_max_edit_distance(error_rate):
    rng = random.Random(6)

    def random_text(length):
        return "".join(rng.choices("abcdeá", k=length))

    def mutate(item):
        for _ in range(
            int(error_rate * len(item) * rng.uniform(0.8, 1.8)) + rng.randint(0, 1)
        ):
            pos = rng.randrange(len(item))
            item = (
                item[:pos]
                + random_text(rng.randint(0, 1))
                + item[pos + rng.randint(0, 1) :]
            )
        return item

    items = [random_text(length) for length in (8, 20, 63, 64, 65, 130, 210)] + [
        "ab" * 20
    ]
    texts = [
        random_text(rng.choice([0, 30]))
        + mutate(item)
        + random_text(rng.choice([0, 30]))
        for item in items * 12
    ]
    texts += ["", items[5][:70], items[5][70:], "ab" * 300]
    matches_per_text = ItemIndex(range(len(items)), items, error_rate, 1).search(
        pa.array(texts)
    )
    for text, matches in zip(texts, matches_per_text):
        distances = [min_substring_edit_distance(item, text) for item in items]
        expected = [
            (i, d)
            for i, d in enumerate(distances)
            if d <= int(error_rate * len(items[i]))
        ]
        assert [match[:2] for match in matches] == expected
        assert all(
            min_substring_edit_distance(items[i], text[start:end]) == distance
            for i, distance, start, end in matches
        )
    assert 20 < sum(map(len, matches_per_text))


@pytest.mark.parametrize("shard_chars", [10_000, 60])
def test_span_offsets_refer_to_original_text(documents, table, shard_chars):
    reformatted = (
        "WHICH river -- crosses the old\ntown of Valdoria and how many bridges span it"
    )
    fuzzy_then_exact = f"{QUESTION.replace('old', 'odd')} {QUESTION}"
    texts = [
        f"🙂 Quiz!  {reformatted}?",
        fuzzy_then_exact,
        QUESTION.replace("old", "new"),
        QUESTION[:45],
    ]
    items = [
        (1, QUESTION),
        *enumerate(
            [QUESTION, None, "", "?!", "river", "no text holds this other question"], 1
        ),
    ]
    matches_df = find_contamination(
        documents([*texts, *EDGE_CASE_TEXTS]),
        table(BENCHMARK_SCHEMA, items),
        shard_chars=shard_chars,
    )
    assert to_sorted_rows(matches_df) == [
        (0, 1, 0, 9, 9 + len(reformatted)),
        (1, 1, 0, 76, 150),
        (2, 1, 3, 0, 74),
    ]


def test_drops_only_contaminated_rows_regardless_of_id(cluttered, table):
    benchmark_df = table(
        BENCHMARK_SCHEMA,
        [(1, EDGE_CASE_TEXTS[4]), (None, "text of a row that has no id")],
    )
    clean_df = drop_contaminated(cluttered, benchmark_df)
    assert clean_df.schema == cluttered.schema
    assert sorted(row.doc_id for row in clean_df.select("doc_id").collect()) == [
        0,
        1,
        2,
        3,
        5,
        6,
        7,
    ]
    assert (
        drop_contaminated(cluttered, table(BENCHMARK_SCHEMA, [])).count()
        == cluttered.count()
    )
