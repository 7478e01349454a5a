"""Synthetic test texts and helpers for inspecting results."""

import random

from pyspark.sql import DataFrame

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 + 34 = 46 !",
    "It's the same row, and it is in the table twice.",
    "É́té à Zürich: 東京 🙂 \x00 İstanbul ﬁn ſ",
    "x" * 70_000,
    " ".join(f"word{i % 997} and" for i in range(30_000)),
]


def generate_words(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> list[str]:
    """Generate random pseudo-words from the given space-separated syllables."""
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by the DataFrame's first column."""
    sorted_rows = sorted(
        df.select(df.columns[0], *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]


def find_connected_components(
    n_nodes: int, edges: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return the degree and component id (smallest reachable node) of each node, numbered from 0."""
    degrees, component_ids = [0] * n_nodes, list(range(n_nodes))
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]
    return list(zip(degrees, component_ids))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
