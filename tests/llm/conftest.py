"""Document fixtures for the corpus tests."""

import pytest

from epizone.llm import corpus
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that creates a (``doc_id``, ``text``) DataFrame from texts, with ids starting at 0."""
    return lambda texts: table(DOCUMENTS_SCHEMA, enumerate(texts))


@pytest.fixture(scope="session")
def cluttered(table):
    """Edge-case documents with a duplicate row, a null id, and extra columns that collide with operator columns."""
    extra_cols = [
        "score",
        "predicted",
        "n_tokens",
        "id",
        "lang_pred",
        "licences",
        "turns",
        "decoded",
        "identity",
        "`a.b`",
    ]
    schema = ", ".join(
        [
            DOCUMENTS_SCHEMA,
            *(f"{name} string" for name in extra_cols),
            "extras map<string, int>",
        ]
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (None, "the text of a row that has no id"),
    ]
    return table(
        schema, [(*row, *["mine"] * len(extra_cols), {"a": 1}) for row in rows]
    )


@pytest.fixture(scope="session")
def sample_documents(spark, medium_dir):
    return corpus.read(spark, medium_dir, "documents")
