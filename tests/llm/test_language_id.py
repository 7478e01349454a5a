"""Tests for word-level and document-level language identification."""

import random

import pytest

from epizone.llm import language_id
from tests.llm.texts import generate_words, collect_sorted_by_id

# Three synthetic languages. The word "ok" appears in the training data for all of them.
SYLLABLES = {"ka": "ka lo mi nu pe", "sh": "sch tz ü ein ach", "ру": "да не мы ст"}


def make_sentence(rng, language, n_words=12):
    return " ".join(generate_words(rng, n_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def model(table):
    rng = random.Random(8)
    languages = ["ka"] * 200 + ["sh", "ру"] * 20
    rows = [
        (f"{make_sentence(rng, lang)} ok {make_sentence(rng, lang)}", lang)
        for lang in languages
    ]
    rows += [
        (None, "ka"),
        ("", "ka"),
        ("123", "digits"),
        (make_sentence(rng, "sh"), None),
    ]
    return language_id.fit(table("text string, lang string", rows))


def test_splits_code_switched_text_at_language_boundaries(documents, model):
    rng = random.Random(9)
    first = make_sentence(rng, "ka", 20)
    quoted = make_sentence(rng, "sh", 10).upper()
    last = make_sentence(rng, "ka", 10)
    text = f"🙂 {first}: “{quoted}” – {last}."
    [(_, _, language, score, spans)] = language_id.identify_languages(
        documents([text]), model
    ).collect()
    assert [(text[span.start : span.end], span.lang) for span in spans] == [
        (first, "ka"),
        (quoted, "sh"),
        (last, "ka"),
    ]
    assert (language, score) == ("ka", pytest.approx(0.75, abs=0.03))


def test_infers_language_of_ambiguous_word_from_context(documents, model):
    result_df = language_id.identify_languages(
        documents(["kalo mi ok nupe", "schtz ein ok achü", "дане мы ok стда"]), model
    )
    assert [
        [span.lang for span in spans]
        for spans in collect_sorted_by_id(result_df, "lang_spans")
    ] == [["ka"], ["sh"], ["ру"]]


def test_texts_without_letters_are_undetermined(documents, model):
    result_df = language_id.identify_languages(
        documents([None, "", " \n", "12 + 34", "́́ ²"]), model
    )
    assert (
        collect_sorted_by_id(result_df, "lang_pred", "score", "lang_spans")
        == [("und", 0, [])] * 5
    )


def test_preserves_edge_case_rows_with_scores_in_range(cluttered, model):
    result_df = language_id.identify_languages(cluttered, model)
    assert result_df.columns == [*cluttered.columns, "lang_spans"]
    assert (
        result_df.filter(
            "score BETWEEN 0 AND 1 AND lang_pred IN ('ka', 'sh', 'ру', 'und')"
        ).count()
        == cluttered.count()
    )


def test_filter_keeps_bilingual_and_drops_trilingual_documents(documents, model):
    rng = random.Random(10)
    ka, sh, ru = (make_sentence(rng, lang) for lang in SYLLABLES)
    docs_df = documents([ka, sh, f"{ka} {sh}", f"{ka} {sh} {ru}", None, "42"])
    assert collect_sorted_by_id(
        language_id.filter_by_language(docs_df, model), "doc_id"
    ) == [0, 1, 2]
    assert collect_sorted_by_id(
        language_id.filter_by_language(docs_df, model, min_score=0.9, languages=["sh"]),
        "doc_id",
    ) == [1]


def test_model_fit_on_empty_data_predicts_undetermined(documents, table):
    model = language_id.fit(table("text string, lang string", []))
    assert collect_sorted_by_id(
        language_id.identify_languages(documents(["some words"]), model), "lang_pred"
    ) == ["und"]
