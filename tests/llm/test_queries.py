"""Tests for the corpus jobs on sample and empty tables."""

import hashlib
import runpy
import struct
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

import corpus_pipeline
from epizone.llm import byte_bpe, corpus, queries, queries_sql
from tests.comparing import assert_same_rows
from tests.llm.test_byte_bpe import make_tiktoken_encoding
from tests.llm.texts import collect_sorted_by_id

TABLES = ("documents", "labels", "benchmark", "embeddings")


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_sql(sql, **tables):
    with duckdb.connect() as conn:
        for name, arrow_table in tables.items():
            conn.register(name, arrow_table)
        return pa.table(conn.sql(sql).arrow())


def copy_tables(data_dir, out_dir, transform):
    for name in TABLES:
        pq.write_table(
            transform(name, read_table(data_dir, name)), out_dir / f"{name}.parquet"
        )
    return str(out_dir)


def get_fold_mask(arrow_table, fold, n_folds):
    return [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold
        for doc_id in arrow_table["doc_id"].to_pylist()
    ]


def test_similar_documents_match_reference_sql(spark, medium_dir):
    expected = run_sql(
        queries_sql.SIMILAR_DOCUMENTS, documents=read_table(medium_dir, "documents")
    )
    assert_same_rows(queries.similar_documents(spark, medium_dir), expected)


def test_similar_embeddings_match_reference_sql(spark, medium_dir, tmp_path):
    vectors = read_table(medium_dir, "embeddings")
    rows = vectors.to_pylist()

    def perturb_embedding(index, row):
        embedding = [
            x + index / 250 * y
            for x, y in zip(row["embedding"], rows[-index]["embedding"])
        ]
        return row | {"vec_id": 10_000 + index, "embedding": embedding}

    perturbed_rows = [
        perturb_embedding(*indexed_row) for indexed_row in enumerate(rows[:50] * 4)
    ]
    vectors = pa.Table.from_pylist(rows + perturbed_rows, vectors.schema)
    pq.write_table(vectors, tmp_path / "embeddings.parquet")
    expected = run_sql(queries_sql.SIMILAR_EMBEDDINGS, embeddings=vectors)
    assert 50 < expected["kept"].to_pylist().count(False) < 200
    assert_same_rows(queries.similar_embeddings(spark, str(tmp_path)), expected)


def test_language_model_matches_sql_counts_and_beats_baseline_on_held_out_texts(
    spark, medium_dir
):
    docs = read_table(medium_dir, "documents")
    docs = docs.append_column("held_out", [get_fold_mask(docs, 0, 10)])
    expected = run_sql(queries_sql.WORD_FREQUENCY_SCORES, documents=docs)
    scores = queries.language_model_scores(spark, medium_dir).toArrow()
    assert_same_rows(scores.drop_columns("score"), expected)
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.25


def test_bpe_digests_match_tiktoken_ids_and_original_texts(
    spark, medium_dir, sample_documents
):
    encoding = make_tiktoken_encoding(
        byte_bpe.read_ranks(corpus.get_tokenizer_path(corpus.BPE_RANKS_FILE))
    )
    expected = []
    for text in collect_sorted_by_id(sample_documents, "text"):
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((len(ids), *digests))
    assert (
        collect_sorted_by_id(
            queries.bpe_round_trip(spark, medium_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_flags_only_documents_containing_benchmark_items(
    spark, medium_dir, sample_documents
):
    benchmark_items = read_table(medium_dir, "benchmark")["text"].to_pylist()
    expected = [
        any(item in text for item in benchmark_items)
        for text in collect_sorted_by_id(sample_documents, "text")
    ]
    assert (
        any(expected)
        and collect_sorted_by_id(
            queries.benchmark_contamination(spark, medium_dir), "contaminated"
        )
        == expected
    )


def test_language_id_is_accurate_on_held_out_documents(
    spark, medium_dir, sample_documents
):
    held_out_df = (
        queries.document_languages(spark, medium_dir)
        .where("held_out")
        .join(sample_documents, "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("lang_pred") == col("lang")).cast("int"))).first()[0]
        > 0.99
    )


def test_detects_held_out_toxicity_with_low_false_positive_rate(spark, medium_dir):
    labels_df = corpus.read(spark, medium_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    flag_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert flag_rate_by_label[1] > 0.7 and flag_rate_by_label[0] < 0.02


@pytest.mark.parametrize("job", [queries.document_languages, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_predictions(spark, small_dir, tmp_path, job):
    def corrupt_held_out_labels(name, arrow_table):
        column, wrong_label = {"documents": ("lang", "xx"), "labels": ("toxic", 1)}.get(
            name, (None, None)
        )
        if not column:
            return arrow_table
        values = [
            wrong_label if is_held_out else value
            for value, is_held_out in zip(
                arrow_table[column].to_pylist(), get_fold_mask(arrow_table, 1, 3)
            )
        ]
        return arrow_table.drop_columns(column).append_column(column, [values])

    corrupted_df = job(spark, copy_tables(small_dir, tmp_path, corrupt_held_out_labels))
    original_df = job(spark, small_dir)
    assert_same_rows(corrupted_df.drop("lang_spans"), original_df.drop("lang_spans"))


@pytest.mark.parametrize(
    "job",
    [
        queries.benchmark_contamination,
        queries.document_licences,
        queries.bpe_round_trip,
        queries.language_model_scores,
        queries.unigram_token_counts,
        queries.similar_embeddings,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, small_dir, tmp_path, job):
    assert (
        job(
            spark,
            copy_tables(small_dir, tmp_path, lambda _, arrow_table: arrow_table[:0]),
        ).collect()
        == []
    )


def test_job_runs_from_command_line(spark, medium_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        [
            "epizone.llm",
            "document_licences",
            medium_dir,
            "--result",
            f"{tmp_path}/found",
        ],
    )
    runpy.run_module("epizone.llm", run_name="__main__")
    detected_licences = (
        pq.read_table(tmp_path / "found").sort_by("doc_id")["licences"].to_pylist()
    )
    texts = read_table(medium_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    assert ["MIT" in licences for licences in detected_licences] == [
        "under the MIT License" in text for text in texts
    ]
