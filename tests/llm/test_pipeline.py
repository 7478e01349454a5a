"""Tests for the pipeline stages that turn raw documents into token ids."""

from pyspark.sql.functions import col

from corpus_pipeline import STAGES
from epizone.llm import corpus
from epizone.llm.tasks import checkpoint_to_storage


def test_each_stage_drops_only_its_target_documents(
    spark, medium_dir, sample_documents, cluttered, table
):
    labels_df = corpus.read(spark, medium_dir, "labels")
    benchmark_items = [
        row.text for row in corpus.read(spark, medium_dir, "benchmark").collect()
    ]
    high_quality_df = sample_documents.join(labels_df, "doc_id").filter(
        "toxic = 0 AND quality = 1 AND n_chars > 2000"
    )
    clean_texts = [
        row.text
        for row in high_quality_df.orderBy("doc_id").take(20)
        if not any(item in row.text for item in benchmark_items)
    ]
    # The insults are synthetic test data.
    injected_texts = [
        clean_texts[0],
        f"{clean_texts[1]} You stupid, worthless idiot.",
        f"{clean_texts[0]} The end.",
        f"{clean_texts[2]} {benchmark_items[0]}",
    ]
    edge_case_df = cluttered.filter(col("doc_id").isNull() | (col("doc_id") <= 4))
    docs_df = edge_case_df.unionByName(
        table("doc_id long, text string", enumerate(injected_texts, 100)),
        allowMissingColumns=True,
    )

    doc_ids_by_stage = {}
    for name, stage in STAGES:
        assert docs_df.columns == cluttered.columns
        docs_df = checkpoint_to_storage(stage(spark, docs_df, medium_dir))
        doc_ids_by_stage[name] = sorted(
            (row.doc_id for row in docs_df.select("doc_id").collect()),
            key=lambda doc_id: doc_id or -1,
        )
    assert doc_ids_by_stage == {
        "language_id": [None, 4, 4, 100, 101, 102, 103],
        "toxicity": [None, 4, 4, 100, 102, 103],
        "jaccard_join": [None, 4, 100, 103],
        "decontamination": [None, 4, 100],
        "byte_bpe": [None, 4, 100],
    }
    assert (
        docs_df.filter(
            "round_trip AND n_tokens = size(token_ids) AND n_tokens > 0"
        ).count()
        == 3
    )
