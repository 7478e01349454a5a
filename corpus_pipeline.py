"""Preprocessing pipeline that turns raw documents into token ids for training.

Each stage takes the session, the output of the previous stage, and the directory of the corpus tables.
Classifiers are trained on the labelled documents in that directory, so the models do not depend on a stage's input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epizone.llm import (
    byte_bpe,
    corpus,
    decontamination,
    jaccard_join,
    language_id,
    toxicity,
)
from epizone.llm.tasks import text_or_empty
from epizone.sources.folders import scratch_scope
from epizone.sources.outputs import OutputWriter


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters (including null texts) or no dominant language."""
    return language_id.filter_by_language(docs, corpus.fit_language_id(spark, sf_dir))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, corpus.fit_toxicity(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. Texts without words are all kept."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, corpus.read(spark, sf_dir, "benchmark")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``token_ids`` and a ``round_trip`` check. Null text is treated as empty."""
    ranks_path = corpus.get_tokenizer_path(corpus.BPE_RANKS_FILE)
    encoded_df = byte_bpe.encode(
        docs, ranks_path, outputs=("n_tokens", "token_ids", "decoded")
    )
    round_trip = col("decoded") == text_or_empty("text").cast("binary")
    return encoded_df.withColumn("round_trip", round_trip).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet and reading it back for the next stage.

    Each result is written under its stage name in ``out_dir``, which defaults to a new directory in shared storage.
    """
    writer = OutputWriter(spark, out_dir)
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = writer.table(name, stage(spark, docs, sf_dir))
    return docs
