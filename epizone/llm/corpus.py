"""Helpers for reading corpus tables, splitting them into training and holdout sets, and fitting models on them."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from epizone.llm import language_id, toxicity

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def in_fold(id_col: str, fold: int, n_folds: int) -> Column:
    """Check whether a row is in a fold. Folds are assigned by hashing the id, so they are stable as the corpus grows."""
    return (crc32(col(id_col).cast("string")) % n_folds).eqNullSafe(fold)


def is_classifier_holdout() -> Column:
    """Return a predicate for the one third of documents held out from classifier training."""
    return in_fold("doc_id", 1, 3)


def is_language_model_holdout() -> Column:
    """Return a predicate for the one tenth of documents held out from language model training."""
    return in_fold("doc_id", 0, 10)


def fit_language_id(spark: SparkSession, data_dir: str) -> language_id.LanguageCrf:
    """Fit the language identification model on the training documents, using ``lang`` as the label."""
    return language_id.fit(
        read(spark, data_dir, "documents").filter(~is_classifier_holdout())
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on the training documents that have a row in ``labels``."""
    labels_df = (
        read(spark, data_dir, "labels")
        .filter(~is_classifier_holdout())
        .select("doc_id", "toxic")
    )
    return toxicity.fit(read(spark, data_dir, "documents"), labels_df)
