"""Jobs that run each corpus operator on the full tables in a data directory, using production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    sha2,
    sort_array,
    struct,
)

from epizone.llm import (
    byte_bpe,
    corpus,
    decontamination,
    embedding_dedup,
    jaccard_join,
    language_id,
    licences,
    maxent_lm,
    token_counts,
    toxicity,
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and list the item ID, distance and span of each match."""
    docs = corpus.read(spark, data_dir, "documents")
    matches_df = decontamination.find_contamination(
        docs, corpus.read(spark, data_dir, "benchmark")
    )
    matches = sort_array(collect_set(struct("item_id", "distance", "start", "end")))
    joined_df = docs.select("doc_id").join(
        matches_df.groupBy("doc_id").agg(matches.alias("matches")), "doc_id", "left"
    )
    return joined_df.select(
        "doc_id",
        col("matches").isNotNull().alias("contaminated"),
        coalesce("matches", array()).alias("matches"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join.cluster_similar_documents(
        corpus.read(spark, data_dir, "documents")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the most restrictive category among them."""
    return licences.scan_licences(
        corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token IDs and decoded bytes."""
    ranks_path = corpus.get_tokenizer_path(corpus.BPE_RANKS_FILE, tokenizer_dir)
    docs = corpus.read(spark, data_dir, "documents")
    return byte_bpe.encode(
        docs, ranks_path, outputs=("n_tokens", "packed_ids", "decoded")
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a language model trained on a 90% split of the corpus."""
    docs = corpus.read(spark, data_dir, "documents")
    held_out = corpus.is_language_model_holdout()
    model = maxent_lm.fit(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scored_df = maxent_lm.score(docs, model).withColumn("held_out", held_out)
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dominant language, that language's share, and the spans of each language."""
    languages_df = language_id.identify_languages(
        corpus.read(spark, data_dir, "documents"),
        corpus.fit_language_id(spark, data_dir),
    )
    held_out = corpus.is_classifier_holdout().alias("held_out")
    return languages_df.select("doc_id", held_out, "lang_pred", "score", "lang_spans")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its predicted label at a threshold of 0.7."""
    scored_df = toxicity.score(
        corpus.read(spark, data_dir, "documents"), corpus.fit_toxicity(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", corpus.is_classifier_holdout().alias("held_out"), "score", "predicted"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count under the unigram tokenizer."""
    model_path = corpus.get_tokenizer_path(
        corpus.SENTENCEPIECE_MODEL_FILE, tokenizer_dir
    )
    return token_counts.count_tokens(
        corpus.read(spark, data_dir, "documents"), model_path
    ).select("doc_id", "n_tokens")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, cluster and ``kept`` flag, deduplicating per label at cosine similarity 0.93."""
    return embedding_dedup.cluster_similar_vectors(
        corpus.read(spark, data_dir, "embeddings"), label_col="label"
    )
