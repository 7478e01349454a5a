"""A toxicity classifier that mitigates bias against identity terms.

Abusive text often names the group it targets, so a naive classifier learns to flag the identity terms themselves. This
model also trains on copies of its labelled sentences with the identity terms swapped, and penalises any difference in
their scores (counterfactual logit pairing; Garg et al., 2019). It is a logistic regression on the words, bigrams and
character n-grams that are significantly more frequent in toxic texts, so surrounding benign text does not dilute the
score of an insult, regardless of document length.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from epizone.llm.arrays import (
    hash_to_buckets,
    combine_hashes,
    hash_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_numpy,
)
from epizone.llm.identity_terms import build_counterfactual_pairs
from epizone.llm.sampling import stratified_sample, sample_texts
from epizone.llm.shingles import compute_shingle_sets
from epizone.llm.tasks import (
    CHUNK_BYTES,
    iter_text_chunks,
    checkpoint_to_storage,
    broadcast_model,
    apply_text_udf,
    text_or_empty,
    expand_struct,
)
from epizone.llm.tokens import (
    LETTER,
    NUMBER,
    Tokens,
    tokenize_case_folded,
    case_folding_table,
    extract_subword_features,
)

THRESHOLD = 0.7

GRAM_SIZES = (4, 5)
MAX_FEATURES = 10_000
MAX_PAIRS = 8_000
PREFILTER_BITS = 20
# Training treats every n-gram as a candidate feature, so it needs far more memory per input byte than scoring.
TRAINING_CHUNK_BYTES = 1 << 18
# Minimum log-likelihood ratio for a feature's association with toxic texts. Many features reach lower values by chance.
MIN_EVIDENCE = 5
# A feature must also be at least this many times as frequent in toxic texts as in clean ones.
MIN_RATIO = 2.5
# A weight's prior standard deviation is at most this factor times its feature's squared log frequency ratio.
WEIGHT_PRIOR_SCALE = 0.7
BIAS_PRIOR_SCALE = 2.0
NEWTON_STEPS = 10
LINE_SEARCH_STEP_SIZES = (2, 1, 1 / 2, 1 / 8, 1 / 64, 0)
CONJUGATE_GRADIENT_STEPS = 40


class LogCountMatrix(NamedTuple):
    """A sparse document-term matrix of ``log1p(count)`` values, in COO format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def back(self, residuals: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``X.T @ residuals``."""
        return np.bincount(
            self.columns, self.values * residuals[self.rows], self.shape[1]
        )


def _features(words: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the type IDs and hashes of the n-gram and whole-word features, and the bigram hash at each token."""
    type_ids, ngram_hashes = extract_subword_features(words.types, GRAM_SIZES)
    word_hashes = hash_strings(words.types)
    token_hashes = word_hashes[words.ids]
    next_hashes = np.roll(token_hashes, -1)
    next_hashes[words.offsets[words.offsets > 0] - 1] = 0
    return (
        np.append(type_ids, np.arange(len(word_hashes))),
        np.append(ngram_hashes, word_hashes),
        combine_hashes(token_hashes, next_hashes),
    )


class FeatureSet:
    """A feature vocabulary keyed by full 64-bit hashes, so rare words do not collide with toxic features."""

    def __init__(self, hashes: np.ndarray, folding_table: np.ndarray) -> None:
        self.hashes = np.sort(hashes)
        self.folding = folding_table
        self.sieve = np.zeros(1 << PREFILTER_BITS, bool)
        self.sieve[hash_to_buckets(self.hashes, PREFILTER_BITS)] = True

    def count(
        self, texts: pa.Array, chunk_bytes: int = TRAINING_CHUNK_BYTES
    ) -> LogCountMatrix:
        """Count the features in each text and return the log-scaled document-term matrix."""
        cell_keys, counts, row_offset = [], [], 0
        for chunk in iter_text_chunks(texts, chunk_bytes):
            chunk_keys, chunk_counts = self._cells(
                tokenize_case_folded(chunk, self.folding)[0]
            )
            cell_keys.append(chunk_keys + (row_offset << 32))
            counts.append(chunk_counts)
            row_offset += len(chunk)
        rows, columns = np.divmod(np.concatenate(cell_keys), 1 << 32)
        return LogCountMatrix(
            rows,
            columns,
            np.log1p(np.concatenate(counts)),
            (len(texts), len(self.hashes)),
        )

    def support(self, texts: pa.Array) -> np.ndarray:
        """Return each feature's support, based on the number of distinct (text, word) pairs that contain it.

        The sum of capped per-text log counts is used where it is larger, so repeating a word adds little support.
        """
        word_support, text_support = np.zeros((2, len(self.hashes)))
        for words, _ in (
            tokenize_case_folded(chunk, self.folding)
            for chunk in iter_text_chunks(texts, TRAINING_CHUNK_BYTES)
        ):
            text_word_keys, _ = np.unique_counts(
                offsets_to_segment_ids(words.offsets) << 32 | words.ids
            )
            type_ids, feature_hashes, _ = _features(words)
            matched, columns = self._find(feature_hashes)
            np.add.at(
                word_support,
                columns,
                np.bincount(text_word_keys % (1 << 32)).astype(float)[
                    type_ids[matched]
                ],
            )
            cell_keys, counts = self._cells(words)
            np.add.at(
                text_support, cell_keys % (1 << 32), np.minimum(np.log2(counts + 1), 2)
            )
        return np.maximum(word_support, text_support)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes that are in the vocabulary, and their column indices."""
        candidates = np.flatnonzero(self.sieve[hash_to_buckets(hashes, PREFILTER_BITS)])
        columns = np.searchsorted(self.hashes, hashes[candidates]) % max(
            len(self.hashes), 1
        )
        is_match = self.hashes[columns] == hashes[candidates]
        return candidates[is_match], columns[is_match]

    def _cells(self, words: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys of the non-zero cells, packed as ``text_index << 32 | column``, and their counts."""
        type_ids, feature_hashes, bigram_hashes = _features(words)
        matched, columns = self._find(feature_hashes)
        matches_per_type = np.bincount(type_ids[matched], minlength=len(words.types))
        token_positions = np.flatnonzero(matches_per_type[words.ids])
        token_types = words.ids[token_positions]
        columns_by_type = columns[np.argsort(type_ids[matched], kind="stable")]
        columns = columns_by_type[
            concat_ranges(
                lengths_to_offsets(matches_per_type)[token_types],
                matches_per_type[token_types],
            )
        ]
        bigram_positions, bigram_columns = self._find(bigram_hashes)
        positions = np.append(
            np.repeat(token_positions, matches_per_type[token_types]), bigram_positions
        )
        return np.unique_counts(
            offsets_to_segment_ids(words.offsets)[positions] << 32
            | np.append(columns, bigram_columns)
        )


def _select_features(
    toxic_texts: pa.Array, clean_texts: pa.Array, folding_table: np.ndarray
) -> tuple[FeatureSet, np.ndarray]:
    """Return the features significantly more frequent in toxic texts, and the prior scale of each one's weight."""
    token_chunks = (
        tokenize_case_folded(chunk, folding_table)[0]
        for chunk in iter_text_chunks(toxic_texts, TRAINING_CHUNK_BYTES)
    )
    hash_chunks = (np.concatenate(_features(words)[1:]) for words in token_chunks)
    hashes = np.unique_counts(
        np.concatenate(
            [np.unique_counts(chunk_hashes).values for chunk_hashes in hash_chunks]
        )
    ).values
    toxic_support = FeatureSet(hashes, folding_table).support(toxic_texts)
    hashes = hashes[toxic_support > 2]
    toxic_support = toxic_support[toxic_support > 2]
    clean_support = FeatureSet(hashes, folding_table).support(clean_texts)

    toxic_rate = toxic_support / (toxic_support + clean_support)
    base_rate = (len(toxic_texts) + 1) / (len(toxic_texts) + len(clean_texts) + 2)
    evidence = toxic_support * np.log(toxic_rate / base_rate) + clean_support * np.log(
        np.maximum(1 - toxic_rate, 1e-12) / (1 - base_rate)
    )
    ratio = (toxic_support + 0.5) / (clean_support + 0.5) * (1 - base_rate) / base_rate
    log_ratio = np.log(ratio) * (ratio >= MIN_RATIO)
    prior_scales = (
        WEIGHT_PRIOR_SCALE
        * log_ratio**2
        * (1 - MIN_EVIDENCE / np.maximum(evidence, MIN_EVIDENCE))
    )
    top_indices = np.sort(
        np.argsort(-prior_scales, kind="stable")[
            : min(MAX_FEATURES, np.count_nonzero(prior_scales))
        ]
    )
    return FeatureSet(hashes[top_indices], folding_table), prior_scales[top_indices]


def _drop_near_duplicates(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Deduplicate by label and MinHash. Otherwise every word of a frequently copied text would look significant."""
    min_hashes = (
        shingles[:1].sum()
        for chunk in iter_text_chunks(texts, TRAINING_CHUNK_BYTES)
        for shingles in compute_shingle_sets(chunk, 5)
    )
    _, first_indices = np.unique(
        2 * np.fromiter(min_hashes, np.int64) + is_toxic, return_index=True
    )
    return texts.take(first_indices), is_toxic[first_indices]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` using conjugate gradients with a diagonal preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = preconditioner * residual
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(CONJUGATE_GRADIENT_STEPS):
        if sq_norm <= 1e-6 * initial_sq_norm:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (preconditioner * residual), sq_norm
        direction = preconditioner * residual + sq_norm / prev_sq_norm * direction
    return solution


class ToxicityModel:
    """A logistic regression model with at most ``MAX_FEATURES`` weights and a bias."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray, fairness: float) -> None:
        """Minimise log loss plus a ridge penalty and the squared counterfactual logit gaps, using Newton's method."""
        folding_table = case_folding_table((LETTER, NUMBER))
        self.features, prior_scales = _select_features(
            texts.filter(is_toxic), texts.filter(~is_toxic), folding_table
        )
        counts = self.features.count(texts)
        pairs = build_counterfactual_pairs(to_numpy(texts), MAX_PAIRS)
        factual, counterfactual = (
            self.features.count(pa.array(sentences)) for sentences in zip(*pairs)
        )
        # The last element of the weight vector is the bias.
        prior_variances = np.append(prior_scales, BIAS_PRIOR_SCALE) ** 2

        def compute_loss(weights: np.ndarray) -> float:
            logits = counts.times(weights) + weights[-1]
            logit_gaps = factual.times(weights) - counterfactual.times(weights)
            penalties = fairness * logit_gaps @ logit_gaps + weights @ (
                weights / prior_variances
            )
            return (
                np.logaddexp(0, np.where(is_toxic, -logits, logits)).sum()
                + penalties / 2
            )

        def compute_gradient(residuals: np.ndarray, weights: np.ndarray) -> np.ndarray:
            weighted_gaps = fairness * (
                factual.times(weights) - counterfactual.times(weights)
            )
            data_gradient = (
                counts.back(residuals)
                + factual.back(weighted_gaps)
                - counterfactual.back(weighted_gaps)
            )
            return np.append(data_gradient, residuals.sum()) + weights / prior_variances

        def compute_newton_step(weights: np.ndarray) -> np.ndarray:
            probabilities = _sigmoid(counts.times(weights) + weights[-1])
            curvature = probabilities * (1 - probabilities)
            gradient = compute_gradient(probabilities - is_toxic, weights)
            return _solve_conjugate_gradient(
                lambda v: compute_gradient(curvature * (counts.times(v) + v[-1]), v),
                gradient,
                prior_variances,
            )

        weights = np.zeros_like(prior_variances)
        for _ in range(NEWTON_STEPS):
            step = compute_newton_step(weights)
            weights = min(
                (weights - step_size * step for step_size in LINE_SEARCH_STEP_SIZES),
                key=compute_loss,
            )
        self.weights = weights[:-1]
        self.bias = weights[-1]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(
            self.features.count(texts, CHUNK_BYTES).times(self.weights) + self.bias
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    fairness: float = 1.0,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Fit a model on a sample of labelled texts, splitting ``max_rows`` and ``max_bytes`` evenly between the labels.

    Documents with no text, or with a label other than 0 or 1, are ignored. If none remain, the model scores every
    text 0.5. ``fairness`` is the weight of the counterfactual penalty; set it to 0 to disable the penalty.
    """
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    label = col(label_col).try_cast("int")
    valid_labels_df = labels.filter(label.isin(0, 1)).select(
        col(id_col).alias("id"), label.cast("string").alias("label")
    )
    # Sample the IDs first and broadcast them to avoid shuffling the texts.
    sampled_ids_df = stratified_sample(
        valid_labels_df.join(texts.select("id"), "id", "left_semi"), "id", max_rows
    )
    train_texts, train_labels = sample_texts(
        checkpoint_to_storage(texts.join(broadcast(sampled_ids_df), "id")),
        max_rows,
        max_bytes,
    )
    return ToxicityModel(
        *_drop_near_duplicates(train_texts, to_numpy(train_labels) == "1"), fairness
    )


def _predict_scores(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    spark = docs.sparkSession
    model_bc = broadcast_model(spark, model)
    return apply_text_udf(
        spark,
        text_col,
        "score double",
        lambda texts: {"score": model_bc.value.predict(texts)},
    )


def score(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add each full text's toxicity ``score`` (0 to 1) and ``predicted`` label (1 if ``score >= threshold``, else 0).

    Null or empty texts get the model's lowest score. No shuffle is required. All rows are preserved, including
    duplicates, and existing columns with these names are overwritten.
    """
    scored_df = expand_struct(docs, _predict_scores(docs, model, text_col))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, leaving their columns unchanged."""
    return docs.filter(_predict_scores(docs, model, text_col)["score"] < threshold)
