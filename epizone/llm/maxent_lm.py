"""Text scoring with a hashed maximum-entropy language model.

The softmax is factored by class (Goodman, 2001), so each token needs two small softmaxes instead of one large one:

    P(word | history) = P(class | history) * P(slot | class, history) * P(word | slot)

Frequent words get dedicated slots. Other words share slots by alphabetical range and split the slot's probability by
their exact counts, which keeps the vocabulary open. A class is a range of alphabetically adjacent slots. Both softmaxes
sum the weights of the history's n-gram and skip-gram features, hashed into one fixed-size table (Mikolov et al., 2011).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    length,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from epizone.llm.arrays import (
    hash_to_buckets,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_lists,
    to_numpy,
)
from epizone.llm.tasks import (
    iter_text_chunks,
    limit_arrow_batch_bytes,
    checkpoint_to_storage,
    broadcast_model,
    tree_aggregate_arrays,
    apply_text_udf,
    text_or_empty,
    expand_struct,
)
from epizone.llm.tokens import Tokens, tokenize_on_whitespace

# End-of-text token. It cannot collide with a word because words are never empty.
END = b""
# Additive smoothing pseudocount. Also the effective count of an out-of-vocabulary word.
SMOOTHING = 0.1
# Lookback distances for each context feature: a bigram, a trigram, and a bigram that skips one word.
CONTEXT_TEMPLATES = ((1,), (1, 2), (2,))

# Limits on the frequent words broadcast with the model. Counts for all other words are looked up with a join.
HEAD_WORDS = 1 << 17
MAX_HEAD_WORD_BYTES = 64
MIN_HEAD_SHARE = 2.0**-23
DEDICATED_SLOT_SHARE = 0.5

STEP_SIZE = 0.5
# Added to each weight's curvature to keep updates small for rare features.
DAMPING = 4.0
TOKENS_PER_TASK = 2_000_000
BATCH_TOKENS = 2048


def _tokenize(texts: pa.Array) -> Tokens:
    """Split each text on whitespace and append the ``END`` token."""
    types, ids, offsets = tokenize_on_whitespace(texts)
    ids = np.insert(ids, offsets[1:], len(types))
    return Tokens(
        pa.concat_arrays([types, pa.array([END], types.type)]),
        ids,
        offsets + np.arange(len(offsets)),
    )


def _prefix_sort_keys(words: pa.Array) -> np.ndarray:
    """Return integer keys that sort words by their first eight bytes."""
    return (
        to_numpy(pc.binary_slice(words, 0, 8))
        .astype("S8")
        .view(">u8")
        .astype(np.uint64)
    )


class Vocabulary:
    """Stores the most frequent words with their counts, and maps any word to a slot."""

    def __init__(self, words: pa.Array, counts: np.ndarray, n_slots: int) -> None:
        self.words = words
        self.counts = np.append(counts, 0)
        n_dedicated = min(int(DEDICATED_SLOT_SHARE * n_slots), len(words))
        keys = _prefix_sort_keys(words)
        shared_keys = np.sort(keys[n_dedicated:])
        range_bounds = shared_keys[
            :: max(math.ceil(len(shared_keys) / (n_slots - n_dedicated)), 1)
        ]
        self.range_starts = np.unique(np.append(np.uint64(0), range_bounds[1:]))
        ranks = np.argsort(
            np.argsort(np.append(keys[:n_dedicated], self.range_starts), kind="stable")
        )
        self.shared_slots = ranks[n_dedicated:]
        self.slots = np.concatenate(
            [ranks[:n_dedicated], self._shared_slot(keys[n_dedicated:]), [-1]]
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's slot and count. The count is 0 for words that are not among the frequent words."""
        indices = to_numpy(pc.index_in(words, self.words).fill_null(-1))
        slots = self.slots[indices]
        slots[indices < 0] = self._shared_slot(
            _prefix_sort_keys(words.filter(indices < 0))
        )
        return slots, self.counts[indices]

    def _shared_slot(self, keys: np.ndarray) -> np.ndarray:
        return self.shared_slots[
            np.searchsorted(self.range_starts, keys, side="right") - 1
        ]


class SlotModel:
    """Two-level softmax over classes and slots. With zero weights, it reduces to the unigram slot distribution."""

    def __init__(
        self, vocabulary: Vocabulary, masses: np.ndarray, hash_bits: int
    ) -> None:
        self.vocabulary = vocabulary
        self.masses = masses
        self.hash_bits = hash_bits
        self.width = math.isqrt(len(masses))
        masses_by_class = masses.reshape(self.width, self.width) + 1e-12
        priors = np.vstack([masses_by_class.sum(axis=1), masses_by_class])
        # Row 0 holds the log-priors over classes, and row 1 + c the log-priors over the slots of class c.
        self.priors = np.log(priors / priors.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        self.weights = np.zeros((1 << hash_bits, self.width), np.float32)

    def _choices(
        self, slots: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the token slice, weight row indices, targets and probabilities for each batch and softmax level."""
        positions = concat_ranges(0, np.diff(offsets))
        contexts = np.empty((len(CONTEXT_TEMPLATES), len(slots)), np.int64)
        for template_id, distances in enumerate(CONTEXT_TEMPLATES):
            hashes = np.full(len(slots), template_id + 1, np.uint64)
            for distance in distances:
                lagged_slots = np.where(
                    positions >= distance, np.roll(slots, distance), -1
                )
                hashes = combine_hashes(hashes, lagged_slots.view(np.uint64))
            contexts[template_id] = hash_to_buckets(hashes, self.hash_bits)
        ones = np.ones(self.width, np.float32)
        for start in range(0, len(slots), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            classes, slots_in_class = np.divmod(slots[batch], self.width)
            for softmax_ids, targets in (
                (np.zeros_like(classes), classes),
                (classes + 1, slots_in_class),
            ):
                weight_rows = contexts[:, batch] + softmax_ids & len(self.weights) - 1
                probs = self.priors.take(softmax_ids, axis=0)
                for feature_rows in weight_rows:
                    probs += self.weights.take(feature_rows, axis=0)
                np.exp(probs, out=probs)
                probs /= (probs @ ones)[:, None]
                yield batch, weight_rows, targets, probs

    def add_statistics(self, totals: np.ndarray, texts: pa.Array) -> None:
        """Accumulate the observed and expected counts of each (feature, target) pair into ``totals``."""
        tokens = _tokenize(texts)
        # Viewing the floats as complex numbers updates two adjacent sums for the cost of one.
        observed = totals[0].ravel()
        expected = totals[1].view(np.complex64).ravel()
        flat_indices = np.arange(len(expected)).reshape(len(self.weights), -1)
        slots, _ = self.vocabulary.look_up(tokens.types)
        for _, weight_rows, targets, probs in self._choices(
            slots[tokens.ids], tokens.offsets
        ):
            for feature_rows in weight_rows:
                np.add.at(observed, feature_rows * self.width + targets, np.float32(1))
                np.add.at(
                    expected,
                    flat_indices.take(feature_rows, axis=0).ravel(),
                    probs.view(np.complex64).ravel(),
                )

    def step(self, observed: np.ndarray, expected: np.ndarray) -> None:
        """Take a gradient ascent step on the log-likelihood, scaling each weight's update by its inverse curvature."""
        self.weights += (
            STEP_SIZE * (observed - expected) / ((observed + expected) / 2 + DAMPING)
        )

    def partial_scores(self, texts: pa.Array) -> dict:
        """Return each text's score terms that do not need rare-word counts, along with its rare words."""
        types, ids, offsets = _tokenize(texts)
        slots, counts = self.vocabulary.look_up(types)
        context_scores = -np.log10(self.masses[slots])[ids]
        for batch, _, targets, probs in self._choices(slots[ids], offsets):
            context_scores[batch] += np.log10(probs[np.arange(len(targets)), targets])
        is_rare = (counts == 0)[ids]
        return {
            "n_tokens": np.diff(offsets),
            "in_context": segment_sums(context_scores, offsets),
            "log_counts": segment_sums(np.log10(counts + SMOOTHING)[ids], offsets),
            "rare_words": to_lists(
                types.take(ids[is_rare]),
                lengths_to_offsets(segment_sums(is_rare, offsets)),
            ),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: fixed-size weights and a DataFrame of every training ``word`` with its ``count``."""

    slots: SlotModel
    counts: DataFrame
    n_tokens: int
    n_types: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for types, ids, _ in map(_tokenize, iter_text_chunks(batch["text"])):
            yield pa.record_batch(
                {
                    "word": types.cast(pa.binary()),
                    "count": np.bincount(ids, minlength=len(types)),
                }
            )


def _build_unigram_model(
    counts_df: DataFrame, n_tokens: int, n_classes: int, hash_bits: int
) -> SlotModel:
    is_head_candidate = (col("count") >= MIN_HEAD_SHARE * n_tokens) & (
        length("word") <= MAX_HEAD_WORD_BYTES
    )
    head_table = (
        counts_df.filter(is_head_candidate)
        .orderBy(desc("count"), "word")
        .limit(HEAD_WORDS)
        .toArrow()
    )
    words = head_table["word"].combine_chunks().cast(pa.large_binary())
    vocabulary = Vocabulary(words, to_numpy(head_table["count"]), n_classes**2)
    vocabulary_bc = broadcast_model(counts_df.sparkSession, vocabulary)

    def accumulate_masses(masses: np.ndarray, batch: pa.RecordBatch) -> None:
        slots, _ = vocabulary_bc.value.look_up(batch["word"].cast(pa.large_binary()))
        masses += np.bincount(slots, to_numpy(batch["count"]) + SMOOTHING, len(masses))

    masses = tree_aggregate_arrays(
        counts_df, (n_classes**2,), np.float64, accumulate_masses
    )
    # Reserve probability mass in each shared slot for an out-of-vocabulary word in its range.
    masses[vocabulary.shared_slots] += SMOOTHING
    return SlotModel(vocabulary, masses, hash_bits)


def _compute_gradient_stats(
    texts: DataFrame, model: SlotModel, n_tasks: int
) -> np.ndarray:
    model_bc = broadcast_model(texts.sparkSession, model)

    def accumulate_stats(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in iter_text_chunks(batch["text"]):
            model_bc.value.add_statistics(totals, chunk)

    return tree_aggregate_arrays(
        texts, (2, *model.weights.shape), np.float32, accumulate_stats, n_tasks
    )


def fit(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_classes: int = 32,
    hash_bits: int = 15,
    n_steps: int = 4,
    n_epochs: int = 1,
) -> LanguageModel:
    """Count words and train the model on all documents with synchronous gradient updates.

    Each epoch splits the documents into ``n_steps`` mini-batches by id hash. For each mini-batch, the tasks compute
    partial gradients, which are summed to update the weights. ``n_classes`` must be even. The model has
    ``n_classes ** 2`` slots and ``n_classes * 2 ** hash_bits`` weights. Null texts are treated as empty, and
    rows are not deduplicated.
    """
    if n_classes < 2 or n_classes % 2:
        raise ValueError("The number of classes must be even")
    limit_arrow_batch_bytes(docs.sparkSession)
    texts_df = docs.select(
        text_or_empty(text_col).alias("text"),
        pmod(xxhash64(id_col), n_steps).alias("step"),
    )
    counts_df = texts_df.select("text").mapInArrow(
        _count_words, "word binary, count long"
    )
    counts_df = checkpoint_to_storage(
        counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_types = counts_df.agg(zeroifnull(F.sum("count")), count("*")).first()
    model = _build_unigram_model(counts_df, n_tokens, n_classes, hash_bits)
    # Each task sends a full dense gradient, so give it enough tokens to amortise that cost.
    n_tasks = n_tokens // (n_steps * TOKENS_PER_TASK) + 1
    for step in [*range(n_steps)] * n_epochs:
        model.step(
            *_compute_gradient_stats(
                texts_df.filter(col("step") == step), model, n_tasks
            )
        )
    return LanguageModel(model, counts_df, n_tokens, n_types)


def score(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each row of ``docs``, returning its id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    There is one output row per input row, even if ids are null or duplicated. Texts are split on ASCII whitespace,
    A to Z are lower-cased, and an end token is appended. A null text is treated as empty and has only that token.
    ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the whole text, and
    ``base_score`` is its log10 probability under a smoothed unigram baseline.
    """
    spark = docs.sparkSession
    model_bc = broadcast_model(spark, model.slots)
    schema = (
        "n_tokens long, in_context double, log_counts double, rare_words array<binary>"
    )
    texts_df = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    partial_df = expand_struct(
        texts_df,
        apply_text_udf(
            spark, "text", schema, lambda chunk: model_bc.value.partial_scores(chunk)
        ),
    )
    extra_cols = {"row": monotonically_increasing_id(), "n_rare": size("rare_words")}
    partial_df = checkpoint_to_storage(partial_df.drop("text").withColumns(extra_cols))
    # The partial scores treat every rare word as out-of-vocabulary. Join the counts to correct those seen in training.
    matched_df = partial_df.select("row", explode("rare_words").alias("word")).join(
        model.counts, "word"
    )
    gain = log10(col("count") / SMOOTHING + 1)
    gains_df = matched_df.groupBy("row").agg(
        count("*").alias("n_found"), F.sum(gain).alias("gain")
    )
    log_counts = col("log_counts") + zeroifnull("gain")
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_types + 1))
    return partial_df.join(gains_df, "row", "left").select(
        col("id").alias(id_col),
        "n_tokens",
        (col("n_tokens") - col("n_rare") + zeroifnull("n_found")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("in_context")).alias("score"),
    )
