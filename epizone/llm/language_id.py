"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are character n-grams, prefixes, suffixes, and the word's entry in a learned lexicon. Learned transition
weights link adjacent words, so names and ambiguous words inherit the surrounding language, while a quoted sentence
gets its own label. Forward-backward computes per-word posteriors, which are averaged to get the document's language.
"""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from epizone.llm.arrays import (
    hash_to_buckets,
    from_binary,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    to_lists,
    to_numpy,
)
from epizone.llm.chains import forward_backward
from epizone.llm.sampling import sample_texts
from epizone.llm.tasks import (
    iter_text_chunks,
    broadcast_model,
    apply_text_udf,
    text_or_empty,
    expand_struct,
)
from epizone.llm.tokens import (
    LETTER,
    Tokens,
    character_class_table,
    tokenize_case_folded,
    case_folding_table,
    dictionary_encode_tokens,
    extract_subword_features,
)

UNDETERMINED = "und"
SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string>>"

GRAM_SIZES = (1, 2, 3)
AFFIX_SIZES = (3, 4)
HASH_BITS = 17
LEXICON_SIZE = 20_000
MIN_LEXICON_COUNT = 3

# Number of sequences per training step. Each concatenates a few snippets sampled from different documents.
CHAINS_PER_STEP = 192
SNIPPETS_PER_CHAIN = 3
MAX_SNIPPET_WORDS = 32
MIN_STEPS = 60
STEPS_PER_LANGUAGE = 10
LEARNING_RATE = 0.1
TRANSITION_LEARNING_RATE = 0.5
# Cap on the log-score penalty a single word can give a language. Prevents underflow in float32 products.
MAX_EVIDENCE = 20


class LanguageCrf:
    """CRF weights and lexicon. Model size depends on the number of languages, not on the corpus size."""

    def __init__(self, texts: pa.Array, labels: pa.Array) -> None:
        """Fit on single-label texts by combining them into synthetic code-switched sequences."""
        self.folding = case_folding_table([LETTER])
        self.is_letter = character_class_table() == LETTER
        token_chunks = [
            tokenize_case_folded(chunk, self.folding)[0]
            for chunk in iter_text_chunks(texts)
        ]
        lengths = np.concatenate([np.diff(tokens.offsets) for tokens in token_chunks])
        all_words = pa.concat_arrays(
            [tokens.types.take(tokens.ids) for tokens in token_chunks]
        )
        words = dictionary_encode_tokens(
            all_words, lengths_to_offsets(lengths[lengths > 0])
        )
        languages, labels = np.unique(
            to_numpy(labels)[lengths > 0], return_inverse=True
        )
        self.languages = languages.tolist()
        if self.languages:
            self._build_lexicon(words, labels)
            self._train(words, labels)

    def _build_lexicon(self, words: Tokens, labels: np.ndarray) -> None:
        """Select the most frequent words and tag each with its dominant language and an ambiguity flag."""
        counts = np.bincount(words.ids)
        top_ids = np.argsort(-counts, kind="stable")[
            : min(LEXICON_SIZE, np.count_nonzero(counts >= MIN_LEXICON_COUNT))
        ]
        word_labels = labels[offsets_to_segment_ids(words.offsets)]
        counts_by_lang = (
            np.bincount(words.ids[word_labels == label], minlength=len(counts))
            for label in np.unique(labels)
        )
        frequencies = np.array(
            [lang_counts[top_ids] / lang_counts.sum() for lang_counts in counts_by_lang]
        )
        self.lexicon = words.types.take(top_ids)
        self.lexicon_tags = 2 * frequencies.argmax(axis=0) + (
            frequencies.max(axis=0) < 0.9 * frequencies.sum(axis=0)
        )

    def _features(self, types: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word and feature indices: hashed subwords, then lexicon entries, then their tags."""
        type_ids, hashes = extract_subword_features(types, GRAM_SIZES, AFFIX_SIZES)
        lexicon_ids = to_numpy(pc.index_in(types, self.lexicon).fill_null(-1))
        in_lexicon = np.flatnonzero(lexicon_ids >= 0)
        lexicon_features = np.concatenate(
            [
                lexicon_ids[in_lexicon],
                len(self.lexicon) + self.lexicon_tags[lexicon_ids[in_lexicon]],
            ]
        )
        feature_ids = np.concatenate(
            [hash_to_buckets(hashes, HASH_BITS), lexicon_features + (1 << HASH_BITS)]
        )
        return np.concatenate([type_ids, in_lexicon, in_lexicon]), feature_ids

    def _posteriors(
        self, words: Tokens, features: tuple, pair_counts: np.ndarray | None = None
    ) -> np.ndarray:
        type_ids, feature_ids = features
        scores = np.array(
            [
                np.bincount(type_ids, weights[feature_ids], len(words.types))
                for weights in self.weights
            ]
        )
        emissions = np.exp(
            np.maximum(scores - scores.max(axis=0), -MAX_EVIDENCE).T.astype(
                np.float32, order="C"
            )
        )
        transitions = np.exp(self.transitions).astype(np.float32)
        return forward_backward(
            emissions.take(words.ids, axis=0), words.offsets, transitions, pair_counts
        )

    def _train(self, words: Tokens, labels: np.ndarray) -> None:
        """Maximise the conditional log-likelihood with AdaGrad, sampling all languages with equal probability."""
        n_labels = len(self.languages)
        rng = np.random.default_rng(0)
        self.weights = np.zeros(
            (n_labels, (1 << HASH_BITS) + len(self.lexicon) + 2 * n_labels), np.float32
        )
        self.transitions = np.zeros((n_labels, n_labels))
        grad_sq_sum = np.ones_like(self.weights)
        transition_grad_sq_sum = np.ones_like(self.transitions)
        sample_probs = 1 / (n_labels * np.bincount(labels)[labels])
        doc_lengths = np.diff(words.offsets)
        for _ in range(max(MIN_STEPS, STEPS_PER_LANGUAGE * n_labels)):
            doc_ids = rng.choice(
                len(labels), CHAINS_PER_STEP * SNIPPETS_PER_CHAIN, p=sample_probs
            )
            lengths = np.minimum(
                rng.integers(1, MAX_SNIPPET_WORDS + 1, len(doc_ids)),
                doc_lengths[doc_ids],
            )
            starts = words.offsets[doc_ids] + rng.integers(
                doc_lengths[doc_ids] - lengths + 1
            )
            types, ids = np.unique(
                words.ids[concat_ranges(starts, lengths)], return_inverse=True
            )
            chains = Tokens(
                words.types.take(types),
                ids,
                lengths_to_offsets(lengths)[::SNIPPETS_PER_CHAIN],
            )
            targets = np.repeat(labels[doc_ids], lengths)

            type_ids, feature_ids = self._features(chains.types)
            transition_grad = np.zeros_like(self.transitions)
            residuals = self._posteriors(
                chains, (type_ids, feature_ids), transition_grad
            )
            residuals[np.arange(len(targets)), targets] -= 1
            next_positions = np.delete(np.arange(len(targets)), chains.offsets[:-1])
            np.subtract.at(
                transition_grad,
                (targets[next_positions - 1], targets[next_positions]),
                1,
            )

            for label in range(n_labels):
                gradient = np.bincount(
                    feature_ids,
                    np.bincount(ids, residuals[:, label])[type_ids],
                    grad_sq_sum.shape[1],
                )
                grad_sq_sum[label] += gradient**2
                self.weights[label] -= (
                    LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[label])
                )
            transition_grad_sq_sum += transition_grad**2
            self.transitions -= (
                TRANSITION_LEARNING_RATE
                * transition_grad
                / np.sqrt(transition_grad_sq_sum)
            )

    def predict(self, texts: pa.Array) -> dict:
        """Predict languages for a chunk of texts, returning the fields of ``SCHEMA``."""
        if not self.languages:
            defaults = {"lang_pred": UNDETERMINED, "score": 0, "lang_spans": []}
            return {name: [value] * len(texts) for name, value in defaults.items()}
        words, starts = tokenize_case_folded(texts, self.folding)
        codepoints, type_offsets = from_binary(words.types, np.uint32)
        # Drop tokens that consist only of combining marks.
        has_letter = (segment_sums(self.is_letter[codepoints], type_offsets) > 0)[
            words.ids
        ]
        words = Tokens(
            words.types,
            words.ids[has_letter],
            lengths_to_offsets(segment_sums(has_letter, words.offsets)),
        )
        starts = starts[has_letter]
        posteriors = self._posteriors(words, self._features(words.types))
        n_words = np.diff(words.offsets)
        doc_scores = (
            segment_sums(posteriors, words.offsets) / np.maximum(n_words, 1)[:, None]
        )

        lang_names = pa.array([*self.languages, UNDETERMINED])
        labels = posteriors.argmax(axis=1)
        boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.offsets)
        first_words = boundaries[:-1]
        last_words = boundaries[1:] - 1
        ends = starts[last_words] + np.diff(type_offsets)[words.ids[last_words]]
        spans = pa.StructArray.from_arrays(
            [starts[first_words], ends, lang_names.take(labels[first_words])],
            ["start", "end", "lang"],
        )
        return {
            "lang_pred": lang_names.take(
                np.where(n_words > 0, doc_scores.argmax(axis=1), len(self.languages))
            ),
            "score": doc_scores.max(axis=1).round(5),
            "lang_spans": to_lists(spans, np.searchsorted(boundaries, words.offsets)),
        }


def fit(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_rows: int = 2000,
    max_bytes: int = 8 << 20,
) -> LanguageCrf:
    """Fit on a sample of at most ``max_rows`` texts and ``max_bytes``, with the budget split equally by language.

    Texts that would use more than 1/64 of the byte budget are not sampled. Rows with no language or no letters are
    ignored. If there are no other rows, the model labels every text as undetermined.
    """
    labelled_df = docs.select(
        text_or_empty(text_col).alias("text"),
        col(lang_col).cast("string").alias("label"),
    )
    return LanguageCrf(*sample_texts(labelled_df, max_rows, max_bytes))


def _predict_languages(docs: DataFrame, model: LanguageCrf, text_col: str) -> Column:
    model_bc = broadcast_model(docs.sparkSession, model)
    return apply_text_udf(
        docs.sparkSession, text_col, SCHEMA, lambda texts: model_bc.value.predict(texts)
    )


def identify_languages(
    docs: DataFrame, model: LanguageCrf, text_col: str = "text"
) -> DataFrame:
    """Predict the language of every word, without a shuffle, and add or overwrite three columns.

    - ``lang_pred``: the language with the highest expected fraction of words. Ties are broken alphabetically.
    - ``score``: that fraction, from 0 to 1, rounded to five decimals.
    - ``lang_spans``: contiguous runs of words in one language, with ``start`` and ``end`` character offsets.

    Null texts and texts with no letters get ``und``, score 0 and no spans. All rows are kept, including duplicates.
    """
    return expand_struct(docs, _predict_languages(docs, model, text_col))


def filter_by_language(
    docs: DataFrame,
    model: LanguageCrf,
    text_col: str = "text",
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score`` and is in ``languages``, if given.

    Rows are returned unchanged. The default threshold keeps bilingual texts. Texts with no letters are dropped.
    """
    prediction = _predict_languages(docs, model, text_col)
    allowed_langs = [
        lang
        for lang in model.languages
        if lang != UNDETERMINED and (languages is None or lang in languages)
    ]
    return docs.filter(
        prediction["lang_pred"].isin(allowed_langs) & (prediction["score"] >= min_score)
    )
