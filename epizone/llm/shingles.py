"""Word shingling, and a global ordering of shingles by ascending frequency."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epizone.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_to_buckets,
    combine_hashes,
    hash_strings,
    lengths_to_offsets,
)
from epizone.llm.tasks import iter_text_chunks, tree_aggregate_arrays
from epizone.llm.tokens import tokenize_on_whitespace

# Number of bits in a shingle hash. The higher bits store its frequency level, approximately log2 of its frequency.
HASH_BITS = 58


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. A non-empty text under ``width`` words has one shingle."""
    words = tokenize_on_whitespace(texts)
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that a short text still forms one full-width shingle.
    padded_hashes = np.insert(
        hash_strings(words.types)[words.ids], np.repeat(words.offsets[1:], width - 1), 0
    )
    shingles = padded_hashes
    for shift in range(1, width):
        shingles = combine_hashes(shingles[:-1], padded_hashes[shift:])
    shingles = (shingles * GOLDEN_RATIO_64 >> 64 - HASH_BITS).view(np.int64)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    for start, count in zip(
        starts.tolist(), np.maximum(lengths - width + 1, lengths > 0).tolist()
    ):
        sorted_shingles = np.sort(shingles[start : start + count])
        is_duplicate = sorted_shingles[1:] == sorted_shingles[:-1]
        yield (
            np.delete(sorted_shingles, np.flatnonzero(is_duplicate))
            if is_duplicate.any()
            else sorted_shingles
        )


class ShingleOrder:
    """Global ordering of shingles by frequency, estimated with a count sketch."""

    def __init__(self, texts: DataFrame, width: int, sketch_bits: int) -> None:
        def update_sketch(sketch: np.ndarray, batch: pa.RecordBatch) -> None:
            for chunk in iter_text_chunks(batch["text"]):
                shingles = np.concatenate(list(compute_shingle_sets(chunk, width)))
                np.add.at(
                    sketch,
                    hash_to_buckets(shingles.view(np.uint64), sketch_bits),
                    np.float32(1),
                )

        sketch = tree_aggregate_arrays(
            texts, (1 << sketch_bits,), np.float32, update_sketch
        )
        # Collisions with unique shingles inflate every counter, so only count what clearly exceeds that noise floor.
        noise_floor = np.median(sketch)
        self.levels = np.log2(
            np.clip(sketch - noise_floor - 3 * np.sqrt(noise_floor), 1, 2**31)
        ).astype(np.uint8)
        self.width, self.sketch_bits = width, sketch_bits

    def ordered_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingles, rarest first, with the frequency level packed into the high bits."""
        shingle_sets = list(compute_shingle_sets(texts, self.width))
        shingles = np.concatenate(shingle_sets)
        shingles |= (
            self.levels[
                hash_to_buckets(shingles.view(np.uint64), self.sketch_bits)
            ].astype(np.int64)
            << HASH_BITS
        )
        return [
            np.sort(shingles[start:end])
            for start, end in pairwise(
                lengths_to_offsets(list(map(len, shingle_sets))).tolist()
            )
        ]
