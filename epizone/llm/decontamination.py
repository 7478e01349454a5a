"""Detect benchmark contamination in documents using exact and approximate substring matching.

An item that allows k edits is split into k + 1 pieces, so by the pigeonhole principle any match contains at least one
piece unchanged. An Aho-Corasick automaton finds all pieces in a single pass over the text. Each hit is then verified
with Myers' bit-parallel edit distance (1999) in two stages. A vectorized prefilter checks the part of the item around
the piece, which fits in one machine word. The few remaining hits are then checked against the full item. A part with
n pieces allows n - 1 edits, so by the same pigeonhole argument the prefilter has no false negatives.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, lit, struct, xxhash64, zeroifnull

from epizone.llm.arrays import lengths_to_offsets, concat_ranges, to_numpy
from epizone.llm.tasks import (
    checkpoint_to_storage,
    broadcast_model,
    apply_text_udf,
    text_or_empty,
)
from epizone.llm.tokens import (
    LETTER,
    NUMBER,
    codepoints_to_text,
    to_codepoints,
    case_folding_table,
)
from epizone.operators.ranking import with_running_totals

ERROR_RATE = 0.1
MIN_ITEM_CHARS = 16
SHARD_CHARS = 1 << 20

WORD_BITS = 64
# The prefilter compares code points modulo this value. Collisions can lower a distance but never raise it.
N_CHARACTER_CLASSES = 64
HIT_BATCH_SIZE = 1 << 15


def edit_distances(
    match_masks: Iterable, pattern_length, anchored: bool = False
) -> Iterator:
    """Yield, for each text position, the minimum edit distance between the pattern and a substring ending there.

    ``match_masks`` holds, for each text character, a bitmask of its positions in the pattern. Masks are Python integers
    for a single pattern of any length, or uint64 arrays for a batch of patterns. If ``anchored`` is true, the substring
    must start at the beginning of the text.
    """
    high_bit = 1 << pattern_length - 1
    full_mask = high_bit | high_bit - 1
    v_pos = full_mask
    v_neg = 0
    distance = pattern_length
    for match_mask in match_masks:
        x_v = match_mask | v_neg
        x_h = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask
        h_pos, h_neg = v_neg | ~(x_h | v_pos), v_pos & x_h
        distance = distance + (h_pos & high_bit != 0) - (h_neg & high_bit != 0)
        h_pos = h_pos << 1 | anchored
        v_pos = (h_neg << 1 | ~(x_v | h_pos)) & full_mask
        v_neg = h_pos & x_v
        yield distance


def _find_best_match(
    pattern: str, text: str, anchored: bool = False
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first substring of ``text`` that best matches ``pattern``."""
    char_masks: dict[str, int] = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    distances = list(
        edit_distances(map(char_masks.__getitem__, text), len(pattern), anchored)
    )
    return min(distances), distances.index(min(distances)) + 1


class ItemIndex:
    """Approximate-match index over benchmark items, with a piece automaton and prefilter bitmasks for each part."""

    def __init__(
        self, ids: Sequence, texts: Sequence[str], error_rate: float, min_chars: int
    ) -> None:
        self.folding = case_folding_table((LETTER, NUMBER))
        codepoints, offsets, _ = self._normalise(texts)
        patterns = [
            codepoints_to_text(codepoints[start:end]).strip()
            for start, end in pairwise(offsets)
        ]
        self.items = [
            (item_id, pattern, int(error_rate * len(pattern)))
            for item_id, pattern in zip(ids, patterns)
            if len(pattern) >= max(min_chars, 1)
        ]
        parts, uses_by_piece = [], defaultdict(list)
        for item_idx, (_, pattern, max_edits) in enumerate(self.items):
            bounds = np.arange(max_edits + 2) * len(pattern) // (max_edits + 1)
            pieces_per_part = max(WORD_BITS // np.diff(bounds).max(), 1)
            for pieces in np.array_split(
                np.arange(max_edits + 1), -(-(max_edits + 1) // pieces_per_part)
            ):
                start, end = bounds[pieces[0]], bounds[pieces[-1] + 1]
                for piece in pieces:
                    uses_by_piece[pattern[bounds[piece] : bounds[piece + 1]]].append(
                        (len(parts), bounds[piece + 1] - 1 - start)
                    )
                parts.append(
                    (item_idx, start, min(end - start, WORD_BITS), len(pieces) - 1)
                )
        self.part_item, self.part_start, self.part_length, self.part_budget = (
            np.array(parts, int).reshape(-1, 4).T
        )
        self.part_masks = np.zeros((len(parts), N_CHARACTER_CLASSES), np.uint64)
        for masks, (item_idx, start, length, _) in zip(self.part_masks, parts):
            char_classes = (
                to_codepoints([self.items[item_idx][1][start : start + length]])[0]
                % N_CHARACTER_CLASSES
            )
            np.bitwise_or.at(
                masks, char_classes, 1 << np.arange(length, dtype=np.uint64)
            )
        self.use_offsets = lengths_to_offsets(
            np.array([len(uses) for uses in uses_by_piece.values()], int)
        )
        self.use_part, self.use_last = (
            np.array(list(chain.from_iterable(uses_by_piece.values())), int)
            .reshape(-1, 2)
            .T
        )
        self.pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(uses_by_piece):
            self.pieces.add_word(piece, piece_id)
        self.pieces.make_automaton()

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, for each text, the ``(item_id, distance, start, end)`` of the best match of every item found."""
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        if not self.items:
            return matches
        codepoints, offsets, source_positions = self._normalise(to_numpy(texts))
        batch_text = codepoints_to_text(codepoints)
        candidate_starts = defaultdict(set)
        for hit_end, item_idx, start in self._likely_starts(
            batch_text, (codepoints % N_CHARACTER_CLASSES).astype(np.uint8)
        ):
            candidate_starts[
                offsets.searchsorted(hit_end, side="right") - 1, item_idx
            ].add(start)
        for (row, item_idx), starts in sorted(candidate_starts.items()):
            item_id, pattern, max_edits = self.items[item_idx]
            window_matches = []
            for first, last in _cluster_by_gap(
                sorted(starts), len(pattern) + 2 * max_edits
            ):
                low = max(first - max_edits, offsets[row])
                high = min(last + len(pattern) + max_edits, offsets[row + 1])
                distance, relative_end = _find_best_match(
                    pattern, batch_text[low:high].rstrip("\n")
                )
                window_matches.append((distance, low + relative_end, low))
            distance, end, low = min(window_matches)
            if distance <= max_edits:
                start = (
                    end
                    - _find_best_match(
                        pattern[::-1],
                        batch_text[low:end][::-1][: len(pattern) + max_edits],
                        anchored=True,
                    )[1]
                )
                text_start = source_positions[offsets[row] - 1] + 1 if row else 0
                matches[row].append(
                    (
                        item_id,
                        distance,
                        source_positions[start] - text_start,
                        source_positions[end - 1] + 1 - text_start,
                    )
                )
        return matches

    def _normalise(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalize texts to lowercase words separated by single spaces, with a newline after each text.

        Return the concatenated code points, the text offsets, and each code point's position before normalization.
        """
        codepoints, offsets = to_codepoints(texts, "\n")
        folded = self.folding[codepoints]
        in_word = folded != 0
        keep_mask = in_word | np.roll(in_word, -1)
        keep_mask[offsets[1:] - 1] = True
        source_positions = np.flatnonzero(keep_mask)
        codepoints = np.maximum(folded[source_positions], ord(" "))
        offsets = np.searchsorted(source_positions, offsets)
        codepoints[offsets[1:] - 1] = ord("\n")
        return codepoints, offsets, source_positions

    def _likely_starts(
        self, text: str, char_classes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the end position, item index and estimated item start of each piece hit that passes the prefilter."""
        n_uses = np.diff(self.use_offsets)
        hits = self.pieces.iter(text)
        batch_size = max(8 * HIT_BATCH_SIZE // max(n_uses.max(), 8), 1)
        while len(
            hit_batch := np.fromiter(
                chain.from_iterable(islice(hits, batch_size)), np.int64
            )
        ):
            ends, piece_ids = hit_batch.reshape(-1, 2).T
            uses = concat_ranges(self.use_offsets[piece_ids], n_uses[piece_ids])
            ends = np.repeat(ends, n_uses[piece_ids])
            parts = self.use_part[uses]
            starts = ends - self.use_last[uses]
            lengths = self.part_length[parts]
            max_edits = self.part_budget[parts]
            mask_offsets, window_starts = (
                parts * N_CHARACTER_CLASSES,
                starts - max_edits,
            )
            steps = range((lengths + 2 * max_edits).max())
            match_masks = (
                self.part_masks.take(
                    mask_offsets + char_classes.take(window_starts + step, mode="clip")
                )
                for step in steps
            )
            is_candidate = (
                reduce(
                    np.minimum, edit_distances(match_masks, lengths.astype(np.uint64))
                )
                <= max_edits
            )
            parts = parts[is_candidate]
            starts = starts[is_candidate] - self.part_start[parts]
            yield from zip(
                ends[is_candidate].tolist(),
                self.part_item[parts].tolist(),
                starts.tolist(),
            )


def _cluster_by_gap(positions: list[int], max_gap: int) -> Iterator[tuple[int, int]]:
    """Split sorted positions at gaps larger than ``max_gap`` and yield the first and last position of each cluster."""
    first = positions[0]
    for position, next_position in pairwise(positions):
        if next_position - position > max_gap:
            yield first, position
            first = next_position
    yield first, positions[-1]


def _shard_items(items: DataFrame, shard_chars: int) -> Iterator[pa.Table]:
    """Deduplicate the items and yield them in shards of at most ``shard_chars`` characters plus one item."""
    items = items.select("item_id", text_or_empty("text").alias("text")).filter(
        col("text") != ""
    )
    n_chars = items.agg(zeroifnull(F.sum(F.length("text")))).first()[0]
    if n_chars <= shard_chars:
        yield items.distinct().toArrow()
        return
    sharded_df = with_running_totals(
        items.distinct(), [col("text"), col("item_id")], {"reach": F.length("text")}
    )
    sharded_df = checkpoint_to_storage(
        sharded_df.withColumn("shard", floor((col("reach") - 1) / shard_chars))
    )
    for shard_id in range(-(-n_chars // shard_chars)):
        if len(shard := sharded_df.filter(col("shard") == shard_id).toArrow()):
            yield shard


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    keys: Sequence[str | Column] = ("doc_id",),
    text_col: str = "text",
    error_rate: float = ERROR_RATE,
    min_item_chars: int = MIN_ITEM_CHARS,
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Return one row per document and matched item, with ``keys``, ``item_id``, ``distance``, ``start`` and ``end``.

    ``items`` must have ``item_id`` and ``text`` columns. Both sides are normalized to lowercase alphanumeric words
    separated by single spaces. An item matches if the edit distance is at most ``error_rate`` times its length, rounded
    down. ``start`` and ``end`` are the character offsets of the best match in the original text; the first wins ties.

    Documents are never shuffled. Items are broadcast in shards of ``shard_chars`` characters, and each shard requires
    one scan of the documents. Items shorter than ``min_item_chars`` are ignored because they could match by chance.
    Null and empty texts never match. Duplicate items count once, while duplicate documents are each reported.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and less than 1")
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = (
        f"found array<struct<item_id: {id_type}, distance: int, start: int, end: int>>"
    )

    def search_shard(shard: pa.Table) -> DataFrame:
        ids = shard["item_id"].to_pylist()
        item_texts = to_numpy(shard["text"])
        broadcast_index = broadcast_model(
            spark, ItemIndex(ids, item_texts, error_rate, min_item_chars)
        )
        result = apply_text_udf(
            spark,
            text_col,
            schema,
            lambda texts: {"found": broadcast_index.value.search(texts)},
        )
        return docs.select(*keys, inline(result["found"]))

    return reduce(DataFrame.union, map(search_shard, _shard_items(items, shard_chars)))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_contamination`` match, unchanged. Rows without text are kept."""
    # Join on a hash of the whole row, so ids may be null or duplicated. Hashing the non-text columns too avoids skew
    # when the same text appears under many ids.
    other_cols = [
        docs[f"`{name.replace('`', '``')}`"].cast("string")
        for name in docs.columns
        if name != text_col
    ]
    row_key = struct(
        xxhash64(docs[text_col]).alias("text"),
        xxhash64(lit(0), *other_cols).alias("rest"),
    )
    matches_df = find_contamination(
        docs, items, [row_key.alias("identity")], text_col, **options
    )
    contaminated_df = checkpoint_to_storage(matches_df.select("identity").distinct())
    return docs.join(
        contaminated_df, row_key == contaminated_df["identity"], "left_anti"
    )
