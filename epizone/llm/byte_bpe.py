"""Byte-level BPE encoding and decoding from a ranks file, producing the same token ids as tiktoken."""

import base64
import heapq
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from epizone.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    to_binary,
    to_lists,
    to_numpy,
)
from epizone.llm.memo import BoundedCache
from epizone.llm.pretokeniser import Pretokeniser
from epizone.llm.tasks import (
    limit_arrow_batch_bytes,
    broadcast_model,
    apply_text_udf,
    expand_struct,
)
from epizone.llm.tokens import utf8_char_offsets, dictionary_encode_tokens

OUTPUT_TYPES = {
    "n_tokens": "long",
    "token_ids": "array<int>",
    "token_offsets": "array<int>",
    "packed_ids": "binary",
    "decoded": "binary",
}
# Pieces up to this many bytes use the vectorized merge (one pair per piece per step). Longer pieces use a heap.
SHORT_PIECE_LENGTH = 48
NO_MERGE = 2**31 - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file, which has one base64 token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """BPE tokenizer whose token ids are ranks. Each piece merges its lowest-ranked pair first, leftmost on ties."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = dict(ranks)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self.pairs, self.pair_ranks = np.array(
            [*merges, (NO_MERGE << 32, NO_MERGE)]
        ).T.copy()
        self.pretokeniser = Pretokeniser()
        self.memo = BoundedCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts, returning the flat token ids and per-text offsets."""
        utf8, _ = from_binary(texts)
        starts, offsets = self.pretokeniser.piece_starts(to_numpy(texts))
        pieces = dictionary_encode_tokens(
            to_binary(utf8, np.append(utf8_char_offsets(utf8)[starts], len(utf8))),
            offsets,
        )
        merged = pa.array(
            self.memo.get_all(to_numpy(pieces.types), self._merge), pa.large_binary()
        )
        ids, piece_offsets = from_binary(merged.take(pieces.ids), np.int32)
        return ids, piece_offsets[offsets]

    def decode(self, ids: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode token ids, returning the flat bytes and per-token offsets. Raises on out-of-vocabulary ids."""
        tokens = self.tokens.take(ids)
        if tokens.null_count:
            raise ValueError("A token id is null or not in the vocabulary")
        return from_binary(tokens)

    def outputs(self, texts: pa.Array) -> dict:
        """Compute every column in ``OUTPUT_TYPES`` for a batch of texts."""
        ids, offsets = self.encode(texts)
        decoded, token_starts = self.decode(ids)
        n_tokens = np.diff(offsets)
        text_starts = token_starts[offsets]
        return {
            "n_tokens": n_tokens,
            "token_ids": to_lists(ids, offsets),
            "token_offsets": to_lists(
                token_starts[:-1] - np.repeat(text_starts[:-1], n_tokens), offsets
            ),
            "packed_ids": to_binary(ids.astype("<u4"), offsets),
            "decoded": to_binary(decoded, text_starts),
        }

    def _merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Apply BPE merges to each piece and return its token ids as packed int32 bytes."""
        merged = {
            piece: np.int32(self.ranks[piece]).tobytes()
            for piece in pieces
            if piece in self.ranks
        }
        short_pieces = [
            piece
            for piece in pieces
            if len(piece) <= SHORT_PIECE_LENGTH and piece not in merged
        ]
        merged.update(zip(short_pieces, self._merge_side_by_side(short_pieces)))
        return [merged.get(piece) or self._merge_by_heap(piece) for piece in pieces]

    def _merge_side_by_side(self, pieces: Sequence[bytes]) -> np.ndarray:
        utf8, offsets = from_binary(pa.array(pieces, pa.large_binary()))
        ids = self.byte_ids[utf8]
        ranks = np.empty_like(ids)
        changed_idx = np.arange(len(ids))
        while len(changed_idx):
            pairs = ids[changed_idx] << 32 | ids.take(changed_idx + 1, mode="wrap")
            pair_idx = np.searchsorted(self.pairs, pairs)
            ranks[changed_idx] = np.where(
                self.pairs[pair_idx] == pairs, self.pair_ranks[pair_idx], NO_MERGE
            )
            ranks[offsets[1:] - 1] = NO_MERGE
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            has_merge = best_merges >> 32 < NO_MERGE
            left_idx = best_merges[has_merge] & 0xFFFFFFFF
            ids[left_idx] = ranks[left_idx]
            ids = np.delete(ids, left_idx + 1)
            ranks = np.delete(ranks, left_idx + 1)
            offsets = offsets - lengths_to_offsets(has_merge)
            left_idx -= np.arange(len(left_idx))
            changed_idx = np.concatenate([left_idx - 1, left_idx])
        return to_numpy(to_binary(ids.astype(np.int32), offsets))

    def _merge_by_heap(self, piece: bytes) -> bytes:
        # Tokens are indexed by start byte. An end of 0 marks a token that has been merged into its predecessor.
        ends = list(range(1, len(piece) + 1))
        prev_starts = list(range(-1, len(piece)))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < len(piece):
                end = ends[ends[start]]
                if (rank := self.ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(len(piece)):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < end and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return np.array(
            [self.ranks[piece[start:end]] for start, end in enumerate(ends) if end],
            np.int32,
        ).tobytes()


def encode(
    docs: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    outputs: Sequence[str] = ("n_tokens", "token_ids", "token_offsets"),
) -> DataFrame:
    """Encode each text without truncation and add the columns listed in ``outputs``. Does not shuffle.

    - ``n_tokens`` and ``token_ids``: the token count and the token ids.
    - ``token_offsets``: the byte offset of each token in the text. Any token range can be decoded without the
      vocabulary by slicing the text between two offsets.
    - ``packed_ids``: the ids as little-endian unsigned 32-bit integers, the format used in training shards.
    - ``decoded``: the decoded bytes, for checking the round trip in the same pass.

    Special tokens are encoded as ordinary text. Null and empty texts produce no tokens. All rows are kept, including
    duplicates, and existing columns with the same name as an output are overwritten.
    """
    tokenizer = broadcast_model(docs.sparkSession, ByteBpe(read_ranks(ranks_path)))
    schema = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    return expand_struct(
        docs,
        apply_text_udf(
            docs.sparkSession,
            text_col,
            schema,
            lambda texts: tokenizer.value.outputs(texts),
        ),
    )


def decode(df: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Decode each list of token ids into a binary ``decoded`` column. Partial sequences may not be valid UTF-8.

    A null list decodes to empty bytes. An out-of-vocabulary id fails the job, as it indicates a vocabulary mismatch.
    """
    limit_arrow_batch_bytes(df.sparkSession)
    tokenizer = broadcast_model(df.sparkSession, ByteBpe(read_ranks(ranks_path)))

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            utf8, token_starts = tokenizer.value.decode(id_lists.flatten())
            offsets = lengths_to_offsets(
                to_numpy(pc.list_value_length(id_lists).fill_null(0))
            )
            yield to_binary(utf8, token_starts[offsets]).cast(pa.binary())

    return df.withColumn("decoded", decode_udf(ids_col))
