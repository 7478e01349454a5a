"""Multi-pattern matching of zone names in text, without a cross join of texts and names."""

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    substring,
)

from epizone.operators.joins import skew_aware_join
from epizone.sources.folders import materialise

# An automaton built from this many characters uses up to about 100 MB per Python worker.
MAX_BROADCAST_CHARS = 2_000_000
# 64 MB, which gives a false positive rate of about 0.1% at ten million names.
MAX_FILTER_WORDS = 2**23

_CHUNK_CHARS = 4096
_CHUNKS_PER_BATCH = 64
# Length of the prefix (anchor) that must match at an offset before the full name is checked.
_ANCHOR_BYTES = 6
_HASH_BASE = 0x9E3779B97F4A7C15

Tagger = Callable[[DataFrame], DataFrame]


class Gazetteer:
    """Case-insensitive substring matcher for the names in a DataFrame's ``zone`` column.

    If the total name length is within ``max_broadcast_chars``, the names are broadcast as an Aho-Corasick automaton
    and the texts are not shuffled. Otherwise, a join is used. Both strategies are exact and scan the full text.
    """

    def __init__(
        self, zones: DataFrame, max_broadcast_chars: int = MAX_BROADCAST_CHARS
    ) -> None:
        names = zones.filter(col("zone") != "").select(
            "zone", lower("zone").alias("needle")
        )
        n_chars = names.agg(F.sum(F.length("needle"))).first()[0]
        if n_chars is None:
            self._tagger = _tag_no_zones
        elif n_chars <= max_broadcast_chars:
            self._tagger = _build_automaton_tagger(names)
        else:
            self._tagger = _build_join_tagger(names)

    def tag(self, texts: DataFrame) -> DataFrame:
        """Add ``affected_zones``, the sorted zones mentioned in each ``body``. The ``source`` column must be unique."""
        return self._tagger(texts)


def _tag_no_zones(texts: DataFrame) -> DataFrame:
    return texts.withColumn("affected_zones", array().cast("array<string>"))


def _build_automaton_tagger(names: DataFrame) -> Tagger:
    automaton = ahocorasick.Automaton()
    for zone, needle in names.collect():
        automaton.add_word(needle, (*automaton.get(needle, ()), zone))
    automaton.make_automaton()
    automaton_bc = names.sparkSession.sparkContext.broadcast(automaton)

    @arrow_udf("array<string>")
    def find_zones(texts: pa.Array) -> pa.Array:
        search = automaton_bc.value.iter
        matches = [
            sorted({zone for _, zones in search(text or "") for zone in zones})
            for text in texts.to_pylist()
        ]
        return pa.array(matches, pa.list_(pa.string()))

    return lambda texts: texts.withColumn("affected_zones", find_zones(lower("body")))


def _make_bloom_hasher(
    data: bytes, n_words: int
) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Return a function that maps byte ranges of ``data`` to Bloom filter word indices and masks of three bits.

    Uses a polynomial rolling hash, so any substring can be hashed in constant time from prefix sums.
    """
    powers, inverses = (
        np.full(len(data), base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.insert(np.cumsum(np.frombuffer(data, np.uint8) * powers), 0, 0)

    def hash_ranges(
        starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = (prefix_sums[ends] - prefix_sums[starts]) * (
            inverses[starts] * np.uint64(_HASH_BASE)
        )
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << (hashes >> shift & 63) for shift in (22, 28, 34)]
        )
        return (hashes >> 40).view(np.int64) & (n_words - 1), masks.view(np.int64)

    return hash_ranges


def _build_bloom_filter(names: DataFrame, n_words: int) -> np.ndarray:
    """Build a Bloom filter of all names and their prefixes on the executors, collecting only the filter's words."""

    @arrow_udf("word bigint, bits bigint")
    def hash_needles(needles: pa.Array) -> pa.Array:
        needle_bytes = needles.to_pylist()
        offsets = np.cumsum([0, *map(len, needle_bytes)])
        word_indices, masks = _make_bloom_hasher(b"".join(needle_bytes), n_words)(
            offsets[:-1], offsets[1:]
        )
        return pa.StructArray.from_arrays([word_indices, masks], ["word", "bits"])

    entries = names.select(
        explode(array("needle", substring("needle", 1, _ANCHOR_BYTES))).alias("needle")
    )
    bit_positions = entries.select(hash_needles("needle").alias("place")).select(
        "place.*"
    )
    nonzero_words = (
        bit_positions.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def _build_join_tagger(names: DataFrame) -> Tagger:
    """Build a tagger that joins candidate substrings to the zone names.

    A size-capped Bloom filter drops nearly all non-matching substrings before the shuffle. It has no false
    negatives, so a saturated filter makes the join larger but does not change the result.
    """
    names = names.withColumn("needle", col("needle").cast("binary"))
    n_names, lengths = names.agg(count("*"), collect_set(F.length("needle"))).first()
    n_words = min(4 << n_names.bit_length(), MAX_FILTER_WORDS)
    bloom_filter_bc = names.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(names, n_words)
    )

    def find_candidates(chunks: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        data = b"".join(chunks)
        chunk_ends = np.cumsum(list(map(len, chunks)))
        hash_ranges = _make_bloom_hasher(data, n_words)

        def filter_offsets(starts: np.ndarray, length: int) -> np.ndarray:
            starts = starts[: np.searchsorted(starts, len(data) - length, side="right")]
            word_indices, masks = hash_ranges(starts, starts + length)
            starts = starts[bloom_filter_bc.value[word_indices] & masks == masks]
            return starts[
                starts + length
                <= chunk_ends[np.searchsorted(chunk_ends, starts, side="right")]
            ]

        all_offsets = np.arange(len(data))
        prefix_hits = filter_offsets(all_offsets, _ANCHOR_BYTES)
        spans = [
            (pos, n)
            for n in lengths
            for pos in filter_offsets(
                prefix_hits if n >= _ANCHOR_BYTES else all_offsets, n
            ).tolist()
        ]
        row_indices = np.searchsorted(
            chunk_ends, [pos for pos, _ in spans], side="right"
        )
        return row_indices, [data[pos : pos + n] for pos, n in spans]

    def iter_candidate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in (
                batch.slice(start, _CHUNKS_PER_BATCH)
                for start in range(0, len(batch), _CHUNKS_PER_BATCH)
            ):
                row_indices, needles = find_candidates(sub_batch["piece"].to_pylist())
                yield pa.record_batch(
                    {
                        "source": sub_batch["source"].take(row_indices),
                        "needle": pa.array(needles, pa.binary()),
                    }
                )

    def tag(texts: DataFrame) -> DataFrame:
        # Split long texts into chunks that overlap by the longest name, so no match is lost at a boundary.
        chunk_pattern = (
            rf"(?s)(?=(.{{1,{_CHUNK_CHARS + max(lengths)}}})).{{1,{_CHUNK_CHARS}}}"
        )
        chunks = texts.select(
            "source",
            explode(regexp_extract_all(lower("body"), lit(chunk_pattern))).alias(
                "piece"
            ),
        )
        chunks = chunks.withColumn("piece", col("piece").cast("binary"))
        candidates = materialise(
            chunks.mapInArrow(
                iter_candidate_batches, "source string, needle binary"
            ).distinct()
        )
        matches = (
            skew_aware_join(candidates, names, "needle", ["source"], "inner")
            .groupBy("source")
            .agg(sort_array(collect_list("zone")).alias("affected_zones"))
        )
        return texts.join(matches, "source", "left").withColumn(
            "affected_zones", coalesce("affected_zones", array())
        )

    return tag
