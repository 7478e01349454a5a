"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

When all sets are sorted in one global order, rarest shingles first, two similar sets must share a shingle in their
prefixes. Each shingle added to a prefix raises the required overlap by one (Wang, Li and Feng, 2012). Each document
extends its prefix as long as the estimated savings in candidates outweigh the cost of the extra posting lists.

1. Estimate shingle frequencies with a fixed-size sketch. This affects ordering and cost, but not the result.
2. Compute each document's prefix and collapse documents with identical shingle sets.
3. Group documents by ``host``, the minimum document id in a prefix shingle's posting list, so near duplicates are
   shuffled to a few hosts instead of once per shingle. Similar documents share many shingles, so each document can
   also skip the hosts of a few of them.
4. Split each host's documents into blocks of bounded size. Each block pair is a tile, in which one task computes the
   prefix overlap of all document pairs. A pair is emitted as a candidate only at its smallest common host.
5. Verify the candidates, shuffling full shingle sets only for documents that are in a candidate pair.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from epizone.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_binary,
    to_lists,
)
from epizone.llm.links import (
    LINK_SUMMARY_SCHEMA,
    group_exact_duplicates,
    assign_components,
    summarize_links,
)
from epizone.llm.shingles import HASH_BITS, ShingleOrder, compute_shingle_sets
from epizone.llm.tasks import (
    apply_per_tile,
    deduplicate_by_id,
    checkpoint_to_storage,
    broadcast_model,
    apply_text_udf,
    text_or_empty,
    expand_struct,
)
from epizone.operators.joins import skew_aware_join

# Shingles above this frequency level are salted to avoid skew. The number of salts doubles with each further level.
HOT_LEVEL = 10
# Assumed number of other documents that share a shingle too rare for the sketch to estimate.
BACKGROUND_MATCH_RATE = 0.01
# Fixed-point scale of ``match_rate``: a document's required matches per this many shingles, rounded down.
MATCH_RATE_SCALE = 1024
# Approximate block size in shingles. Each document costs its shingle count plus a fixed overhead.
TARGET_BLOCK_COST = 1 << 20
BASE_DOCUMENT_COST = 2048
MAX_MATRIX_CELLS = 1 << 22

TILE_KEY = ["host", "low_block", "high_block"]
SIGNATURE_SCHEMA = (
    "n_shingles long, fingerprint binary, match_rate int, prefix array<long>"
)
CANDIDATE_SCHEMA = "host long, low_block long, high_block long, id long, copies long, seat long, partners binary"


def choose_prefix(shingles: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, int]:
    """Return the prefix with the lowest estimated cost and the number of its shingles a similar set must share.

    Filtering costs one posting per shingle, plus one hit per other document in its posting list. At most one in
    ``n_matches`` hits can be a candidate, and verifying a candidate costs the full set size. The prefix length is
    capped so that even the shortest prefix of any smaller similar set can supply the required matches.
    """
    size, (numerator, denominator) = len(shingles), threshold.as_integer_ratio()
    if not size:
        return shingles, 0
    min_overlap = -(-numerator * size // denominator)
    max_matches = max(
        min_overlap * (denominator - numerator) // (denominator + numerator), 1
    )
    max_unmatched = size - min_overlap
    hits_per_shingle = (1 << (shingles[: max_unmatched + max_matches] >> HASH_BITS)) - (
        1 - BACKGROUND_MATCH_RATE
    )
    hits = np.cumsum(hits_per_shingle)[max_unmatched:]
    match_counts = np.arange(1, max_matches + 1)
    n_matches = int(np.argmin(match_counts + hits + size * hits / match_counts)) + 1
    return shingles[: max_unmatched + n_matches], n_matches


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return to_lists(np.concatenate(arrays), lengths_to_offsets(list(map(len, arrays))))


def _compute_signatures(
    texts: pa.Array, order: ShingleOrder, threshold: Fraction
) -> dict:
    shingle_sets = order.ordered_sets(texts)
    prefixes, n_matches = zip(
        *(choose_prefix(shingles, threshold) for shingles in shingle_sets)
    )
    return {
        "n_shingles": list(map(len, shingle_sets)),
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ],
        "match_rate": [
            MATCH_RATE_SCALE * n // max(len(shingles), 1)
            for n, shingles in zip(n_matches, shingle_sets)
        ],
        "prefix": _to_list_array(prefixes),
    }


def _pairwise_overlaps(
    values: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of binary incidence matrices.

    Values that occur only once are skipped, so only the off-diagonal entries are valid.
    """
    order = np.argsort(values)
    equals_next = np.append(np.diff(values[order]) == 0, False)[: len(values)]
    is_shared = equals_next | np.roll(equals_next, 1)
    set_ids = set_ids[order[is_shared]]
    columns = lengths_to_offsets(~equals_next[is_shared])
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    chunk_size = max(MAX_MATRIX_CELLS // n_sets, 1)
    for start in range(0, columns[-1], chunk_size):
        width = min(chunk_size, columns[-1] - start)
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((n_sets, width), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _min_required_overlaps(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap needed to reach the Jaccard threshold for each pair of set sizes."""
    numerator, denominator = threshold.as_integer_ratio()
    return -(-numerator * np.add.outer(sizes, sizes) // (numerator + denominator))


def _find_candidates(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the tile's documents that are in a candidate pair.

    Each row has its index in the result (``seat``) and an adjacency bitmap over those indices (``partners``).
    """
    blocks, sizes, suffix_sizes = (
        tile[name].to_numpy() for name in ("block", "n_shingles", "n_suffix")
    )
    row_indices = np.arange(len(tile))
    ordering_keys = (
        row_indices if tile["low_block"][0] == tile["high_block"][0] else blocks
    )
    min_overlaps = _min_required_overlaps(sizes, threshold)
    is_candidate = np.less.outer(ordering_keys, ordering_keys) & (
        min_overlaps <= np.minimum.outer(sizes, sizes)
    )
    hosts, offsets = from_lists(tile["hosts"])
    if (is_smaller_host := hosts < tile["host"][0].as_py()).any():
        is_candidate &= (
            _pairwise_overlaps(
                hosts[is_smaller_host],
                offsets_to_segment_ids(offsets)[is_smaller_host],
                len(tile),
            )
            == 0
        )
    if is_candidate.any():
        shingles, offsets = from_lists(tile["shared"])
        # Any overlap beyond the prefixes lies entirely in one set's suffix, so the larger suffix is an upper bound.
        is_candidate &= _pairwise_overlaps(
            shingles, offsets_to_segment_ids(offsets), len(tile)
        ) >= min_overlaps - np.maximum.outer(suffix_sizes, suffix_sizes)
    candidate_rows = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    bits = np.packbits(is_candidate[np.ix_(candidate_rows, candidate_rows)], axis=1)
    bitmaps = to_binary(bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1]).cast(
        pa.binary()
    )
    candidates = tile.select([*TILE_KEY, "id", "copies"]).take(candidate_rows)
    return candidates.append_column(
        "seat", pa.array(row_indices[: len(candidates)])
    ).append_column("partners", bitmaps)


def _verify_candidates(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the link summary of the candidate pairs whose full shingle sets meet the threshold."""
    tile = tile.take(np.argsort(tile["seat"].to_numpy()))
    bits, _ = from_binary(tile["partners"].combine_chunks())
    is_candidate = np.unpackbits(bits.reshape(len(tile), -1), axis=1, count=len(tile))
    shingles, offsets = from_lists(tile["shingles"])
    is_similar = _pairwise_overlaps(
        shingles, offsets_to_segment_ids(offsets), len(tile)
    ) >= _min_required_overlaps(np.diff(offsets), threshold)
    return summarize_links(tile, [np.nonzero(is_candidate & is_similar)])


def _drop_singleton_postings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop postings whose shingle is known to occur only once. The input must be sorted by shingle.

    Salted shingles and rows at batch boundaries are kept, since they may recur in another partition or batch.
    """
    for batch in batches:
        shingles = batch["shingle"].to_numpy()
        may_repeat = np.concatenate([[True], shingles[1:] == shingles[:-1], [True]])
        yield batch.filter(
            may_repeat[:-1] | may_repeat[1:] | (shingles >> HASH_BITS > HOT_LEVEL)
        )


def _build_shared_postings(signatures_df: DataFrame) -> DataFrame:
    """Return one row per ``id`` and shared prefix ``shingle``, with the shingle's ``host`` and minimum ``match_rate``."""
    n_salts = F.pow(
        2, greatest(shiftright("shingle", HASH_BITS) - HOT_LEVEL, lit(0))
    ).cast("int")
    salt = pmod(F.hash("id"), n_salts)
    postings_df = signatures_df.select(
        "id", "match_rate", explode("prefix").alias("shingle")
    )
    sorted_df = postings_df.repartition("shingle", salt).sortWithinPartitions("shingle")
    postings_df = checkpoint_to_storage(
        sorted_df.mapInArrow(_drop_singleton_postings, postings_df.schema)
    )
    shingle_stats_df = postings_df.groupBy("shingle").agg(
        F.min("id").alias("host"),
        F.max("id").alias("last"),
        F.min("match_rate").alias("match_rate"),
    )
    salted_stats_df = shingle_stats_df.filter(col("host") < col("last")).withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return postings_df.select("id", "shingle", salt.alias("salt")).join(
        salted_stats_df, ["shingle", "salt"]
    )


def _select_candidate_documents(
    postings_df: DataFrame, distinct_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the documents with enough shared prefix shingles, along with those ``shared`` shingles and their ``hosts``.

    Any similar document shares at least ``min_matches`` of these shingles. Each side can therefore skip hosts covering
    fewer than half that many, and the pair still has a host in common.
    """
    by_host = postings_df.groupBy("id", "host")
    doc_hosts_df = by_host.agg(
        collect_list("shingle").alias("shared"), F.min("match_rate").alias("rate")
    )
    doc_window = Window.partitionBy("id")
    running_total = F.sum(F.size("shared")).over(
        doc_window.orderBy(F.size("shared"), desc("host"))
    )
    min_matches = floor(
        F.min("rate").over(doc_window)
        * col("n_shingles")
        * (threshold / MATCH_RATE_SCALE)
    )
    return (
        doc_hosts_df.join(distinct_df, "id")
        .withColumns({"fewest": min_matches, "so_far": running_total})
        .groupBy("id", "copies", "n_shingles", "n_suffix", "fewest")
        .agg(
            flatten(collect_list("shared")).alias("shared"),
            collect_list(when(2 * col("so_far") >= col("fewest"), col("host"))).alias(
                "hosts"
            ),
        )
        .filter(F.size("shared") >= col("fewest"))
        .drop("fewest")
    )


def _assign_tiles(candidate_docs_df: DataFrame, block_load: int) -> DataFrame:
    """Split each host's documents into blocks and return one row per document and tile."""
    doc_hosts_df = candidate_docs_df.withColumn("host", explode("hosts"))
    min_host = array_min("hosts")
    host_stats_df = doc_hosts_df.groupBy("host").agg(
        least(
            ceil(F.sum(col("n_shingles") + BASE_DOCUMENT_COST) / block_load), count("*")
        ).alias("n_blocks"),
        count("*").alias("n_guests"),
        ((F.min(min_host) == F.max(min_host)) & (F.min(min_host) < col("host"))).alias(
            "all_met_before"
        ),
    )
    host_stats_df = host_stats_df.filter(
        (col("n_guests") > 1) & ~col("all_met_before")
    ).select("host", "n_blocks")
    return (
        skew_aware_join(doc_hosts_df, host_stats_df, "host", ["id"], "inner")
        .withColumn("block", pmod(xxhash64("id"), "n_blocks"))
        .withColumn("facing", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {
                "low_block": least("block", "facing"),
                "high_block": greatest("block", "facing"),
            }
        )
        .drop("n_blocks", "facing")
    )


def cluster_similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    sketch_bits: int = 22,
    block_load: int = TARGET_BLOCK_COST,
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Return one row per integer id, with ``n_shingles``, ``component_id`` (the component's minimum id) and ``n_links``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct word n-grams of
    size ``width``; a shorter document forms a single shingle. Two documents are linked if their Jaccard similarity is
    at least ``threshold``, compared using integer arithmetic. There are no false negatives, and only a 58-bit hash
    collision within a pair can inflate an overlap. Increase ``sketch_bits`` for larger corpora so that the sketch can
    distinguish rare shingles from unique ones.

    Rows with a null id or a null or empty text are never linked. Rows are deduplicated by id, keeping the one with the
    smallest text hash.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle at least one word wide"
        )
    spark = docs.sparkSession
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    texts_df = docs.select(
        col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    broadcast_order = broadcast_model(
        spark, ShingleOrder(texts_df.select("text"), width, sketch_bits)
    )

    signature = apply_text_udf(
        spark,
        "text",
        SIGNATURE_SCHEMA,
        lambda batch: _compute_signatures(
            batch, broadcast_order.value, threshold_ratio
        ),
    )
    signatures_df = expand_struct(
        texts_df.withColumn("version", xxhash64("text")), signature
    ).drop("text")
    signatures_df = signatures_df.withColumn(
        "fingerprint", when(col("id").isNotNull(), col("fingerprint"))
    )
    signatures_df = checkpoint_to_storage(
        signatures_df.withColumn("n_suffix", col("n_shingles") - F.size("prefix"))
    )
    signatures_df = deduplicate_by_id(signatures_df, "id", col("version"))
    distinct_df = checkpoint_to_storage(
        group_exact_duplicates(
            signatures_df,
            *(F.min(name).alias(name) for name in ("n_shingles", "n_suffix")),
        )
    )

    candidate_docs_df = checkpoint_to_storage(
        _select_candidate_documents(
            _build_shared_postings(signatures_df.join(distinct_df, "id", "left_semi")),
            distinct_df,
            float(threshold_ratio),
        )
    )
    tiles_df = _assign_tiles(candidate_docs_df, block_load)
    candidates_df = checkpoint_to_storage(
        apply_per_tile(
            tiles_df,
            TILE_KEY,
            partial(_find_candidates, threshold=threshold_ratio),
            CANDIDATE_SCHEMA,
        )
    )

    shingle_set = apply_text_udf(
        spark,
        "text",
        "shingles array<long>",
        lambda batch: {
            "shingles": _to_list_array(list(compute_shingle_sets(batch, width)))
        },
    )
    candidate_texts_df = deduplicate_by_id(texts_df, "id", xxhash64("text")).join(
        candidates_df, "id", "left_semi"
    )
    tiles_df = (
        expand_struct(candidate_texts_df, shingle_set)
        .drop("text")
        .join(candidates_df, "id")
    )
    link_summary_df = apply_per_tile(
        tiles_df,
        TILE_KEY,
        partial(_verify_candidates, threshold=threshold_ratio),
        LINK_SUMMARY_SCHEMA,
    )

    components_df = assign_components(
        signatures_df.select("id", "n_shingles", "fingerprint"),
        distinct_df,
        link_summary_df,
    )
    return components_df.select(
        col("id").alias(id_col), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return the row with the minimum id, unchanged, from each component found by ``cluster_similar_documents``.

    Rows with the same id are deduplicated. Rows with a null id and documents with no words are always kept.
    """
    components_df = cluster_similar_documents(docs, id_col, text_col, **options)
    duplicate_ids_df = components_df.filter(col("component_id") != col(id_col)).select(
        id_col
    )
    deduplicated_df = deduplicate_by_id(
        docs.filter(col(id_col).isNotNull()), id_col, xxhash64(text_or_empty(text_col))
    )
    return docs.filter(col(id_col).isNull()).unionByName(
        deduplicated_df.join(duplicate_ids_df, id_col, "left_anti")
    )
