"""Candidate generation for the Jaccard join: build shingle profiles and prune pairs that cannot match.

No filter produces false negatives. Shingles are ordered globally, rarest first, so two similar documents must
share a shingle in their prefixes (prefix filtering). Documents that share a prefix shingle form a candidate
group. Within a group, a pair must pass a positional filter and a parity bitmap filter (Sandes et al., 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from daybook.llm.support.arrays import (
    from_binaries,
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
    run_start_mask,
    to_binaries,
    to_lists,
)
from daybook.llm.support.blocks import DocumentBlocks, ShardedCounter
from daybook.llm.support.frames import (
    hint_shuffle_hash,
    salted_join,
    compute_partition_count,
)
from daybook.llm.support.tasks import Columns, map_groups
from daybook.llm.support.words import Words

# A shingle's global sort key is the log2 of its document frequency, followed by this many hash bits.
HASH_BITS = 58
# The sort key space is partitioned into two fragments per doubling of document frequency.
FRAGMENT_SHIFT = HASH_BITS - 1
BITMAP_BITS_PER_SHINGLE = 4
MEMBERS_PER_CELL = 20_000
PAIRS_AT_ONCE = 500_000
BITMAP_WORDS_AT_ONCE = 2_000_000

PROFILE_SCHEMA = """doc_id long, n_shingles long, digest binary, n_unique long, shared array<long>, prefix array<long>,
             cuts array<struct<fragment: int, start: int, length: int>>, bitmap binary"""


def build_shingle_profiles(
    docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Build one profile per document, with a digest of its shingle set if it is eligible for matching.

    ``shared`` lists the shingles that also occur in other documents, in global order. ``prefix`` is the subset
    within the document's prefix, and ``cuts`` holds the bounds of each fragment in ``shared``. All three are empty
    if the document has too many unique shingles to meet the threshold, or if a document with a smaller id in the
    same block has the same set.
    """
    blocks = DocumentBlocks.deal(docs.select("doc_id", "text"))
    profiler = _ShingleProfiler(shingle_words, percent, ShardedCounter.sized(blocks))
    frequencies = profiler.tally.count(
        blocks, lambda block: profiler.shingle_sets(block)[1]
    )
    return blocks.meet(frequencies, profiler.profile, PROFILE_SCHEMA)


def build_candidate_groups(representatives: DataFrame, percent: int) -> DataFrame:
    """Return each candidate group's members, with the earliest position of a group shingle in each member.

    A shingle is assigned to the group of its ``leader``, the document in whose prefix it appears earliest. That
    document has the fewest rarer shingles, making it the most central in a cluster of near-duplicates.

    If a pair's first common shingle is in the group, the pair can only overlap from those positions onwards. This
    gives ``reach``, an upper bound on the set size of a member's matches within the group.
    """
    postings = representatives.select(
        "doc_id", "n_unique", posexplode("prefix").alias("at", "shingle")
    )
    postings = postings.select(
        "shingle", "doc_id", (col("n_unique") + col("at")).alias("position")
    )
    leaders = postings.groupBy("shingle").agg(
        F.min(struct("position", "doc_id")).getField("doc_id").alias("leader"),
        count("*").alias("holders"),
    )
    members = salted_join(
        postings,
        leaders.filter("holders > 1").drop("holders"),
        ["shingle"],
        by=col("doc_id"),
    )
    members = members.groupBy("leader", "doc_id").agg(
        F.min("position").alias("position")
    )
    members = members.join(
        hint_shuffle_hash(
            representatives.select("doc_id", "n_shingles", "n_unique", "bitmap")
        ),
        "doc_id",
    )
    max_combined_size = expr(
        f"({100 + percent} * (n_shingles - position)) div {percent}"
    )
    return members.withColumn("reach", max_combined_size - col("n_shingles"))


def candidate_pairs(
    members: DataFrame, percent: int, tile_size: int, n_members: int
) -> DataFrame:
    """Return (``low``, ``high``) pairs of a ``probe`` and a member of another ``component`` that pass the filters.

    Each group is split into tiles of about ``tile_size`` probes by ``tile_size`` members, distributed across tasks.
    """
    grids = members.groupBy("leader").agg(
        ceil(count_if("probe") / tile_size).alias("rows"),
        ceil(count("*") / tile_size).alias("columns"),
    )
    members = salted_join(
        members, grids.filter("rows > 0"), ["leader"], by=col("doc_id")
    )

    def hash_to_bucket(count_col: str) -> Column:
        return pmod(xxhash64("doc_id"), col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    probes = (
        members.filter("probe")
        .withColumn("row", hash_to_bucket("rows"))
        .withColumn("column", explode_buckets("columns"))
    )
    targets = members.withColumns(
        {"column": hash_to_bucket("columns"), "probe": lit(False)}
    )
    targets = targets.withColumn("row", explode_buckets("rows"))
    tiled = probes.unionByName(targets).withColumn(
        "tile", xxhash64("leader", "row", "column")
    )
    cell = pmod(
        "tile",
        lit(compute_partition_count(members.sparkSession, n_members, MEMBERS_PER_CELL)),
    )
    return map_groups(
        tiled.withColumn("cell", cell),
        "cell",
        partial(_filter_tiles, percent),
        "low long, high long",
    )


@dataclass(frozen=True)
class _ShingleProfiler:
    shingle_words: int
    percent: int
    tally: ShardedCounter

    def shingle_sets(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and hashes of each document's distinct shingles, sorted by row and then hash."""
        words = Words(block["text"], lower=True)
        lengths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        rows = segment_ids(counts)
        shingles = words.run_hashes(
            concat_ranges(words.offsets[:-1], counts), lengths[rows]
        )
        hashes, shingle_ids = np.unique(shingles, return_inverse=True)
        pairs = np.sort(rows << 32 | shingle_ids)
        pairs = pairs[run_start_mask(pairs)]
        return pairs >> 32, hashes[pairs & 0xFFFFFFFF]

    def profile(self, block: pa.Table, shingle_counts: pa.Table) -> Columns:
        rows, hashes = self.shingle_sets(block)
        frequencies = self.tally.totals(hashes, shingle_counts)
        sizes = np.bincount(rows, minlength=len(block))
        n_unique = np.bincount(rows[frequencies == 1], minlength=len(block))
        min_overlap = -(-self.percent * sizes // 100)
        digests, is_first_occurrence = _compute_digests(
            block["doc_id"].to_pylist(), hashes, lengths_to_offsets(sizes)
        )
        is_eligible = is_first_occurrence & (sizes - n_unique >= min_overlap)

        shared_mask = is_eligible[rows] & (frequencies > 1)
        rows = rows[shared_mask]
        frequency_buckets = np.log2(frequencies[shared_mask]).astype(np.int64)
        sort_keys = frequency_buckets << HASH_BITS | (
            hashes[shared_mask] >> (64 - HASH_BITS)
        ).astype(np.int64)
        sort_keys = sort_keys[np.lexsort((sort_keys, rows))]
        offsets = lengths_to_offsets(is_eligible * (sizes - n_unique))
        prefix_lengths = is_eligible * (sizes - n_unique - min_overlap + 1)
        return {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "digest": digests,
            "n_unique": n_unique,
            "shared": to_lists(sort_keys, offsets),
            "prefix": to_lists(
                sort_keys[concat_ranges(offsets[:-1], prefix_lengths)],
                lengths_to_offsets(prefix_lengths),
            ),
            "cuts": _compute_fragment_bounds(
                rows, sort_keys >> FRAGMENT_SHIFT, offsets
            ),
            "bitmap": _build_parity_bitmaps(rows, sort_keys, np.diff(offsets)),
        }


def _compute_digests(
    doc_ids: list[int | None], hashes: np.ndarray, offsets: np.ndarray
) -> tuple[list, np.ndarray]:
    """Return a digest of each id's first non-empty set, and a mask of each digest's first row in the block."""
    digests = [None] * len(doc_ids)
    is_first = np.zeros(len(doc_ids), bool)
    seen_ids, seen_digests = {None}, set()
    for row, doc_id in enumerate(doc_ids):
        if doc_id not in seen_ids and offsets[row] < offsets[row + 1]:
            digests[row] = xxhash.xxh3_128_digest(
                hashes[offsets[row] : offsets[row + 1]]
            )
            is_first[row] = digests[row] not in seen_digests
            seen_ids.add(doc_id)
            seen_digests.add(digests[row])
    return digests, is_first


def _compute_fragment_bounds(
    rows: np.ndarray, fragments: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    starts = np.flatnonzero(run_start_mask(rows, fragments))
    fields = np.array(
        [
            fragments[starts],
            starts - offsets[rows[starts]],
            np.diff(starts, append=len(rows)),
        ],
        np.int32,
    )
    bounds = pa.StructArray.from_arrays(list(fields), ["fragment", "start", "length"])
    return to_lists(bounds, np.searchsorted(starts, offsets))


def _build_parity_bitmaps(
    rows: np.ndarray, places: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Build one bitmap per set by flipping a bit for each shingle sort key in ``places``.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    Widths are powers of two, so XOR-folding a bitmap to a narrower width is the same as building it at that width.
    """
    min_widths = np.maximum(sizes * BITMAP_BITS_PER_SHINGLE / 64, 1)
    widths = np.where(sizes > 0, 1 << np.ceil(np.log2(min_widths)).astype(np.int64), 0)
    offsets = lengths_to_offsets(widths)
    bit_indices = places % (64 * widths[rows])
    bitmaps = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        offsets[rows] + (bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    return to_binaries(bitmaps, offsets)


def _filter_tiles(percent: int, cell: pa.Table) -> Columns:
    cell = cell.sort_by("tile")
    tile, is_probe, doc_id, component, size, n_unique, position = (
        cell[name].to_numpy()
        for name in (
            "tile",
            "probe",
            "doc_id",
            "component",
            "n_shingles",
            "n_unique",
            "position",
        )
    )
    bitmaps, offsets = from_binaries(cell["bitmap"], np.uint64)
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    target_starts = np.searchsorted(tile[targets], tile[probes])
    target_counts = (
        np.searchsorted(tile[targets], tile[probes], side="right") - target_starts
    )

    def can_meet_threshold(
        a: np.ndarray, b: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return (100 + percent) * overlap >= percent * (size[a] + size[b])

    pair_batches = [np.empty((2, 0), np.int64)]
    for batch in slice_by_weight(target_counts, PAIRS_AT_ONCE):
        a, b = (
            np.repeat(probes[batch], target_counts[batch]),
            targets[concat_ranges(target_starts[batch], target_counts[batch])],
        )
        max_overlap = np.minimum(size[a] - position[a], size[b] - position[b])
        is_candidate = (component[a] != component[b]) & can_meet_threshold(
            a, b, max_overlap
        )
        a, b = a[is_candidate], b[is_candidate]
        min_difference = (
            n_unique[a] + n_unique[b] + _hamming_distances(bitmaps, offsets, a, b)
        )
        is_candidate = can_meet_threshold(
            a, b, (size[a] + size[b] - min_difference) // 2
        )
        pair_batches.append(
            np.sort([doc_id[a[is_candidate]], doc_id[b[is_candidate]]], axis=0)
        )
    return dict(zip(("low", "high"), np.concatenate(pair_batches, axis=1)))


def _hamming_distances(
    bitmaps: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute the Hamming distance for each pair of bitmaps after folding both to the narrower width."""
    widths = np.diff(offsets)
    pair_widths = np.minimum(widths[a], widths[b])
    distances = np.zeros(len(a), np.int64)
    for width in np.unique(pair_widths):
        pairs = np.flatnonzero(pair_widths == width)
        rows, inverse_indices = np.unique([a[pairs], b[pairs]], return_inverse=True)
        folded = np.zeros((len(rows), width), np.uint64)
        fold_indices = (
            segment_ids(widths[rows]),
            concat_ranges(0, widths[rows]) % width,
        )
        np.bitwise_xor.at(
            folded, fold_indices, bitmaps[concat_ranges(offsets[rows], widths[rows])]
        )
        for batch in slice_by_weight(np.full(len(pairs), width), BITMAP_WORDS_AT_ONCE):
            left, right = inverse_indices.reshape(2, -1)[:, batch]
            distances[pairs[batch]] = np.bitwise_count(
                folded[left] ^ folded[right]
            ).sum(axis=1)
    return distances
