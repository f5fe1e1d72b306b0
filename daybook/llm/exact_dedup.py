"""Exact deduplication using counting quotient filters, with byte-level verification of candidates.

Each partition counts its text fingerprints in one filter per fingerprint range. The filters are then merged by
range, and only texts whose fingerprint occurs more than once are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StringType

from daybook.llm.structures.quotient_filter import CountingQuotientFilter
from daybook.llm.support.arrays import run_start_mask
from daybook.llm.support.frames import (
    hint_shuffle_hash,
    restore_passthrough_columns,
    salted_join,
    alias_passthrough_columns,
    compute_partition_count,
    text_or_empty,
    with_document_key,
)
from daybook.llm.support.tasks import Columns, map_groups, ship_package
from daybook.sources.storage import ScratchSpace

FINGERPRINTS_PER_RANGE = 1_000_000
# Partitions with more Arrow batches than this (one million rows by default) emit multiple filters per range.
BATCHES_PER_FILTER = 100

DEDUP_COLUMNS = ("keep_id", "group_size", "kept")


def normalised_text() -> Column:
    """Return the text used for comparison, with ASCII letters lowercased and null replaced by an empty string."""
    return arrow_udf(lambda texts: pc.ascii_lower(texts), StringType())(text_or_empty())


def mark_exact_copies(docs: DataFrame, fingerprint_bits: int = 56) -> DataFrame:
    """Flag exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` columns.

    ``keep_id`` is the largest id among rows with the same normalised text. Lowering ``fingerprint_bits`` produces
    more candidates to compare but never changes the result.

    Null text is treated as empty, and texts are compared in full regardless of length. Rows with the same id and
    text each count towards ``group_size`` and get the same result. A row with a null id is kept only if all its
    duplicates also have null ids, in which case ``keep_id`` is null. Other columns pass through unless they share
    a name with an output column. Empty input returns an empty DataFrame.
    """
    if not 1 <= fingerprint_bits <= 62:
        raise ValueError("fingerprint_bits must be from 1 to 62")
    keyed_docs = with_document_key(alias_passthrough_columns(docs, "doc_id", "text"))
    doc_key = col("document")
    doc_id = col("doc_id").cast("long")
    fingerprint = shiftrightunsigned(xxhash64(normalised_text()), 64 - fingerprint_bits)
    with ScratchSpace(docs.sparkSession, "exact-dedup") as scratch:
        fingerprints = scratch.table(
            keyed_docs.select(doc_key, fingerprint.alias("fingerprint"))
        )
        candidate_keys = salted_join(
            fingerprints,
            _find_duplicate_fingerprints(fingerprints, fingerprint_bits),
            ["fingerprint"],
            by=doc_key,
        )
        candidates = scratch.table(
            keyed_docs.join(
                hint_shuffle_hash(candidate_keys.select(doc_key)),
                "document",
                "left_semi",
            ).select(doc_key, doc_id.alias("doc_id"), normalised_text().alias("bytes"))
        )
        groups = candidates.groupBy("bytes").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        confirmed = salted_join(
            candidates, groups.filter("group_size > 1"), ["bytes"], by=doc_key
        )
        duplicates = scratch.result(
            confirmed.select(doc_key, "keep_id", "group_size").distinct()
        )

    keep_id = coalesce("keep_id", doc_id)
    dedup_columns = {
        "keep_id": keep_id,
        "group_size": coalesce("group_size", lit(1)),
        "kept": keep_id.eqNullSafe(doc_id),
    }
    return restore_passthrough_columns(
        keyed_docs.join(hint_shuffle_hash(duplicates), "document", "left").withColumns(
            dedup_columns
        ),
        docs,
        *DEDUP_COLUMNS,
    )


def _find_duplicate_fingerprints(
    fingerprints: DataFrame, fingerprint_bits: int
) -> DataFrame:
    """Return fingerprints that occur more than once. High bits select the range; filters store the low bits."""
    n_ranges = compute_partition_count(
        fingerprints.sparkSession, fingerprints.count(), FINGERPRINTS_PER_RANGE
    )
    bits = max(fingerprint_bits - (n_ranges - 1).bit_length(), 1)
    ship_package(fingerprints.sparkSession)
    filters = fingerprints.select("fingerprint").mapInArrow(
        partial(_build_filters, bits), "range long, filter binary"
    )
    return map_groups(
        filters, "range", partial(_merge_filters, bits), "fingerprint long"
    )


def _build_filters(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, BATCHES_PER_FILTER):
        fingerprints, counts = np.unique(
            pa.Table.from_batches(batch_group)["fingerprint"].to_numpy(),
            return_counts=True,
        )
        starts = np.flatnonzero(run_start_mask(fingerprints >> bits))
        parts = zip(
            np.split(fingerprints & ((1 << bits) - 1), starts)[1:],
            np.split(counts, starts)[1:],
        )
        filters = [
            CountingQuotientFilter.build(*part, bits).to_bytes() for part in parts
        ]
        yield pa.record_batch(
            {
                "range": fingerprints[starts] >> bits,
                "filter": pa.array(filters, pa.binary()),
            }
        )


def _merge_filters(bits: int, filters: pa.Table) -> Columns:
    partial_filters = (
        CountingQuotientFilter.from_bytes(serialized.as_py())
        for serialized in filters["filter"]
    )
    fingerprints, counts = CountingQuotientFilter.merge(partial_filters, bits).items()
    return {
        "fingerprint": filters["range"][0].as_py() << bits | fingerprints[counts > 1]
    }
