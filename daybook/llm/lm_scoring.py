"""Score texts with a probabilistic suffix tree over their lower-cased words (Ron, Singer and Tishby, 1996).

Every repeated word is a symbol and every repeated context is a candidate, so the model grows with the corpus.
It is stored in sharded tables and queried by blocks of texts. Only the trunk is broadcast: the few contexts too
frequent for one task, whose next-symbol counts are partitioned across all shards. Each subtree below the trunk
belongs to a single shard. The trunk boundary affects only how work is partitioned, never the results.

Texts are tokenized once, on read. Each block of texts is stored as one dictionary-encoded row, which is later
joined with the symbols and counts of its distinct words and with the trunk counts it needs. During fitting, a
shard aggregates the blocks' counts and responds to their lookup requests in the same pass.

N-grams are several times larger than their texts, so they are shuffled in waves, each released before the next. A
wave covers the tokens that follow certain symbols, so it needs only its own shards. It reads blocks without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from daybook.llm.structures.suffix_tree import (
    END,
    FIRST_WORD,
    LOW_SYMBOLS,
    ROOT,
    START,
    Subtrees,
    Tokens,
    Trunk,
    grow_subtrees,
    extend_context_keys,
    compute_smoothing_terms,
)
from daybook.llm.support.arrays import (
    as_records,
    from_binaries,
    unpack_halves,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
    find_runs,
    mix64,
    take_rows,
    to_binaries,
    pack_halves,
    to_lists,
    whole,
)
from daybook.llm.support.blocks import (
    BYTES_PER_WORD,
    KEYS_PER_SHARD,
    pack_by_shard,
    read_responses,
    build_response,
    with_block_id,
)
from daybook.llm.support.frames import compute_partition_count, text_or_empty
from daybook.llm.support.tasks import (
    ROW_BYTES,
    Columns,
    table_to_columns,
    map_batches,
    map_cogroups,
    map_groups,
    map_rows,
)
from daybook.llm.support.words import Words
from daybook.sources.storage import ScratchSpace, session_setting

# Additive smoothing: added to every word's count, and once more for all unseen words combined.
PSEUDO_COUNT = 0.1
# An n-gram uses about twice as much shard memory as a plain key.
TOKENS_PER_SHARD = KEYS_PER_SHARD // 2
# Approximate number of next symbols per stored row of subtrees.
SYMBOLS_PER_ROW = 512
# Maximum number of waves the n-gram shuffle is split into.
WAVES = 4
# Blocks are joined with their counts in this many passes, releasing each shuffle before the next.
NUM_PASSES = 2
# Spark reads thousands of rows from a file at once, so limit each file to a few blocks.
BLOCKS_PER_FILE = 4
# Packed values gain nothing from dictionary encoding or statistics, and little from slower compression.
PACKED_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.compression.codec.zstd.level": "1",
}

MODEL_TABLES = ("vocabulary", "transitions", "subtrees")
NODE_STAT_FIELDS = ("parents", "depths", "retained", "totals", "kinds")
TEXT_STAT_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "within_symbols")
SUBTOTAL_DTYPE = np.dtype([("score", "f8"), ("text", "u4"), ("depth", "u4")])

COUNTS_SCHEMA = "shard int, keys binary, counts binary"
RESPONSE_SCHEMA = "block long, shard int, answers binary"
ENTRY_REQUEST_SCHEMA = "block long, shard int, keys binary, latest binary"
ENCODED_BLOCK_SCHEMA = (
    "block long, text binary, word_symbols binary, word_counts binary"
)
TEXT_STATS_SCHEMA = """doc_id array<long>, n_tokens array<long>, n_known array<long>, base_score array<double>,
             within_symbols array<double>"""
NGRAM_SCHEMA = "shard int, low binary, high binary, in_trunk binary"
NGRAM_REQUEST_SCHEMA = (
    f"block long, {NGRAM_SCHEMA}, depths binary, texts binary, lengths binary"
)
SUBTREE_SCHEMA = "shard int, keys binary, kinds binary, symbols binary, counts binary, bearing array<long>"
SCORE_SCHEMA = """doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double,
            mean_context_length double"""


@dataclass(frozen=True)
class Alphabet:
    """Vocabulary statistics. ``weights`` holds the smoothed counts of the symbols below ``FIRST_WORD``."""

    size: int
    tokens: int
    distinct: int
    total_weight: float
    weights: list[float]

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that fits every symbol."""
        return np.min_scalar_type(self.size)

    def weights_of(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed counts of ``symbols``, using ``counts`` for those that are words."""
        return np.where(
            symbols < FIRST_WORD,
            np.take(self.weights, symbols, mode="clip"),
            counts + PSEUDO_COUNT,
        )

    @property
    def count_dtype(self) -> np.dtype:
        """The smallest dtype that fits every count."""
        return np.min_scalar_type(self.tokens)


@dataclass(frozen=True)
class SuffixTree:
    """The broadcast part of a model. An entry is the transition key ``trunk node * alphabet.size + symbol``.

    Contexts are bucketed into ``strands`` by their most recent symbol. A subtree shard is in strand ``shard % strands``.
    """

    alphabet: Alphabet
    trunk: Trunk
    depth: int
    shards: int
    strands: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SuffixTree:
        """Load a tree written by ``save``."""
        summary = spark.read.parquet(f"{folder}/summary").first().asDict()
        layout = summary.pop("depth"), summary.pop("shards"), summary.pop("strands", 1)
        nodes = spark.read.parquet(f"{folder}/trunk").toArrow().sort_by("number")
        keys = pd.Index(nodes["key"].to_numpy().view(np.uint64))
        trunk = Trunk(
            keys, **{name: nodes[name].to_numpy() for name in NODE_STAT_FIELDS}
        )
        return cls(Alphabet(**summary), trunk, *layout)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write a summary and one row per trunk context, including the node index that entries reference."""
        layout = {"depth": self.depth, "shards": self.shards, "strands": self.strands}
        summary = pa.Table.from_pylist([vars(self.alphabet) | layout])
        nodes = {name: getattr(self.trunk, name) for name in NODE_STAT_FIELDS}
        nodes |= {
            "key": self.trunk.keys.to_numpy().view(np.int64),
            "number": np.arange(len(self.trunk.keys)),
        }
        spark.createDataFrame(summary).write.parquet(f"{folder}/summary")
        spark.createDataFrame(pa.table(nodes)).write.parquet(f"{folder}/trunk")

    def waves_after(self, symbols: np.ndarray, waves: int) -> np.ndarray:
        """Return, for each symbol, the wave that processes the tokens following it."""
        return (self._layout[0] % waves).take(symbols.astype(np.uint16))

    def subtree_shards(self, ngrams: np.ndarray, exit_keys: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard, given the key of the context where it exits the trunk."""
        strand_by_symbol, shards_per_strand = self._layout
        strands = strand_by_symbol.take(ngrams[:, 1].astype(np.uint16))
        shard_ids = (
            mix64(exit_keys) % shards_per_strand.take(strands) * self.strands + strands
        )
        return shard_ids.astype(
            np.min_scalar_type(shards_per_strand.max() * self.strands)
        )

    @cached_property
    def _layout(self) -> tuple[np.ndarray, np.ndarray]:
        """A lookup from a symbol's low 16 bits to its strand, and the number of shards per strand.

        Frequent symbols go to the least-loaded strand, most frequent first. The rest are assigned round-robin.
        """
        nodes = self.trunk.low_nodes
        totals = self.trunk.totals
        strand_by_symbol = (np.arange(LOW_SYMBOLS) % self.strands).astype(np.uint8)
        frequent = np.flatnonzero(nodes >= 0)
        loads = np.full(
            self.strands,
            (totals[ROOT] - totals[nodes[frequent]].sum()) // self.strands + 1,
        )
        for total, symbol in sorted(
            zip(totals[nodes[frequent]], frequent), reverse=True
        ):
            strand_by_symbol[symbol] = loads.argmin()
            loads[strand_by_symbol[symbol]] += total
        return strand_by_symbol, np.ceil(loads / loads.sum() * self.shards).astype(
            np.uint64
        )

    def packed(self, ngrams: np.ndarray, order: np.ndarray) -> dict[str, np.ndarray]:
        """Pack n-grams in the given order, each as one record of its symbols' low 16 bits and one of their high bits."""
        rows = take_rows(ngrams, order)
        return {
            "low": as_records(rows.astype(np.uint16)),
            "high": as_records((rows >> 16).astype(self._high_dtype)),
        }

    def unpacked(self, rows: pa.Table) -> np.ndarray:
        """Decode n-grams from packed rows."""
        symbols = from_binaries(rows["high"], self._high_dtype)[0].astype(
            self.alphabet.dtype
        )
        symbols <<= 16
        symbols |= from_binaries(rows["low"], np.uint16)[0]
        return symbols.reshape(-1, self.depth + 1)

    @property
    def _high_dtype(self) -> np.dtype:
        return np.min_scalar_type(self.alphabet.size >> 16)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model: ``vocabulary`` (word, count, symbol), the trunk's ``transitions`` and the packed ``subtrees``."""

    tree: SuffixTree
    vocabulary: DataFrame
    transitions: DataFrame
    subtrees: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SuffixTreeModel:
        """Load a model written by ``save``. Only the trunk is read eagerly."""
        vocabulary, transitions, subtrees = (
            spark.read.parquet(f"{folder}/{name}") for name in MODEL_TABLES
        )
        if "strand" not in subtrees.columns:
            subtrees = subtrees.withColumn("strand", lit(0))
        return cls(SuffixTree.load(spark, folder), vocabulary, transitions, subtrees)

    def save(self, folder: str) -> None:
        """Write the model as Parquet tables to a new folder, so that later sessions can score without fitting."""
        for name in MODEL_TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        self.tree.save(self.vocabulary.sparkSession, folder)

    def count_contexts(self) -> int:
        """Return the number of retained contexts, including the empty context."""
        key_bytes = self.subtrees.agg(F.sum(octet_length("keys"))).first()[0] or 0
        return int(self.tree.trunk.retained.sum()) + key_bytes // np.uint64().itemsize

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known, train_tokens, base_score, score and mean_context_length for each row.

        A text's tokens are its words plus an end marker. ``score`` is their log10 probability, with each token
        conditioned on the longest retained context before it. ``base_score`` is the same under a smoothed unigram
        model, and ``n_known`` counts the tokens seen in training.

        Each row is scored independently and in full, so ids may be null or duplicated. Null text is treated as
        empty and has only the end marker. Other columns are ignored, and empty input gives an empty result.
        """
        spark = docs.sparkSession
        broadcast_tree = spark.sparkContext.broadcast(self.tree)
        n_words = _estimate_size(docs)[1] // BYTES_PER_WORD
        waves = min(_wave_count(n_words), self.tree.strands)
        with ScratchSpace(spark, "suffix-tree", PACKED_WRITE_OPTIONS) as scratch:
            blocks = _prepare_scoring_blocks(
                docs, n_words, self, broadcast_tree, waves, scratch
            )
            subtotals = []
            for wave in range(waves):
                requests = map_rows(
                    _select_wave(blocks, wave),
                    partial(_build_subtree_requests, broadcast_tree, wave, waves),
                    NGRAM_REQUEST_SCHEMA,
                )
                wave_subtrees = self.subtrees.where(
                    col("strand").isin(*range(wave, self.tree.strands, waves))
                )
                responses = _query_shards(
                    requests,
                    n_words,
                    wave_subtrees,
                    self.tree.shards,
                    partial(_score_shard, broadcast_tree),
                )
                subtotals.append(
                    scratch.table(
                        map_groups(
                            responses,
                            "block",
                            _merge_subtotal_responses,
                            RESPONSE_SCHEMA,
                        )
                    )
                )
            text_stats = blocks.select("block", *TEXT_STAT_COLUMNS)
            finalize = partial(_scores, self.tree.alphabet.tokens)
            return scratch.result(
                map_cogroups(
                    text_stats,
                    reduce(DataFrame.union, subtotals),
                    "block",
                    finalize,
                    SCORE_SCHEMA,
                )
            )


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 4,
    min_count: int = 2,
    min_divergence: float = 0.02,
) -> SuffixTreeModel:
    """Fit a model on all words in the ``text`` column.

    A word with at least ``min_count`` occurrences in the corpus is a symbol, and a context with as many is a candidate.
    Rarer words share a symbol with unseen words that end in the same byte, which preserves trailing punctuation.

    A context is retained if its next-symbol distribution diverges from its parent's by at least ``min_divergence``
    nats per token, or if it is a suffix of a longer retained context. The Kullback-Leibler divergence uses a
    leave-one-out estimate so that sparse counts cannot pass the threshold by chance. It is zero for a context
    that occurs once.

    Null text is treated as empty, and rows are not deduplicated. Empty input gives a model with an empty vocabulary.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark, "suffix-tree", PACKED_WRITE_OPTIONS) as scratch:
        with ScratchSpace(spark, "suffix-tree", PACKED_WRITE_OPTIONS) as staging:
            vocabulary, alphabet, blocks = _fit_vocabulary(docs, min_count, staging)
            n_shards = compute_partition_count(spark, alphabet.tokens, TOKENS_PER_SHARD)
            waves = _wave_count(alphabet.tokens)
            tree = SuffixTree(
                alphabet,
                _build_trunk(blocks, alphabet, max_depth, n_shards),
                max_depth,
                n_shards,
                WAVES,
            )
            transitions, responses = _fit_transitions(
                blocks, spark.sparkContext.broadcast(tree), staging
            )
            tree = _with_totals(tree, transitions)
            broadcast_tree = spark.sparkContext.broadcast(tree)
            passes = _map_in_passes(
                blocks,
                responses,
                partial(_attach_trunk_counts, broadcast_tree, waves),
                ENCODED_BLOCK_SCHEMA,
                waves,
            )
            blocks = _persist_blocks(passes, alphabet.tokens, scratch)

        grow_shard = partial(
            _grow_shard_subtrees, broadcast_tree, min_count, min_divergence
        )
        subtrees_by_wave = []
        for wave in range(waves):
            ngrams = map_rows(
                _select_wave(blocks, wave),
                partial(_emit_ngrams, broadcast_tree, wave, waves),
                NGRAM_SCHEMA,
            )
            # A literal strand lets Spark prune the whole table when filtering on a different strand.
            strand = lit(wave) if waves == tree.strands else col("shard") % tree.strands
            subtrees_by_wave.append(
                scratch.result(
                    map_groups(ngrams, "shard", grow_shard, SUBTREE_SCHEMA)
                ).withColumn("strand", strand)
            )
        subtrees = reduce(DataFrame.union, subtrees_by_wave)
        totals = tree.trunk.totals
        retain_mask = (totals >= min_count) & (
            _compute_trunk_gains(vocabulary, transitions, broadcast_tree)
            >= min_divergence * totals
        )
        retain_mask[
            subtrees.select(explode("bearing")).distinct().toArrow()[0].to_numpy()
        ] = True
        tree = replace(tree, trunk=tree.trunk.pruned(retain_mask))
        return SuffixTreeModel(tree, vocabulary, transitions, subtrees.drop("bearing"))


def _wave_count(n_tokens: int) -> int:
    return min(n_tokens // KEYS_PER_SHARD + 1, WAVES)


def _shard_order(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort keys by shard, and the shard ids in that order."""
    shard_ids = (mix64(keys) % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]


def _partition_by_shard(
    keys: np.ndarray, n_shards: int, **values: np.ndarray
) -> Columns:
    """Hash-partition keys and their values, and pack them by shard."""
    order, shard_ids = _shard_order(keys, n_shards)
    return pack_by_shard(
        shard_ids,
        keys=keys[order],
        **{name: column[order] for name, column in values.items()},
    )


def _query_shards(
    asked: DataFrame,
    words: int,
    stored: DataFrame,
    n_shards: int,
    handler: Callable,
    schema: str = RESPONSE_SCHEMA,
) -> DataFrame:
    """Return shard responses to the requests, salting and replicating shards if ``words`` far exceeds the model size."""
    n_replicas = max(math.ceil(words / (n_shards * KEYS_PER_SHARD)), 1)
    asked = asked.withColumn(
        "desk", col("shard") * n_replicas + pmod(F.hash("block"), lit(n_replicas))
    )
    salted_keys = sequence(
        col("shard") * n_replicas, (col("shard") + 1) * n_replicas - 1
    )
    return map_cogroups(
        asked, stored.withColumn("desk", explode(salted_keys)), "desk", handler, schema
    )


def _align_responses(
    keys: np.ndarray, n_shards: int, responses: np.ndarray
) -> np.ndarray:
    """Reorder shard-ordered responses to match the keys that a block requested."""
    aligned = np.empty(len(keys), responses.dtype)
    aligned[_shard_order(keys, n_shards)[0]] = responses
    return aligned


def _lookup_counts(
    dtype: np.typing.DTypeLike, asked: pa.Table, stored: pa.Table
) -> Columns:
    keys, offsets = from_binaries(asked["keys"], np.uint64)
    stored_keys = from_binaries(stored["keys"], np.uint64)[0]
    counts = from_binaries(stored["counts"], dtype)[0]
    return build_response(
        asked,
        np.append(counts, np.zeros(1, dtype))[pd.Index(stored_keys).get_indexer(keys)],
        offsets,
    )


def _estimate_size(docs: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated size in bytes."""
    n_rows, text_bytes = docs.agg(
        F.count("*"), F.sum(octet_length(col("text").cast("string")))
    ).first()
    return n_rows, (text_bytes or 0) + n_rows * ROW_BYTES


def _factorize_words(
    words: Words, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode a block, returning its token codes plus one position and the shard of each distinct word.

    Codes are assigned in shard order to match the responses. The code after the last word's terminates each text.
    """
    codes, hashes = pd.factorize(words.hashes, size_hint=len(words.hashes) // 4 + 1)
    order, shard_ids = _shard_order(hashes, n_shards)
    code_map, positions = np.empty((2, len(hashes)), np.uint32)
    code_map[order], positions[codes] = np.arange(len(hashes)), np.arange(
        len(codes), dtype=np.uint32
    )
    return (
        np.insert(code_map[codes], words.offsets[1:], len(hashes)),
        positions[order].astype(np.int64),
        shard_ids,
    )


def _to_binary_row(values: np.ndarray) -> pa.Array:
    return to_binaries(values, np.array([0, len(values)]))


def _to_list_row(columns: Columns) -> Columns:
    return {
        name: to_lists(values, np.array([0, len(values)]))
        for name, values in columns.items()
    }


def _union_by_name(*parts: Columns) -> Columns:
    """Union tables by column name, filling missing columns with nulls."""
    return table_to_columns(
        pa.concat_tables(map(pa.table, parts), promote_options="default")
    )


def _materialize_blocks(
    texts: DataFrame, split: Callable, schema: str, words: int, scratch: ScratchSpace
) -> DataFrame:
    """Build one block per input batch. Persisting the blocks keeps their ids and contents stable."""
    blocks = map_batches(texts, split, f"text binary, shard array<int>, {schema}")
    return _persist_blocks(
        [blocks.withColumn("block", monotonically_increasing_id())], words, scratch
    )


def _fit_vocabulary(
    docs: DataFrame, min_count: int, scratch: ScratchSpace
) -> tuple[DataFrame, Alphabet, DataFrame]:
    """Return the vocabulary (word, count, symbol), its statistics, and the encoded blocks.

    Symbol ids are interleaved across shards, most frequent words first.
    """
    spark, (n_texts, n_bytes) = docs.sparkSession, _estimate_size(docs)
    n_words = n_bytes // BYTES_PER_WORD
    int_dtype = np.promote_types(np.uint32, np.min_scalar_type(n_bytes))
    n_shards = compute_partition_count(spark, n_words, KEYS_PER_SHARD)
    record_dtype = np.dtype([("count", int_dtype), ("symbol", int_dtype)])

    def tokenize_batch(batch: pa.Table) -> Columns:
        words = Words(batch["text"], lower=True)
        codes, positions, shard_ids = _factorize_words(words, n_shards)
        requests = pack_by_shard(
            shard_ids, counts=np.bincount(codes)[:-1].astype(np.uint32)
        )
        offsets = np.append(
            np.searchsorted(shard_ids, requests["shard"]), len(shard_ids)
        )
        requests["words"] = pc.binary_join(
            to_lists(words.spelled(positions), offsets), " "
        )
        return {"text": _to_binary_row(pack_halves(codes)), **_to_list_row(requests)}

    def count_words(asked: pa.Table) -> Columns:
        words = Words(asked["words"])
        counts = np.bincount(
            words.ids, from_binaries(asked["counts"], np.uint32)[0]
        ).astype(np.int64)
        word_counts = {"word": words.vocabulary, "count": counts}
        order = pc.sort_indices(
            pa.table(word_counts), [("count", "descending"), ("word", "ascending")]
        ).to_numpy()
        word_bytes, offsets = from_binaries(words.vocabulary, np.uint8)
        symbols = word_bytes[offsets[1:] - 1].astype(np.int64)
        frequent = order[: (counts >= min_count).sum()]
        symbols[frequent] = (
            FIRST_WORD + np.arange(len(frequent)) * n_shards + asked["shard"][0].as_py()
        )
        records = np.empty(len(counts), record_dtype)
        records["count"], records["symbol"] = counts, symbols
        return _union_by_name(
            {**word_counts, "symbol": symbols},
            build_response(asked, records.take(words.ids), words.offsets),
        )

    with ScratchSpace(spark, "suffix-tree", PACKED_WRITE_OPTIONS) as staging:
        texts = docs.select(text_or_empty().alias("text"))
        blocks = _materialize_blocks(
            texts,
            tokenize_batch,
            "words array<string>, counts array<binary>",
            n_words,
            staging,
        )
        requests = blocks.select(
            "block", inline(arrays_zip("shard", "words", "counts"))
        )
        shard_output = staging.table(
            map_groups(
                requests,
                "shard",
                count_words,
                f"word string, count long, symbol long, {RESPONSE_SCHEMA}",
            )
        )
        vocabulary, responses = _split_shard_output(
            shard_output, scratch, "word", "count", "symbol"
        )
        alphabet = _build_alphabet(vocabulary, n_texts)
        encoded = map_cogroups(
            blocks.select("block", "text"),
            responses,
            "block",
            partial(_encode_block, alphabet, record_dtype),
            ENCODED_BLOCK_SCHEMA,
        )
        return vocabulary, alphabet, _persist_blocks([encoded], n_words, scratch)


def _split_shard_output(
    shard_output: DataFrame, scratch: ScratchSpace, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split shard output into a persisted model table with the given ``columns`` and the responses to the blocks."""
    is_response = col("block").isNotNull()
    return scratch.result(
        shard_output.where(~is_response).select(*columns)
    ), shard_output.where(is_response).drop(*columns)


def _build_alphabet(vocabulary: DataFrame, n_texts: int) -> Alphabet:
    """Compute vocabulary statistics. A rare-word symbol also covers unseen words with the same last byte."""
    grouped = vocabulary.groupBy(least("symbol", lit(FIRST_WORD)))
    symbol_stats = [
        *grouped.agg(F.sum("count"), F.count("*"), F.max("symbol")).collect(),
        (END, n_texts, 1, END),
    ]
    counts, words_per_symbol = np.zeros((2, FIRST_WORD + 1), np.int64)
    for symbol, count, n_distinct, _ in symbol_stats:
        counts[symbol], words_per_symbol[symbol] = count, n_distinct
    weights = counts + PSEUDO_COUNT * (
        words_per_symbol + (np.arange(FIRST_WORD + 1) < START)
    )
    size = max(row[-1] for row in symbol_stats) + 1
    n_distinct = int(words_per_symbol[counts > 0].sum())
    return Alphabet(
        size,
        int(counts.sum()),
        n_distinct,
        float(weights.sum()),
        weights[:FIRST_WORD].tolist(),
    )


def _encode_block(
    alphabet: Alphabet, fact: np.dtype, block: pa.Table, mail: pa.Table
) -> Columns:
    """Attach each word code's symbol and count to a block, using the vocabulary responses in ``mail``."""
    records = read_responses(mail, fact)
    records = np.append(
        records, np.array((round(alphabet.weights[END] - PSEUDO_COUNT), END), fact)
    )
    if (unseen := np.flatnonzero(records["count"][:-1] == 0)).size:
        records["symbol"][unseen] = from_binaries(block["last_bytes"], np.uint8)[0][
            unseen
        ]
    return {
        "block": block["block"],
        "text": block["text"],
        "word_symbols": _to_binary_row(records["symbol"].astype(alphabet.dtype)),
        "word_counts": _to_binary_row(records["count"].astype(alphabet.count_dtype)),
    }


class _EncodedBlock:
    """A dictionary-encoded block. ``text`` holds one code per token, and the other arrays are indexed by code."""

    def __init__(self, alphabet: Alphabet, row: pa.Table | Columns) -> None:
        self.text = unpack_halves(from_binaries(row["text"], np.uint8)[0])
        self.symbols = from_binaries(row["word_symbols"], alphabet.dtype)[0]
        self.counts = from_binaries(row["word_counts"], alphabet.count_dtype)[0]
        self.weights = alphabet.weights_of(self.symbols, self.counts)
        # When used as context, one text's END marker is the next text's START marker.
        self.as_latest = np.where(self.symbols == END, START, self.symbols)

    @cached_property
    def tokens(self) -> Tokens:
        """The texts as symbol sequences."""
        symbols = self.symbols.take(self.text)
        return Tokens(symbols, np.append(0, np.flatnonzero(symbols == END) + 1))

    def places_after(self, code_mask: np.ndarray) -> np.ndarray:
        """Return the positions of tokens that follow a code selected by ``code_mask``."""
        return np.flatnonzero(np.roll(code_mask.take(self.text), 1))


def _prepare_scoring_blocks(
    docs: DataFrame,
    n_words: int,
    model: SuffixTreeModel,
    shared: Broadcast[SuffixTree],
    waves: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Encode texts into blocks and attach trunk counts and context-independent statistics.

    ``within_symbols`` is the log10 probability of a text's words, given their symbols.
    """
    spark = docs.sparkSession
    alphabet = model.tree.alphabet
    n_shards = compute_partition_count(
        spark, alphabet.distinct + n_words, KEYS_PER_SHARD
    )
    record_dtype = np.dtype(
        [("count", alphabet.count_dtype), ("symbol", alphabet.dtype)]
    )

    def pack_vocabulary(batch: pa.Table) -> Columns:
        records = np.empty(len(batch), record_dtype)
        records["count"], records["symbol"] = (
            batch["count"].to_numpy(),
            batch["symbol"].to_numpy(),
        )
        return _partition_by_shard(
            Words(batch["word"]).hashes, n_shards, counts=records
        )

    def tokenize_batch(batch: pa.Table) -> Columns:
        words = Words(batch["text"], lower=True)
        codes, positions, shard_ids = _factorize_words(words, n_shards)
        list_columns = _to_list_row(
            {
                **pack_by_shard(shard_ids, keys=words.hashes[positions]),
                "doc_id": whole(batch["doc_id"]),
            }
        )
        return {
            "text": _to_binary_row(pack_halves(codes)),
            "last_bytes": _to_binary_row(words.last_bytes[positions]),
            **list_columns,
        }

    def build_requests(block: pa.Table, mail: pa.Table) -> Columns:
        return _build_trunk_requests(
            shared, _encode_block(alphabet, record_dtype, block, mail)
        )

    def encode_with_stats(block: pa.Table, mail: pa.Table) -> Columns:
        encoded = _EncodedBlock(
            alphabet,
            row := _encode_block(
                alphabet, record_dtype, block, mail.filter(mail["latest"].is_null())
            ),
        )
        row |= _counts_by_wave(
            shared.value, waves, mail.filter(mail["latest"].is_valid())
        )
        smoothed = encoded.counts + PSEUDO_COUNT
        total = alphabet.tokens + PSEUDO_COUNT * (alphabet.distinct + 1)
        terms = {
            "n_known": encoded.counts > 0,
            "base_score": np.log10(smoothed / total),
            "within_symbols": np.log10(smoothed / encoded.weights),
        }
        offsets = encoded.tokens.offsets
        text_stats = {
            name: np.add.reduceat(term.take(encoded.text), offsets[:-1])
            for name, term in terms.items()
        }
        return {
            **row,
            "doc_id": block["doc_id"],
            **_to_list_row({**text_stats, "n_tokens": np.diff(offsets)}),
        }

    with ScratchSpace(spark, "suffix-tree", PACKED_WRITE_OPTIONS) as staging:
        texts = docs.select(
            col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
        blocks = _materialize_blocks(
            texts,
            tokenize_batch,
            "keys array<binary>, last_bytes binary, doc_id array<long>",
            n_words,
            staging,
        )
        requests = blocks.select("block", inline(arrays_zip("shard", "keys")))
        blocks, packed_vocabulary = blocks.drop("shard", "keys"), map_batches(
            model.vocabulary, pack_vocabulary, COUNTS_SCHEMA, sized_by="word"
        )
        # Materialize the responses to release the requests and the shuffled table before the next lookup.
        word_responses = staging.table(
            _query_shards(
                requests,
                n_words,
                packed_vocabulary,
                n_shards,
                partial(_lookup_counts, record_dtype),
            )
        )
        requests = map_cogroups(
            blocks.drop("doc_id"),
            word_responses,
            "block",
            build_requests,
            ENTRY_REQUEST_SCHEMA,
        )
        trunk_responses = staging.table(_fetch_trunk_counts(requests, n_words, model))
        responses = trunk_responses.unionByName(
            word_responses, allowMissingColumns=True
        )
        passes = _map_in_passes(
            blocks,
            responses,
            encode_with_stats,
            f"{ENCODED_BLOCK_SCHEMA}, {TEXT_STATS_SCHEMA}",
            waves,
        )
        return _persist_blocks(passes, n_words, scratch)


def _map_in_passes(
    blocks: DataFrame, mail: DataFrame, func: Callable, schema: str, waves: int
) -> Iterator[DataFrame]:
    """Apply ``func`` to blocks and their responses, yielding a DataFrame per pass with ``schema`` plus per-wave counts."""
    n_passes = min(waves, NUM_PASSES)
    schema = schema + "".join(f", counts_{wave} binary" for wave in range(waves))
    for pass_index in range(n_passes):
        pass_inputs = (
            df.where(pmod(xxhash64("block"), lit(n_passes)) == pass_index)
            for df in (blocks, mail)
        )
        yield map_cogroups(*pass_inputs, "block", func, schema)


def _persist_blocks(
    passes: Iterable[DataFrame], words: int, scratch: ScratchSpace
) -> DataFrame:
    """Persist blocks one pass at a time, then coalesce so each task's work per wave amortizes its startup cost."""
    persisted = []
    for blocks in passes:
        with session_setting(
            blocks.sparkSession,
            "spark.sql.files.maxRecordsPerFile",
            str(BLOCKS_PER_FILE),
        ):
            persisted.append(scratch.table(blocks))
    cores = persisted[0].sparkSession.sparkContext.defaultParallelism
    return reduce(DataFrame.union, persisted).coalesce(
        (words // (WAVES * KEYS_PER_SHARD * cores) + 1) * cores
    )


def _build_trunk(
    blocks: DataFrame, alphabet: Alphabet, depth: int, shards: int
) -> Trunk:
    """Build a trunk with every context covering at least half a shard's tokens, and none covering under a quarter.

    Each block emits only the contexts that meet the lower frequency threshold locally. A context's unreported
    count therefore stays below that threshold, and the reported count of a frequent context exceeds it.
    """
    min_support = 1 / (4 * shards)

    def find_frequent_contexts(row: pa.Table) -> Columns:
        block = _EncodedBlock(alphabet, row)
        # A context cannot be more frequent than its most recent symbol.
        ngrams = block.tokens.grams(
            depth, block.places_after(block.weights >= min_support * alphabet.tokens)
        )
        positions = np.arange(len(ngrams))
        parents = np.zeros(len(ngrams), np.int64)
        levels = []
        for length, context_symbols in enumerate(ngrams.T[1:], start=1):
            keys = extend_context_keys(
                parents.view(np.uint64), context_symbols[positions]
            ).view(np.int64)
            codes, unique_keys = pd.factorize(keys, size_hint=len(keys) // 8 + 1)
            counts = np.bincount(codes)
            parent_by_code = np.empty_like(unique_keys)
            parent_by_code[codes] = parents
            is_frequent = counts >= min_support * len(block.text)
            levels.append(
                np.array(
                    [unique_keys, parent_by_code, np.full(len(counts), length), counts]
                )[:, is_frequent]
            )
            active = np.flatnonzero(is_frequent[codes])
            positions = positions[active]
            parents = keys[active]
        return dict(
            zip(("key", "parent", "depth", "count"), np.concatenate(levels, axis=1))
        )

    local_counts = map_rows(
        blocks, find_frequent_contexts, "key long, parent long, depth long, count long"
    )
    total_counts = local_counts.groupBy("key", "parent", "depth").agg(
        F.sum("count").alias("count")
    )
    candidates = (
        total_counts.where(col("count") >= min_support * alphabet.tokens)
        .toArrow()
        .sort_by("key")
    )
    keys, parents = (
        candidates[name].to_numpy().view(np.uint64) for name in ("key", "parent")
    )
    return Trunk.of_candidates(keys, parents, candidates["depth"].to_numpy())


class _TrunkTraversal:
    """The trunk paths of selected tokens, and the distinct non-root entries whose counts they need."""

    def __init__(
        self, tree: SuffixTree, parcel: _EncodedBlock, places: np.ndarray
    ) -> None:
        self._tree = tree
        self.parcel = parcel
        self.places = places
        self.grams = parcel.tokens.grams(tree.depth, places)
        self._path = list(tree.trunk.levels(self.grams))
        self._levels = []
        entries = [np.empty(0, np.int64)]
        for matched, nodes in self._path[1:]:
            if not (retained := tree.trunk.retained[nodes]).all():
                matched = matched[retained]
                nodes = nodes[retained]
            self._levels.append((matched, nodes))
            entries.append(
                nodes * tree.alphabet.size + self.grams[:, 0][matched].astype(np.int64)
            )
        self.codes, self.entries = pd.factorize(np.concatenate(entries).view(np.uint64))

    @classmethod
    def of_wave(
        cls, tree: SuffixTree, row: pa.Table, wave: int, waves: int
    ) -> _TrunkTraversal:
        """Build the traversal for a block's tokens in the given wave."""
        block = _EncodedBlock(tree.alphabet, row)
        return cls(
            tree,
            block,
            block.places_after(tree.waves_after(block.as_latest, waves) == wave),
        )

    def exits(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the context where each token exits the trunk, and a mask of the tokens that stay inside it."""
        return self._tree.trunk.exits(self.grams, self._path)

    def latest(self) -> np.ndarray:
        """Return the low bits of each entry's most recent context symbol.

        These determine the entry's wave, whose own traversal finds its entries in the same order.
        """
        latest = np.empty(len(self.entries), np.uint16)
        if self._levels:
            latest[self.codes] = np.concatenate(
                [self.grams[:, 1][matched] for matched, _ in self._levels]
            )
        return latest

    def predict(
        self, responses: pa.ChunkedArray, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's probability given its longest retained trunk context, and that context's length."""
        alphabet = self._tree.alphabet
        trunk = self._tree.trunk
        entry_counts = _align_responses(
            self.entries,
            self._tree.shards,
            from_binaries(responses, alphabet.count_dtype)[0],
        )
        counts_by_level = np.split(
            entry_counts.astype(np.int64)[self.codes],
            np.cumsum([len(matched) for matched, _ in self._levels]),
        )
        probabilities = (
            self.parcel.weights.take(self.parcel.text.take(self.places))
            / alphabet.total_weight
        )
        depths = np.zeros(len(self.grams), np.min_scalar_type(self._tree.depth))
        for depth, ((matched, nodes), counts) in enumerate(
            zip(self._levels, counts_by_level), start=1
        ):
            context_term, backoff_weight = compute_smoothing_terms(
                counts, trunk.totals[nodes], trunk.kinds[nodes], left_out
            )
            probabilities[matched], depths[matched] = (
                context_term + backoff_weight * probabilities[matched],
                depth,
            )
        return probabilities, depths


def _build_trunk_requests(
    shared: Broadcast[SuffixTree], row: pa.Table | Columns
) -> Columns:
    """Pack a block's distinct entries by shard, with their local counts and most recent context symbols."""
    tree = shared.value
    block = _EncodedBlock(shared.value.alphabet, row)
    traversal = _TrunkTraversal(
        tree, block, block.places_after(tree.trunk.nodes_after(block.as_latest) >= 0)
    )
    counts = np.bincount(traversal.codes).astype(np.uint32)
    return with_block_id(
        row,
        _partition_by_shard(
            traversal.entries, tree.shards, counts=counts, latest=traversal.latest()
        ),
    )


def _fit_transitions(
    blocks: DataFrame, shared: Broadcast[SuffixTree], scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return each entry's total count, and responses giving each block the totals for its entries."""

    def count_entries(asked: pa.Table) -> Columns:
        keys, offsets = from_binaries(asked["keys"], np.int64)
        codes, entries = pd.factorize(keys, sort=True)
        sums = np.bincount(codes, from_binaries(asked["counts"], np.uint32)[0]).astype(
            np.int64
        )
        responses = build_response(
            asked, sums.astype(shared.value.alphabet.count_dtype)[codes], offsets
        )
        return _union_by_name(
            {"entry": entries, "count": sums}, {**responses, "latest": asked["latest"]}
        )

    requests = map_rows(
        blocks,
        partial(_build_trunk_requests, shared),
        f"{ENTRY_REQUEST_SCHEMA}, counts binary",
    )
    shard_output = scratch.table(
        map_groups(
            requests,
            "shard",
            count_entries,
            f"entry long, count long, {RESPONSE_SCHEMA}, latest binary",
        )
    )
    return _split_shard_output(shard_output, scratch, "entry", "count")


def _with_totals(tree: SuffixTree, transitions: DataFrame) -> SuffixTree:
    by_context = transitions.groupBy(expr(f"entry div {tree.alphabet.size}")).agg(
        F.sum("count"), F.count("*")
    )
    nodes, *node_stats = (column.to_numpy() for column in by_context.toArrow().columns)
    totals, distinct_counts = np.zeros((2, len(tree.trunk.keys)), np.int64)
    totals[nodes], distinct_counts[nodes] = node_stats
    totals[ROOT] = tree.alphabet.tokens
    return replace(
        tree, trunk=replace(tree.trunk, totals=totals, kinds=distinct_counts)
    )


def _fetch_trunk_counts(
    requests: DataFrame, words: int, model: SuffixTreeModel
) -> DataFrame:
    """Return responses giving each block the counts and most recent context symbols of its entries."""
    n_shards = model.tree.shards
    dtype = model.tree.alphabet.count_dtype

    def pack_transitions(batch: pa.Table) -> Columns:
        entries = batch["entry"].to_numpy().view(np.uint64)
        return _partition_by_shard(
            entries, n_shards, counts=batch["count"].to_numpy().astype(dtype)
        )

    def lookup_entries(asked: pa.Table, stored: pa.Table) -> Columns:
        return {**_lookup_counts(dtype, asked, stored), "latest": asked["latest"]}

    packed = map_batches(
        model.transitions, pack_transitions, COUNTS_SCHEMA, sized_by=None
    )
    return _query_shards(
        requests,
        words,
        packed,
        n_shards,
        lookup_entries,
        f"{RESPONSE_SCHEMA}, latest binary",
    )


def _counts_by_wave(tree: SuffixTree, waves: int, mail: pa.Table) -> Columns:
    """Split the trunk counts in a block's responses into one column per wave."""
    counts = read_responses(mail, tree.alphabet.count_dtype)
    wave_ids = tree.waves_after(
        from_binaries(mail.sort_by("shard")["latest"], np.uint16)[0], waves
    )
    return {
        f"counts_{wave}": _to_binary_row(counts[wave_ids == wave])
        for wave in range(waves)
    }


def _attach_trunk_counts(
    shared: Broadcast[SuffixTree], waves: int, parcel: pa.Table, mail: pa.Table
) -> Columns:
    return table_to_columns(parcel) | _counts_by_wave(shared.value, waves, mail)


def _select_wave(blocks: DataFrame, wave: int) -> DataFrame:
    return blocks.select(
        "block",
        "text",
        "word_symbols",
        "word_counts",
        col(f"counts_{wave}").alias("counts"),
    )


def _compute_trunk_gains(
    vocabulary: DataFrame, transitions: DataFrame, shared: Broadcast[SuffixTree]
) -> np.ndarray:
    """Compute each context's leave-one-out log-likelihood gain over its parent on the training tokens, in nats.

    All tokens of an entry have the same gain. Partitioning by symbol co-locates each entry with its parent context's.
    """
    n_nodes = len(shared.value.trunk.keys)
    alphabet_size = shared.value.alphabet.size

    def partition_by_symbol(batch: pa.Table) -> Columns:
        entries = batch["entry"].to_numpy().view(np.uint64)
        order, shard_ids = _shard_order(entries % alphabet_size, shared.value.shards)
        return pack_by_shard(
            shard_ids, keys=entries[order], counts=batch["count"].to_numpy()[order]
        )

    def compute_shard_gains(shard: pa.Table) -> Columns:
        alphabet = shared.value.alphabet
        trunk = shared.value.trunk
        entries, counts = (
            from_binaries(shard[name], np.int64)[0] for name in ("keys", "counts")
        )
        nodes, symbols = np.divmod(entries, alphabet_size)
        parents = pd.Index(entries).get_indexer(
            trunk.parents[nodes] * alphabet_size + symbols
        )
        probabilities = alphabet.weights_of(symbols, counts) / alphabet.total_weight
        gains = np.zeros(n_nodes)
        for depth in range(1, trunk.depths.max() + 1):
            at_depth = np.flatnonzero(trunk.depths[nodes] == depth)
            context_term, backoff_weight = compute_smoothing_terms(
                counts[at_depth],
                trunk.totals[nodes[at_depth]],
                trunk.kinds[nodes[at_depth]],
                left_out=1,
            )
            # Non-word symbols have no root entry, and their root weight does not depend on a count.
            parent_probs = probabilities[
                np.where(parents[at_depth] < 0, at_depth, parents[at_depth])
            ]
            probabilities[at_depth] = context_term + backoff_weight * parent_probs
            gains += np.bincount(
                nodes[at_depth],
                counts[at_depth] * np.log(context_term / parent_probs + backoff_weight),
                n_nodes,
            )
        return {"node": np.flatnonzero(gains), "gain": gains[gains != 0]}

    root_entries = vocabulary.where(col("symbol") >= FIRST_WORD).select(
        "symbol", "count"
    )
    entries = map_batches(
        transitions.union(root_entries),
        partition_by_symbol,
        COUNTS_SCHEMA,
        sized_by=None,
    )
    partial_gains = map_groups(
        entries, "shard", compute_shard_gains, "node long, gain double"
    )
    nodes, gains = (
        column.to_numpy()
        for column in partial_gains.groupBy("node").agg(F.sum("gain")).toArrow().columns
    )
    return np.bincount(nodes, gains, n_nodes)


def _emit_ngrams(
    shared: Broadcast[SuffixTree], wave: int, waves: int, parcel: pa.Table
) -> Columns:
    tree = shared.value
    traversal = _TrunkTraversal.of_wave(tree, parcel, wave, waves)
    trunk_probs, (exit_keys, stays_in_trunk) = (
        traversal.predict(parcel["counts"], left_out=1)[0],
        traversal.exits(),
    )
    shard_ids = tree.subtree_shards(traversal.grams, exit_keys)
    exiting = np.flatnonzero(~stays_in_trunk)
    order = exiting[np.argsort(shard_ids[exiting], kind="stable")]
    return pack_by_shard(
        shard_ids[order],
        in_trunk=trunk_probs[order],
        **tree.packed(traversal.grams, order),
    )


def _grow_shard_subtrees(
    shared: Broadcast[SuffixTree],
    min_count: int,
    min_divergence: float,
    shard: pa.Table,
) -> Columns:
    tree = shared.value
    ngrams = tree.unpacked(shard)
    trunk_probs = from_binaries(shard["in_trunk"], np.float64)[0]
    subtrees, trunk_parents = grow_subtrees(
        tree.trunk, ngrams, trunk_probs, min_count, min_divergence
    )
    offsets = lengths_to_offsets(subtrees.kinds)
    row_offsets = np.append(
        np.flatnonzero(run_start_mask(offsets[:-1] // SYMBOLS_PER_ROW)),
        len(subtrees.keys),
    )
    return {
        "shard": pa.repeat(shard["shard"][0], len(row_offsets) - 1),
        "keys": to_binaries(subtrees.keys, row_offsets),
        "kinds": to_binaries(
            subtrees.kinds.astype(tree.alphabet.count_dtype), row_offsets
        ),
        "symbols": to_binaries(
            subtrees.symbols.astype(tree.alphabet.dtype), offsets[row_offsets]
        ),
        "counts": to_binaries(
            subtrees.counts.astype(tree.alphabet.count_dtype), offsets[row_offsets]
        ),
        "bearing": to_lists(
            trunk_parents, np.where(row_offsets > 0, len(trunk_parents), 0)
        ),
    }


def _build_subtree_requests(
    shared: Broadcast[SuffixTree], wave: int, waves: int, parcel: pa.Table
) -> Columns:
    tree = shared.value
    traversal = _TrunkTraversal.of_wave(tree, parcel, wave, waves)
    (trunk_probs, depths), (exit_keys, stays_in_trunk) = (
        traversal.predict(parcel["counts"]),
        traversal.exits(),
    )
    # N-grams that stay in the trunk are frequent and need no subtree, so spread them across shards to avoid skew.
    exit_keys[stays_in_trunk] = traversal.places[stays_in_trunk]
    shard_ids = tree.subtree_shards(traversal.grams, exit_keys)
    order = np.argsort(shard_ids, kind="stable")
    text_ids = segment_ids(
        np.diff(np.searchsorted(traversal.places, traversal.parcel.tokens.offsets))
    )
    shard_ids = shard_ids[order]
    text_ids = text_ids[order]
    starts, lengths = find_runs(shard_ids, text_ids)
    by_text = pack_by_shard(
        shard_ids[starts],
        texts=text_ids[starts].astype(np.uint32),
        lengths=lengths.astype(np.uint32),
    )
    by_token = pack_by_shard(
        shard_ids,
        in_trunk=trunk_probs[order],
        depths=depths[order],
        **tree.packed(traversal.grams, order),
    )
    return with_block_id(parcel, by_token | by_text)


def _score_shard(
    shared: Broadcast[SuffixTree], asked: pa.Table, stored: pa.Table
) -> Columns:
    """Score this shard's tokens and return responses with per-text subtotals of score and context length."""
    tree = shared.value
    dtypes = {
        "kinds": tree.alphabet.count_dtype,
        "symbols": tree.alphabet.dtype,
        "counts": tree.alphabet.count_dtype,
    }
    fields = {
        name: from_binaries(stored[name], dtype)[0].astype(np.int64)
        for name, dtype in dtypes.items()
    }
    subtrees = Subtrees(from_binaries(stored["keys"], np.uint64)[0], **fields)
    ngrams = tree.unpacked(asked)
    trunk_probs = from_binaries(asked["in_trunk"], np.float64)[0]
    depths = from_binaries(asked["depths"], np.min_scalar_type(tree.depth))[0]
    probabilities, depths = subtrees.predict(
        ngrams, trunk_probs, depths, tree.alphabet.size
    )
    text_ids, offsets = from_binaries(asked["texts"], np.uint32)
    starts = lengths_to_offsets(from_binaries(asked["lengths"], np.uint32)[0])[:-1]
    sums = np.empty(len(starts), SUBTOTAL_DTYPE)
    sums["text"], sums["depth"] = text_ids, np.add.reduceat(
        depths, starts, dtype=np.uint32
    )
    sums["score"] = np.add.reduceat(np.log10(probabilities), starts)
    return build_response(asked, sums, offsets)


def _sum_subtotals(mail: pa.Table) -> np.ndarray:
    """Sum a block's subtotals per text, up to the highest text index in the responses."""
    subtotals = read_responses(mail, SUBTOTAL_DTYPE)
    sums = np.empty(subtotals["text"].max() + 1, SUBTOTAL_DTYPE)
    sums["text"] = np.arange(len(sums))
    sums["score"], sums["depth"] = (
        np.bincount(subtotals["text"], subtotals[name]) for name in ("score", "depth")
    )
    return sums


def _merge_subtotal_responses(mail: pa.Table) -> Columns:
    """Merge a block's responses into one, labeled with the lowest shard id."""
    sums = _sum_subtotals(mail)
    return build_response(
        mail.select(["block", "shard"]).sort_by("shard")[:1],
        sums,
        np.array([0, len(sums)]),
    )


def _scores(train_tokens: int, parcel: pa.Table, mail: pa.Table) -> Columns:
    text_stats = {name: whole(parcel[name]).flatten() for name in TEXT_STAT_COLUMNS}
    sums = _sum_subtotals(mail)
    return {
        **text_stats,
        "train_tokens": np.full(len(sums), train_tokens),
        "score": sums["score"] + text_stats["within_symbols"].to_numpy(),
        "mean_context_length": sums["depth"] / text_stats["n_tokens"].to_numpy(),
    }
