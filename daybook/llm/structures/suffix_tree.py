"""Probabilistic suffix tree components that fit in a single task: the trunk and the subtrees of one shard."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from daybook.llm.support.arrays import (
    KeyIndex,
    lengths_to_offsets,
    segment_ids,
    find_runs,
    mix64,
    stable_sort,
    take_rows,
)

# Symbols 0 to 255 encode unseen and rare words by their last byte. Vocabulary IDs follow the two boundary tokens.
START, END, FIRST_WORD = 256, 257, 258
ROOT = 0
DISCOUNT = 0.8
STRENGTH = 30.0
# Frequent words have low IDs, so symbols below this limit use dense lookup arrays.
LOW_SYMBOLS = 2**16
# Approximate number of n-grams per batch within a shard, chosen so that the arrays fit in the CPU cache.
GRAMS_AT_ONCE = 2**17

Level = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts stored as one flat symbol array, with each text terminated by ``END``."""

    symbols: np.ndarray
    offsets: np.ndarray

    def grams(self, depth: int, places: np.ndarray) -> np.ndarray:
        """Return one n-gram per position: the symbol followed by its context, most recent symbol first.

        The positions in ``places`` must be in ascending order.
        """
        reversed_symbols = np.append(
            self.symbols[::-1], np.full(depth, START, self.symbols.dtype)
        )
        itemsize = reversed_symbols.itemsize
        windows = np.ndarray(
            len(self.symbols),
            f"V{itemsize * (depth + 1)}",
            reversed_symbols,
            strides=(itemsize,),
        )
        ngrams = (
            windows[::-1][places].view(reversed_symbols.dtype).reshape(-1, depth + 1)
        )
        start_bounds = np.searchsorted(
            places, self.offsets[:-1, None] + np.arange(depth + 1)
        ).T
        for distance, (lower, upper) in enumerate(pairwise(start_bounds), start=1):
            ngrams[lower[lower < upper], distance:] = START
        return ngrams


def extend_context_keys(keys: np.ndarray, prev_symbols: np.ndarray) -> np.ndarray:
    """Return the keys of the contexts extended by one preceding symbol each. The empty context has key 0."""
    return mix64(keys + (prev_symbols + 1))


def compute_smoothing_terms(
    counts: np.ndarray, totals: np.ndarray, kinds: np.ndarray, left_out: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(discounted, backoff)``, where a symbol's probability is ``discounted + backoff * parent_prob``.

    ``DISCOUNT`` is subtracted from each count. That mass, plus ``STRENGTH``, is redistributed according to the
    parent context's distribution. Set ``left_out`` to 1 for the leave-one-out estimate.
    """
    if left_out:
        counts, totals, kinds = counts - 1, totals - 1, kinds - (counts == 1)
    denominator = totals + STRENGTH
    return (
        np.maximum(counts - DISCOUNT, 0) / denominator,
        (STRENGTH + DISCOUNT * kinds) / denominator,
    )


@dataclass(frozen=True)
class Trunk:
    """The tree of contexts that are too frequent to process in a single task.

    A node's parent is its context without the oldest symbol, and node 0 is the empty context.
    ``totals`` counts the training tokens that follow each context, and ``kinds`` the distinct symbols among them.
    """

    keys: pd.Index
    parents: np.ndarray
    depths: np.ndarray
    retained: np.ndarray
    totals: np.ndarray | None = None
    kinds: np.ndarray | None = None

    @classmethod
    def of_candidates(
        cls, keys: np.ndarray, parent_keys: np.ndarray, depths: np.ndarray
    ) -> Trunk:
        """Build a trunk from candidate contexts, which must include every parent other than the root."""
        index = pd.Index(np.append(np.uint64(0), keys))
        parents = np.append(ROOT, index.get_indexer(parent_keys))
        return cls(index, parents, np.append(0, depths), np.ones(len(index), bool))

    def pruned(self, keep_mask: np.ndarray) -> Trunk:
        """Return a copy that retains only the contexts in ``keep_mask`` and their suffixes."""
        retained = keep_mask.copy()
        for _ in range(self.depths.max()):
            retained[self.parents[retained]] = True
        retained[ROOT] = True
        return replace(self, retained=retained)

    @cached_property
    def low_nodes(self) -> np.ndarray:
        """Lookup table from each symbol below ``LOW_SYMBOLS`` to its depth-1 node, or -1 if there is none."""
        symbols = np.arange(LOW_SYMBOLS, dtype=np.uint64)
        return self.keys.get_indexer(
            extend_context_keys(np.zeros_like(symbols), symbols)
        ).astype(np.int32)

    @cached_property
    def _first_nodes(self) -> np.ndarray | None:
        """``low_nodes`` plus a -1 sentinel for all higher symbols, or None if any of them has a depth-1 node."""
        return (
            np.append(self.low_nodes, -1)
            if (self.low_nodes >= 0).sum() == (self.depths == 1).sum()
            else None
        )

    def nodes_after(self, symbols: np.ndarray) -> np.ndarray:
        """Return the depth-1 node for each symbol, or -1 if there is none."""
        if self._first_nodes is not None:
            return self._first_nodes.take(symbols, mode="clip")
        return self.keys.get_indexer(
            extend_context_keys(np.zeros(len(symbols), np.uint64), symbols)
        )

    def levels(self, ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 0, yield the indices of n-grams whose context is in the trunk, and the matching nodes."""
        indices = np.arange(len(ngrams))
        nodes = np.full(len(ngrams), ROOT)
        keys = self.keys.to_numpy()
        yield indices, nodes
        for depth, context_column in enumerate(
            ngrams.T[1 : self.depths.max() + 1], start=1
        ):
            if depth == 1:
                nodes = self.nodes_after(context_column)
            else:
                nodes = self.keys.get_indexer(
                    extend_context_keys(keys[nodes], context_column[indices])
                )
            hits = np.flatnonzero(nodes >= 0)
            indices, nodes = indices[hits], nodes[hits]
            yield indices, nodes

    def exits(
        self, ngrams: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the key of each n-gram's shortest context beyond ``levels``, and a mask of n-grams that have none."""
        last_keys = np.zeros(len(ngrams), np.uint64)
        prev_symbols = ngrams[:, 1].copy()
        trunk_only = np.zeros(len(ngrams), bool)
        for next_depth, (indices, nodes) in enumerate(levels[1:], start=2):
            if next_depth < ngrams.shape[1]:
                last_keys[indices], prev_symbols[indices] = (
                    self.keys.to_numpy()[nodes],
                    ngrams[:, next_depth][indices],
                )
            else:
                trunk_only[indices] = True
        return extend_context_keys(last_keys, prev_symbols), trunk_only


@dataclass(frozen=True)
class Subtrees:
    """Retained contexts outside the trunk. Each has ``kinds`` next symbols and counts, stored contiguously."""

    keys: np.ndarray
    kinds: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray

    def predict(
        self,
        ngrams: np.ndarray,
        in_trunk: np.ndarray,
        trunk_depths: np.ndarray,
        n_symbols: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's probability given its longest retained context, and the length of that context.

        ``in_trunk`` and ``trunk_depths`` are the probabilities and lengths from the trunk alone. Every suffix of a
        retained context is also retained, so the search for an n-gram stops at the first missing context.
        """
        contexts = KeyIndex(self.keys)
        entries = KeyIndex(segment_ids(self.kinds) * n_symbols + self.symbols)
        totals = np.diff(
            lengths_to_offsets(self.counts)[lengths_to_offsets(self.kinds)]
        )
        counts = np.append(self.counts, 0)

        def predict_batch(
            ngrams: np.ndarray, probabilities: np.ndarray, depths: np.ndarray
        ) -> None:
            indices = np.arange(len(ngrams))
            keys = np.zeros(len(ngrams), np.uint64)
            symbols = ngrams[:, 0].astype(np.int64)
            for depth, context_column in enumerate(ngrams.T[1:], start=1):
                keys = extend_context_keys(keys, context_column[indices])
                nodes = contexts.find(keys)
                hits = np.flatnonzero(nodes >= 0)
                matched, nodes = indices[hits], nodes[hits]
                symbol_counts = counts.take(
                    entries.find(nodes * n_symbols + symbols[matched])
                )
                discounted, backoff = compute_smoothing_terms(
                    symbol_counts, totals.take(nodes), self.kinds.take(nodes)
                )
                probabilities[matched], depths[matched] = (
                    discounted + backoff * probabilities[matched],
                    depth,
                )
                active = np.flatnonzero(depths[indices] >= depth)
                indices, keys = indices[active], keys[active]

        predictions = in_trunk.copy(), trunk_depths.copy()
        for start in range(0, len(ngrams), GRAMS_AT_ONCE):
            predict_batch(
                *(
                    column[start : start + GRAMS_AT_ONCE]
                    for column in (ngrams, *predictions)
                )
            )
        return predictions


def grow_subtrees(
    trunk: Trunk,
    ngrams: np.ndarray,
    in_trunk: np.ndarray,
    min_count: int,
    min_divergence: float,
) -> tuple[Subtrees, np.ndarray]:
    """Evaluate all contexts of complete subtrees, and return the retained ones and their ancestor nodes in the trunk.

    ``in_trunk`` is each token's leave-one-out probability given its longest context in the trunk.
    """
    # All contexts in a subtree share their most recent symbol, so partitioning on it never splits a subtree.
    partition_ids = (ngrams[:, 1] % min(len(ngrams) // GRAMS_AT_ONCE | 1, 255)).astype(
        np.uint8
    )
    partitions = np.split(
        np.argsort(partition_ids, kind="stable"),
        np.cumsum(np.bincount(partition_ids))[:-1],
    )
    levels = []
    for rows in partitions:
        levels += _prune_levels(
            _evaluate_contexts(
                trunk,
                take_rows(ngrams, rows),
                in_trunk[rows],
                min_count,
                min_divergence,
            )
        )
    *columns, trunk_ancestors = map(np.concatenate, zip(*levels))
    return Subtrees(*columns), np.unique(trunk_ancestors)


def _evaluate_contexts(
    trunk: Trunk,
    ngrams: np.ndarray,
    in_trunk: np.ndarray,
    min_count: int,
    min_divergence: float,
) -> list[Level]:
    """Evaluate contexts against the count and divergence thresholds, returning one tuple per depth.

    Each tuple is (keys, parents, trunk nodes, keep mask, number of distinct next symbols, next symbols, counts).

    Tokens are sorted by symbol, then stably sorted by one more preceding symbol at each level. This keeps each
    context's tokens contiguous and grouped by symbol.
    """
    symbols, indices = stable_sort(ngrams[:, 0])
    nodes = np.zeros(len(ngrams), np.int32)
    parent_probs = in_trunk[indices]
    keys = np.zeros(1, np.uint64)
    trunk_nodes = np.array([ROOT])
    levels = []
    for context_column in ngrams.T[1:]:
        prev_symbols, order = stable_sort(np.ascontiguousarray(context_column)[indices])
        token_parents = nodes[order]
        context_starts, totals = find_runs(prev_symbols, token_parents)
        is_frequent = totals >= min_count
        order = order[np.flatnonzero(np.repeat(is_frequent, totals))]
        selected = np.flatnonzero(is_frequent)
        context_starts = context_starts[selected]
        totals = totals[selected]
        parents = token_parents[context_starts].astype(np.int64)
        keys = extend_context_keys(keys[parents], prev_symbols[context_starts])
        trunk_children = np.flatnonzero(trunk_nodes[parents] >= 0)
        trunk_nodes = np.full(len(keys), -1)
        trunk_nodes[trunk_children] = trunk.keys.get_indexer(keys[trunk_children])

        indices, symbols = indices[order], symbols[order]
        nodes = np.repeat(np.arange(len(keys), dtype=np.int32), totals)
        symbol_starts, counts = find_runs(nodes, symbols)
        contexts = nodes[symbol_starts].astype(np.int64)
        parent_probs = parent_probs[order[symbol_starts]]
        n_distinct = np.bincount(contexts, minlength=len(keys))
        discounted, backoff = compute_smoothing_terms(
            counts, totals[contexts], n_distinct[contexts], left_out=1
        )
        ratios = discounted / parent_probs + backoff
        ratios[(trunk_nodes >= 0)[contexts]] = 1
        gains = np.bincount(contexts, counts * np.log(ratios), len(keys))
        keep_mask = (trunk_nodes < 0) & (gains >= min_divergence * totals)
        levels.append(
            (
                keys,
                parents,
                trunk_nodes,
                keep_mask,
                n_distinct,
                symbols[symbol_starts],
                counts,
            )
        )
        parent_probs = np.repeat(parent_probs * ratios, counts)
    return levels


def _prune_levels(levels: list[Level]) -> Iterator[Level]:
    """For each depth, yield ``Subtrees`` columns for the selected contexts and their suffixes, plus trunk ancestors."""
    suffixes = np.empty(0, np.int64)
    for keys, parents, trunk_nodes, retained, n_distinct, symbols, counts in reversed(
        levels
    ):
        retained[suffixes] = True
        suffixes = parents[retained]
        in_subtree = retained & (trunk_nodes < 0)
        entry_mask = np.repeat(in_subtree, n_distinct)
        trunk_ancestors = trunk_nodes[retained & ~in_subtree]
        yield keys[in_subtree], n_distinct[in_subtree], symbols[entry_mask].astype(
            np.int64
        ), counts[entry_mask], trunk_ancestors
