"""Left-to-right byte-pair encoding that avoids replaying the merges over the whole text.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of its
own text. That sequence is therefore unique, and a depth-first search finds it: take the longest matching piece,
check it against the previous one, and try a shorter piece or backtrack on a conflict.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache

import ahocorasick

PAIR_CACHE_SIZE = 200_000


class BacktrackingEncoder:
    """BPE encoder equivalent to merging the highest-scoring adjacent pair first, with ties going to the leftmost."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        # Matching reversed pieces against the reversed text finds the pieces that start at each position.
        self._reversed = ahocorasick.Automaton()
        for piece in scores:
            self._reversed.add_word(piece[::-1], piece)
        self._reversed.make_automaton()
        self._next_shorter = {
            piece: self._longest_proper_prefix(piece) for piece in scores
        }

    def encode(self, text: str) -> list[str]:
        """Split a text into pieces. Every character must itself be a piece in the vocabulary."""
        longest = self._longest_pieces(text)
        is_compatible = self._compatible
        size = len(text)
        # A position uniquely determines the pieces before it, so a position that failed never needs to be retried.
        failed = bytearray(size // 8 + 1)
        pieces, position, piece = [""], 0, longest[0]
        while position < size:
            end = position + len(piece)
            if not piece:
                failed[position >> 3] |= 1 << (position & 7)
                position -= len(pieces[-1])
                piece = self._next_shorter[pieces.pop()]
            elif not failed[end >> 3] >> (end & 7) & 1 and is_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                position, piece = end, longest[end]
            else:
                piece = self._next_shorter[piece]
        return pieces[1:]

    def _longest_pieces(self, text: str) -> list[str]:
        """Return the longest piece at each position, then an empty sentinel. The automaton yields the longest first."""
        matches = list(self._reversed.iter(text[::-1]))
        return [*dict(reversed(matches)).values(), ""]

    def _longest_proper_prefix(self, piece: str) -> str:
        return next(
            (
                piece[:size]
                for size in range(len(piece) - 1, 0, -1)
                if piece[:size] in self._scores
            ),
            "",
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE encodes ``left + right`` as those same pieces. ``left`` is empty at the start of a text."""
        get_score, no_merge = self._scores.get, -math.inf
        parts = list(left + right)
        merge_scores = [get_score(a + b, no_merge) for a, b in zip(parts, parts[1:])]
        while merge_scores and (best_score := max(merge_scores)) > no_merge:
            index = merge_scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del merge_scores[index]
            if index > 0:
                merge_scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], no_merge
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(
                    parts[index] + parts[index + 1], no_merge
                )
        return parts == ([left, right] if left else [right])
