"""Broadcast tokenizer files to executors and encode text, tokenizing each distinct word once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import batched, chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from daybook.llm.support.arrays import (
    from_binaries,
    concat_binaries,
    lengths_to_offsets,
    to_binaries,
)
from daybook.llm.support.words import Words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_LENGTH = 40
WORDS_PER_CALL = 2_000

# A plain word is Latin letters with optional trailing punctuation. This covers most words in typical text.
LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
PUNCTUATION = ".,;:!?"
PLAIN_WORD_PATTERN = f"^[{LETTERS}]+[{PUNCTUATION}]*$"
BARE_WORD_PATTERN = re.compile(f"[{LETTERS.lower()}]+")
# Encodes differently word by word if the tokenizer is whitespace- or case-sensitive, or merges punctuation with letters.
PROBE_TEXT = (
    " One  two,\tTHREE?!\r\n4 , fifty-five\v\f. Élan; ÜBERGRÖßE: isn't unheardofly... "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file so executors need no local copy. Its size is bounded by its vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class WordCache:
    """A per-worker cache of token ids by word. When full, it evicts the most recently added half."""

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]]) -> None:
        self._encode_new = encode_new
        self._known: dict[str, bytes] = {}

    def encode(self, words: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each word as packed 32-bit integers."""
        dict_array = words.dictionary_encode()
        unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, unique_words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        if len(self._known) + len(cache_misses) > WORD_CACHE_SIZE:
            self._known = dict(islice(self._known.items(), WORD_CACHE_SIZE // 2))
        for i, ids in zip(
            cache_misses, self._encode_new([unique_words[i] for i in cache_misses])
        ):
            encoded[i] = ids
            if len(unique_words[i]) <= MAX_CACHED_WORD_LENGTH:
                self._known[unique_words[i]] = ids
        return pa.array(encoded, pa.binary()).take(dict_array.indices)


class TextEncoder:
    """Wraps a ``tokenizers`` model with special tokens, padding and truncation disabled.

    If a probe shows that the model ignores whitespace and case, each distinct word is encoded only once, with
    the letters and punctuation of plain words encoded separately. Otherwise, each text is encoded in full.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._memo = WordCache(self._encode_new)
        self.vocabulary_size: int = self._tokenizer.get_vocab_size()
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in LETTERS.lower()
        }
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([PROBE_TEXT, LETTERS, *added_tokens])
        self._by_word = self._word_by_word(pa.array([probe])) == self._text_by_text(
            pa.array([probe])
        )

    def encode(
        self, texts: pa.Array | pa.ChunkedArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, with ``end_id`` after each text. Null texts count as empty."""
        packed = (
            self._word_by_word(texts) if self._by_word else self._text_by_text(texts)
        )
        return append_end_id(*from_binaries(packed, np.int32), end_id)

    def _text_by_text(self, texts: pa.Array | pa.ChunkedArray) -> pa.BinaryArray:
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [array("i", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )

    def _word_by_word(self, texts: pa.Array | pa.ChunkedArray) -> pa.BinaryArray:
        words = Words(texts)
        is_plain = pc.match_substring_regex(words.vocabulary, PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain,
            pc.utf8_lower(pc.ascii_rtrim(words.vocabulary, PUNCTUATION)),
            words.vocabulary,
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words.vocabulary, LETTERS), "")
        encoded = pc.binary_join_element_wise(
            self._memo.encode(stems), self._memo.encode(punctuation), b""
        )
        return concat_binaries(encoded.take(words.ids), words.offsets)

    def _encode_new(self, words: list[str]) -> list[bytes]:
        """Encode uncached words.

        Lowercase letters are normalised independently and never split by the pre-tokenizer, so words made
        up only of them are passed directly to the model.
        """
        is_bare = list(map(bool, map(BARE_WORD_PATTERN.fullmatch, words)))
        other_words = (word for word, bare in zip(words, is_bare) if not bare)
        encoded = chain.from_iterable(
            map(self._encode_together, batched(other_words, WORDS_PER_CALL))
        )
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        return [
            (
                array(
                    "i", [token.id for token in tokenize(word.translate(char_map))]
                ).tobytes()
                if bare
                else next(encoded)
            )
            for word, bare in zip(words, is_bare)
        ]

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
        )

    def _encode_together(self, words: tuple[str, ...]) -> np.ndarray:
        encoding = self._tokenizer.encode(
            list(words), is_pretokenized=True, add_special_tokens=False
        )
        offsets = lengths_to_offsets(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        )
        return to_binaries(np.array(encoding.ids, np.int32), offsets).to_numpy(
            zero_copy_only=False
        )


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """Return the encoder for a tokenizer definition, cached on the worker across tasks."""
    return TextEncoder(definition)


def append_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each segment of token ids and return the updated ids and offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
