"""SentencePiece encoding and decoding for BPE models, in one pass and without a shuffle.

The ``sentencepiece`` library is used only to read the vocabulary and validate that the model is supported:
byte fallback, a leading space marker, no other normalisation. Texts are encoded with ``BacktrackingEncoder``.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from daybook.llm.structures.backtracking_bpe import BacktrackingEncoder
from daybook.llm.support.arrays import (
    from_binaries,
    from_lists,
    concat_binaries,
    to_binaries,
    to_lists,
    whole,
)
from daybook.llm.support.frames import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    sanitize_utf8,
)
from daybook.llm.support.tasks import (
    Columns,
    table_to_columns,
    extend_schema,
    map_batches,
)
from daybook.llm.support.tokenizing import WordCache, broadcast_file, append_end_id

SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "
# Irregular whitespace, Unicode compatibility forms and rare characters, used to detect unsupported models.
PROBE_TEXT = "  Two  words,\tﬁve Ｗide ①\n\nunbelievably rare: \U0001f9ff\x00 é 12345 "
CONTINUATION_BYTES = slice(0x80, 0xC0)
ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model_path: str, add_end: bool = True, round_trip: bool = False
) -> DataFrame:
    """Add ``ids``, the piece ids of each text. With ``round_trip``, also decode them into ``decoded``.

    Each row is encoded independently and in full, in linear time, so document ids may be null or duplicated. A null
    text is treated as empty and yields no pieces other than the end id. Empty input yields an empty result.
    """
    model = _broadcast_model(docs.sparkSession, model_path)
    df = alias_passthrough_columns(docs, "text").withColumn("text", sanitize_utf8())
    added_columns = (
        {"ids": "array<int>", "decoded": "string"}
        if round_trip
        else {"ids": "array<int>"}
    )

    def encode_batch(batch: pa.Table) -> Columns:
        codec = piece_codec(model.value)
        ids, offsets = codec.encode(batch["text"], add_end)
        decoded = {"decoded": codec.decode(ids, offsets)} if round_trip else {}
        return {**table_to_columns(batch), "ids": to_lists(ids, offsets), **decoded}

    schema = extend_schema(df, ", ".join(map(" ".join, added_columns.items())))
    return restore_passthrough_columns(
        map_batches(df, encode_batch, schema), docs, *added_columns
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    Control ids and null ids produce no output, and a null array decodes to an empty string. Each fallback byte that
    isn't part of a valid UTF-8 character becomes U+FFFD. An out-of-vocabulary id raises an error.
    """
    model = _broadcast_model(encoded.sparkSession, model_path)
    df = alias_passthrough_columns(encoded, "ids").withColumn(
        "ids", col("ids").cast("array<int>")
    )

    def decode_batch(batch: pa.Table) -> Columns:
        codec = piece_codec(model.value)
        return {
            **table_to_columns(batch),
            "decoded": codec.decode(*from_lists(batch["ids"], null_as=codec.end_id)),
        }

    return restore_passthrough_columns(
        map_batches(
            df, decode_batch, extend_schema(df, "decoded string"), sized_by="ids"
        ),
        encoded,
        "decoded",
    )


class PieceCodec:
    """Batch encoder and decoder for one model. Pieces are stored with the space marker replaced by a space."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self.end_id: int = processor.eos_id()
        self._ids: dict[str, int] = {}
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        surfaces = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([self._byte_ids.index(piece_id)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    UNKNOWN_SURFACE.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.encode())
                self._ids[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_control = np.array([not surface for surface in surfaces])
        self._opens_with_mark = {
            piece_id for piece, piece_id in self._ids.items() if piece[0] == " "
        }
        self._characters = {piece for piece in self._ids if len(piece) == 1}
        self._encoder = BacktrackingEncoder(
            {
                piece: processor.get_score(piece_id)
                for piece, piece_id in self._ids.items()
            }
        )
        self._memo = WordCache(lambda words: list(map(self._encode_word, words)))
        self._is_seam = _build_split_table(self._ids)

        if self.encode(pa.array([PROBE_TEXT]), add_end=False)[
            0
        ].tolist() != processor.encode(PROBE_TEXT):
            raise ValueError(
                "the model must be BPE with byte fallback and no normalisation"
            )

    def encode(
        self, texts: pa.Array | pa.ChunkedArray, add_end: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of ids and per-text offsets.

        No merge joins two characters that are never adjacent in a piece, such as a letter and a following space
        or comma. Texts are therefore split into words at these boundaries, and each distinct word is encoded once.
        """
        texts = pc.replace_substring(whole(texts).fill_null(""), SPACE_MARK, " ")
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
        )
        utf8_bytes, text_bounds = from_binaries(prefixed_texts, np.uint8)
        is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
        is_boundary[1:-1] = self._is_seam[
            utf8_bytes[:-1].astype(np.uint16) << 8 | utf8_bytes[1:]
        ]
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        encoded = self._memo.encode(
            to_binaries(utf8_bytes, word_bounds).view(pa.string())
        )
        ids, offsets = from_binaries(
            concat_binaries(encoded, np.searchsorted(word_bounds, text_bounds)),
            np.int32,
        )
        return append_end_id(ids, offsets, self.end_id) if add_end else (ids, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each segment of ids. Segments are split at control ids, which terminate a run of fallback bytes."""
        split_offsets = np.union1d(offsets, np.flatnonzero(self._is_control[ids]) + 1)
        parts = concat_binaries(self._surfaces.take(ids), split_offsets).to_pylist()
        texts: list[list[str]] = [[] for _ in offsets[1:]]
        for row, start, part in zip(
            np.searchsorted(offsets, split_offsets, side="right") - 1,
            split_offsets,
            parts,
        ):
            if part:
                has_leading_mark = (
                    not texts[row] and ids[start] in self._opens_with_mark
                )
                texts[row].append(_decode_utf8(part[has_leading_mark:]))
        return list(map("".join, texts))

    def _encode_word(self, word: str) -> bytes:
        if self._characters.issuperset(word):
            return array("i", map(self._ids.get, self._encoder.encode(word))).tobytes()
        if self._characters.isdisjoint(word):
            return array(
                "i", (self._byte_ids[byte] for byte in word.encode())
            ).tobytes()
        return b"".join(
            self._encode_word("".join(run))
            for _, run in groupby(word, self._characters.__contains__)
        )


@lru_cache(maxsize=1)
def piece_codec(model: bytes) -> PieceCodec:
    """Return the codec for a serialized model, cached per worker across tasks."""
    return PieceCodec(model)


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast and validate a model, so an unsupported one fails on the driver rather than in every task."""
    model = broadcast_file(spark, path)
    piece_codec(model.value)
    return model


def _build_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table, indexed by 16-bit byte pair, of pairs that never occur within a piece or a character."""
    can_split = np.ones((256, 256), bool)
    can_split[:, CONTINUATION_BYTES] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[pair] = False
    return can_split.ravel()


def _decode_utf8(utf8_bytes: bytes) -> str:
    try:
        return utf8_bytes.decode()
    except UnicodeDecodeError:
        return ESCAPED_BYTE_PATTERN.sub(
            "�", utf8_bytes.decode(errors="surrogateescape")
        )
