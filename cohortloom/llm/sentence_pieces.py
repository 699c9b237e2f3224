"""Encode text to SentencePiece ids and decode it again, for BPE vocabularies.

BPE merging is implemented in this package (see `agenda`), with the `sentencepiece` library as the reference
implementation. No piece has a space after a non-space character, so a text splits into segments (leading spaces
plus a word) that merge independently. The distinct segments of each Arrow batch are merged once. The library
also encodes each of them, and any mismatch fails the job. No shuffle is needed.
"""

import re
import sys
from collections.abc import Callable
from functools import partial
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from cohortloom.llm.agenda import MERGED_AWAY, BpeMerger
from cohortloom.llm.frames import pack_rows, text_or_empty, unpack_rows
from cohortloom.llm.kernels import lengths_to_offsets
from cohortloom.llm.shared import WorkerLocal
from cohortloom.llm.words import make_struct_array, make_text_udf

# The symbol that represents a space in the vocabulary.
SPACE_MARK = "▁"
ENCODING_CHUNK_BYTES = 8 * 2**20
DECODING_CHUNK_ROWS = 1_024
_SEGMENT_BATCH_SIZE = 8_192
# Texts that exercise a model's handling of whitespace, compatibility characters and out-of-vocabulary characters.
_VALIDATION_TEXTS = [
    "",
    " ",
    "One",
    "  two  spaces\tand\r\na tab ",
    f"ﬁ Ａ{SPACE_MARK} é \U0001fae8\x00",
]


class PieceMismatchError(ValueError):
    """Raised when the model is unsupported, or ids or decoded text differ from the `sentencepiece` library's."""


class SentencePieces:
    """A SentencePiece tokenizer loaded from a model file on the submitting machine.

    The model must use BPE with byte fallback, prepend a space to the text and apply no other normalisation.
    Other models are rejected. With `check_whole_texts`, the library also encodes and decodes every full row
    for validation, which is several times as expensive.
    """

    def __init__(self, path: str, check_whole_texts: bool = False):
        model = Path(path).read_bytes()
        strict_codec = PieceCodec(model, check_whole_texts=True)
        strict_codec.decode(
            strict_codec.encode([text.encode() for text in _VALIDATION_TEXTS])
        )
        self._build = partial(PieceCodec, model, check_whole_texts)

    def encode(
        self, docs: DataFrame, add_begin: bool = False, add_end: bool = False
    ) -> DataFrame:
        """Encode each row's full `text` into an `ids` column, optionally adding the model's BOS and EOS ids.

        Null or empty text produces no content tokens, and special token names are encoded as ordinary text.
        Rows are encoded independently, including duplicates, and empty input gives empty output.
        """
        codec = WorkerLocal(docs.sparkSession, self._build)

        def encode_texts(texts: list[bytes]) -> pa.Array:
            return codec.get().encode(texts, add_begin, add_end)

        return unpack_rows(
            pack_rows(docs, ids=_apply_to_text(encode_texts, "array<int>")), "ids"
        )

    def round_trip(
        self, docs: DataFrame, add_begin: bool = False, add_end: bool = False
    ) -> DataFrame:
        """Run `encode` and then `decode`, using one Python worker per task instead of two."""
        codec = WorkerLocal(docs.sparkSession, self._build)

        def encode_and_decode(texts: list[bytes]) -> pa.Array:
            ids = codec.get().encode(texts, add_begin, add_end)
            return make_struct_array(ids=ids, decoded=codec.get().decode(ids))

        packed = pack_rows(
            docs,
            both=_apply_to_text(encode_and_decode, "ids array<int>, decoded string"),
        )
        return unpack_rows(packed.select("row", "both.*"), "ids", "decoded")

    def decode(self, rows: DataFrame) -> DataFrame:
        """Decode each row's `ids` into a `decoded` text column.

        Control ids, null ids and null lists decode to the empty string. Each invalid UTF-8 byte
        becomes U+FFFD. An id outside the vocabulary raises an error.
        """
        codec = WorkerLocal(rows.sparkSession, self._build)

        def decode_rows(ids: pa.Array) -> pa.Array:
            chunks = (
                ids.slice(start, DECODING_CHUNK_ROWS)
                for start in range(0, len(ids), DECODING_CHUNK_ROWS)
            )
            return pa.concat_arrays([codec.get().decode(chunk) for chunk in chunks])

        decoded = arrow_udf(decode_rows, "string")(col("ids").cast("array<int>"))
        return unpack_rows(pack_rows(rows, decoded=decoded), "decoded")


class PieceCodec:
    """A per-worker encoder and decoder for a serialised model."""

    def __init__(self, model: bytes, check_whole_texts: bool = False):
        self.library = library = SentencePieceProcessor(
            model_proto=model, num_threads=1
        )
        self._check_whole_texts = check_whole_texts

        piece_ids = list(range(library.vocab_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in library.id_to_piece(piece_ids)
        ]
        self._is_control = np.array(library.is_control(piece_ids))
        is_byte = np.array(library.is_byte(piece_ids))
        is_normal = ~(self._is_control | is_byte | library.is_unknown(piece_ids))
        piece_to_id = {
            pieces[piece_id]: piece_id for piece_id in compress(piece_ids, is_normal)
        }
        if is_byte.sum() != 256 or any(
            " " in piece.lstrip(" ") for piece in piece_to_id
        ):
            raise PieceMismatchError(
                "The vocabulary must fall back to bytes, and no piece may span two words."
            )
        self._agenda = BpeMerger(piece_to_id, library.get_score(piece_ids))
        self._byte_ids = np.array(
            library.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        self._character_ids = np.full(sys.maxunicode + 1, library.unk_id(), np.int32)
        for character in (piece for piece in piece_to_id if len(piece) == 1):
            self._character_ids[ord(character)] = piece_to_id[character]

        surfaces = [
            piece.encode() if normal else b""
            for piece, normal in zip(pieces, is_normal, strict=True)
        ]
        self._has_space = np.array([surface.startswith(b" ") for surface in surfaces])
        surfaces[library.unk_id()] = library.decode([library.unk_id()]).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        # The second half holds each piece's start-of-text surface form, without the space that encoding prepends.
        self._surfaces = pa.array(
            [*surfaces, *[surface[1:] for surface in surfaces]], pa.binary()
        )

    def encode(
        self, texts: list[bytes], add_begin: bool = False, add_end: bool = False
    ) -> pa.ListArray:
        """Encode each UTF-8 text to ids, optionally adding the BOS and EOS ids."""
        segments, text_offsets = _split_segments(texts)
        dict_encoded = segments.dictionary_encode()
        batch_starts = range(0, len(dict_encoded.dictionary) + 1, _SEGMENT_BATCH_SIZE)
        merged = [
            self._merge(dict_encoded.dictionary.slice(start, _SEGMENT_BATCH_SIZE))
            for start in batch_starts
        ]
        ids_by_segment = pa.concat_arrays(merged).take(dict_encoded.indices)
        values = ids_by_segment.values.to_numpy()
        offsets = ids_by_segment.offsets.to_numpy()[text_offsets]
        if add_begin:
            values = np.insert(values, offsets[:-1], self.library.bos_id())
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            values = np.insert(values, offsets[1:], self.library.eos_id())
            offsets = offsets + np.arange(len(offsets))
        ids = pa.ListArray.from_arrays(offsets, values)
        if self._check_whole_texts:
            _check_matches_reference(
                ids,
                self.library.encode(
                    [text.decode() for text in texts],
                    add_bos=add_begin,
                    add_eos=add_end,
                ),
            )
        return ids

    def decode(self, rows: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text."""
        flat_ids = rows.flatten()
        offsets = lengths_to_offsets(flat_ids.is_valid())[
            lengths_to_offsets(pc.list_value_length(rows).fill_null(0))
        ]
        ids = flat_ids.drop_null().to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._is_control):
            raise ValueError(f"Ids must lie from 0 to {len(self._is_control) - 1}.")

        is_control = self._is_control[ids]
        content_idx = np.append(np.flatnonzero(~is_control), len(ids))
        first_token_idx = content_idx[np.searchsorted(content_idx, offsets[:-1])]
        first_token_idx = first_token_idx[first_token_idx < offsets[1:]]
        surface_idx = ids.copy()
        surface_idx[first_token_idx[self._has_space[ids[first_token_idx]]]] += len(
            self._is_control
        )

        # Bytes on either side of a control id never form one character, so each span is decoded separately.
        splits = np.union1d(offsets, np.flatnonzero(is_control))
        spans = [
            _decode_utf8_lossy(span)
            for span in _concat_parts(
                self._surfaces.take(surface_idx), splits
            ).to_pylist()
        ]
        texts = _concat_parts(
            pa.array(spans, pa.string()), np.searchsorted(splits, offsets)
        )
        if self._check_whole_texts:
            id_lists = pa.ListArray.from_arrays(offsets, ids).to_pylist()
            _check_matches_reference(
                texts, [self.library.decode(row) if row else "" for row in id_lists]
            )
        return texts

    def _merge(self, segments: pa.LargeStringArray) -> pa.ListArray:
        """BPE-encode each segment and validate against the library. Unknown characters fall back to one id per byte."""
        strings = segments.to_numpy(zero_copy_only=False).tolist()
        text = "".join(strings)
        lengths = pc.utf8_length(segments).to_numpy()
        pieces = self._agenda.merge(
            self._character_ids[np.frombuffer(text.encode("utf-32-le"), "<u4")], lengths
        )

        content = np.frombuffer(text.encode(), np.uint8)
        is_lead_byte = content & 0xC0 != 0x80
        pieces = pieces[np.cumsum(is_lead_byte) - 1]
        is_unknown = pieces == self.library.unk_id()
        starts = np.flatnonzero(is_unknown | (is_lead_byte & (pieces != MERGED_AWAY)))
        ids = np.where(
            is_unknown[starts], self._byte_ids[content[starts]], pieces[starts]
        ).astype(np.int32)
        merged = pa.ListArray.from_arrays(
            np.searchsorted(starts, lengths_to_offsets(pc.binary_length(segments))), ids
        )

        # The library prepends a segment's first space itself, so a single-space segment cannot be validated.
        if words := [string[1:] for string in strings if string != " "]:
            _check_matches_reference(
                merged.filter(lengths > 1), self.library.encode(words)
            )
        return merged


def _apply_to_text(
    batch_fn: Callable[[list[bytes]], pa.Array], data_type: str
) -> Column:
    return make_text_udf(batch_fn, data_type, ENCODING_CHUNK_BYTES)(
        make_valid_utf8(text_or_empty())
    )


def _split_segments(texts: list[bytes]) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Prepend a space to each non-empty text and split it, returning all segments and each text's offset into them."""
    prefixed = [
        text and b" " + text.replace(SPACE_MARK.encode(), b" ") for text in texts
    ]
    content = b"".join(prefixed)
    text_starts = lengths_to_offsets(list(map(len, prefixed)))
    is_space = np.frombuffer(content + b" ", np.uint8) == ord(" ")
    is_boundary = is_space & ~np.roll(is_space, 1)
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, text_starts)


def _concat_parts(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, parts), pa.scalar("", parts.type)
    )


def _decode_utf8_lossy(content: bytes) -> str:
    """Decode UTF-8 with one replacement character per invalid byte, matching the library rather than Python."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", content.decode(errors="surrogateescape"))


def _check_matches_reference(actual: pa.Array, expected: list) -> None:
    if not actual.equals(pa.array(expected, actual.type)):
        value, reference = next(
            pair
            for pair in zip(actual.to_pylist(), expected, strict=True)
            if pair[0] != pair[1]
        )
        raise PieceMismatchError(
            f"The sentencepiece library gives {reference!r:.200} instead of {value!r:.200}."
        )
