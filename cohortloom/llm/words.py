"""Tokenise Arrow batches of text inside tasks without creating a Python object per word.

Memory is bounded by the chunk size or by the longest text, whichever is larger. Texts are never truncated.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cohortloom.functions.columns import ColumnLike
from cohortloom.llm.kernels import (
    LOW_BYTE_MASKS,
    expand_lengths,
    lengths_to_offsets,
    mix64,
)

CHUNK_BYTES = 2**20
# Fixed overhead per text, so that empty texts also count towards the chunk size.
_BYTES_PER_TEXT = 64


class Alphabet(NamedTuple):
    """Translation tables mapping each byte to its normalised value (`folded`) and character class (`kinds`).

    A word is a run of bytes in the same non-zero class.
    """

    folded: bytes
    kinds: bytes

    @classmethod
    def of(cls, *patterns: bytes, lower: bool) -> "Alphabet":
        """Build an alphabet from regex character classes; the first match applies. `lower` lowercases A-Z only."""
        symbols = [
            bytes([code]).lower() if lower else bytes([code]) for code in range(256)
        ]
        kinds = [
            next(
                (n for n, regex in enumerate(patterns, 1) if re.match(regex, symbol)), 0
            )
            for symbol in symbols
        ]
        folded = [
            symbol if kind else b" "
            for symbol, kind in zip(symbols, kinds, strict=True)
        ]
        return cls(b"".join(folded), bytes(kinds))


NON_WHITESPACE = Alphabet.of(rb"[^\x20\x09-\x0D]", lower=True)


class Words:
    """Tokenised UTF-8 texts, stored as byte ranges `starts` to `ends` in the normalised buffer `data`.

    Text `i` begins at byte `text_starts[i]` and contains the words `bounds[i]` to `bounds[i + 1]`.
    """

    def __init__(self, texts: list[bytes], alphabet: Alphabet):
        joined = b" ".join([b"", *texts, b" " * 8])
        self.data = np.frombuffer(joined.translate(alphabet.folded), np.uint8)
        kinds = np.frombuffer(joined.translate(alphabet.kinds), np.uint8)
        boundaries = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        word_runs = np.flatnonzero(kinds[boundaries] != 0)
        self.starts = boundaries[word_runs]
        self.ends = boundaries[word_runs + 1]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, reading eight bytes at a time."""
        u64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(u64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        word_idx, block_idx = expand_lengths((lengths[long_words] - 1) // 8)
        word_idx = long_words[word_idx]
        offsets = 8 * (block_idx + 1)
        blocks = (
            u64_view[self.starts[word_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(blocks ^ mix64(offsets)))
        return hashes + lengths.view(np.uint64)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of the words, each followed by one space, and their offsets. Single-class alphabets only."""
        in_word = self.data != ord(" ")
        return self.data[1:][in_word[1:] | in_word[:-1]], lengths_to_offsets(
            self.ends - self.starts + 1
        )

    def character_offsets(self, texts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets within the given texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.text_starts[texts]
        return (
            offsets
            - starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, starts)
            )
        )


def text_chunks(
    columns: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield all texts in order, in chunks of about `chunk_bytes`. Nulls are treated as empty texts."""
    chunk, size = [], 0
    for column in columns:
        for value in column.cast(pa.large_binary()):
            chunk.append(value.as_py() or b"")
            size += len(chunk[-1]) + _BYTES_PER_TEXT
            if size >= chunk_bytes:
                yield chunk
                chunk, size = [], 0
    if chunk:
        yield chunk


def make_text_udf(
    chunk_fn: Callable[[list[bytes]], pa.Array],
    data_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[ColumnLike], Column]:
    """Build an Arrow UDF from a function that returns one value per text in a chunk. Other columns stay in the JVM."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [chunk_fn(chunk) for chunk in text_chunks([texts], chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, data_type)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
