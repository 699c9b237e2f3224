"""Word vectors by random indexing (Kanerva et al., 2000; Sahlgren, 2005), with per-text pooling.

Every token has a sparse index vector of a few +1s and -1s, derived from its hash. A token's word vector is
the L2-normalised sum of the index vectors of its context tokens across the corpus. Tokens are case-sensitive,
and runs of symbols and of line breaks are tokens too, since these signals help separate prose from low-quality text.

Each token has its own context sums, keyed by its full 64-bit hash. They are stored in shard files that tasks write
and workers memory-map, so the vocabulary is never collected or broadcast.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from cohortloom.llm.blocks import (
    BLOCK_SCHEMA,
    Block,
    cut,
    concat_block_arrays,
    execute_plan,
    store_shards,
)
from cohortloom.llm.frames import text_or_empty
from cohortloom.llm.hash_arrays import HashIndex
from cohortloom.llm.kernels import (
    group_hashes,
    downcast_unsigned,
    factorize_hashes,
    mix64,
)
from cohortloom.llm.shard_files import FAN_OUT, PackedFile, ShardWriter
from cohortloom.llm.shared import resolve_output_folder, publishing
from cohortloom.llm.words import Alphabet, Words, text_chunks

WORDS_AND_SYMBOLS = Alphabet.of(
    rb"[0-9A-Za-z\x80-\xFF]", rb"[\r\n]", rb"[^\x20\x09-\x0D]", lower=False
)
_INDEX_SIGNS = (1, -1, 1, -1)
_TOKEN_BATCH_SIZE = 384
_TOKENS_PER_CHUNK = 2**21
SHARD_TEXT_BYTES = 2**25


@dataclass(frozen=True)
class WordVectors(HashIndex):
    """Sharded lookup from token hash to unit vector. Out-of-vocabulary tokens map to the zero vector."""

    dimensions: int

    @property
    def n_features(self) -> int:
        """The length of a pooled vector."""
        return 3 * self.dimensions

    @property
    def table(self) -> np.ndarray:
        """All vectors ordered by token hash, loaded into memory for inspection."""
        files = map(self.file, range(self.n_files))
        hashes = [
            file.array("tails", shard)
            for file in files
            for shard in range(len(file.lengths["tails"]))
        ]
        return self._find(np.concatenate(hashes))

    def copy_to(self, folder: str) -> "WordVectors":
        """Copy the shard files to `folder` and return a `WordVectors` backed by the copies."""
        copy = replace(self, folder=folder)
        for file_idx in range(self.n_files):
            with publishing(copy.path(file_idx)) as stream:
                stream.write(self.file(file_idx).content)
        return copy

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """Pool each text's token vectors into a per-dimension mean, standard deviation and lag-1 autocorrelation.

        Autocorrelation is estimated as one minus half the von Neumann ratio. It is near 0 when consecutive
        tokens are unrelated and near 1 when tokens repeat. A text without tokens pools to zeros.
        """
        words = Words(texts, WORDS_AND_SYMBOLS)
        unique_hashes, token_ids = factorize_hashes(words.hashes())
        embeddings = self._find(unique_hashes)
        bounds = words.bounds.tolist()
        sums = np.zeros((3, len(texts), self.dimensions))
        ones = np.ones(_TOKEN_BATCH_SIZE, np.float32)
        for text_idx, (first, end) in enumerate(pairwise(bounds)):
            for start in range(first, end, _TOKEN_BATCH_SIZE):
                with_overlap = embeddings.take(
                    token_ids[start : min(start + _TOKEN_BATCH_SIZE + 1, end)], axis=0
                )
                vectors = with_overlap[:_TOKEN_BATCH_SIZE]
                diffs = with_overlap[1:] - with_overlap[:-1]
                for total, terms in zip(
                    sums, (vectors, vectors**2, diffs**2), strict=True
                ):
                    total[text_idx] += ones[: len(terms)] @ terms
        means, mean_squares, mean_squared_diffs = (
            sums / np.maximum(words.counts, 1)[:, None]
        )
        variances = np.maximum(mean_squares - means**2, 0)
        autocorrelation = (variances - mean_squared_diffs / 2) / (variances + 1e-6)
        return np.hstack([means, np.sqrt(variances), autocorrelation]).astype(
            np.float32
        )

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(hashes), self.dimensions))
        for entries in self.locate(hashes):
            file, query_indices, shards, positions = entries
            sums[query_indices] = self._rows(file, "narrow", "i1", shards, positions)
            if len(wide := np.flatnonzero(row_numbers := entries.take("wide_numbers"))):
                sums[query_indices[wide]] = self._rows(
                    file, "wide", "<i8", shards[wide], row_numbers[wide] - 1
                )
        sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
        return sums.astype(np.float32)

    def _rows(
        self,
        file: PackedFile,
        name: str,
        dtype: str,
        shards: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        values, shard_offsets = file.flat(name, shards, dtype)
        return sliding_window_view(values, self.dimensions)[
            shard_offsets + rows * self.dimensions
        ]


def learn_word_vectors(
    docs: DataFrame,
    dimensions: int = 64,
    window: int = 2,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    fan_out: int = FAN_OUT,
) -> WordVectors:
    """Learn word vectors from the `text` column and write them to a new shared folder.

    A token's context is the `window` tokens on either side. Context sums are integers, so the result
    does not depend on the partitioning or the shard layout.
    """
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(n_bytes / shard_text_bytes), spark.sparkContext.defaultParallelism
    )
    vectors = WordVectors(
        resolve_output_folder(spark, None), n_shards, dimensions, fan_out=fan_out
    )

    def write_shard(_: int, contexts: _Contexts, write: ShardWriter) -> None:
        hashes, narrow, is_wide, wide = contexts.block(0, len(contexts.hashes))
        sums = {
            "narrow": narrow,
            "wide_numbers": downcast_unsigned(np.cumsum(is_wide) * is_wide),
            "wide": wide,
        }
        write(vectors.index_arrays(hashes) | sums)

    blocks = texts.mapInArrow(partial(_sum_contexts, vectors, window), BLOCK_SCHEMA)
    execute_plan(
        store_shards(
            blocks, vectors, partial(_Contexts.of_blocks, dimensions), write_shard
        )
    )
    return vectors


@dataclass(frozen=True)
class _Contexts:
    """Per-token context sums: one row of `sums` for each entry in `hashes`, which is sorted ascending."""

    hashes: np.ndarray
    sums: np.ndarray

    @classmethod
    def of_blocks(cls, dimensions: int, blocks: Sequence[Block]) -> "_Contexts":
        unique_hashes, _, _ = group_hashes(
            concat_block_arrays(blocks, 0).astype(np.uint64)
        )
        totals = np.zeros((len(unique_hashes), dimensions), np.int64)
        for hashes, narrow, is_wide, wide in blocks:
            sums = narrow.view(np.int8).reshape(-1, dimensions).astype(np.int64)
            sums[is_wide > 0] = wide.astype(np.int64).reshape(-1, dimensions)
            totals[np.searchsorted(unique_hashes, hashes)] += sums
        return cls(unique_hashes, totals)

    def block(self, start: int, end: int) -> list[np.ndarray]:
        """Encode rows `start` to `end` as a block.

        Most tokens are rare, so their sums fit in int8. The few rows that overflow are appended as 64-bit values.
        """
        sums = self.sums[start:end]
        narrow = sums.astype(np.int8)
        is_wide = (narrow != sums).any(axis=1)
        return [
            self.hashes[start:end],
            narrow.view(np.uint8),
            is_wide,
            sums[is_wide].astype(np.uint64),
        ]


def _iter_token_chunks(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield token hashes in chunks of whole texts. Texts are separated by `window` padding tokens with hash 0."""
    buffer = []
    for texts in text_chunks(batch["text"] for batch in batches):
        words = Words(texts, WORDS_AND_SYMBOLS)
        buffer.append(np.insert(words.hashes(), np.repeat(words.bounds, window), 0))
        if sum(map(len, buffer)) >= _TOKENS_PER_CHUNK:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _sum_contexts(
    vectors: WordVectors, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partial context sums of each token chunk as blocks."""
    dimensions = vectors.dimensions
    for hashes in _iter_token_chunks(window, batches):
        unique_hashes, row_offsets = factorize_hashes(hashes)
        row_offsets *= dimensions
        max_sum = 2 * window * len(_INDEX_SIGNS) * len(hashes)
        sums = np.zeros(
            len(unique_hashes) * dimensions, np.min_scalar_type(-max_sum - 1)
        )
        draws = mix64(hashes).view(np.uint16).reshape(-1, len(_INDEX_SIGNS))
        for sign, draw in zip(np.array(_INDEX_SIGNS, sums.dtype), draws.T, strict=True):
            columns = draw.astype(np.int64) * dimensions >> 16
            for distance in range(1, window + 1):
                np.add.at(sums, row_offsets[distance:] + columns[:-distance], sign)
                np.add.at(sums, row_offsets[:-distance] + columns[distance:], sign)
        n_padding = np.count_nonzero(unique_hashes[:1] == 0)
        yield cut(
            _Contexts(
                unique_hashes[n_padding:], sums.reshape(-1, dimensions)[n_padding:]
            ),
            vectors,
        )
