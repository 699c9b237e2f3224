"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for scoring texts by perplexity.

Texts are tokenised on ASCII whitespace, with A-Z lowercased and one end token appended. A null or empty
text has only the end token. There is no pruning or deduplication: every n-gram of every training text is
counted, including those in duplicate rows.

Training shuffles `blocks` to the shards once for the vocabulary and once per order. The highest order is
counted from the texts, and each lower order from the distinct n-grams of the order above. Scoring needs no
shuffle because workers memory-map the stored arrays.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, octet_length

from cohortloom.llm.blocks import BLOCK_SCHEMA, cut, execute_plan, store_shards
from cohortloom.llm.frames import pack_rows, text_or_empty, unpack_rows
from cohortloom.llm.hash_arrays import HashArrays
from cohortloom.llm.kernels import (
    hash_rows,
    downcast_unsigned,
    lengths_to_offsets,
    mix64,
)
from cohortloom.llm.shard_files import FAN_OUT, ShardWriter
from cohortloom.llm.shared import (
    WorkerLocal,
    resolve_output_folder,
    read_manifest,
    write_manifest,
)
from cohortloom.llm.tallies import Tally
from cohortloom.llm.words import (
    NON_WHITESPACE,
    Words,
    make_struct_array,
    text_chunks,
    make_text_udf,
)

# Bytes of text per model shard, and per chunk that a task pre-aggregates before the shuffle. Both bound task memory.
SHARD_TEXT_BYTES = 16 * 2**20
COUNTING_CHUNK_BYTES = 8 * 2**20
SCORING_CHUNK_BYTES = 2 * 2**20
# Discounts for counts of 1, 2 and 3+, used when the counts of counts give no valid estimate.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

_END_HASH = 0
# Id 0 is reserved for out-of-vocabulary words, and id 1 for the start token that left-pads each text.
_START_ID, _FIRST_WORD_ID = 1, 2
# A lower-order n-gram stores its continuation count (distinct predecessors) and four context statistics: the
# total count of its extensions, and the number of extensions with a count of 1, 2 and 3+.
_LOWER_ORDER_WIDTH = 5


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. `discounts` holds three values per order; `empty_context` holds the unigram context counts."""

    folder: str
    n_shards: int
    fan_out: int
    n_tokens: int
    n_types: int
    discounts: list[list[float]]
    empty_context: list[int]

    @classmethod
    def load(cls, folder: str) -> "KneserNeyModel":
        """Load a trained model from `folder`."""
        return cls(**read_manifest(folder) | {"folder": folder})

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's full `text` and append the results as columns.

        `n_tokens` is the token count and `n_known` the number of tokens seen in training. `score` is the log10
        probability, and `perplexity` is 10 ** (-score / n_tokens). `base_score` is the log10 probability
        under a unigram model with add-0.5 smoothing, a baseline that `score` should exceed.
        All out-of-vocabulary words share one extra type. A model trained on no rows scores every text as 0.
        """
        model = WorkerLocal(docs.sparkSession, lambda: self)
        schema = "n_tokens long, n_known long, base_score double, score double"
        score_udf = make_text_udf(
            lambda texts: model.get()._measure(texts), schema, SCORING_CHUNK_BYTES
        )
        scored = pack_rows(docs, scores=score_udf(text_or_empty())).select(
            "row", "scores.*"
        )
        scored = scored.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )
        return unpack_rows(
            scored, "n_tokens", "n_known", "base_score", "score", "perplexity"
        )

    @cached_property
    def _tables(self) -> list[HashArrays]:
        return _model_tables(
            self.folder, self.n_shards, self.fan_out, len(self.discounts)
        )

    def _measure(self, texts: list[bytes]) -> pa.StructArray:
        hashes, offsets = _hash_tokens(texts)
        counts, ids = self._tables[0].find(hash_rows([hashes]))
        padded_ids = _pad_with_start_ids(ids, offsets, len(self.discounts))
        probabilities = self._probabilities(padded_ids)[padded_ids != _START_ID]
        unigram_probabilities = (counts + 0.5) / (
            self.n_tokens + 0.5 * (self.n_types + 1)
        )
        return make_struct_array(
            n_tokens=np.diff(offsets),
            n_known=np.add.reduceat(np.sign(counts), offsets[:-1]),
            base_score=np.add.reduceat(np.log10(unigram_probabilities), offsets[:-1]),
            score=np.add.reduceat(np.log10(probabilities), offsets[:-1]),
        )

    def _probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's conditional probability, passing each order's discounted mass to the order below."""
        probabilities = np.full(len(ids), 1 / (self.n_types + 1))
        context = self.empty_context
        context_hashes = np.uint64(0)
        for table, (d1, d2, d3_plus) in zip(
            self._tables[1:], self.discounts, strict=True
        ):
            hashes = mix64(context_hashes + ids)
            count, *next_context = table.find(hashes)
            total, n1, n2, n3_plus = context
            discounted_count = (
                count - np.array([0.0, d1, d2, d3_plus])[np.minimum(count, 3)]
            )
            backoff_mass = d1 * n1 + d2 * n2 + d3_plus * n3_plus
            interpolated = (
                discounted_count + backoff_mass * probabilities
            ) / np.maximum(total, 1)
            probabilities = np.where(total > 0, interpolated, probabilities)
            context = [np.roll(column, 1) for column in next_context]
            context_hashes = np.roll(hashes, 1)
        return probabilities


def train_kneser_ney(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    fan_out: int = FAN_OUT,
) -> KneserNeyModel:
    """Train a model on the `text` column of `docs` and save it to `folder`, which must be accessible to all executors.

    Each model table is written by at most `fan_out` tasks, one file per task. Scores do not depend on `fan_out`
    or on the shard size.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, folder)
    texts = docs.select(text_or_empty().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    n_shards = max(
        math.ceil(n_bytes / shard_text_bytes), spark.sparkContext.defaultParallelism
    )
    vocabulary, *_ = tables = _model_tables(folder, n_shards, fan_out, order)

    blocks = texts.mapInArrow(partial(_count_words, vocabulary), BLOCK_SCHEMA)
    execute_plan(
        store_shards(
            blocks,
            vocabulary,
            partial(Tally.of_blocks, 1, 1),
            partial(_store_words, vocabulary),
        )
    )
    blocks = texts.mapInArrow(partial(_count_ngrams, vocabulary, order), BLOCK_SCHEMA)
    for length in range(order, 0, -1):
        merge = partial(Tally.of_blocks, length, tables[length].width)
        blocks = store_shards(
            blocks, tables[length], merge, partial(_store_ngrams, tables[length])
        )
    execute_plan(blocks)

    histograms, totals = _counts_of_counts(spark, tables)
    unigram_hist = histograms[1]
    model = KneserNeyModel(
        folder,
        n_shards,
        fan_out,
        n_tokens=totals[0],
        n_types=histograms[0].total(),
        discounts=[
            estimate_discounts(histograms[length]) for length in range(1, order + 1)
        ],
        empty_context=[
            totals[1],
            unigram_hist[1],
            unigram_hist[2],
            unigram_hist.total() - unigram_hist[1] - unigram_hist[2],
        ],
    )
    write_manifest(folder, asdict(model))
    return model


def estimate_discounts(histogram: Mapping[int, int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(histogram.get(count) for count in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    scale = histogram[1] / (histogram[1] + 2 * histogram[2])
    discounts = [
        count - (count + 1) * scale * histogram[count + 1] / histogram[count]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _model_tables(
    folder: str, n_shards: int, fan_out: int, order: int
) -> list[HashArrays]:
    """Return the vocabulary table (each word's count and id), followed by one n-gram table per order."""
    widths = [*[_LOWER_ORDER_WIDTH] * (order - 1), 1]
    make_table = partial(HashArrays, n_shards=n_shards, fan_out=fan_out)
    ngram_tables = [
        make_table(f"{folder}/{length}-grams", width=width, tail_bytes=4)
        for length, width in enumerate(widths, 1)
    ]
    return [make_table(f"{folder}/vocabulary", width=2, tail_bytes=8), *ngram_tables]


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the offsets of each text within it."""
    words = Words(texts, NON_WHITESPACE)
    return np.insert(words.hashes(), words.bounds[1:], _END_HASH), lengths_to_offsets(
        words.counts + 1
    )


def _pad_with_start_ids(ids: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    return np.insert(
        downcast_unsigned(ids), np.repeat(offsets[:-1], order - 1), _START_ID
    )


def _count_words(
    vocabulary: HashArrays, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in text_chunks(
        (batch["text"] for batch in batches), COUNTING_CHUNK_BYTES
    ):
        hashes, _ = _hash_tokens(texts)
        yield cut(Tally.of([hashes], [np.ones(len(hashes), np.uint8)]), vocabulary)


def _store_words(
    vocabulary: HashArrays, shard: int, words: Tally, write: ShardWriter
) -> None:
    """Write a vocabulary shard. Ids follow descending count, interleaved across shards, as small ids compress best."""
    (counts,) = words.counts
    ids = np.empty(len(counts), np.uint64)
    ids[np.argsort(~counts, kind="stable")] = (
        np.arange(len(counts)) * vocabulary.n_shards + shard + _FIRST_WORD_ID
    )
    write(vocabulary.shard_arrays(words.hashes, [counts, ids]))


def _count_ngrams(
    vocabulary: HashArrays, order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in text_chunks(
        (batch["text"] for batch in batches), COUNTING_CHUNK_BYTES
    ):
        hashes, offsets = _hash_tokens(texts)
        ids = _pad_with_start_ids(
            vocabulary.find(hash_rows([hashes]))[1], offsets, order
        )
        end_positions = np.flatnonzero(ids != _START_ID)
        ngrams = [ids[end_positions - lag] for lag in reversed(range(order))]
        yield cut(Tally.of(ngrams, [np.ones(len(end_positions), np.uint8)]), vocabulary)


def _store_ngrams(
    table: HashArrays, _: int, ngrams: Tally, write: ShardWriter
) -> Iterator[Tally]:
    """Write a shard's n-grams, then yield continuation counts for their suffixes and context counts for their prefixes."""
    write(table.shard_arrays(ngrams.hashes, ngrams.counts))
    if len(ngrams.keys) > 1:
        count = ngrams.counts[0]
        zeros = np.zeros(len(count), np.uint8)
        yield Tally.of(ngrams.keys[1:], [count > 0, zeros, zeros, zeros, zeros])
        yield Tally.of(
            ngrams.keys[:-1], [zeros, count, count == 1, count == 2, count > 2]
        )


def _counts_of_counts(
    spark: SparkSession, tables: list[HashArrays]
) -> tuple[dict[int, Counter], Counter]:
    """Return each table's histogram of counts (1 to 4, with higher counts under key 5) and the sum of its counts."""

    def read_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for table_index, table in enumerate(tables):
                counts, n_entries = table.histogram(shard)
                yield pa.record_batch(
                    {
                        "number": np.full(len(counts), table_index),
                        "seen": counts,
                        "entries": n_entries,
                    }
                )

    aggregated = (
        spark.range(tables[0].n_shards)
        .mapInArrow(read_histograms, "number long, seen long, entries long")
        .filter("seen > 0")
        .groupBy("number", least("seen", lit(5)))
        .agg(F.sum("entries"), F.sum(col("seen") * col("entries")))
    )
    histograms = defaultdict(Counter)
    totals = Counter()
    for table_index, count, n_entries, total in aggregated.collect():
        histograms[table_index][count] = n_entries
        totals[table_index] += total
    return histograms, totals
