"""Detect benchmark contamination in a corpus with a single Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A-Z is lower-cased, and words are runs of digits,
letters and non-ASCII characters. Each n-gram of `window` words in an item is a pattern; a shorter item is a
single pattern. One automaton holds any number of patterns (see `automaton`). The corpus is scanned once
without a shuffle, and matches are mapped back to offsets in the original text.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, explode, lit, size, transform

from cohortloom.llm.automaton import SHARD_BYTES, Automaton, build_automaton
from cohortloom.llm.frames import pack_rows, text_or_empty, unpack_rows
from cohortloom.llm.kernels import merge_intervals, factorize_hashes
from cohortloom.llm.shared import WorkerLocal, resolve_output_folder
from cohortloom.llm.words import Alphabet, Words, make_struct_array, make_text_udf

WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
SCANNING_CHUNK_BYTES = 4 * 2**20

_ALPHABET = Alphabet.of(WORD_CHARACTER.encode(), lower=True)
_SPAN_TYPE = "struct<start:long, end:long, first_word:long, end_word:long>"
_HITS_SCHEMA = f"n_words long, item_ids array<string>, spans array<{_SPAN_TYPE}>"


class BenchmarkIndex:
    """Index of a benchmark's patterns, stored in the shared folder and reusable across corpora.

    `items` has `item_id` and the text columns named in `fields`, such as a question and its answer; patterns never
    span fields. Texts that are null or have no words produce no patterns, and with no patterns every document is
    clean. Rows with the same id form one item. Items with a null id are matched but omitted from `item_ids`.
    """

    def __init__(
        self,
        items: DataFrame,
        fields: Sequence[str] = ("text",),
        window: int = 10,
        shard_bytes: int = SHARD_BYTES,
    ):
        if window < 1:
            raise ValueError("A window has at least one word.")
        spark = items.sparkSession
        texts = items.select(
            col("item_id").cast("string").alias("label"),
            explode(array(*fields)).alias("text"),
        )
        automaton = build_automaton(
            texts, _ALPHABET, window, resolve_output_folder(spark, None), shard_bytes
        )
        self._automaton = WorkerLocal(spark, lambda: automaton)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add columns describing the overlap between each row's full `text` and the benchmark.

        `n_words` is the word count (0 for null text), and `n_hit` is the number of words covered by a match.
        `item_ids` lists the matched items as sorted strings. `spans` holds each maximal run of matched words:
        its `start` and `end` in code points of the original text, and its `first_word` and `end_word`.
        Ends are exclusive. Rows are searched independently, including duplicates. Empty input produces empty output.
        """
        lengths = transform("spans", lambda span: span["end_word"] - span["first_word"])
        n_hit = aggregate(
            lengths, lit(0).cast("long"), lambda total, length: total + length
        )
        with_hits = (
            pack_rows(docs, hits=self._hits())
            .select("row", "hits.*")
            .withColumn("n_hit", n_hit)
        )
        return unpack_rows(with_hits, "n_words", "n_hit", "item_ids", "spans")

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose `text` contains no benchmark pattern."""
        return docs.filter(size(self._hits()["spans"]) == 0)

    def _hits(self) -> Column:
        automaton = self._automaton
        search_udf = make_text_udf(
            lambda texts: _search(automaton.get(), texts),
            _HITS_SCHEMA,
            SCANNING_CHUNK_BYTES,
        )
        return search_udf(text_or_empty())


def _search(automaton: Automaton, texts: list[bytes]) -> pa.StructArray:
    """Return the word count, matched item ids and matched spans for each text."""
    words = Words(texts, _ALPHABET)
    starts, ends, states = automaton.scan(words)
    text_indices, (unique_states, state_codes) = words.owners(starts), factorize_hashes(
        states
    )
    labels = automaton.labels_of(unique_states)
    item_ids = [set() for _ in texts]
    for text_index, state_code in set(
        zip(text_indices.tolist(), state_codes.tolist(), strict=True)
    ):
        item_ids[text_index] |= labels[state_code]

    # Insert a gap after each text so that spans are not merged across text boundaries.
    starts, ends = merge_intervals(starts + text_indices, ends + text_indices)
    text_indices = (
        np.searchsorted(
            words.bounds + np.arange(len(words.bounds)), starts, side="right"
        )
        - 1
    )
    starts = starts - text_indices
    ends = ends - text_indices
    text_offsets = words.bounds[text_indices]
    char_starts, char_ends = words.character_offsets(
        text_indices, np.stack([words.starts[starts], words.ends[ends - 1]])
    )
    spans = make_struct_array(
        start=char_starts,
        end=char_ends,
        first_word=starts - text_offsets,
        end_word=ends - text_offsets,
    )
    return make_struct_array(
        n_words=words.counts,
        item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        spans=pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), spans),
    )
