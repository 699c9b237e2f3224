"""An Aho-Corasick automaton over word ids, built with Spark and stored as flat arrays that workers memory-map.

A word's id is its 64-bit hash. Each state is a pattern prefix, keyed by the hash of its word ids, so the goto
function is a single lookup of the hash of the current state and the next word. Each state stores its failure
link, the length of the longest pattern ending at that state, and the labels of its own pattern.

The first pass writes the states. A second pass over the patterns computes each state's failure link: its longest
proper suffix that is also a state. Both passes are distributed, so no machine holds all patterns in memory.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
from cohortloom.llm.hash_arrays import HashArrays, HashIndex
from cohortloom.llm.kernels import (
    expand_lengths,
    group_hashes,
    downcast_unsigned,
    lengths_to_offsets,
    mix64,
    is_run_start,
)
from cohortloom.llm.shard_files import ShardWriter
from cohortloom.llm.tallies import Tally
from cohortloom.llm.words import Alphabet, Words, text_chunks

# Target shard size, measured as text bytes times the window, because each word yields about `window` states.
SHARD_BYTES = 4 * 2**20
LANE_WORDS = 64
_ROOT = 0
# Separator id that no word has, so it resets every state to the root.
_BREAK = 0
# Label terminator. This byte never occurs in valid UTF-8.
_LABEL_END = b"\xff"


@dataclass(frozen=True)
class Automaton(HashIndex):
    """An on-disk automaton whose patterns are at most `window` words long."""

    window: int

    def scan(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and state of the longest match at each position where a pattern ends in a text.

        For vectorisation, the words are split into lanes that advance in lockstep. A state depends on at most the
        last `window` words, so each lane overlaps the previous one to reach the correct state by its own first word.
        """
        ids = np.insert(words.hashes(), words.bounds[:-1], _BREAK)
        starts = np.arange(0, len(ids), LANE_WORDS)
        cursors, ends = np.maximum(starts - self.window + 1, 0), np.minimum(
            starts + LANE_WORDS, len(ids)
        )
        states, failures = np.full((2, len(starts)), _ROOT, np.uint64)
        lengths = np.zeros(len(ids), np.int64)
        match_states = np.zeros(len(ids), np.uint64)
        while len(cursors):
            next_states = mix64(states + ids[cursors])
            exists, next_failures, longest = self._links(next_states)
            is_match = (longest > 0) & (cursors >= starts)
            lengths[cursors[is_match]], match_states[cursors[is_match]] = (
                longest[is_match],
                next_states[is_match],
            )

            cursors += exists | (states == _ROOT)
            states, failures = np.where(exists, next_states, failures), next_failures
            fallback_lanes = np.flatnonzero(~exists & (states != _ROOT))
            failures[fallback_lanes] = self._links(states[fallback_lanes])[1]
            active = np.flatnonzero(cursors < ends)
            starts, cursors, ends, states, failures = (
                arr[active] for arr in (starts, cursors, ends, states, failures)
            )

        last_idx = np.flatnonzero(lengths)
        ends = (
            last_idx
            + 1
            - np.searchsorted(words.bounds + np.arange(len(words.bounds)), last_idx)
        )
        return ends - lengths[last_idx], ends, match_states[last_idx]

    def labels_of(self, states: np.ndarray) -> list[set[bytes]]:
        """Return the labels of all patterns ending at each state, including those reached through failure links."""
        labels = [set() for _ in states]
        query_indices = np.arange(len(states))
        while len(states):
            for entries in self.locate(states):
                data, bases = entries.file.flat("labels", entries.shards, "u1")
                spans = np.stack(
                    [
                        query_indices[entries.asked],
                        *[bases + entries.take("offsets", i) for i in (0, 1)],
                    ]
                )
                for query_idx, start, end in spans[:, spans[1] < spans[2]].T.tolist():
                    labels[query_idx].update(
                        data[start : end - 1].tobytes().split(_LABEL_END)
                    )
            _, failures, longest = self._links(states)
            states, query_indices = failures[longest > 0], query_indices[longest > 0]
        return labels

    def _links(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (exists, failure link, longest match length) per state hash. Missing states get the root and 0."""
        exists, (failures, longest) = np.zeros(len(hashes), bool), np.zeros(
            (2, len(hashes)), np.int64
        )
        for entries in self.locate(hashes):
            exists[entries.asked] = True
            failures[entries.asked], longest[entries.asked] = entries.take(
                "failures"
            ), entries.take("longest")
        return exists, failures.view(np.uint64), longest


def build_automaton(
    texts_df: DataFrame,
    alphabet: Alphabet,
    window: int,
    path: str,
    shard_bytes: int = SHARD_BYTES,
) -> Automaton:
    """Build an automaton of each `text`'s `window`-grams, tagged with its `label`. A shorter text is one pattern."""
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    chunk_bytes = math.ceil(shard_bytes / window)
    n_shards = math.ceil(n_bytes / chunk_bytes)
    trie = HashArrays(f"{path}/trie", n_shards, width=2)
    automaton = Automaton(f"{path}/states", n_shards, window)
    texts_df = (
        texts_df.select("label", "text")
        .repartition(n_shards, "label", "text")
        .distinct()
    )

    def write_prefixes(_: int, prefix_counts: Tally, write: ShardWriter) -> None:
        write(
            trie.shard_arrays(
                prefix_counts.hashes, [counts > 0 for counts in prefix_counts.counts]
            )
        )

    prefixes_df = texts_df.mapInArrow(
        partial(_count_prefixes, trie, alphabet, window, chunk_bytes), BLOCK_SCHEMA
    )
    execute_plan(
        store_shards(
            prefixes_df, trie, partial(Tally.of_blocks, 1, trie.width), write_prefixes
        )
    )
    states_df = texts_df.mapInArrow(
        partial(_link_states, trie, alphabet, window, chunk_bytes), BLOCK_SCHEMA
    )
    execute_plan(
        store_shards(
            states_df, automaton, _States.of_blocks, partial(_store_states, automaton)
        )
    )
    return automaton


@dataclass(frozen=True)
class _States:
    """Distinct (state, label) pairs, sorted by state hash. The label may be empty."""

    hashes: np.ndarray
    failures: np.ndarray
    longest: np.ndarray
    labels: pa.LargeBinaryArray

    @classmethod
    def of(
        cls,
        hashes: np.ndarray,
        failures: np.ndarray,
        longest: np.ndarray,
        labels: pa.Array,
    ) -> "_States":
        _, order, group_starts = group_hashes(
            hashes ^ mix64(labels.dictionary_encode().indices.to_numpy())
        )
        unique_idx = order[group_starts][group_hashes(hashes[order[group_starts]])[1]]
        return cls(
            hashes[unique_idx],
            failures[unique_idx],
            longest[unique_idx],
            labels.take(unique_idx),
        )

    @classmethod
    def of_blocks(cls, blocks: Sequence[Block]) -> "_States":
        hashes, failures, longest, sizes, data = (
            concat_block_arrays(blocks, column) for column in range(5)
        )
        buffers = [None, pa.py_buffer(lengths_to_offsets(sizes)), pa.py_buffer(data)]
        labels = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
        return cls.of(hashes.astype(np.uint64), failures, longest, labels)

    def block(self, start: int, end: int) -> list[np.ndarray]:
        _, offsets, data = self.labels.buffers()
        offsets = np.frombuffer(offsets, np.int64)[start : end + 1]
        labels = (
            np.diff(offsets),
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
        )
        return [
            self.hashes[start:end],
            self.failures[start:end],
            self.longest[start:end],
            *labels,
        ]


def _pattern_lengths(words: Words, window: int) -> np.ndarray:
    """Return the length of the pattern starting at each word, or 0 if there is none."""
    text_idx, positions = expand_lengths(words.counts)
    lengths = np.minimum(words.counts, window)[text_idx]
    return np.where(positions + lengths <= words.counts[text_idx], lengths, 0)


def _count_prefixes(
    trie: HashArrays,
    alphabet: Alphabet,
    window: int,
    chunk_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count how often each state occurs as a prefix and as a complete pattern."""
    for texts in text_chunks((batch["text"] for batch in batches), chunk_bytes):
        words = Words(texts, alphabet)
        ids = words.hashes()
        lengths = _pattern_lengths(words, window)
        prefix_hashes = np.full(len(ids), _ROOT, np.uint64)
        edges = []
        terminal_masks = []
        for depth in range(1, window + 1):
            prefix_hashes = mix64(edge := prefix_hashes + np.roll(ids, 1 - depth))
            edges.append(edge[lengths >= depth])
            terminal_masks.append(lengths[lengths >= depth] == depth)
        is_terminal = np.concatenate(terminal_masks)
        yield cut(
            Tally.of([np.concatenate(edges)], [np.ones_like(is_terminal), is_terminal]),
            trie,
        )


def _link_states(
    trie: HashArrays,
    alphabet: Alphabet,
    window: int,
    chunk_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = pc.binary_join_element_wise(
            batch["label"].cast(pa.binary()), _LABEL_END, b""
        ).fill_null(b"")
        for texts in text_chunks([batch["text"]], chunk_bytes):
            yield cut(
                _build_linked_states(
                    trie, Words(texts, alphabet), labels[: len(texts)], window
                ),
                trie,
            )
            labels = labels[len(texts) :]


def _build_linked_states(
    trie: HashArrays, words: Words, labels: pa.Array, window: int
) -> _States:
    """Build states with failure links. An n-gram's proper suffixes come from the (n-1)-gram at the next position."""
    ids, lengths, (text_idx, _) = (
        words.hashes(),
        _pattern_lengths(words, window),
        expand_lengths(words.counts),
    )
    prefix_hashes, failures = np.full((2, len(ids)), _ROOT, np.uint64)
    is_state, longest, levels = True, np.zeros(len(ids), np.min_scalar_type(window)), []
    for depth in range(1, window + 1):
        failures = np.roll(np.where(is_state, prefix_hashes, failures), -1)
        prefix_hashes = mix64(prefix_hashes + np.roll(ids, 1 - depth))
        is_state, is_terminal = trie.find(prefix_hashes)
        longest = np.where(is_terminal, depth, np.roll(longest, -1))
        label_idx = np.where(lengths == depth, text_idx, len(labels))
        levels.append(
            [
                column[lengths >= depth]
                for column in (prefix_hashes, failures, longest, label_idx)
            ]
        )
    *columns, label_idx = map(np.concatenate, zip(*levels, strict=True))
    return _States.of(
        *columns,
        pa.concat_arrays([labels, pa.array([b""])])
        .cast(pa.large_binary())
        .take(label_idx),
    )


def _store_states(
    automaton: Automaton, _: int, states: _States, write: ShardWriter
) -> None:
    hashes, failures, longest, sizes, labels = states.block(0, len(states.hashes))
    run_starts = np.flatnonzero(is_run_start(hashes))
    offsets = downcast_unsigned(
        lengths_to_offsets(sizes)[np.append(run_starts, len(hashes))]
    )
    links = {
        "failures": failures[run_starts],
        "longest": longest[run_starts],
        "offsets": offsets,
        "labels": labels,
    }
    write(automaton.index_arrays(hashes[run_starts]) | links)
