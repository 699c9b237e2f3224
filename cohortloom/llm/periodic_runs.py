"""Detect and collapse periodic runs, the repetition loops found in generated or badly scraped text.

Words are split on ASCII whitespace and compared exactly. A run is a maximal span of words with a smallest
period q, meaning that words q positions apart are equal.

Each text is compressed to a grammar (see `grammar`). A run lies within some lowest nonterminal, and so crosses
the boundary between that rule's two symbols. The runs crossing each rule's boundary are computed once, shifted to
every occurrence of the rule, and merged into maximal runs. Period length is unbounded, and no shuffle is needed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, get, when

from cohortloom.functions.columns import ColumnLike
from cohortloom.llm.frames import pack_rows, text_or_empty, unpack_rows
from cohortloom.llm.grammar import Derivation, re_pair
from cohortloom.llm.kernels import expand_lengths, merge_intervals, mix64, is_run_start
from cohortloom.llm.words import Alphabet, Words, make_struct_array, make_text_udf

WORD = r"[^\x20\x09-\x0D]+"

_ALPHABET = Alphabet.of(WORD.encode(), lower=False)
_RUN_TYPE = "struct<start:long, length:long, period:long, first_character:long, end_character:long>"
_RULE_WORDS_PER_BATCH = 2**20
# Two primes below 2 ** 31, each with an arbitrary base, give a 62-bit Karp-Rabin fingerprint.
_MODULI = np.array([[2_147_483_647], [2_147_483_629]])
_BASES = np.array([[1_583_458_089], [1_327_217_885]])


@dataclass(frozen=True)
class RunFinder:
    """Finds runs of at least `min_words` words that repeat their period at least `min_repeats` times."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run goes through its period at least twice.")

    def find(self, docs: DataFrame) -> DataFrame:
        """Add `n_words`, `runs` and `collapsed` columns, computed from each row's full `text`.

        Each run has a zero-based `start`, a `length` and a `period` in words, plus a `first_character` and an
        exclusive `end_character` in code points. Runs are sorted by start, then period, and may overlap or nest.
        Collapsing removes only the words after each run's first period, along with their preceding whitespace.
        Null text is treated as empty. Rows are processed independently, including duplicates, and empty input
        gives empty output.
        """
        runs_udf = make_text_udf(
            self._measure, f"n_words long, runs array<{_RUN_TYPE}>, shortened string"
        )
        df = pack_rows(
            docs, text=text_or_empty(), found=runs_udf(text_or_empty())
        ).select("row", "text", "found.*")
        return unpack_rows(
            df.withColumn("collapsed", coalesce("shortened", "text")),
            "n_words",
            "runs",
            "collapsed",
        )

    def runs_of(self, ids: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return each run's start, end and period in the texts' concatenated word ids, sorted by start and period."""
        nodes = re_pair(ids, text_offsets)
        nodes = nodes.take(nodes.ends - nodes.starts >= self.min_words)
        nodes = nodes.take(np.argsort(nodes.rules))
        rule_offsets = np.flatnonzero(is_run_start(nodes.rules))
        rules, starts, ends, periods = self._crossing_runs(
            ids, nodes.take(rule_offsets)
        )

        run_idx, occurrence_idx = expand_lengths(
            np.diff(rule_offsets, append=len(nodes.rules))[rules]
        )
        first_node_idx = rule_offsets[rules[run_idx]]
        shifts = (
            nodes.starts[first_node_idx + occurrence_idx] - nodes.starts[first_node_idx]
        )
        # Fragments of a run overlap by at least one period. Offset by period so that only equal periods merge.
        periods, stride = periods[run_idx], len(ids) + 1
        shifts += periods * stride
        starts, ends = merge_intervals(
            starts[run_idx] + shifts, ends[run_idx] - periods + shifts
        )
        periods = starts // stride
        runs = np.stack([starts % stride, ends % stride + periods, periods])
        return runs[:, np.lexsort((periods, runs[0]))]

    def _crossing_runs(self, ids: np.ndarray, rules: Derivation) -> np.ndarray:
        """Return the rule, start, end and smallest period of each run crossing a rule boundary, clipped to the rule."""
        repeats = np.hstack(
            [
                np.empty((4, 0), np.int64),
                *self._crossing_repeats(_Fingerprints(ids), rules),
            ]
        )
        repeats = repeats[:, np.lexsort(repeats[::-1])]
        # Deduplicate, since multiples of a period match the same span.
        return repeats[
            :,
            is_run_start(repeats[0])
            | is_run_start(repeats[1])
            | is_run_start(repeats[2]),
        ]

    def _crossing_repeats(
        self, fingerprints: "_Fingerprints", rules: Derivation
    ) -> Iterator[np.ndarray]:
        """Yield batches of repeats that cross a rule boundary.

        Either the word before the boundary recurs one period later, or the word after it occurs one period earlier.
        """
        lengths = rules.ends - rules.starts
        batch_starts = np.flatnonzero(
            is_run_start(np.cumsum(lengths) // _RULE_WORDS_PER_BATCH)
        )
        for is_forward in (True, False):
            side_lengths = (
                rules.ends - rules.middles
                if is_forward
                else rules.middles - rules.starts
            )
            max_periods = np.minimum(side_lengths, lengths // self.min_repeats)
            for batch_start, batch_end in pairwise([*batch_starts, len(lengths)]):
                idx, periods = expand_lengths(max_periods[batch_start:batch_end])
                idx, periods = idx + batch_start, periods + 1
                anchors = rules.middles[idx] - (1 if is_forward else periods)
                is_match = (
                    fingerprints.ids[anchors] == fingerprints.ids[anchors + periods]
                )
                idx = idx[is_match]
                periods = periods[is_match]
                anchors = anchors[is_match]
                starts, ends = fingerprints.periodic_stretch(
                    anchors, periods, rules.starts[idx], rules.ends[idx]
                )
                is_long_enough = ends - starts >= np.maximum(
                    self.min_words, self.min_repeats * periods
                )
                yield np.stack([idx, starts, ends, periods])[:, is_long_enough]

    def _measure(self, texts: list[bytes]) -> pa.StructArray:
        words = Words(texts, _ALPHABET)
        starts, ends, periods = self.runs_of(words.hashes(), words.bounds)
        text_idx = words.owners(starts)
        char_start, char_end = words.character_offsets(
            text_idx, np.stack([words.starts[starts], words.ends[ends - 1]])
        )
        word_fields = {
            "start": starts - words.bounds[text_idx],
            "length": ends - starts,
            "period": periods,
        }
        runs = make_struct_array(
            **word_fields, first_character=char_start, end_character=char_end
        )
        return make_struct_array(
            n_words=words.counts,
            runs=pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), runs),
            shortened=_remove_word_ranges(
                texts, words, *merge_intervals(starts + periods, ends)
            ),
        )


def most_repeated(runs: ColumnLike) -> Column:
    """Return the run with the highest length-to-period ratio (the earliest on ties), or null if there are no runs."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)


class _Fingerprints:
    """Karp-Rabin fingerprints for comparing any two spans of word `ids` in constant time."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self._powers = np.ones_like(_BASES)
        while (n_powers := self._powers.shape[1]) <= len(ids):
            factor = self._powers[:, -1:] * _BASES % _MODULI
            self._powers = np.hstack(
                [
                    self._powers,
                    self._powers[:, : len(ids) + 1 - n_powers] * factor % _MODULI,
                ]
            )
        hash_halves = mix64(ids).view(np.uint32).reshape(-1, 2).T
        self._sums = np.cumulative_sum(
            hash_halves * self._powers[:, :-1] % _MODULI, axis=1, include_initial=True
        )

    def periodic_stretch(
        self,
        anchors: np.ndarray,
        periods: np.ndarray,
        min_starts: np.ndarray,
        max_ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the longest span with the given period around each anchor, within its bounds."""

        def matches_backward(idx: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return self._recurs(anchors[idx] - lengths, anchors[idx], periods[idx])

        def matches_forward(idx: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return self._recurs(anchors[idx], anchors[idx] + lengths, periods[idx])

        shifted = anchors + periods
        return anchors - _binary_search_max(
            matches_backward, anchors - min_starts
        ), shifted + _binary_search_max(matches_forward, max_ends - shifted)

    def _recurs(
        self, starts: np.ndarray, ends: np.ndarray, shifts: np.ndarray
    ) -> np.ndarray:
        shifted = self._sum(starts, ends) % _MODULI * self._powers.take(shifts, axis=1)
        return ~((shifted - self._sum(starts + shifts, ends + shifts)) % _MODULI).any(
            axis=0
        )

    def _sum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._sums.take(ends, axis=1) - self._sums.take(starts, axis=1)


def _binary_search_max(
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray], limits: np.ndarray
) -> np.ndarray:
    """Return the largest value up to each limit that satisfies `predicate`.

    Most results either equal the limit or are very small, so those values are probed first.
    """
    low = limits * predicate(np.arange(len(limits)), limits)
    high = limits.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        probes = np.minimum(2 * low[active] + 1, (low[active] + high[active] + 1) // 2)
        passed = predicate(active, probes)
        low[active[passed]], high[active[~passed]] = probes[passed], probes[~passed] - 1
        active = active[low[active] < high[active]]
    return low


def _remove_word_ranges(
    texts: list[bytes], words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.StringArray:
    """Remove word ranges from the texts, returning null for unchanged texts.

    Ranges must be in ascending order and must not include the first word of a text.
    """
    text_idx = words.owners(starts)
    byte_ranges = (
        words.ends[np.stack([starts, ends]) - 1] - words.text_starts[text_idx]
    ).T
    shortened: list[bytes | None] = [None] * len(texts)
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(text_idx)), len(text_idx)]
    ):
        text, offsets = texts[text_idx[start]], [
            0,
            *byte_ranges[start:end].ravel().tolist(),
            None,
        ]
        shortened[text_idx[start]] = b"".join(
            text[offsets[i] : offsets[i + 1]] for i in range(0, len(offsets), 2)
        )
    return pa.array(shortened, pa.binary()).view(pa.string())
