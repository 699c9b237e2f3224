"""The arithmetic of Cox risk sets within one task.

The *moments* of some rows are the cross-products of their constant and predictors, weighted by
relative hazard. So their first line holds the summed hazard and the hazard-weighted predictors.
*Terms* are contributions to log-likelihood, score and information, laid end to end.

Hazards are always taken relative to the largest one so far, so no value overflows, however wild.
The *clock* at a time is how much higher, as a share, Kaplan-Meier survival is just before that time than
it is where the block begins.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

# Efron's formula has a step per death. Those of one time are summed this many at once.
EFRON_BATCH_SIZE = 16_384
# Risk sets share a scale while their largest log hazards lie within this range, far from underflow.
SHARED_SCALE_RANGE = 200.0
_LOG_ZERO_HAZARD = -1e300


class Rows(NamedTuple):
    """Consecutive rows of one model, latest time first, with one column of `predictors` each."""

    times: np.ndarray
    predictors: np.ndarray
    events: np.ndarray
    log_hazards: np.ndarray

    def part(self, chosen: slice | np.ndarray) -> "Rows":
        """Some of the rows."""
        return Rows(*[field[..., chosen] for field in self])

    def by_ends(self) -> Iterator[tuple["Rows", bool]]:
        """The rows of the first time, of the times between and of the last, with whether they may go on elsewhere."""
        count = len(self.times)
        head_end = np.count_nonzero(self.times == self.times[:1])
        tail_start = max(head_end, np.count_nonzero(self.times > self.times[-1:]))
        for start, end, is_open in (
            (0, head_end, True),
            (head_end, tail_start, False),
            (tail_start, count, True),
        ):
            if start < end:
                yield self.part(slice(start, end)), is_open


class Moments(NamedTuple):
    """Moments as `exp(shift)` times `scaled`, and the rows' plain `sums`, of which the first is their number."""

    shift: float
    sums: np.ndarray
    scaled: np.ndarray

    @classmethod
    def of(cls, rows: Rows) -> "Moments":
        """The moments of some rows."""
        shift = rows.log_hazards.max(initial=_LOG_ZERO_HAZARD)
        hazards = np.exp(rows.log_hazards - shift)
        return cls(
            shift,
            rows.predictors.sum(axis=1),
            _cross_products(rows.predictors, hazards),
        )

    @classmethod
    def unpack(cls, flat: np.ndarray) -> "Moments":
        """From the three parts laid end to end."""
        size = math.isqrt(len(flat) - 1)
        return cls(flat[0], flat[1 : size + 1], flat[size + 1 :].reshape(size, size))

    def at(self, shift: float) -> np.ndarray:
        """These moments divided by `exp(shift)`, for a shift no less than their own."""
        return self.scaled * math.exp(self.shift - shift)

    def plus(self, other: "Moments") -> "Moments":
        """The moments of both sets of rows."""
        shift = max(self.shift, other.shift)
        return Moments(shift, self.sums + other.sums, self.at(shift) + other.at(shift))


class Run(NamedTuple):
    """The sums over consecutive rows. `time` is NaN if they have several times."""

    time: float
    of_deaths: Moments
    of_rows: Moments

    @classmethod
    def of(cls, rows: Rows) -> "Run":
        """The sums over some rows."""
        time = rows.times[0] if rows.times[0] == rows.times[-1] else math.nan
        return cls(time, Moments.of(rows.part(rows.events > 0)), Moments.of(rows))

    @property
    def deaths(self) -> int:
        """The number of deaths."""
        return int(self.of_deaths.sums[0])

    def plus(self, other: "Run") -> "Run":
        """The sums over both runs."""
        time = self.time if self.time == other.time else math.nan
        return Run(
            time, self.of_deaths.plus(other.of_deaths), self.of_rows.plus(other.of_rows)
        )


class TiedTime(NamedTuple):
    """One whole time as a block sees it: all its deaths, everyone at risk, and where the block's part of it lies."""

    of_deaths: Moments
    at_risk: Moments
    first_step: int = 0
    began_earlier: bool = False

    def terms(self, count: int) -> Iterator[np.ndarray]:
        """The terms of `count` steps from the first, in portions."""
        shift, _, at_risk = self.at_risk
        of_deaths = self.of_deaths.at(shift)
        end = self.first_step + count
        for start in range(self.first_step, end, EFRON_BATCH_SIZE):
            gone = (
                np.arange(start, min(start + EFRON_BATCH_SIZE, end))
                / self.of_deaths.sums[0]
            )
            efron = _EfronSteps(
                np.zeros(len(gone), int),
                gone,
                np.ones(1),
                of_deaths[:, :1],
                at_risk[:, :1],
            )
            yield efron.terms(
                efron.per_row_at_risk * at_risk - efron.per_death * of_deaths, shift
            )


class BlockContext(NamedTuple):
    """What a block needs of the others: the rows before it, and each time that it shares with them."""

    at_risk: Moments
    shared: dict[float, TiedTime]

    @classmethod
    def first(cls, n_predictors: int) -> "BlockContext":
        """That of a block with nothing before it."""
        size = n_predictors + 1
        return cls(
            Moments(_LOG_ZERO_HAZARD, np.zeros(size), np.zeros((size, size))), {}
        )


class BlockSummariser:
    """Sums a block up as at most three runs: its first time, its last, and all between."""

    def __init__(self):
        self._runs: list[Run] = []

    def add(self, rows: Rows) -> None:
        """Take in the next rows."""
        for part, _ in rows.by_ends():
            run = Run.of(part)
            if self._runs and self._runs[-1].time == run.time:
                run = self._runs.pop().plus(run)
            self._runs.append(run)
        if len(self._runs) > 3:
            self._runs[1:-1] = [reduce(Run.plus, self._runs[1:-1])]

    def result(self) -> np.ndarray:
        """The runs, laid end to end."""
        numbers = [
            part
            for run in self._runs
            for part in (run.time, *run.of_deaths, *run.of_rows)
        ]
        return np.concatenate([[], *map(np.ravel, numbers)])

    @staticmethod
    def largest_result(n_predictors: int) -> int:
        """The most numbers that `result` can hold."""
        return 3 * _run_size(n_predictors)


def block_contexts(
    outlines: Sequence[np.ndarray], n_predictors: int
) -> list[BlockContext]:
    """Every block's context, from the `BlockOutline` results in block order."""
    at_risk = BlockContext.first(n_predictors).at_risk
    contexts, pieces = [], []
    for outline in outlines:
        contexts.append(BlockContext(at_risk, {}))
        for numbers in outline.reshape(-1, _run_size(n_predictors)):
            run = Run(numbers[0], *map(Moments.unpack, numbers[1:].reshape(2, -1)))
            at_risk = at_risk.plus(run.of_rows)
            pieces.append((run, contexts[-1], at_risk))
    for time, group in groupby(pieces, lambda piece: piece[0].time):
        runs, sharers, at_risk_after = zip(*group, strict=True)
        if len(runs) > 1:
            whole, first_step = reduce(Run.plus, runs), 0
            for run, context in zip(runs, sharers, strict=True):
                context.shared[time] = TiedTime(
                    whole.of_deaths,
                    at_risk_after[-1],
                    first_step,
                    context is not sharers[0],
                )
                first_step += run.deaths
    return contexts


class BlockAccumulator:
    """Adds up the terms of a block's own deaths over its batches, weighted by `n_powers` powers of the clock.

    A fit needs only the power 0. The log-likelihood still lacks the deaths' own log hazards.
    """

    def __init__(self, context: BlockContext, n_powers: int):
        self._at_risk, self._shared = context
        n_predictors = len(self._at_risk.scaled) - 1
        self._terms = np.zeros((n_powers, 1 + n_predictors + n_predictors**2))
        self._scores = self._terms[:, 1 : 1 + n_predictors]
        self._log_clock = 0.0
        self._open: Run | None = None

    def add(self, rows: Rows) -> None:
        """Take in the next rows."""
        for part, is_open in rows.by_ends():
            if self._open and self._open.time != part.times[0]:
                self._close_time()
            if is_open:
                run = Run.of(part)
                self._at_risk = self._at_risk.plus(run.of_rows)
                self._open = self._open.plus(run) if self._open else run
            else:
                for stretch in self._by_scale(part):
                    self._add_whole_times(stretch)

    def result(self) -> np.ndarray:
        """The block's terms for each power, followed by the clock at its end."""
        if self._open:
            self._close_time()
        return np.append(self._terms, math.expm1(self._log_clock))

    def _close_time(self) -> None:
        run, self._open = self._open, None
        tie = self._shared.get(run.time, TiedTime(run.of_deaths, self._at_risk))
        uncounted_deaths = np.zeros(1) if tie.began_earlier else tie.of_deaths.sums[:1]
        weights = self._advance_clock(uncounted_deaths, tie.at_risk.sums[:1])
        self._terms += weights * sum(tie.terms(run.deaths))
        self._scores += weights * run.of_deaths.sums[1:]

    def _advance_clock(self, deaths: np.ndarray, n_at_risk: np.ndarray) -> np.ndarray:
        """The powers of the clock at the next times. Only the latest time can lack survivors, and it is the start."""
        ticks = -np.log1p(-np.where(deaths < n_at_risk, deaths / n_at_risk, 0))
        clock = np.expm1(self._log_clock + ticks.cumsum())
        self._log_clock += ticks.sum()
        return np.stack([clock**power for power in range(len(self._terms))])

    def _by_scale(self, rows: Rows) -> list[Rows]:
        """Cut before each time at which the largest hazard so far outgrows the current scale."""
        largest = np.maximum(
            np.maximum.accumulate(rows.log_hazards), self._at_risk.shift
        )
        jumps = (
            np.flatnonzero(
                np.diff(np.floor((largest - largest[0]) / SHARED_SCALE_RANGE))
            )
            + 1
        )
        cuts = np.searchsorted(-rows.times, -rows.times[jumps]).tolist()
        return [
            rows.part(slice(start, end))
            for start, end in pairwise([0, *cuts, len(largest)])
            if start < end
        ]

    def _add_whole_times(self, rows: Rows) -> None:
        times, predictors, events, log_hazards = rows
        shift = max(self._at_risk.shift, log_hazards.max())
        hazards = np.exp(log_hazards - shift)
        earlier = self._at_risk.at(shift)
        weighted = predictors * hazards
        died = np.flatnonzero(events)
        starts = np.flatnonzero(np.diff(times[died], prepend=np.inf))
        deaths = np.diff(starts, append=len(died))
        last_at_risk = np.searchsorted(-times, -times[died[starts]], side="right") - 1
        at_risk = weighted.cumsum(axis=1).take(last_at_risk, axis=1) + earlier[:, :1]
        time = np.repeat(np.arange(len(deaths)), deaths)
        gone = (np.arange(len(died)) - starts[time]) / deaths[time]
        of_deaths = np.add.reduceat(weighted.take(died, axis=1), starts, axis=1)
        powers = self._advance_clock(deaths, self._at_risk.sums[0] + last_at_risk + 1)

        for terms, weights in zip(self._terms, powers, strict=True):
            efron = _EfronSteps(time, gone, weights, of_deaths, at_risk)
            # Summing over the risk sets that each row is in spares a matrix of moments per time.
            exposure = np.zeros(len(times))
            exposure[last_at_risk] = efron.per_row_at_risk
            exposure = exposure[::-1].cumsum()[::-1]
            exposure[died] -= efron.per_death[time]
            summed = efron.per_row_at_risk.sum() * earlier + _cross_products(
                predictors, hazards * exposure
            )
            terms += efron.terms(summed, shift)
        self._scores += powers[:, time] @ predictors[1:, died].T
        self._at_risk = Moments(
            shift,
            self._at_risk.sums + predictors.sum(axis=1),
            earlier + weighted @ predictors.T,
        )


def _cross_products(columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (columns * weights) @ columns.T


def _run_size(n_predictors: int) -> int:
    return 3 + 2 * (n_predictors + 1) * (n_predictors + 2)


class _EfronSteps:
    """Steps of Efron's formula. Each has its `time`, and the share of that time's deaths that is `gone`.

    The times are given by their `weights` and the first lines of their moments, one per column. The
    information is linear in the full moments: `per_row_at_risk` and `per_death` are, for each time, the
    factors with which its risk set adds to that sum and its deaths take from it.
    """

    def __init__(
        self,
        time: np.ndarray,
        gone: np.ndarray,
        weights: np.ndarray,
        of_deaths: np.ndarray,
        at_risk: np.ndarray,
    ):
        remaining = at_risk.take(time, axis=1) - gone * of_deaths.take(time, axis=1)
        self._weights = weights[time]
        self._hazards = remaining[0]
        self._means = remaining[1:] / remaining[0]
        self.per_row_at_risk = np.bincount(
            time, self._weights / self._hazards, len(weights)
        )
        self.per_death = np.bincount(
            time, self._weights * gone / self._hazards, len(weights)
        )

    def terms(self, summed_moments: np.ndarray, shift: float) -> np.ndarray:
        """What the risk sets add to the terms, given the moments summed with those factors and the hazards' shift."""
        information = summed_moments[1:, 1:] - _cross_products(
            self._means, self._weights
        )
        loglik = -self._weights @ (np.log(self._hazards) + shift)
        return np.concatenate(
            [[loglik], -self._means @ self._weights, information.ravel()]
        )
