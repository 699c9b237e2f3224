"""Cox proportional-hazards regression with Efron's (1977) tie handling, for any number of models over one table.

The risk set at a given time is every row with that time or a later one. Rows are range-partitioned
once into blocks by descending time, so risk set totals are cumulative sums. A Newton step takes two passes:
the first summarises each block, and in the second each block starts from the totals of the preceding
blocks and accumulates the likelihood terms of its own events. Heavily tied times may span blocks. The summaries
give each of those blocks the totals for the tied time, so that it can sum its own range of that time's terms.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, monotonically_increasing_id

from cohortloom.models.design import (
    DesignMatrix,
    ColumnLayout,
    Levels,
    Model,
    PreparedModel,
)
from cohortloom.models.newton import (
    SearchFailure,
    Maximum,
    Search,
    Surface,
    ConvergenceCriteria,
    run_searches,
    maximise_likelihood,
)
from cohortloom.models.passes import scan_partitions
from cohortloom.models.risk_sets import (
    BlockContext,
    BlockSummariser,
    BlockAccumulator,
    Rows,
    block_contexts,
)
from cohortloom.models.tidy import Estimate, Fit, coefficient_table
from cohortloom.operators.skew import get_segment_rows
from cohortloom.scratch import checkpoint

# Caps the data collected from all blocks in one pass at 128 MB. At the cap, block size grows instead of
# block count; a task streams through its block, so block size is not limited by memory.
MAX_COLLECTED_NUMBERS = 2**24

Job = tuple[ColumnLayout, np.ndarray]


def fit_cox(
    rows: DataFrame,
    time: str,
    models: Sequence[Model],
    levels: Levels | None = None,
    *,
    ridge: float = 0.0
) -> DataFrame:
    """Fit each model on its own complete cases, with Wald intervals; see `coefficient_table`.

    `ridge` applies an L2 penalty to the standardised coefficients and is intended for predictive models.
    """
    problem = CoxProblem(rows, time, models, levels)
    fits = list(map(_build_fit, problem.design.models, problem.find_peaks(ridge)))
    return coefficient_table(problem.design, fits, with_intercept=False)


class CoxProblem:
    """A set of Cox models and their design matrix, which is lazily partitioned into time-sorted blocks."""

    def __init__(
        self, rows: DataFrame, time: str, models: Sequence[Model], levels: Levels | None
    ):
        self.design = DesignMatrix(rows, models, levels, time)

    def find_peaks(self, ridge: float = 0.0) -> list[Maximum | SearchFailure]:
        """Maximise the partial likelihood of each model."""
        models = dict(enumerate(self.design.models))
        searches = {
            i: _start_newton_search(model, ridge)
            for i, model in models.items()
            if model.n_event and model.estimable
        }
        results = run_searches(searches, self._evaluate)
        return [results.get(i, SearchFailure.NO_PEAK) for i in models]

    def scan(
        self, points: Mapping[int, np.ndarray], n_powers: int
    ) -> dict[int, Sequence[np.ndarray]]:
        """Return the `BlockAccumulator` results at the given coefficients, in block order and keyed by model index."""
        jobs = [
            (self.design.models[model_idx].layout, beta)
            for model_idx, beta in points.items()
        ]
        contexts = [[BlockContext.first(len(beta))] for beta in points.values()]
        if self._blocks.rdd.getNumPartitions() > 1:
            summaries = zip(
                *scan_partitions(self._blocks, partial(_summarise_block, jobs)),
                strict=True
            )
            contexts = list(map(block_contexts, summaries, map(len, points.values())))
        by_block = scan_partitions(
            self._blocks, partial(_scan_block, jobs, contexts, n_powers)
        )
        return dict(zip(points, zip(*by_block, strict=True), strict=True))

    @cached_property
    def _blocks(self) -> DataFrame:
        return _partition_by_time(self.design)

    def _evaluate(self, points: Mapping[int, np.ndarray]) -> dict[int, Surface]:
        surfaces = {}
        for model_idx, block_results in self.scan(points, n_powers=1).items():
            surface = Surface.unpack(sum(block_results)[:-1])
            event_term = (
                points[model_idx] @ self.design.models[model_idx].event_sums[1:]
            )
            surfaces[model_idx] = surface._replace(loglik=surface.loglik + event_term)
        return surfaces


def _partition_by_time(design: DesignMatrix) -> DataFrame:
    spark = design.table.sparkSession
    parallelism = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    summary_size = sum(
        BlockSummariser.largest_result(len(prepared.estimable))
        for prepared in design.models
    )
    n_blocks = math.ceil(
        min(
            design.n_rows / get_segment_rows(spark),
            parallelism,
            MAX_COLLECTED_NUMBERS / summary_size,
        )
    )
    # The row id lets a heavily tied time span blocks. It is deterministic because the input is checkpointed.
    sort_keys = [desc(design.table.columns[-1]), "_row"]
    indexed_df = design.table.withColumn("_row", monotonically_increasing_id())
    return checkpoint(
        indexed_df.repartitionByRange(n_blocks, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_row")
    )


def _start_newton_search(prepared: PreparedModel, ridge: float) -> Search:
    moments = prepared.cross_products / prepared.n
    covariance = (moments - np.outer(moments[0], moments[0]))[1:, 1:]
    criteria = ConvergenceCriteria(
        covariance, prepared.typical_sizes[1:], prepared.n_event
    )
    return maximise_likelihood(
        np.zeros(len(covariance)), criteria, ridge * prepared.variances[1:]
    )


def _build_fit(
    prepared: PreparedModel, peak: Maximum | SearchFailure
) -> Fit | SearchFailure:
    if isinstance(peak, SearchFailure):
        return peak
    estimates = map(Estimate.wald, peak.beta, np.diag(peak.covariance))
    return Fit(
        dict(zip(prepared.estimable, estimates, strict=True)), peak.surface.loglik
    )


def _summarise_block(
    jobs: Sequence[Job], _: int, batches: Iterator[np.ndarray]
) -> list[np.ndarray]:
    return _accumulate_batches([BlockSummariser() for _ in jobs], jobs, batches)


def _scan_block(
    jobs: Sequence[Job],
    contexts: list[list[BlockContext]],
    n_powers: int,
    block: int,
    batches: Iterator[np.ndarray],
) -> list[np.ndarray]:
    return _accumulate_batches(
        [BlockAccumulator(by_block[block], n_powers) for by_block in contexts],
        jobs,
        batches,
    )


def _accumulate_batches(
    accumulators: Sequence[BlockSummariser | BlockAccumulator],
    jobs: Sequence[Job],
    batches: Iterator[np.ndarray],
) -> list[np.ndarray]:
    """Add each model's complete cases to its accumulator and return the accumulated results."""
    for batch in batches:
        for accumulator, (layout, beta) in zip(accumulators, jobs, strict=True):
            complete_idx, predictors, events = layout.extract(batch)
            accumulator.add(
                Rows(
                    batch[-1].take(complete_idx),
                    predictors,
                    events,
                    beta @ predictors[1:],
                )
            )
    return [accumulator.result() for accumulator in accumulators]
