"""Logistic regression with an intercept, for any number of models over one table."""

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from functools import partial
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.models.design import (
    INTERCEPT,
    Coefficient,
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
    search_limit,
    maximise_likelihood,
)
from cohortloom.models.passes import sum_over_rows
from cohortloom.models.tidy import Estimate, Fit, coefficient_table

# A search is known by the number of its model, followed by whatever tells it from that model's others.
SearchKey = tuple[int, Hashable]


def fit_logistic(
    rows: DataFrame,
    models: Sequence[Model],
    levels: Levels | None = None,
    *,
    intervals: Literal["wald", "profile"] = "wald",
    ridge: float = 0.0,
) -> DataFrame:
    """Fit every model by maximum likelihood on its own complete rows; see `coefficient_table`.

    Profile-likelihood intervals take a few more passes than Wald intervals, and stay honest when
    events are few. `ridge` penalises the per-SD coefficients, for models meant to predict.
    """
    design = DesignMatrix(rows, models, levels)
    evaluate = partial(_evaluate, design)
    climbs = {
        (number, None): _start_newton_search(prepared, ridge)
        for number, prepared in enumerate(design.models)
        if 0 < prepared.n_event < prepared.n
    }
    outcomes = {
        number: outcome
        for (number, _), outcome in run_searches(climbs, evaluate).items()
    }
    peaks = {
        number: peak for number, peak in outcomes.items() if isinstance(peak, Maximum)
    }
    estimates = {
        number: _wald_estimates(design.models[number], peak)
        for number, peak in peaks.items()
    }

    if intervals == "profile":
        if ridge:
            raise ValueError("Profile intervals need an unpenalised fit.")
        walks = {
            (number, (coefficient, side, sign)): search_limit(
                peak,
                sign * contrast,
                _build_convergence_criteria(design.models[number]),
            )
            for number, peak in peaks.items()
            for coefficient, contrast in _contrasts(design.models[number]).items()
            for side, sign in (("low", -1), ("high", 1))
        }
        for (number, (coefficient, side, sign)), reach in run_searches(
            walks, evaluate
        ).items():
            limit = None if isinstance(reach, SearchFailure) else sign * reach
            estimates[number][coefficient] = estimates[number][coefficient]._replace(
                **{side: limit}
            )

    outcomes |= {
        number: Fit(estimates[number], peak.surface.loglik)
        for number, peak in peaks.items()
    }
    fits = [
        outcomes.get(number, SearchFailure.NO_PEAK) for number in range(len(models))
    ]
    return coefficient_table(design, fits, with_intercept=True)


def _build_convergence_criteria(prepared: PreparedModel) -> ConvergenceCriteria:
    rarer_outcome = min(prepared.n_event, prepared.n - prepared.n_event)
    return ConvergenceCriteria(
        prepared.cross_products / prepared.n, prepared.typical_sizes, rarer_outcome
    )


def _start_newton_search(prepared: PreparedModel, ridge: float) -> Search:
    start = np.zeros(len(prepared.event_sums))
    start[0] = np.log(prepared.n_event / (prepared.n - prepared.n_event))
    return maximise_likelihood(
        start, _build_convergence_criteria(prepared), ridge * prepared.variances
    )


def _contrasts(prepared: PreparedModel) -> dict[Coefficient, np.ndarray]:
    """Each reported coefficient as a combination of the fitted ones, whose predictors were centred."""
    contrasts = np.eye(len(prepared.event_sums))
    contrasts[0, 1:] = -prepared.layout.centre
    return dict(zip([INTERCEPT, *prepared.estimable], contrasts, strict=True))


def _wald_estimates(
    prepared: PreparedModel, peak: Maximum
) -> dict[Coefficient, Estimate]:
    covariance = peak.covariance
    return {
        coefficient: Estimate.wald(
            contrast @ peak.beta, contrast @ covariance @ contrast
        )
        for coefficient, contrast in _contrasts(prepared).items()
    }


def _evaluate(
    design: DesignMatrix, points: Mapping[SearchKey, np.ndarray]
) -> dict[SearchKey, Surface]:
    """One pass. The points of one model share its rows and go through a single matrix product."""
    by_model = defaultdict(list)
    for key in points:
        by_model[key[0]].append(key)
    jobs = [
        (design.models[model].layout, np.array([points[key] for key in keys]))
        for model, keys in by_model.items()
    ]
    return {
        key: Surface.unpack(flat)
        for keys, surfaces in zip(
            by_model.values(), sum_over_rows(design.table, _surfaces, jobs), strict=True
        )
        for key, flat in zip(keys, surfaces, strict=True)
    }


def _surfaces(batch: np.ndarray, job: tuple[ColumnLayout, np.ndarray]) -> np.ndarray:
    """A batch's share of the packed surface at each point, in a form that cannot overflow."""
    layout, points = job
    _, predictors, events = layout.extract(batch)
    predictors *= 2 * events - 1
    margin = points @ predictors
    odds = np.exp(-np.abs(margin))
    smaller = odds / (1 + odds)
    loglik = (np.minimum(margin, 0) - np.log1p(odds)).sum(axis=1)
    score = np.where(margin > 0, smaller, 1 - smaller) @ predictors.T
    products = (predictors[:, None] * predictors).reshape(
        len(predictors) ** 2, len(events)
    )
    return np.column_stack([loglik, score, (smaller * (1 - smaller)) @ products.T])
