"""Score tests of proportional hazards (Grambsch and Therneau, 1994) for any number of Cox models.

Each term is tested by adding the interaction of its columns with g(t), the Kaplan-Meier probability of
death before t. The score and information of the interactions are the fitted model's contributions
weighted by g and its square, so one extra evaluation at the maximum likelihood estimate covers all
tests. The test is invariant to linear transformations of g, so it uses the time transform from
`risk_sets`, which is linear in g and can be computed in descending time order.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.functions.tails import chi_square_upper
from cohortloom.models.cox import CoxProblem
from cohortloom.models.design import Levels, Model, PreparedModel
from cohortloom.models.newton import SearchFailure, Maximum, Surface
from cohortloom.models.tidy import build_tagged_table

ALL_TERMS = "GLOBAL"
# The information matrix, scaled by the fit's own diagonal, is numerically singular if an eigenvalue is below this.
SINGULARITY_TOLERANCE = 1e-11


def check_proportional_hazards(
    df: DataFrame, time: str, models: Sequence[Model], levels: Levels | None = None
) -> DataFrame:
    """Test the proportional hazards assumption for each model term, and for all terms jointly as 'GLOBAL'.

    Returns the model's tags, variable, df, statistic, p_value and status. Status is 'aliased' if the
    term has no estimable column, the failure status if the fit failed, 'degenerate' if there are too
    few deaths to estimate a time trend, and 'ok' otherwise. Only 'ok' rows have a statistic.
    """
    problem = CoxProblem(df, time, models, levels)
    fits = problem.find_peaks()
    betas = {
        index: fit.beta for index, fit in enumerate(fits) if isinstance(fit, Maximum)
    }
    scans = problem.scan(betas, n_powers=3) if betas else {}
    results = [
        (*prepared.model.tags.values(), *result)
        for index, prepared in enumerate(problem.design.models)
        for result in _tests(prepared, scans.get(index, fits[index]))
    ]
    schema = "variable string, df int, statistic double, p_value double, status string"
    return build_tagged_table(problem.design, results, schema)


def _tests(
    prepared: PreparedModel, blocks: Sequence[np.ndarray] | SearchFailure
) -> Iterator[tuple]:
    for variable in (*dict.fromkeys(prepared.model.terms), ALL_TERMS):
        indices = [
            i
            for i, column in enumerate(prepared.estimable)
            if variable in (column.variable, ALL_TERMS)
        ]
        if not indices:
            yield variable, 0, None, None, "aliased"
        elif isinstance(blocks, SearchFailure):
            yield variable, len(indices), None, None, blocks.value
        elif (
            statistic := _score_statistic(*_merge_time_weighted_terms(blocks), indices)
        ) is None:
            yield variable, len(indices), None, None, "degenerate"
        else:
            yield variable, len(indices), statistic, chi_square_upper(
                statistic, len(indices)
            ), "ok"


def _merge_time_weighted_terms(blocks: Sequence[np.ndarray]) -> list[Surface]:
    """Merge per-block terms, weighted by powers 0, 1 and 2 of a global time transform scaled to [0, 1]."""
    totals, offset = 0.0, 0.0
    for block in blocks:
        scale = 1 + offset
        powers = np.array(
            [[1, 0, 0], [offset, scale, 0], [offset**2, 2 * offset * scale, scale**2]]
        )
        totals = totals + powers @ block[:-1].reshape(3, -1)
        offset += scale * block[-1]
    return [
        Surface.unpack(terms / (offset or 1) ** power)
        for power, terms in enumerate(totals)
    ]


def _score_statistic(
    base: Surface, linear: Surface, quadratic: Surface, indices: list[int]
) -> float | None:
    cross = linear.information[indices]
    information = np.block(
        [
            [base.information, cross.T],
            [cross, quadratic.information[np.ix_(indices, indices)]],
        ]
    )
    score = np.concatenate([base.score, linear.score[indices]])
    scales = np.sqrt(np.diag(base.information))
    scales = np.concatenate([scales, scales[indices]])
    information = information / np.outer(scales, scales)
    score = score / scales
    if np.linalg.eigvalsh(information)[0] < SINGULARITY_TOLERANCE:
        return None
    return float(score @ np.linalg.solve(information, score))
