"""Tidy result table shared by all model types: one row per model and coefficient, including reference levels."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.functions.tails import normal_two_sided_p_value
from cohortloom.models.design import (
    INTERCEPT,
    Coefficient,
    DesignMatrix,
    Levels,
    Model,
    PreparedModel,
)
from cohortloom.models.newton import SearchFailure
from cohortloom.operators.reshape import literal_table

# The 97.5th percentile of the standard normal distribution.
WALD_Z = 1.959964

_TAG_TYPES = {str: "string", bool: "boolean", int: "int"}
_COUNTS_SCHEMA = "variable string, level string, n bigint, n_event bigint"
_ESTIMATE_COLUMNS = (
    "beta",
    "std_error",
    "estimate",
    "conf_low",
    "conf_high",
    "p_value",
    "deviance",
)


class Estimate(NamedTuple):
    """A coefficient, its standard error and its 95% confidence limits (None if not found), on the log scale."""

    beta: float
    std_error: float
    low: float | None
    high: float | None

    @classmethod
    def wald(cls, beta: float, variance: float) -> "Estimate":
        """Create an estimate with a symmetric Wald confidence interval."""
        std_error = float(np.sqrt(variance))
        return cls(
            float(beta), std_error, beta - WALD_Z * std_error, beta + WALD_Z * std_error
        )


class Fit(NamedTuple):
    """A fitted model whose likelihood has a finite maximum."""

    estimates: Mapping[Coefficient, Estimate]
    loglik: float


def coefficient_table(
    design: DesignMatrix, fits: Sequence[Fit | SearchFailure], with_intercept: bool
) -> DataFrame:
    """Build a DataFrame with one row per model and coefficient.

    Columns are the model's tags; variable and level with their n and n_event; model_n and model_events;
    beta and std_error; estimate, conf_low and conf_high as ratios; the Wald p_value; deviance; and status.

    Status is 'reference' for a reference level, 'aliased' for a column collinear with earlier ones,
    'not_converged' if the likelihood has no finite maximum, 'unfinished' if the search for the maximum
    or for one of the row's confidence limits hit the pass limit, and 'ok' otherwise. The estimate
    columns are all populated for 'ok' rows and all null for other rows.
    """
    rows = [
        row
        for prepared, fit in zip(design.models, fits, strict=True)
        for row in _coefficient_rows(prepared, fit, with_intercept)
    ]
    estimate_schema = ", ".join(f"{name} double" for name in _ESTIMATE_COLUMNS)
    return build_tagged_table(
        design,
        rows,
        f"{_COUNTS_SCHEMA}, model_n bigint, model_events bigint, {estimate_schema}, status string",
    )


def count_levels(
    df: DataFrame, models: Sequence[Model], levels: Levels | None = None
) -> DataFrame:
    """Count complete cases, events and dropped rows per model, term and level, without fitting."""
    design = DesignMatrix(df, models, levels)
    counts = [
        (
            *prepared.model.tags.values(),
            *coefficient,
            n,
            n_event,
            design.n_rows - prepared.n,
            n_event in (0, n),
        )
        for prepared in design.models
        for coefficient, (n, n_event) in prepared.counts.items()
    ]
    return build_tagged_table(
        design, counts, f"{_COUNTS_SCHEMA}, n_dropped bigint, has_empty_cell boolean"
    )


def _coefficient_rows(
    prepared: PreparedModel, fit: Fit | SearchFailure, with_intercept: bool
) -> Iterator[tuple]:
    totals = (prepared.n, prepared.n_event)
    estimable = {INTERCEPT, *prepared.estimable} if prepared.n else set()
    for coefficient, counts in (
        ({INTERCEPT: totals} if with_intercept else {}) | prepared.counts
    ).items():
        estimate_values = [None] * len(_ESTIMATE_COLUMNS)
        if coefficient in prepared.baselines:
            status = "reference"
        elif coefficient not in estimable:
            status = "aliased"
        elif isinstance(fit, SearchFailure):
            status = fit.value
        elif None in fit.estimates[coefficient]:
            status = SearchFailure.OUT_OF_PASSES.value
        else:
            status = "ok"
            beta, std_error, low, high = fit.estimates[coefficient]
            with np.errstate(over="ignore"):
                ratios = np.exp([beta, low, high])
            estimate_values = [
                beta,
                std_error,
                *ratios,
                normal_two_sided_p_value(beta / std_error),
                -2 * fit.loglik,
            ]
        yield (
            *prepared.model.tags.values(),
            *coefficient,
            *counts,
            *totals,
            *estimate_values,
            status,
        )


def build_tagged_table(
    design: DesignMatrix, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows containing the model's tags followed by the columns in `schema`."""
    tag_fields = [
        f"{name} {_TAG_TYPES[type(value)]}"
        for name, value in design.models[0].model.tags.items()
    ]
    return literal_table(
        design.table.sparkSession, rows, ", ".join([*tag_fields, schema])
    )
