"""Cross-validated linear scores: each fold is scored by a model trained on the other folds."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    struct,
    when,
    zeroifnull,
)

from cohortloom.models.design import INTERCEPT, Model
from cohortloom.models.newton import SearchFailure
from cohortloom.operators.reshape import literal_table

FOLD = "fold"


def fit_by_fold(
    rows: DataFrame,
    fit: Callable[[DataFrame, Sequence[Model]], DataFrame],
    event: str,
    predictors_by_score: Mapping[str, Sequence[str]],
    n_folds: int,
) -> DataFrame:
    """Fit each named set of numeric predictors once per held-out fold, as a single model grid.

    `rows` must have a zero-based `fold` column. Returns score, fold, variable, beta, `fill` (the training
    mean used to impute missing values) and the fit status. Aliased coefficients are set to 0, as are all
    coefficients of a fold whose training rows contain a single outcome class ('one_outcome'). Any other
    failed fit has null coefficients, which makes that fold's scores null.
    """
    predictors = list(
        dict.fromkeys(name for names in predictors_by_score.values() for name in names)
    )
    fill_values = _training_means(rows, predictors, n_folds)
    columns = {}
    models = []
    for fold in range(n_folds):
        columns[f"{event}_{fold}"] = when(col(FOLD) != fold, col(event))
        columns |= {
            f"{name}_{fold}": coalesce(name, lit(fill_values[name, fold]))
            for name in predictors
        }
        for score, names in predictors_by_score.items():
            models.append(
                Model(
                    f"{event}_{fold}",
                    [f"{name}_{fold}" for name in names],
                    {"score": score, FOLD: fold},
                )
            )

    coefficients = []
    for row in fit(rows.withColumns(columns), models).collect():
        variable = row.variable.removesuffix(f"_{row.fold}")
        has_one_outcome = (
            row.status == SearchFailure.NO_PEAK.value
            and row.model_events in (0, row.model_n)
        )
        status = "one_outcome" if has_one_outcome else row.status
        beta = 0.0 if status in ("aliased", "one_outcome") else row.beta
        coefficients.append(
            (
                row.score,
                row.fold,
                variable,
                beta,
                fill_values.get((variable, row.fold)),
                status,
            )
        )
    schema = f"score string, {FOLD} int, variable string, beta double, fill double, status string"
    return literal_table(rows.sparkSession, coefficients, schema)


def linear_scores(coefficients: DataFrame) -> dict[str, Column]:
    """Build an out-of-fold linear predictor column for each score in a `fit_by_fold` result."""
    by_term: dict[tuple[str, str], list] = {}
    for coefficient in sorted(
        coefficients.collect(), key=lambda row: (row.score, row.variable, row.fold)
    ):
        by_term.setdefault((coefficient.score, coefficient.variable), []).append(
            coefficient
        )
    scores = {}
    for (score, variable), fold_rows in by_term.items():
        term = get(lit([coefficient.beta for coefficient in fold_rows]), FOLD)
        if variable != INTERCEPT.variable:
            term *= coalesce(
                variable,
                get(lit([coefficient.fill for coefficient in fold_rows]), FOLD),
            )
        scores[score] = scores.get(score, 0.0) + term
    return scores


def _training_means(
    rows: DataFrame, predictors: Sequence[str], n_folds: int
) -> dict[tuple[str, int], float]:
    agg_exprs = [
        struct(zeroifnull(F.sum(name)), count(name)).alias(name) for name in predictors
    ]
    by_fold = (
        rows.filter(col(FOLD).between(0, n_folds - 1))
        .groupBy(FOLD)
        .agg(*agg_exprs)
        .orderBy(FOLD)
        .collect()
    )
    means = {}
    for fold in range(n_folds):
        for name in predictors:
            training_stats = [row[name] for row in by_fold if row[FOLD] != fold]
            means[name, fold] = sum(total for total, _ in training_stats) / max(
                sum(n for _, n in training_stats), 1
            )
    return means
