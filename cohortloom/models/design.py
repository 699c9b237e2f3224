"""Encode model terms as numeric columns, and compute counts and cross-products over each model's complete cases."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from cohortloom.functions.levels import get_levels, restrict_to
from cohortloom.functions.numbers import finite
from cohortloom.models.passes import sum_over_rows
from cohortloom.scratch import checkpoint

# A column is aliased if earlier columns leave less than this fraction of its sum of squares unexplained,
COLLINEARITY_TOLERANCE = 1e-11
# or if the residual is no more than floating-point noise around its centre.
ROUNDOFF_TOLERANCE = 1e-24

Levels = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Model:
    """A model specification: an event column and additive terms. `tags` become the leading result columns.

    The event is 0/1, boolean, or a two-level category whose second level is the event.
    """

    event: str
    terms: Sequence[str]
    tags: Mapping[str, str | int | bool] = field(default_factory=dict)


def required_columns(models: Sequence[Model]) -> list[str]:
    """Return the distinct input columns that the models read."""
    return list(
        dict.fromkeys(name for model in models for name in (model.event, *model.terms))
    )


class Coefficient(NamedTuple):
    """One design matrix column: a numeric term, whose level is '', or one level of a categorical term."""

    variable: str
    level: str = ""


INTERCEPT = Coefficient("(Intercept)")


class TermEncoder:
    """Encodes table columns as numeric model inputs. Levels come from `levels`, falling back to column metadata."""

    def __init__(self, rows: DataFrame, levels: Levels | None = None):
        self._types = dict(rows.dtypes)
        self.levels = {name: get_levels(rows, name) for name in rows.columns} | dict(
            levels or {}
        )

    def columns(self, terms: Sequence[str]) -> dict[Coefficient, Column]:
        """Cast numeric terms to double and dummy-encode categorical terms.

        The first level is the reference. Unknown levels become null.
        """
        encoded = {}
        for term in terms:
            levels = self.levels[term]
            if len(levels) > 1:
                known_level = restrict_to(term, levels)
                encoded |= {
                    Coefficient(term, level): (known_level == level).cast("int")
                    for level in levels[1:]
                }
            elif self._types[term] == "string":
                raise ValueError(
                    f"The text column {term} needs at least two levels to enter a model."
                )
            else:
                encoded[Coefficient(term)] = finite(F.col(term).cast("double"))
        return encoded

    def event(self, name: str) -> Column:
        """Encode an event column as 1 for an event, 0 for no event and null for anything else."""
        encoded, *extra_columns = self.columns([name]).values()
        if extra_columns:
            raise ValueError(f"The event column {name} has more than two levels.")
        return when(encoded.isin(0, 1), encoded.cast("int"))


def select_complete_cases(
    rows: DataFrame,
    model: Model,
    levels: Levels | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return a model's complete cases with the `keep` columns, its 0/1 `outcome` and its encoded terms.

    Dummy columns are named `<variable>=<level>`.
    """
    encoder = TermEncoder(rows, levels)
    encoded = {"outcome": encoder.event(model.event)}
    for (variable, level), column in encoder.columns(model.terms).items():
        encoded[f"{variable}={level}" if level else variable] = column
    for column in encoded.values():
        rows = rows.filter(column.isNotNull())
    return rows.select(*keep, *[column.alias(name) for name, column in encoded.items()])


class ColumnLayout(NamedTuple):
    """The column indices and centring values that a task needs to extract one model's data from the design matrix."""

    event: int
    required: list[int]
    predictors: list[int]
    centre: np.ndarray

    def extract(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, centred predictors (with a leading intercept) and events of the complete cases."""
        complete_idx = np.flatnonzero(~np.isnan(batch[self.required]).any(axis=0))
        predictors = np.ones((len(self.predictors) + 1, len(complete_idx)))
        predictors[1:] = (
            batch[self.predictors].take(complete_idx, axis=1) - self.centre[:, None]
        )
        return complete_idx, predictors, batch[self.event].take(complete_idx)


@dataclass(frozen=True)
class PreparedModel:
    """A model and the statistics computed before fitting. Arrays cover the intercept and the `estimable` columns."""

    model: Model
    counts: dict[Coefficient, tuple[int, int]]
    baselines: frozenset[Coefficient]
    estimable: list[Coefficient]
    layout: ColumnLayout
    cross_products: np.ndarray
    event_sums: np.ndarray
    middle_half: np.ndarray

    @property
    def n(self) -> int:
        """The number of complete cases."""
        return int(self.cross_products[0, 0])

    @property
    def n_event(self) -> int:
        """The number of events among the complete cases."""
        return int(self.event_sums[0])

    @property
    def variances(self) -> np.ndarray:
        """The variance of each column over the complete cases; 0 for the intercept."""
        return (
            np.diag(self.cross_products) / self.n
            - (self.cross_products[0] / self.n) ** 2
        )

    @property
    def typical_sizes(self) -> np.ndarray:
        """A robust scale for each column: the smaller of its IQR and RMS, or the RMS if the IQR is negligible."""
        rms = np.sqrt(np.diag(self.cross_products) / self.n)
        return np.where(
            self.middle_half > COLLINEARITY_TOLERANCE * rms,
            np.minimum(self.middle_half, rms),
            rms,
        )


class DesignMatrix:
    """All the columns that a set of models needs, encoded once and checkpointed as one table of doubles.

    Each model uses the rows where its own event and terms are non-null. `time`, if given, is the last column.
    """

    def __init__(
        self,
        rows: DataFrame,
        models: Sequence[Model],
        levels: Levels | None = None,
        time: str | None = None,
    ):
        self._coding = TermEncoder(rows, levels)
        predictors = self._coding.columns(
            list(dict.fromkeys(term for model in models for term in model.terms))
        )
        events = {
            name: self._coding.event(name)
            for name in dict.fromkeys(model.event for model in models)
        }
        encoded = [*predictors.values(), *events.values()]
        if time:
            encoded.append(finite(F.col(time).cast("double")))
            rows = rows.filter(encoded[-1].isNotNull())
        self.table = checkpoint(
            rows.select(
                *[col.cast("double").alias(f"c{i}") for i, col in enumerate(encoded)]
            )
        )

        # Centring keeps the cross-products well conditioned, and the approximate median is robust to
        # outliers. Dummy columns stay 0/1, so that their sums are counts.
        quartile_exprs = [
            (
                "NULL"
                if coefficient.level
                else f"percentile_approx(c{i}, array(0.25, 0.5, 0.75), 100)"
            )
            for i, coefficient in enumerate(predictors)
        ]
        self.n_rows, *quartiles = self.table.selectExpr(
            "count(*)", *quartile_exprs
        ).first()
        lower, self._centre, upper = (
            np.array([values or [0.0] * 3 for values in quartiles]).reshape(-1, 3).T
        )
        self._middle_half = upper - lower
        self._coefficients = list(predictors)
        self._events = list(events)

        layouts = [self._layout(model) for model in models]
        sums = sum_over_rows(self.table, _cross_products, layouts)
        self.models = [
            self._prepare(*args) for args in zip(models, layouts, sums, strict=True)
        ]

    def _layout(self, model: Model) -> ColumnLayout:
        event_idx = len(self._coefficients) + self._events.index(model.event)
        predictors = [
            idx
            for term in dict.fromkeys(model.terms)
            for idx, coefficient in enumerate(self._coefficients)
            if coefficient.variable == term
        ]
        return ColumnLayout(
            event_idx, [event_idx, *predictors], predictors, self._centre[predictors]
        )

    def _prepare(
        self, model: Model, layout: ColumnLayout, sums: np.ndarray
    ) -> PreparedModel:
        cross_products, event_sums = sums[:-1], sums[-1]
        coefficients = [
            INTERCEPT,
            *[self._coefficients[idx] for idx in layout.predictors],
        ]
        column_totals = dict(zip(coefficients, sums[[0, -1]].T, strict=True))
        counts = {}
        baselines = set()
        for term in dict.fromkeys(model.terms):
            reference, *dummies = [
                Coefficient(term, level) for level in self._coding.levels[term] or [""]
            ]
            counts[reference] = column_totals[INTERCEPT] - sum(
                column_totals[level] for level in dummies
            )
            counts |= {level: column_totals[level] for level in dummies}
            if dummies:
                baselines.add(reference)

        independent = _independent_columns(
            cross_products, np.append(0.0, layout.centre)
        )
        predictors = [layout.predictors[idx - 1] for idx in independent[1:]]
        return PreparedModel(
            model,
            {
                coefficient: (int(n), int(n_event))
                for coefficient, (n, n_event) in counts.items()
            },
            frozenset(baselines),
            [coefficients[idx] for idx in independent[1:]],
            layout._replace(predictors=predictors, centre=self._centre[predictors]),
            cross_products[np.ix_(independent, independent)],
            event_sums[independent],
            np.append(0.0, self._middle_half[predictors]),
        )


def _cross_products(batch: np.ndarray, layout: ColumnLayout) -> np.ndarray:
    _, predictors, events = layout.extract(batch)
    return np.vstack([predictors, events]) @ predictors.T


def _independent_columns(cross_products: np.ndarray, centre: np.ndarray) -> list[int]:
    """Return the indices of the intercept and each column linearly independent of those selected before it."""
    n = cross_products[0, 0]
    independent = [0]
    if not n:
        return independent
    thresholds = np.maximum(
        COLLINEARITY_TOLERANCE * np.diag(cross_products),
        ROUNDOFF_TOLERANCE * n * centre**2,
    )
    residual = cross_products - np.outer(cross_products[0], cross_products[0]) / n
    for column in range(1, len(centre)):
        if residual[column, column] > thresholds[column]:
            independent.append(column)
            residual = (
                residual
                - np.outer(residual[column], residual[column])
                / residual[column, column]
            )
    return independent
