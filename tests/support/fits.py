"""Compute expected coefficient tables by fitting one model at a time in memory."""

import math

import numpy as np
import pytest

from tests.support import textbook


class ExpectedFit:
    """Reference fit on complete cases: logistic regression, or Cox regression if a time column is given."""

    def __init__(self, rows, event, terms, levels, time=None):
        def has_valid_value(row, name):
            return (
                row[name] in levels[name] if name in levels else row[name] is not None
            )

        terms = list(dict.fromkeys(terms))
        rows = [
            row
            for row in rows
            if all(
                has_valid_value(row, name)
                for name in filter(None, [event, time, *terms])
            )
        ]
        self.y = np.array(
            [
                row[event] == (levels[event][1] if event in levels else 1)
                for row in rows
            ],
            dtype=float,
        )
        self.counts = {}
        columns = {("(Intercept)", ""): np.ones(len(rows))}
        for term in terms:
            for level in levels.get(term, [""]):
                level_mask = np.array(
                    [not level or row[term] == level for row in rows], dtype=bool
                )
                self.counts[term, level] = int(level_mask.sum()), int(
                    self.y[level_mask].sum()
                )
                if not level or level != levels[term][0]:
                    columns[term, level] = (
                        level_mask if level else [row[term] for row in rows]
                    )

        design_matrix = np.column_stack(list(columns.values())).astype(float)
        independent_indices = textbook.find_independent_columns(design_matrix)[
            1 if time else 0 :
        ]
        self.x = design_matrix[:, independent_indices]
        self.fitted = [list(columns)[index] for index in independent_indices]
        self.status = dict.fromkeys(self.counts, "reference") | dict.fromkeys(
            columns, "aliased"
        )
        if time:
            del self.status["(Intercept)", ""]
        if not independent_indices:
            return
        if time:
            likelihood = textbook.make_cox_likelihood(
                self.x, np.array([row[time] for row in rows]), self.y
            )
        else:
            likelihood = textbook.make_logistic_likelihood(self.x, self.y)
        self.beta, self.loglik, self.covariance = textbook.maximise_likelihood(
            likelihood, len(independent_indices)
        )
        self.status |= dict.fromkeys(
            self.fitted, "not_converged" if self.covariance is None else "ok"
        )

    def numbers(self, variable, level):
        """Return a coefficient's statistics and Wald confidence limits, or an empty dict if its status is not 'ok'."""
        if self.status[variable, level] != "ok":
            return {}
        index = self.fitted.index((variable, level))
        beta = self.beta[index]
        std_error = math.sqrt(self.covariance[index, index])
        ratios = np.exp(
            [beta, beta - 1.959964 * std_error, beta + 1.959964 * std_error]
        )
        stats = {
            "beta": beta,
            "std_error": std_error,
            "p_value": textbook.normal_p_value(beta / std_error),
        }
        return stats | dict(
            zip(("estimate", "conf_low", "conf_high"), ratios),
            deviance=-2 * self.loglik,
        )

    def check(self, row, profile=False):
        """Assert that any status and numeric columns present in a result row match the reference fit."""
        key = row["variable"], row["level"]
        expected = self.numbers(*key)
        assert row.get("status", self.status[key]) == self.status[key], row
        for name in row.keys() & {
            "beta",
            "std_error",
            "estimate",
            "conf_low",
            "conf_high",
            "p_value",
            "deviance",
        }:
            if not expected:
                assert row[name] is None, row
            elif profile and name.startswith("conf_"):
                deviance_increase = textbook.profile_deviance(
                    self.x, self.y, self.fitted.index(key), math.log(row[name])
                )
                assert deviance_increase == pytest.approx(3.841459, rel=1e-6), row
                assert (row[name] < row["estimate"]) == (name == "conf_low"), row
            else:
                assert row[name] == pytest.approx(
                    expected[name], rel=1e-6, abs=1e-9 if name == "beta" else 0
                ), row

    def check_all(self, rows, profile=False):
        """Assert that the rows match this model's coefficient table, with no missing or extra rows."""
        assert sorted((row["variable"], row["level"]) for row in rows) == sorted(
            self.status
        )
        for row in rows:
            self.check(row, profile)
