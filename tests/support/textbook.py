"""In-memory reference statistics implemented from their definitions. No code is shared with the library."""

import itertools
import math
from collections import Counter
from fractions import Fraction
from functools import cache

import numpy as np


def normal_p_value(z):
    p = math.erfc(abs(z) / math.sqrt(2))
    return p if p >= 1e-300 else 0.0


def chi_square_p_value(statistic, dof):
    """Compute the p-value by numerically integrating the chi-square density, substituting x = u squared."""
    nodes, weights = np.polynomial.legendre.leggauss(400)
    half_width = (math.sqrt(dof) + 12) / 2
    u = math.sqrt(statistic) + half_width * (nodes + 1)
    log_density = (
        (dof - 1) * np.log(u)
        - u**2 / 2
        - (dof / 2 - 1) * math.log(2)
        - math.lgamma(dof / 2)
    )
    return min(1.0, float(half_width * weights @ np.exp(log_density)))


def rank_sum(sample_a, sample_b):
    """Return the W statistic, method and p-value of the Wilcoxon rank-sum test."""
    a, b = len(sample_a), len(sample_b)
    if not a or not b:
        return None, None, None
    w = float(
        np.greater.outer(sample_a, sample_b).sum()
        + np.equal.outer(sample_a, sample_b).sum() / 2
    )
    tie_counts = Counter([*sample_a, *sample_b]).values()
    if max(a, b) < 50 and max(tie_counts) == 1:
        tails = [
            sum(_count_rank_orderings(a, b, k) for k in ks)
            for ks in (range(int(w) + 1), range(int(w), a * b + 1))
        ]
        return w, "exact", min(1.0, 2 * min(tails) / math.comb(a + b, a))
    if len(tie_counts) == 1:
        return w, "normal", None
    variance = (
        a
        * b
        / 12
        * (a + b + 1 - sum(t**3 - t for t in tie_counts) / ((a + b) * (a + b - 1)))
    )
    return (
        w,
        "normal",
        normal_p_value(max(abs(w - a * b / 2) - 0.5, 0) / math.sqrt(variance)),
    )


@cache
def _count_rank_orderings(a, b, wins):
    if not 0 <= wins <= a * b:
        return 0
    return (
        _count_rank_orderings(a - 1, b, wins - b)
        + _count_rank_orderings(a, b - 1, wins)
        if a and b
        else 1
    )


def chi_square(table):
    """Return the minimum expected count, statistic, degrees of freedom and p-value for a k x 2 contingency table."""
    observed = np.array(table, dtype=float).reshape(-1, 2)
    if len(observed) < 2 or not observed.sum(axis=0).all():
        return None, None, None, None
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    statistic = float(((observed - expected) ** 2 / expected).sum())
    return (
        float(expected.min()),
        statistic,
        len(table) - 1,
        chi_square_p_value(statistic, len(table) - 1),
    )


def fisher(table):
    """Return the status and p-value of Fisher's exact test on a k x 2 contingency table, using exact arithmetic."""
    if chi_square(table)[0] is None:
        return "degenerate", None
    *other_totals, max_total = row_totals = sorted(map(sum, table))
    if math.prod(total + 1 for total in other_totals) > 10_000_000:
        return "too_large", None
    first_column_total = sum(count for count, _ in table)
    threshold = (
        math.prod(math.comb(sum(pair), pair[0]) for pair in table)
        * 10_000_001
        // 10_000_000
    )
    comb = cache(math.comb)
    extreme_weight = 0
    for counts in itertools.product(*[range(total + 1) for total in other_totals]):
        if sum(counts) <= first_column_total:
            weight = math.prod(map(comb, other_totals, counts)) * comb(
                max_total, first_column_total - sum(counts)
            )
            extreme_weight += weight if weight <= threshold else 0
    return "ok", float(
        Fraction(extreme_weight, math.comb(sum(row_totals), first_column_total))
    )


def log_rank(time, event, arm):
    """Return the statistic, degrees of freedom and p-value of the log-rank test."""
    time, event = np.array(time), np.array(event)
    arm_indicators = np.array(
        [[value == level for value in arm] for level in set(arm)], dtype=float
    )
    expected = np.zeros(len(arm_indicators))
    covariance = np.zeros((len(arm_indicators), len(arm_indicators)))
    for t in set(time[event == 1]):
        at_risk = (time >= t).sum()
        deaths = event[time == t].sum()
        proportions = arm_indicators[:, time >= t].sum(axis=1) / at_risk
        expected += deaths * proportions
        covariance += (
            deaths
            * (at_risk - deaths)
            / max(at_risk - 1, 1)
            * (np.diag(proportions) - np.outer(proportions, proportions))
        )
    arm_indices = np.flatnonzero(expected > 0)[:-1]
    if (
        not len(arm_indices)
        or abs(np.linalg.det(covariance[np.ix_(arm_indices, arm_indices)])) < 1e-12
    ):
        return None, None, None
    residuals = (arm_indicators @ event - expected)[arm_indices]
    statistic = float(
        residuals
        @ np.linalg.inv(covariance[np.ix_(arm_indices, arm_indices)])
        @ residuals
    )
    return statistic, len(arm_indices), chi_square_p_value(statistic, len(arm_indices))


def concordance(time, event, score, fold=0):
    """Compute the concordance index over all comparable pairs in the same fold."""
    fold = np.broadcast_to(fold, len(time))
    comparable = (
        np.less.outer(time, time)
        & np.equal.outer(fold, fold)
        & (np.array(event) == 1)[:, None]
    )
    return float(
        (np.greater.outer(score, score) + np.equal.outer(score, score) / 2)[
            comparable
        ].mean()
    )


def find_independent_columns(x):
    """Return the indices of the linearly independent columns of `x`, selected from left to right."""
    indices = []
    normalised = x / np.maximum(np.linalg.norm(x, axis=0), 1e-300)
    for column in range(x.shape[1]):
        if len(x) and np.linalg.matrix_rank(
            normalised[:, [*indices, column]], tol=1e-8
        ) > len(indices):
            indices.append(column)
    return indices


def make_logistic_likelihood(x, y, offset=0.0):
    def evaluate(beta):
        eta = x @ beta + offset
        p = np.exp(-np.logaddexp(0, -eta))
        q = np.exp(-np.logaddexp(0, eta))
        return (
            -np.logaddexp(0, (1 - 2 * y) * eta).sum(),
            x.T @ np.where(y == 1, q, -p),
            (x.T * p * q) @ x,
        )

    return evaluate


def make_cox_likelihood(x, time, event):
    """Build the Cox partial log-likelihood function, with one term per death and Efron's method for ties."""
    x = x - x.mean(axis=0)
    death_indices = np.flatnonzero(event == 1)
    risk_set_weights = np.zeros((len(death_indices), len(x)))
    for row, death_index in enumerate(death_indices):
        tied = (time == time[death_index]) & (event == 1)
        risk_set_weights[row] = (time >= time[death_index]) - tied * tied[
            :death_index
        ].sum() / tied.sum()

    def evaluate(beta):
        log_hazards = np.where(risk_set_weights > 0, x @ beta, -np.inf)
        max_log_hazard = log_hazards.max(axis=1)
        weights = risk_set_weights * np.exp(log_hazards - max_log_hazard[:, None])
        probs = weights / weights.sum(axis=1, keepdims=True)
        means = probs @ x
        loglik = (
            x[death_indices] @ beta - max_log_hazard - np.log(weights.sum(axis=1))
        ).sum()
        return (
            loglik,
            (x[death_indices] - means).sum(axis=0),
            (x.T * probs.sum(axis=0)) @ x - means.T @ means,
        )

    return evaluate


def maximise_likelihood(likelihood, n_params):
    """Fit by Newton-Raphson and return the coefficients, log-likelihood and covariance.

    The covariance is None if there is no finite, unique maximum.
    """
    beta = np.zeros(n_params)
    loglik, score, information = likelihood(beta)
    with np.errstate(all="ignore"):
        for _ in range(80):
            step = np.linalg.lstsq(information, score)[0]
            if np.abs(step).max(initial=0) < 1e-10:
                is_positive_definite = (
                    not n_params or np.linalg.eigvalsh(information)[0] > 1e-8
                )
                return (
                    beta,
                    loglik,
                    np.linalg.inv(information) if is_positive_definite else None,
                )
            while not 0 >= likelihood(beta + step)[0] - 1e-9 >= loglik - 2e-9:
                step /= 2
            beta = beta + step
            loglik, score, information = likelihood(beta)
    return beta, loglik, None


def profile_deviance(x, y, column, value):
    """Return the increase in deviance when one coefficient is fixed at `value` and the others are refitted."""
    full_fit = maximise_likelihood(make_logistic_likelihood(x, y), x.shape[1])
    reduced_x = np.delete(x, column, axis=1)
    offset = x @ full_fit[0] + x @ full_fit[2][column] / full_fit[2][column, column] * (
        value - full_fit[0][column]
    )
    return 2 * (
        full_fit[1]
        - maximise_likelihood(
            make_logistic_likelihood(reduced_x, y, offset), reduced_x.shape[1]
        )[1]
    )
