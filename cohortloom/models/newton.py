"""Newton searches on concave log-likelihoods, run in lockstep so that they share Spark passes.

A search is a generator: it yields the coefficients at which to evaluate the likelihood, receives the
`Surface` at that point, and finally returns its result.
"""

import math
from collections.abc import Callable, Generator, Hashable, Mapping
from enum import Enum
from typing import Any, NamedTuple

import numpy as np

# A search converges when a full step would change the linear predictor by less than this (root mean square).
CONVERGENCE_TOLERANCE = 1e-9
# A confidence limit search converges when the step is below this many standard errors, which leaves an
# error of about its square, or when the step is within the floating-point noise of the likelihood.
CONF_LIMIT_TOLERANCE = 1e-4
LOGLIK_TOLERANCE = 1e-14
# If the relative curvature falls below this threshold, the likelihood has plateaued
# without a finite maximum, as it does under separation.
CURVATURE_TOLERANCE = 1e-10
# Iteration limit to guarantee termination. A search that reaches it is reported as unfinished.
MAX_PASSES = 100
# The 95th percentile of the chi-square distribution with one degree of freedom.
PROFILE_DEVIANCE = 3.841459


class SearchFailure(Enum):
    """The reason a search failed. The value is the reported status."""

    NO_PEAK = "not_converged"
    OUT_OF_PASSES = "unfinished"


class Surface(NamedTuple):
    """A log-likelihood at one point, with its score (gradient) and information matrix (negative Hessian)."""

    loglik: float
    score: np.ndarray
    information: np.ndarray

    @classmethod
    def unpack(cls, packed: np.ndarray) -> "Surface":
        """Build a `Surface` from the concatenated log-likelihood, score and flattened information matrix."""
        size = math.isqrt(len(packed) - 1)
        return cls(
            packed[0], packed[1 : size + 1], packed[size + 1 :].reshape(size, size)
        )

    def penalised(self, beta: np.ndarray, penalty: np.ndarray) -> "Surface":
        """Return the surface after subtracting the ridge penalty `penalty @ beta**2 / 2`."""
        loglik = self.loglik - penalty @ beta**2 / 2
        return Surface(
            loglik, self.score - penalty * beta, self.information + np.diag(penalty)
        )


class Maximum(NamedTuple):
    """The coefficients that maximise a likelihood, and the surface at convergence."""

    beta: np.ndarray
    surface: Surface

    @property
    def covariance(self) -> np.ndarray:
        """The inverse of the information matrix."""
        return np.linalg.inv(self.surface.information)


class ConvergenceCriteria:
    """Measures step size and curvature on the linear predictor scale, independent of the terms' units.

    `moments` are the predictors' mean cross-products, `robust_scales` their outlier-resistant scales,
    and `weight` is approximately the number of events.
    """

    def __init__(self, moments: np.ndarray, robust_scales: np.ndarray, weight: float):
        self._root = np.linalg.cholesky(moments)
        self._typical_products = np.outer(robust_scales, robust_scales)
        self._weight = weight

    def length(self, step: np.ndarray) -> float:
        """Return the root mean square change in the linear predictor caused by `step`."""
        return float(np.linalg.norm(step @ self._root))

    def curvature(self, surface: Surface) -> float:
        """Return the relative curvature: the smallest eigenvalue of the normalised information matrix.

        A single outlier inflates the moments, and would make a valid maximum look flat once the outlier is
        fitted perfectly. The curvature is therefore also computed with the robust scales, and the larger is used.
        """
        whitened = np.linalg.solve(
            self._root, np.linalg.solve(self._root, surface.information).T
        )
        robust_scaled = surface.information / self._typical_products
        return (
            max(np.linalg.eigvalsh(whitened)[0], np.linalg.eigvalsh(robust_scaled)[0])
            / self._weight
        )


Search = Generator[np.ndarray, Surface, Any]


def run_searches(
    searches: Mapping[Hashable, Search],
    evaluate: Callable[[dict[Any, np.ndarray]], Mapping[Any, Surface]],
) -> dict:
    """Run all searches to completion, batching the active ones into one `evaluate` call per iteration."""
    results = {}
    surfaces = dict.fromkeys(searches)
    while surfaces:
        points = {}
        for key, surface in surfaces.items():
            try:
                points[key] = searches[key].send(surface)
            except StopIteration as stop:
                results[key] = stop.value
        surfaces = evaluate(points) if points else {}
    return results


def maximise_likelihood(
    beta: np.ndarray, criteria: ConvergenceCriteria, penalty: np.ndarray
) -> Search:
    """Run Newton-Raphson with step halving, starting from `beta`. Returns the `Maximum` or a `SearchFailure`."""
    current = None
    step = np.zeros_like(beta)
    for _ in range(MAX_PASSES):
        candidate = (yield beta + step).penalised(beta + step, penalty)
        if not _is_acceptable_step(
            candidate, -math.inf if current is None else current.loglik
        ):
            step /= 2
            continue
        beta = beta + step
        current = candidate
        if criteria.curvature(current) < CURVATURE_TOLERANCE:
            return SearchFailure.NO_PEAK
        step = np.linalg.solve(current.information, current.score)
        if criteria.length(step) < CONVERGENCE_TOLERANCE:
            return Maximum(beta + step, current)
    return SearchFailure.OUT_OF_PASSES


def search_limit(
    maximum: Maximum, direction: np.ndarray, criteria: ConvergenceCriteria
) -> Search:
    """Find the largest `direction @ beta` whose profile deviance is within `PROFILE_DEVIANCE` of the maximum's.

    Each step goes to the furthest point that the local quadratic approximation allows, updating the limit
    and the other coefficients together, following Venzon and Moolgavkar (1988). The first step gives
    the Wald limit.
    """
    target_loglik = maximum.surface.loglik - PROFILE_DEVIANCE / 2
    tolerance = max(CONF_LIMIT_TOLERANCE, LOGLIK_TOLERANCE * abs(target_loglik))
    beta = maximum.beta
    current = maximum.surface
    step_scale = 1.0
    for _ in range(MAX_PASSES):
        newton_step, profile_dir = np.linalg.solve(
            current.information, np.column_stack([current.score, direction])
        ).T
        loglik_slack = max(
            current.loglik + current.score @ newton_step / 2 - target_loglik, 0.0
        )
        multiplier = math.sqrt(2 * loglik_slack / (direction @ profile_dir))
        step = newton_step + multiplier * profile_dir
        if step @ current.information @ step < tolerance**2:
            return float(direction @ (beta + step))
        step *= step_scale
        candidate = yield beta + step
        # A step may lower the likelihood only in proportion to its progress along `direction`,
        # and must not fall far below the target.
        min_loglik = max(
            current.loglik - multiplier * direction @ step,
            target_loglik - PROFILE_DEVIANCE,
        )
        if (
            _is_acceptable_step(candidate, min_loglik)
            and criteria.curvature(candidate) > CURVATURE_TOLERANCE**1.5
        ):
            beta = beta + step
            current = candidate
            step_scale = 1.0
        else:
            step_scale /= 2
    return SearchFailure.OUT_OF_PASSES


def _is_acceptable_step(surface: Surface, min_loglik: float) -> bool:
    """Check that the surface is finite and its log-likelihood is at least `min_loglik`, up to floating-point error."""
    is_finite = np.isfinite(surface.loglik) and np.isfinite(surface.information).all()
    return bool(is_finite and surface.loglik >= min_loglik - 1e-11 * abs(min_loglik))
