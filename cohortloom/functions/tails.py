"""Tail probabilities. These are applied to final test statistics, never to patient-level rows."""

import math

SMALLEST_P_VALUE = 1e-300


def clip_p_value(p_value: float) -> float:
    """Cap a p-value at 1, and return 0 if it is too small to represent accurately."""
    return 0.0 if p_value < SMALLEST_P_VALUE else min(p_value, 1.0)


def normal_two_sided_p_value(z: float) -> float:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return clip_p_value(math.erfc(abs(z) / math.sqrt(2)))


def chi_square_upper(statistic: float, df: int) -> float:
    """Return the chi-square upper-tail probability, using the finite series for integer degrees of freedom `df`."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    n_terms, is_odd = divmod(int(df), 2)
    powers = (i + is_odd / 2 for i in range(n_terms))
    series = math.fsum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return clip_p_value(series + (math.erfc(math.sqrt(half)) if is_odd else 0.0))
