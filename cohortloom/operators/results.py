"""Reshape tidy result tables for publication."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def pivot_results(
    results: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    prefixes: Mapping[str, str],
    suffixes: Mapping[str, str],
) -> DataFrame:
    """Pivot results to wide format, with one row per key and a set of columns per model or group.

    Output columns are named prefix + suffix: `prefixes` is keyed by `pivot_col` value, `suffixes` by input column.
    A model's columns are null for keys it has no row for.
    """
    agg_exprs = []
    for value, prefix in prefixes.items():
        in_group = col(pivot_col) == value
        agg_exprs += [
            F.max(when(in_group, col(name))).alias(prefix + suffix)
            for name, suffix in suffixes.items()
        ]
    return results.filter(col(pivot_col).isin(*prefixes)).groupBy(*keys).agg(*agg_exprs)
