"""Exact quantiles, equal-frequency binning and scaling by the standard deviation."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    log,
    rint,
    signum,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from cohortloom.functions.columns import nulls_last, sort_key
from cohortloom.operators.joins import broadcast_if_small, join_on
from cohortloom.operators.ordered import GROUP_SIZE, OrderedGroups
from cohortloom.operators.skew import is_small
from cohortloom.scratch import checkpoint

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
TERTILE_LEVELS = ("Low", "Medium", "High")
# Accuracy for `percentile_approx`, where an estimate is enough. Relative rank error is at most 1 / accuracy.
SKETCH_ACCURACY = 2_000
# Approximate relative width of a histogram bucket (band). Affects performance only, never the result.
BAND_WIDTH = 1 / 256
# Lower bound on the natural logarithm of any positive double.
_MIN_LOG = -750
_FREQUENCY_COLUMN = "_copies"

QuantileMethod = Literal["averaged", "interpolated"]


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float] = QUARTILES,
    method: QuantileMethod = "averaged",
    copies: str | None = None,
) -> DataFrame:
    """Return exact quantiles for each group with a non-null value, with one column per entry of `probabilities`.

    'averaged' is type 2 of Hyndman and Fan (1996), common in summary tables: the lower quartile of 1, 2, 3, 4
    is 1.5. 'interpolated' is type 7, common in box plots, and gives 1.75. Unlike Spark's exact percentile,
    neither holds a group's values in memory. `copies` optionally names a column of frequency weights.
    """
    df = df.filter(isnotnull(value))
    ranks = {}
    quantile_cols = []
    for name, probability in probabilities.items():
        position = _quantile_position(probability, method)
        ranks |= {f"{name}_below": floor(position), f"{name}_above": ceil(position)}
        lower = col(f"{name}_below.k0")
        upper = col(f"{name}_above.k0")
        weight = position % 1
        interpolated = lower * (1 - weight) + upper * weight
        quantile_cols.append(
            when(lower == upper, lower).otherwise(interpolated).alias(name)
        )
    return _select_at_ranks(df, keys, value, [], ranks, copies).select(
        *keys, *quantile_cols
    )


def _quantile_position(probability: float, method: QuantileMethod) -> Column:
    """Return the quantile's 1-based position in a sorted group. A fractional position lies between two values."""
    group_size = col(GROUP_SIZE)
    if method == "interpolated" or probability in (0, 1):
        return 1 + (group_size - 1) * float(probability)
    return (ceil(group_size * probability) + floor(group_size * probability) + 1) / 2


def _select_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tie_breakers: Sequence[str],
    ranks: Mapping[str, Column],
    copies: str | None = None,
) -> DataFrame:
    """Run `OrderedGroups.at_ranks`, ordering by the non-null `value` and then by `tie_breakers`.

    Large numeric inputs are first compressed to a frequency table.
    """
    is_numeric = isinstance(df.select(value).schema[0].dataType, NumericType)
    if is_numeric and not is_small(df.select(*keys, value, *tie_breakers)):
        df = _compress_to_frequencies(
            df, keys, value, tie_breakers, ranks.values(), copies
        )
        copies = _FREQUENCY_COLUMN
    return OrderedGroups(df, keys, [value, *nulls_last(*tie_breakers)]).at_ranks(
        df, ranks, copies
    )


def _compress_to_frequencies(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tie_breakers: Sequence[str],
    ranks: Iterable[Column],
    copies: str | None,
) -> DataFrame:
    """Compress `df` to a frequency table that preserves the group sizes and the rows at `ranks`.

    The first pass builds a histogram to find the few buckets that contain a requested rank. The second
    pass fetches their rows. Every other bucket is collapsed into one row weighted by its row count.
    """
    n_rows = (F.sum(copies) if copies else count("*")).alias(_FREQUENCY_COLUMN)
    bucketed_df = df.withColumn("_band", _band(value))
    window = Window.partitionBy(*keys)
    totals = {
        "_through": F.sum(_FREQUENCY_COLUMN).over(window.orderBy("_band")),
        GROUP_SIZE: F.sum(_FREQUENCY_COLUMN).over(window),
    }
    cumulative_count = col("_through")
    contains_rank = reduce(
        operator.or_,
        [
            (cumulative_count - col(_FREQUENCY_COLUMN) < rank)
            & (rank <= cumulative_count)
            for rank in ranks
        ],
    )
    histogram = checkpoint(
        bucketed_df.groupBy(*keys, "_band")
        .agg(F.min(value).alias(value), n_rows)
        .withColumns(totals)
        .withColumn("_is_wanted", contains_rank.eqNullSafe(True))
    )
    target_buckets = broadcast_if_small(
        histogram.filter("_is_wanted").select(*keys, "_band")
    )
    candidates_df = join_on(
        bucketed_df, target_buckets, [*keys, "_band"], "left_semi", null_safe=True
    )
    collapsed_df = histogram.filter("NOT _is_wanted").select(
        *keys, value, _FREQUENCY_COLUMN
    )
    return checkpoint(
        candidates_df.groupBy(*keys, value, *tie_breakers)
        .agg(n_rows)
        .unionByName(collapsed_df, allowMissingColumns=True)
    )


def _band(value: str) -> Column:
    """Return a bucket ID that is non-decreasing in `value`. The log scale makes it robust to units and outliers."""
    number = col(value).cast("double")
    return zeroifnull(
        signum(number) * rint((log(F.abs(number)) - _MIN_LOG) / BAND_WIDTH)
    )


def with_ntiles(
    df: DataFrame,
    features: Sequence[str],
    tie_breakers: Sequence[str],
    levels: Sequence[str] = TERTILE_LEVELS,
    name_template: str = "{}_tertcat",
) -> DataFrame:
    """Bin each feature into n-tiles whose sizes differ by at most one, with larger bins first.

    Equal values are ordered by the `tie_breakers` columns (nulls last), which together must be unique.
    Null feature values stay null and are not counted. Only each bin's upper bound is collected;
    all rows are then compared with those bounds, so the full DataFrame is never sorted or shuffled.
    """
    if not features:
        return df
    long_df = df.unpivot(
        list(tie_breakers), list(features), "_feature", "_value"
    ).filter("_value IS NOT NULL")
    base_size = expr(f"{GROUP_SIZE} DIV {len(levels)}")
    remainder = col(GROUP_SIZE) % len(levels)
    end_ranks = {
        f"end_{n}": base_size * n + least(remainder, lit(n))
        for n in range(1, len(levels))
    }
    bounds_df = _select_at_ranks(
        long_df, ["_feature"], "_value", tie_breakers, end_ranks
    )

    df = df.withColumn("_tie", sort_key(nulls_last(*tie_breakers)))
    tie_key = col("_tie")
    tie_key_type = df.schema["_tie"].dataType.simpleString()
    ntile_cols = dict.fromkeys(
        map(name_template.format, features), lit(None).cast("string")
    )
    for bounds in bounds_df.collect():
        value = col(bounds["_feature"])
        ntile = when(value.isNull(), None)
        for rank_name, level in zip(end_ranks, levels, strict=False):
            upper_value, *upper_tie_key = bounds[rank_name]
            is_tie_in_bin = (value == upper_value) & (
                tie_key <= struct(*map(lit, upper_tie_key)).cast(tie_key_type)
            )
            ntile = ntile.when((value < upper_value) | is_tie_in_bin, level)
        ntile_cols[name_template.format(bounds["_feature"])] = ntile.otherwise(
            levels[-1]
        )
    return df.withColumns(ntile_cols).drop("_tie")


def scale_by_sd(
    df: DataFrame, features: Sequence[str], name_template: str = "{}_sdhr"
) -> DataFrame:
    """Divide each feature by its sample standard deviation, without centring it.

    The result is null for features with fewer than two distinct values, which cannot be scaled.
    """
    if not features:
        return df
    stddevs = df.agg(
        *[when(F.min(name) < F.max(name), stddev_samp(name)) for name in features]
    ).first()
    return df.withColumns(
        {
            name_template.format(name): try_divide(name, lit(stddev).cast("double"))
            for name, stddev in zip(features, stddevs, strict=True)
        }
    )
