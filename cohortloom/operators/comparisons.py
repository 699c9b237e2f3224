"""Two-sample hypothesis tests, computed for many variables at once.

Spark aggregates the rows into summary statistics per variable. Python only converts those into p-values.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    pandas_udf,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cohortloom.functions.columns import ColumnLike
from cohortloom.functions.tails import (
    chi_square_upper,
    clip_p_value,
    normal_two_sided_p_value,
)
from cohortloom.operators.joins import join_on
from cohortloom.operators.ordered import SEGMENT, OrderedGroups

# The rank-sum test is exact when both groups are smaller than this and there are no ties.
EXACT_RANK_SUM_THRESHOLD = 50
# The chi-square test is unreliable when an expected cell count is below this.
MIN_EXPECTED_COUNT = 5
# Maximum number of tables Fisher's test enumerates; above this it reports 'too_large' instead.
MAX_FISHER_TABLES = 10_000_000
# Relative tolerance for treating a table's probability as equal to that of the observed table.
FISHER_TOLERANCE = 1e-7


def apply_statistic_udf(
    func: Callable[..., float | None], *statistics: ColumnLike
) -> Column:
    """Apply a numeric Python function to aggregated rows via a pandas UDF; return null if any argument is null."""

    def apply_batch(batch: pd.DataFrame) -> pd.Series:
        complete_rows = batch.dropna()
        results = [func(*row) for row in complete_rows.itertuples(index=False)]
        return pd.Series(results, complete_rows.index, dtype="float64").reindex(
            batch.index
        )

    return pandas_udf(apply_batch, "double")(struct(*statistics))


def rank_sum(
    df: DataFrame, keys: Sequence[str], in_first_group: Column, value_col: str = "value"
) -> DataFrame:
    """Run the two-sided Wilcoxon rank-sum test per key.

    Returns n_first, n_second, w, method and p_value. `w` is the number of pairs in which the first group
    has the larger value, with ties counted as 0.5. It is computed from a cumulative count over the
    distinct values, which avoids ranking individual rows.
    """
    n_first = col("n_first").cast("double")
    n_second = col("n_second").cast("double")
    n = n_first + n_second
    counts_df = cross_tabulate(df, keys, in_first_group, value_col)
    groups = OrderedGroups(counts_df, keys, [value_col])
    value_stats = {
        "w": n_first * n_second / 2,
        "tie_term": n * n * n - n,
        "n_values": lit(1),
    }
    if groups.has_long_groups:
        segments_df = _merge_rank_sums(
            groups.with_segments(counts_df), [*keys, SEGMENT], value_col, **value_stats
        )
        stats_df = _merge_rank_sums(segments_df, keys, SEGMENT, *map(col, value_stats))
    else:
        stats_df = _merge_rank_sums(counts_df, keys, value_col, **value_stats)
    is_exact = (greatest(n_first, n_second) < EXACT_RANK_SUM_THRESHOLD) & (
        col("tie_term") == 0
    )
    has_both_groups = least(n_first, n_second) > 0
    w = when(has_both_groups, col("w"))
    p_value = apply_statistic_udf(
        _rank_sum_p,
        when(col("n_values") > 1, w),
        n_first,
        n_second,
        "tie_term",
        is_exact,
    )
    method = when(has_both_groups, when(is_exact, "exact").otherwise("normal"))
    return stats_df.select(
        *keys,
        "n_first",
        "n_second",
        w.alias("w"),
        method.alias("method"),
        p_value.alias("p_value"),
    )


def cross_tabulate(
    df: DataFrame, keys: Sequence[str], in_first_group: Column, level_col: str = "level"
) -> DataFrame:
    """Count the rows in each group per key and non-null level, as `n_first` and `n_second`."""
    return (
        df.where(isnotnull(level_col) & in_first_group.isNotNull())
        .groupBy(*keys, level_col)
        .agg(
            count_if(in_first_group).alias("n_first"),
            count_if(~in_first_group).alias("n_second"),
        )
    )


def chi_square(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run Pearson's chi-square test, without continuity correction, on the output of `cross_tabulate`.

    Returns n, n_levels, min_expected, statistic, df and p_value. The last four are null if there is
    only one level or either group is empty.
    """
    first_total = col("all_first")
    second_total = col("all_second")
    level_total = col("n_first") + col("n_second")
    deviation = col("n_first") * second_total - col("n_second") * first_total
    is_testable = col("is_testable")
    return (
        join_on(counts_df, _margins(counts_df, keys), keys, null_safe=True)
        .groupBy(*keys, "n", "n_levels", is_testable)
        .agg(
            when(
                is_testable,
                F.min(level_total * least(first_total, second_total) / col("n")),
            ).alias("min_expected"),
            when(
                is_testable,
                F.sum(
                    try_divide(deviation**2, level_total * first_total * second_total)
                ),
            ).alias("statistic"),
            when(is_testable, col("n_levels") - 1).alias("df"),
        )
        .withColumn("p_value", apply_statistic_udf(chi_square_upper, "statistic", "df"))
        .drop("is_testable")
    )


def fisher_exact(
    counts_df: DataFrame, keys: Sequence[str], max_tables: int = MAX_FISHER_TABLES
) -> DataFrame:
    """Run the two-sided exact test of Freeman and Halton (1951) on the output of `cross_tabulate`.

    Returns n, n_levels, status ('ok', 'degenerate' or 'too_large') and p_value. Each level at least
    doubles the number of tables, so the size check also keeps the `collect_list` result small.
    """
    is_too_large = col("log_tables") > math.log(max_tables + 0.5)
    status = (
        when(~col("is_testable"), "degenerate")
        .when(is_too_large, "too_large")
        .otherwise("ok")
    )
    level_counts = when(col("status") == "ok", struct("n_first", "n_second"))
    return (
        join_on(
            counts_df,
            _margins(counts_df, keys).withColumn("status", status),
            keys,
            null_safe=True,
        )
        .groupBy(*keys, "n", "n_levels", "status")
        .agg(sort_array(collect_list(level_counts)).alias("counts"))
        .withColumn(
            "p_value",
            apply_statistic_udf(_fisher_p, "counts.n_first", "counts.n_second"),
        )
        .drop("counts")
    )


def auto_contingency_test(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select and run a contingency table test per key, returning method and p_value.

    Uses 'fisher' if an expected cell count is below `MIN_EXPECTED_COUNT` and the exact test is feasible,
    otherwise 'chi_square'.
    """
    chi_square_df = chi_square(counts_df, keys)
    sparse_keys_df = chi_square_df.where(
        col("min_expected") < MIN_EXPECTED_COUNT
    ).select(*keys)
    fisher_df = fisher_exact(
        join_on(counts_df, sparse_keys_df, keys, "left_semi", null_safe=True), keys
    ).select(*keys, "p_value")
    return join_on(
        chi_square_df, fisher_df, keys, "left", null_safe=True, suffix="_exact"
    ).select(
        *keys,
        when(isnull("p_value_exact"), "chi_square").otherwise("fisher").alias("method"),
        coalesce("p_value_exact", "p_value").alias("p_value"),
    )


def _merge_rank_sums(
    partials_df: DataFrame,
    keys: Sequence[str],
    order: str,
    w: Column,
    tie_term: Column,
    n_values: Column,
) -> DataFrame:
    """Merge partial rank-sum aggregates per key. Their value ranges must ascend with `order`.

    In addition to the pairs within each partial aggregate, `w` counts every pair of a first-group row
    and a second-group row from a preceding range, since the first-group value is always the larger one.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials_df.withColumn("_beaten", F.sum("n_second").over(preceding_window))
        .groupBy(*keys)
        .agg(
            F.sum(w + col("n_first").cast("double") * zeroifnull("_beaten")).alias("w"),
            F.sum(tie_term).alias("tie_term"),
            F.sum(n_values).alias("n_values"),
            F.sum("n_first").alias("n_first"),
            F.sum("n_second").alias("n_second"),
        )
    )


def _margins(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    level_total = col("n_first") + col("n_second")
    first_total = F.sum("n_first").cast("double")
    second_total = F.sum("n_second").cast("double")
    return counts_df.groupBy(*keys).agg(
        F.sum(level_total).alias("n"),
        count("*").alias("n_levels"),
        first_total.alias("all_first"),
        second_total.alias("all_second"),
        ((count("*") > 1) & (least(first_total, second_total) > 0)).alias(
            "is_testable"
        ),
        (F.sum(log1p(level_total)) - F.max(log1p(level_total))).alias("log_tables"),
    )


def _rank_sum_p(
    w: float, first: float, second: float, tie_term: float, is_exact: bool
) -> float:
    n_pairs, n_total = first * second, first + second
    if not is_exact:
        variance = n_pairs / 12 * (n_total + 1 - tie_term / (n_total * (n_total - 1)))
        return normal_two_sided_p_value(
            max(abs(w - n_pairs / 2) - 0.5, 0) / math.sqrt(variance)
        )
    # subset_counts[size, rank_sum] counts the subsets of the ranks processed so far.
    # The distribution is symmetric, so only the lower tail is needed.
    max_rank_sum = int(min(w, n_pairs - w) + first * (first + 1) / 2)
    subset_counts = np.zeros((int(first) + 1, max_rank_sum + 1))
    subset_counts[0, 0] = 1
    for rank in range(1, min(int(n_total), max_rank_sum) + 1):
        subset_counts[1:, rank:] += subset_counts[:-1, :-rank].copy()
    return clip_p_value(
        2 * subset_counts[-1].sum() / math.comb(int(n_total), int(first))
    )


def _fisher_p(first: np.ndarray, second: np.ndarray) -> float | None:
    if not len(first):
        return None
    order = np.argsort(first + second, kind="stable")
    observed = first[order]
    *free_totals, last_total = (first + second)[order]
    # Enumerate first-group counts for all levels except the largest, whose count is fixed by the group total.
    log_weights = np.zeros(1)
    partial_sums = np.zeros(1, dtype=np.int64)
    for total in free_totals:
        log_weights = np.add.outer(log_weights, _log_binomials(total, 0, total)).ravel()
        partial_sums = np.add.outer(partial_sums, np.arange(total + 1)).ravel()
    last_counts = first.sum() - partial_sums
    low = max(last_counts.min(), 0)
    high = min(last_counts.max(), last_total)
    last_log_weights = np.pad(
        _log_binomials(last_total, low, high), 1, constant_values=-np.inf
    )
    log_weights += last_log_weights.take(last_counts - low + 1, mode="clip")

    observed_log_weight = log_weights[
        np.ravel_multi_index(observed[:-1], np.add(free_totals, 1))
    ]
    weights = np.exp(log_weights - log_weights.max())
    return clip_p_value(
        weights[log_weights <= observed_log_weight + math.log1p(FISHER_TOLERANCE)].sum()
        / weights.sum()
    )


def _log_binomials(n: int, low: int, high: int) -> np.ndarray:
    """Return log C(n, k) for k from `low` to `high` inclusive, shifted so that the maximum is 0."""
    k = np.arange(low + 1, high + 1)
    log_coeffs = np.concatenate(
        [[0], np.cumsum(np.log((n - k + 1) / k), dtype=np.longdouble)]
    )
    return (log_coeffs - log_coeffs.max()).astype(float)
