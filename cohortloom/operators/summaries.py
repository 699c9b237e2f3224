"""Descriptive statistics over long-format tables: one row per observation, with key columns and a value."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, FractionalType, IntegralType, StringType

from cohortloom.functions.columns import quote_identifier
from cohortloom.functions.levels import recode
from cohortloom.functions.numbers import finite, percent
from cohortloom.operators.joins import broadcast_if_small, join_on
from cohortloom.operators.quantiles import QUARTILES, quantiles
from cohortloom.operators.reshape import literal_table, union_tables
from cohortloom.scratch import checkpoint

# A numeric variable with fewer distinct values than this is treated as categorical.
CONTINUOUS_MIN_VALUES = 10
WHISKER_IQR_MULTIPLIER = 1.5
# Prevents floating-point error from flagging a value on a Tukey fence as an outlier.
FENCE_TOLERANCE = 1e-9
BINS_PER_BLOCK = 10_000


def describe_continuous(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "value",
    copies: str | None = None,
) -> DataFrame:
    """Compute exact n, n_missing, minimum, p25, median, p75, maximum and sample sd for each group.

    If `df` is a frequency table, `copies` names its frequency weight column.
    """
    sd = stddev_samp(value_col)
    weight = col(copies) if copies else lit(1)
    n = F.sum(when(isnotnull(value_col), weight).otherwise(0))
    quartiles = quantiles(df, keys, value_col, copies=copies)
    if copies:
        means = df.groupBy(*keys).agg(
            try_divide(F.sum(weight * col(value_col)), n).alias("mean")
        )
        df = join_on(df, means, keys, null_safe=True)
        sd = sqrt(
            try_divide(F.sum(weight * (col(value_col) - col("mean")) ** 2), n - 1)
        )
    stats = df.groupBy(*keys).agg(
        n.alias("n"),
        (F.sum(weight) - n).alias("n_missing"),
        F.min(value_col).alias("minimum"),
        F.max(value_col).alias("maximum"),
        sd.alias("sd"),
    )
    summary = join_on(stats, quartiles, keys, "left", null_safe=True)
    return summary.select(
        *keys, "n", "n_missing", "minimum", *QUARTILES, "maximum", "sd"
    )


def describe_categorical(
    counts: DataFrame, keys: Sequence[str], level_col: str = "level"
) -> DataFrame:
    """Aggregate counts into one row per group and level with n, n_missing, n_group and percent.

    `counts` has the keys, the level (null for missing values) and `n`. Counts are summed per group and level, so
    add a row with `n` = 0 to include an unobserved level. Percentages are of the group's non-missing values.
    """
    level_counts = counts.groupBy(*keys, level_col).agg(F.sum("n").alias("n"))
    totals = level_counts.groupBy(*keys).agg(
        F.sum(when(isnull(level_col), col("n")).otherwise(0)).alias("n_missing"),
        F.sum("n").alias("n_group"),
    )
    summary = join_on(
        level_counts.filter(isnotnull(level_col)), totals, keys, null_safe=True
    )
    return summary.withColumn(
        "percent", percent("n", col("n_group") - col("n_missing"))
    )


def frequency_table(
    df: DataFrame, grid: DataFrame, keys: Sequence[str], count_col: str = "n"
) -> DataFrame:
    """Count rows for each key combination in `grid`, with 0 for no matches. Rows outside `grid` are ignored."""
    counts = df.groupBy(*keys).agg(count("*").alias(count_col))
    return grid.join(counts, list(keys), "left").withColumn(
        count_col, zeroifnull(count_col)
    )


def classify_variables(
    df: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Classify each column as 'dichotomous', 'categorical' or 'continuous'.

    Returns variable, n_distinct, n_missing and summary_type for the string, numeric and boolean
    columns. Booleans, 0/1 and yes/no are dichotomous; other strings and low-cardinality numeric
    columns are categorical. Non-finite numbers count as missing.
    """
    kind_by_type = {
        StringType: "text",
        BooleanType: "flag",
        IntegralType: "whole",
        FractionalType: "fraction",
    }
    column_kinds = {
        field.name: kind
        for field in df.schema
        for cls, kind in kind_by_type.items()
        if isinstance(field.dataType, cls)
    }
    # Unpivot each kind into its own typed column to avoid rounding values or casting them to strings.
    value_types = {
        "text": "string",
        "flag": "boolean",
        "whole": "bigint",
        "fraction": "double",
    }
    long_dfs = [
        literal_table(
            df.sparkSession,
            [],
            ", ".join(f"{kind} {dtype}" for kind, dtype in value_types.items()),
        )
    ]
    for kind in dict.fromkeys(column_kinds.values()):
        names = [
            quote_identifier(name)
            for name in column_kinds
            if column_kinds[name] == kind
        ]
        long_dfs.append(df.unpivot([], names, "variable", kind))

    numeric_value = expr("coalesce(fraction, double(whole), double(flag))")
    is_missing = isnull("text") & numeric_value.isNull()
    profile = (
        union_tables(long_dfs)
        .withColumn("fraction", finite("fraction"))
        .groupBy("variable", *value_types)
        .count()
        .groupBy("variable")
        .agg(
            count_if(~is_missing).alias("n_distinct"),
            F.sum(when(is_missing, col("count"))).alias("n_missing"),
            bool_or(coalesce(numeric_value == 0, lower("text") == "no")).alias(
                "has_no"
            ),
            bool_or(coalesce(numeric_value == 1, lower("text") == "yes")).alias(
                "has_yes"
            ),
        )
    )
    summary_type = (
        when(
            expr("kind = 'flag' OR (n_distinct = 2 AND has_no AND has_yes)"),
            "dichotomous",
        )
        .when(
            (col("kind") == "text") | (col("n_distinct") < CONTINUOUS_MIN_VALUES),
            "categorical",
        )
        .otherwise("continuous")
    )
    if overrides:
        summary_type = coalesce(recode("variable", overrides), summary_type)
    return (
        literal_table(
            df.sparkSession, column_kinds.items(), "variable string, kind string"
        )
        .join(profile, "variable", "left")
        .fillna(0, ["n_distinct", "n_missing"])
        .select(
            "variable", "n_distinct", "n_missing", summary_type.alias("summary_type")
        )
    )


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "value",
    width_col: str = "width",
    close_last: bool = True,
) -> DataFrame:
    """Count values per group in bins [bin_start, bin_end) aligned to multiples of the bin width.

    `width_col` must be constant within a group. Empty bins between non-empty ones are included.
    With `close_last`, a maximum on a bin edge is counted in the preceding bin instead of starting a new one.
    """
    group_cols = [*keys, width_col]
    value_col = col(value_col)
    bin_stats = checkpoint(
        df.filter(value_col.isNotNull())
        .groupBy(*group_cols, floor(value_col / col(width_col)).alias("bin"))
        .agg(count("*").alias("n"), F.max(value_col).alias("largest"))
    )
    max_on_edge = (F.max("largest") == F.max("bin") * col(width_col)) & (
        F.min("bin") < F.max("bin")
    )
    bounds = bin_stats.groupBy(*group_cols).agg(
        F.min("bin").alias("first"),
        (F.max("bin") - (max_on_edge & close_last).cast("int")).alias("last"),
    )
    counts = join_on(bin_stats, bounds, group_cols, null_safe=True).select(
        *group_cols, least("bin", "last").alias("bin"), "n"
    )
    # Generate the bin range in blocks to limit array size, even with extreme outliers.
    blocks = bounds.withColumn(
        "block", explode(sequence("first", "last", lit(BINS_PER_BLOCK).cast("bigint")))
    )
    bins = sequence("block", least("last", col("block") + (BINS_PER_BLOCK - 1)))
    zero_counts = blocks.select(
        *group_cols, explode(bins).alias("bin"), lit(0).alias("n")
    )
    bin_start = col("bin") * col(width_col)
    return (
        counts.unionByName(zero_counts)
        .groupBy(
            *keys,
            bin_start.alias("bin_start"),
            (bin_start + col(width_col)).alias("bin_end"),
        )
        .agg(F.sum("n").alias("n"))
    )


class BoxPlot(NamedTuple):
    """Box plot data: one row of statistics per box, and the outlier rows."""

    boxes: DataFrame
    outliers: DataFrame


def box_plot(df: DataFrame, keys: Sequence[str], value_col: str = "value") -> BoxPlot:
    """Compute interpolated quartiles, whiskers at the most extreme values within 1.5 IQR of the box, and outliers."""
    quartiles = checkpoint(
        quantiles(
            df, keys, value_col, {"q1": 0.25, "median": 0.5, "q3": 0.75}, "interpolated"
        )
    )
    value_col = col(value_col)
    q1 = col("q1")
    q3 = col("q3")
    threshold = WHISKER_IQR_MULTIPLIER * (q3 - q1) + FENCE_TOLERANCE
    is_outlier = (q1 - value_col > threshold) | (value_col - q3 > threshold)
    joined = join_on(
        df.filter(value_col.isNotNull()),
        broadcast_if_small(quartiles),
        keys,
        null_safe=True,
    )
    boxes = joined.groupBy(*keys, "q1", "median", "q3").agg(
        count("*").alias("n"),
        F.min(when(~is_outlier, value_col)).alias("whisker_low"),
        F.max(when(~is_outlier, value_col)).alias("whisker_high"),
        count_if(is_outlier).alias("n_outliers"),
    )
    return BoxPlot(
        boxes.select(
            *keys,
            "n",
            "whisker_low",
            "q1",
            "median",
            "q3",
            "whisker_high",
            "n_outliers",
        ),
        joined.filter(is_outlier).select(*df.columns),
    )
