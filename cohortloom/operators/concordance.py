"""Harrell's concordance index (C-index) for a risk score, computed exactly without materialising pairs."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, pandas_udf, try_divide

from cohortloom.operators.ordered import OrderedGroups
from cohortloom.operators.reshape import union_tables
from cohortloom.operators.skew import get_segment_rows
from cohortloom.scratch import checkpoint


def concordance(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_col: str,
    score_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the number of `comparable` pairs and the concordant fraction, `concordance`, for each key.

    A pair is comparable if one subject died strictly before the other's time and both match on the
    `within` columns. It is concordant if that subject has the higher score; tied scores count as half.
    """
    group_cols = [*keys, *within]
    points_df = checkpoint(
        df.dropna(subset=[time_col, event_col, score_col])
        .groupBy(*group_cols, col(time_col).alias("x"), col(score_col).alias("y"))
        .agg(
            count("*").cast("double").alias("n"),
            count_if(col(event_col) == 1).cast("double").alias("deaths"),
        )
    )
    counts_df = union_tables(
        [
            _count_pairs_larger_x(points_df, group_cols).withColumnRenamed(
                "pairs", "comparable"
            ),
            _count_pairs_larger_x(points_df, [*group_cols, "y"]).withColumn(
                "pairs", col("pairs") / 2
            ),
            _count_pairs_larger_x_smaller_y(
                points_df, group_cols, get_segment_rows(df.sparkSession)
            ),
        ]
    )
    return counts_df.groupBy(*keys).agg(
        F.sum("comparable").alias("comparable"),
        try_divide(F.sum("pairs"), F.sum("comparable")).alias("concordance"),
    )


def _count_pairs_larger_x(points_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return partial counts of (death, row) pairs where the row has a larger x."""
    by_x_df = points_df.groupBy(*group_cols, "x").agg(
        F.sum("n").alias("n"), F.sum("deaths").alias("deaths")
    )
    running_totals_df = OrderedGroups(by_x_df, group_cols, ["x"]).running_totals(
        by_x_df, ["n"]
    )
    return running_totals_df.select(
        *group_cols, expr("deaths * (n_total - n_so_far) AS pairs")
    )


def _count_pairs_larger_x_smaller_y(
    points_df: DataFrame, group_cols: list[str], band_size: int
) -> DataFrame:
    """Return partial counts of (death, row) pairs where the row has a larger x and a smaller y.

    Points are range-partitioned into x bands and y bands of bounded size. Pairs that share a band are
    counted within it. The remaining pairs depend only on their grid cells, so they are counted
    recursively on the much smaller table of per-cell totals.
    """
    by_x = OrderedGroups(points_df, group_cols, ["x", "y"], band_size)
    count_pairs_udf = pandas_udf(_count_pairs_in_band, "double")
    if not by_x.has_long_groups:
        return points_df.groupBy(*group_cols).agg(
            count_pairs_udf("x", "y", "deaths", "n").alias("pairs")
        )

    by_y = OrderedGroups(points_df, group_cols, ["y", "x"], band_size)
    banded_df = by_y.with_segments(
        by_x.with_segments(points_df, "x_band"), "y_band"
    ).fillna(0, ["x_band", "y_band"])
    cells_df = banded_df.groupBy(*group_cols, "x_band", "y_band").agg(
        F.sum("n"), F.sum("deaths")
    )
    cells_df = checkpoint(cells_df.toDF(*group_cols, "x", "y", "n", "deaths"))
    partial_dfs = [
        banded_df.groupBy(*group_cols, "x_band").agg(
            count_pairs_udf("x", "y", "deaths", "n").alias("pairs")
        ),
        banded_df.groupBy(*group_cols, "y_band").agg(
            count_pairs_udf("x_band", "y", "deaths", "n").alias("pairs")
        ),
        _count_pairs_larger_x_smaller_y(cells_df, group_cols, 2 * band_size),
    ]
    return union_tables(
        partial_df.select(*group_cols, "pairs") for partial_df in partial_dfs
    )


def _count_pairs_in_band(
    x: pd.Series, y: pd.Series, deaths: pd.Series, n: pd.Series
) -> float:
    """Count concordant pairs in a band. Each is counted at the most significant bit where its y ranks differ."""
    order = np.lexsort((y, x))
    y_rank = np.unique(y, return_inverse=True)[1][order]
    deaths = deaths.to_numpy()[order]
    n = n.to_numpy()[order]
    n_pairs = 0.0
    for bit in range(int(y_rank.max(initial=0)).bit_length()):
        is_higher = (y_rank >> bit) & 1
        earlier_higher_deaths = (
            pd.Series(deaths * is_higher)
            .groupby(y_rank >> (bit + 1))
            .cumsum()
            .to_numpy()
        )
        n_pairs += earlier_higher_deaths @ (n * (1 - is_higher))
    return n_pairs
