"""Restricted mean survival time (RMST): the area under a Kaplan-Meier curve up to a horizon.

RMST is the average survival time within the horizon. Unlike a hazard ratio, an RMST difference stays interpretable
under non-proportional hazards, and unlike the median it is defined even when most patients survive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    inline,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from cohortloom.operators.curves import life_table
from cohortloom.operators.ordered import OrderedGroups
from cohortloom.operators.reshape import records
from cohortloom.scratch import checkpoint


def restricted_means(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_col: str,
    horizons: Sequence[float],
) -> DataFrame:
    """Compute n, n_event up to the horizon, the RMST (`mean`) and its std_error per group and `horizon`.

    `event_col` is a 0/1 indicator. Rows with a missing time or event are excluded, and an event before time 0
    counts as zero survival time. Curves are not extrapolated: if one ends above zero before the horizon, both
    estimates are null.
    """
    if not horizons or min(horizons) <= 0:
        raise ValueError("Give at least one horizon, and only positive ones.")
    indexed_horizons = dict(enumerate(dict.fromkeys(horizons)))
    life_table_df = checkpoint(life_table(df, keys, time_col, event_col))

    def time_to_horizon(horizon: float) -> Column:
        return when(
            col(time_col) < horizon, horizon - greatest(time_col, lit(0))
        ).otherwise(0)

    def summarise(index: int, horizon: float) -> tuple:
        # Each drop in survival removes an area of drop * time to horizon, so no row needs the next row's time.
        total_loss = col(f"lost_{index}_total")
        cumulative_loss = col(f"lost_{index}_so_far")
        remaining_area = when(
            col(time_col) < horizon,
            col("survival") * time_to_horizon(horizon) - (total_loss - cumulative_loss),
        )
        variance = F.sum(zeroifnull(remaining_area) ** 2 * col("greenwood"))
        is_estimable = (F.max(time_col) >= horizon) | (F.min("survival") == 0)
        n_event = F.sum(when(col(time_col) <= horizon, col("n_event")).otherwise(0))
        estimates = [
            when(is_estimable, estimate)
            for estimate in (horizon - F.max(total_loss), sqrt(variance))
        ]
        return horizon, F.max("n_risk"), n_event, *estimates

    survival_drop = expr("survival_before * n_event / n_risk")
    losses = {
        f"lost_{index}": survival_drop * time_to_horizon(horizon)
        for index, horizon in indexed_horizons.items()
    }
    summaries = records(
        [summarise(*item) for item in indexed_horizons.items()],
        ("horizon", "n", "n_event", "mean", "std_error"),
    )
    return (
        OrderedGroups(life_table_df, keys, [time_col])
        .running_totals(life_table_df.withColumns(losses), list(losses))
        .groupBy(*keys)
        .agg(summaries.alias("summaries"))
        .select(*keys, inline("summaries"))
    )
