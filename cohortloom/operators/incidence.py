"""Cumulative incidence under competing risks (Aalen and Johansen, 1978).

One minus the Kaplan-Meier estimate overstates the risk of a cause, because it treats patients who died of another
cause as still at risk. This estimator allocates each drop in all-cause survival among the causes of the events
at that time, so survival and the incidences always sum to one.

Rows are aggregated per distinct time before sorting, and long curves are summed in segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, greatest, inline, lit, sqrt, when

from cohortloom.operators.curves import life_table
from cohortloom.operators.ordered import OrderedGroups
from cohortloom.operators.reshape import records
from cohortloom.scratch import checkpoint

# Fixed-point unit for summing incidence, so that summation order cannot make a curve decrease.
INCREMENT_UNIT = 2.0**-62


def cumulative_incidence(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    event: str,
    cause: str,
    causes: Sequence[str],
) -> DataFrame:
    """Return n_risk, cause, n_event, incidence and std_error per group, distinct time and entry of `causes`.

    `event` is 1 or 0; rows with a null time or event are excluded. `cause` is only read for rows with an event.
    Events with a null or unlisted cause count as competing events, but get no curve. The standard error uses
    the delta method (Marubini and Valsecchi, 1995) and is null once survival reaches zero.
    """
    if not causes:
        raise ValueError("Name at least one cause.")
    causes_by_index = dict(enumerate(dict.fromkeys(causes)))
    is_event = col(event) == 1
    event_counts = {
        f"events_{i}": count_if(is_event & (col(cause) == name))
        for i, name in causes_by_index.items()
    }
    life_table_df = checkpoint(life_table(df, keys, time, event, **event_counts))
    ordered_groups = OrderedGroups(life_table_df, keys, [time])

    increments = {
        f"rise_{i}": (_incidence_increment(i) / INCREMENT_UNIT).cast("bigint")
        for i in causes_by_index
    }
    life_table_df = ordered_groups.running_totals(
        life_table_df.withColumns(increments), list(increments)
    )
    variance_terms = {
        name: term for i in causes_by_index for name, term in _variance_terms(i).items()
    }
    life_table_df = ordered_groups.running_totals(
        life_table_df.withColumns(variance_terms), list(variance_terms)
    )

    by_cause = [
        (name, col(f"events_{i}"), _incidence(i), _std_error(i))
        for i, name in causes_by_index.items()
    ]
    estimates = records(by_cause, ("cause", "n_event", "incidence", "std_error"))
    return life_table_df.select(*keys, time, "n_risk", inline(estimates))


def _incidence_increment(cause_index: int) -> Column:
    return col("survival_before") * col(f"events_{cause_index}") / col("n_risk")


def _incidence(cause_index: int) -> Column:
    return col(f"rise_{cause_index}_so_far") * INCREMENT_UNIT


def _variance_terms(cause_index: int) -> dict[str, Column]:
    """Return the linear and constant coefficients of each time point's contribution to the variance.

    The contribution at any later time is quadratic in the incidence at that later time, so running totals of the
    coefficients replace a sum over all pairs of times. The quadratic coefficient is Greenwood's term.
    """
    incidence = _incidence(cause_index)
    greenwood = col("greenwood")
    scaled_increment = _incidence_increment(cause_index) / col("n_risk")
    binomial_term = scaled_increment * (
        col("survival_before") - _incidence_increment(cause_index)
    )
    return {
        f"linear_{cause_index}": -2 * (incidence * greenwood + scaled_increment),
        f"constant_{cause_index}": incidence
        * (incidence * greenwood + 2 * scaled_increment)
        + binomial_term,
    }


def _std_error(cause_index: int) -> Column:
    incidence = _incidence(cause_index)
    slope = incidence * col("greenwood_so_far") + col(f"linear_{cause_index}_so_far")
    variance = incidence * slope + col(f"constant_{cause_index}_so_far")
    return when(col("n_event") < col("n_risk"), sqrt(greatest(variance, lit(0.0))))
