"""Tests for cumulative incidence and restricted means against reference implementations and uncensored closed forms."""

import math
import random
import statistics

import pytest

from cohortloom.operators.incidence import cumulative_incidence
from cohortloom.operators.reshape import literal_table
from cohortloom.operators.restricted_means import restricted_means
from tests.support.compare import assert_rows

CAUSES = ["heart", "tumour", "never"]
HORIZONS = [0.5, 3.0, 40.0, 500.0]


def table(spark, rows):
    return literal_table(
        spark, rows, "arm string, time double, event int, cause string"
    ).repartition(3)


def incidence(spark, rows, causes=CAUSES):
    return cumulative_incidence(
        table(spark, rows), ["arm"], "time", "event", "cause", causes
    )


def compute_restricted_means(spark, rows, horizons=HORIZONS):
    return restricted_means(table(spark, rows), ["arm"], "time", "event", horizons)


@pytest.fixture(scope="module")
def patients():
    """Return patient rows that cover the edge cases.

    Includes a large arm with many ties at one time, a null arm, an arm whose survival reaches zero,
    an arm with no deaths, and rows with missing values.
    """
    rng = random.Random(0)

    def generate_patient(arm):
        time = rng.choice([3.0, rng.randrange(-4, 400) / 4, rng.randrange(400) / 4])
        return (
            arm,
            time,
            rng.choice([0, 1, 1]),
            rng.choice(["heart", "tumour", "tumour", "unlisted", None]),
        )

    zero_survival = [
        ("gone", 1.0, 0, None),
        ("gone", 2.0, 1, "heart"),
        ("gone", 2.0, 1, "tumour"),
    ]
    incomplete = [
        ("long", None, 1, "heart"),
        ("long", 1.0, None, "heart"),
        ("unknown", None, None, None),
    ]
    return [
        *map(generate_patient, ["long"] * 600 + [None] * 30),
        *zero_survival,
        ("well", 3.0, 0, "heart"),
        *incomplete,
    ]


def risk_sets(rows):
    """Yield each arm with its steps: (time, number at risk, causes of death, survival before, survival after)."""
    complete_rows = [row for row in rows if None not in row[1:3]]
    for arm in {row[0] for row in complete_rows}:
        arm_rows, steps, survival = (
            [row[1:] for row in complete_rows if row[0] == arm],
            [],
            1.0,
        )
        for step_time in sorted({time for time, _, _ in arm_rows}):
            n_risk = sum(time >= step_time for time, _, _ in arm_rows)
            deaths = [
                cause for time, event, cause in arm_rows if time == step_time and event
            ]
            survival_before = survival
            survival = survival * (1 - len(deaths) / n_risk)
            steps.append((step_time, n_risk, deaths, survival_before, survival))
        yield arm, steps


def greenwood(n_risk, deaths):
    return (
        len(deaths) / (n_risk * (n_risk - len(deaths))) if n_risk > len(deaths) else 0.0
    )


def reference_incidence(steps, cause):
    cif, variance_terms = 0.0, []
    for time, n, deaths, s_before, s_after in steps:
        d = deaths.count(cause)
        cif += s_before * d / n
        variance_terms.append(
            (
                cif,
                greenwood(n, deaths),
                s_before**2 * d * (n - d) / n**3,
                s_before * d / n**2,
            )
        )
        variance = sum(
            (cif - cif_j) ** 2 * a + b - 2 * (cif - cif_j) * c
            for cif_j, a, b, c in variance_terms
        )
        yield time, n, cause, d, cif, math.sqrt(variance) if s_after else None


def reference_restricted_mean(steps, horizon):
    edges = [min(max(step[0], 0), horizon) for step in steps] + [horizon]
    areas = [
        step[-1] * (end - start)
        for step, start, end in zip(steps, edges, edges[1:], strict=False)
    ]
    variance = sum(
        sum(areas[i:]) ** 2 * greenwood(*step[1:3]) for i, step in enumerate(steps)
    )
    is_estimable = steps[-1][0] >= horizon or steps[-1][-1] == 0
    estimates = (
        (edges[0] + sum(areas), math.sqrt(variance)) if is_estimable else (None, None)
    )
    return (
        horizon,
        steps[0][1],
        sum(len(step[2]) for step in steps if step[0] <= horizon),
        *estimates,
    )


def test_cumulative_incidence_matches_reference(spark, any_segments, patients):
    curves = [
        (arm, reference_incidence(steps, cause))
        for arm, steps in risk_sets(patients)
        for cause in CAUSES
    ]
    assert_rows(
        incidence(spark, patients),
        [(arm, *point) for arm, curve in curves for point in curve],
    )


def test_restricted_means_match_reference(spark, any_segments, patients):
    expected = [
        (arm, *reference_restricted_mean(steps, horizon))
        for arm, steps in risk_sets(patients)
        for horizon in HORIZONS
    ]
    assert_rows(compute_restricted_means(spark, patients), expected)


def test_uncensored_estimates_equal_sample_proportion_and_mean(spark):
    times = [float(i**2 % 37) for i in range(50)]
    rows = [
        ("all", time, 1, "heart" if i % 3 else "tumour") for i, time in enumerate(times)
    ]
    proportion = sum(time <= 16 and cause == "heart" for _, time, _, cause in rows) / 50
    result_df = (
        incidence(spark, rows, ["heart"])
        .filter("time = 16")
        .select("incidence", "std_error")
    )
    assert_rows(
        result_df, [(proportion, math.sqrt(proportion * (1 - proportion) / 50))]
    )

    capped_times = [min(time, 20) for time in times]
    expected = statistics.mean(capped_times), statistics.pstdev(
        capped_times
    ) / math.sqrt(50)
    assert_rows(
        compute_restricted_means(spark, rows, [20]).select("mean", "std_error"),
        [expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        incidence(spark, []).collect()
        == compute_restricted_means(spark, []).collect()
        == []
    )


def test_causes_and_positive_horizons_are_required(spark):
    with pytest.raises(ValueError, match="cause"):
        incidence(spark, [], [])
    with pytest.raises(ValueError, match="positive"):
        compute_restricted_means(spark, [], [12, 0])
