"""Tests for the mutation association scan against a row-level correlation reference."""

import math
import random
from collections import defaultdict

import numpy as np

from cohortloom.operators.multiplicity import with_q_values
from cohortloom.operators.reshape import literal_table
from cohortloom.plans.regression.association import (
    SCREENED_EXPOSURES,
    mutation_association_scan,
    scan_associations,
)
from tests.support.compare import assert_rows, run_named_statement


def benjamini_hochberg(p_value, family):
    return min(
        other * len(family) / rank
        for rank, other in enumerate(sorted(family), 1)
        if other >= p_value
    )


def reference_association_scan(features, exposures):
    for kind, exposure in (
        (kind, exposure) for kind in ("gene", "variant") for exposure in exposures
    ):
        rows = [row for row in features if row[exposure] is not None]
        values, carriers, tests = (
            np.array([row[exposure] for row in rows]),
            defaultdict(list),
            [],
        )
        for i, row in enumerate(rows):
            for item in row[f"{kind}s"]:
                carriers[item].append(i)
        for item in {item for row in features for item in row[f"{kind}s"]}:
            counts = kind, item, exposure, len(rows), len(carriers[item])
            if not 10 <= len(carriers[item]) <= len(rows) - 10 or len(set(values)) < 2:
                yield *counts, False, *[None] * 5
                continue
            is_carrier = np.isin(np.arange(len(rows)), carriers[item])
            difference = float(values[is_carrier].mean() - values[~is_carrier].mean())
            statistic = float(len(rows) * np.corrcoef(values, is_carrier)[0, 1] ** 2)
            tests.append(
                (
                    *counts,
                    True,
                    difference,
                    statistic,
                    math.erfc(math.sqrt(statistic / 2)),
                )
            )
        for test in tests:
            q_value = benjamini_hochberg(test[-1], [other[-1] for other in tests])
            yield *test, q_value, q_value < 0.05


def test_association_scan_matches_pairwise_correlations(spark, medium_dir):
    expected = list(
        reference_association_scan(
            run_named_statement("feature_table", medium_dir).to_pylist(),
            SCREENED_EXPOSURES,
        )
    )
    assert any(row[5] for row in expected)
    assert_rows(mutation_association_scan(spark, medium_dir), expected, tolerance=1e-7)


def test_testability_thresholds_with_duplicate_patients_and_calls(
    spark, short_segments
):
    # Four genes are carried by the first 9, 10, 30 and 31 of 40 synthetic rows. Patient 0 has the first five rows.
    columns = ("mrn", "rising", "constant", "absent")
    carrier_counts = (9, 10, 30, 31)
    rows = [(str(i * (i > 4)), 1e6 + i, 0.1, None) for i in range(40)]
    genes = [[f"G{count}" for count in carrier_counts if i < count] for i in range(40)]
    features = literal_table(
        spark, rows, "mrn string, rising double, constant double, absent double"
    )
    call_rows = [
        (row[0], gene, None)
        for row, row_genes in zip(rows, genes, strict=True)
        for gene in row_genes
    ]
    calls = literal_table(spark, call_rows, "mrn string, gene string, variant string")
    records = [
        dict(zip(columns, row, strict=True), genes=genes[i], variants=[])
        for i, row in enumerate(rows)
    ]
    actual = scan_associations(features, calls, columns[1:]).collect()
    assert_rows(
        actual, list(reference_association_scan(records, columns[1:])), tolerance=1e-7
    )
    assert {(row.item, row.exposure) for row in actual if row.significant} == {
        ("G10", "rising"),
        ("G30", "rising"),
    }


def test_q_values_with_ties_and_untested_rows(spark, any_segments):
    rng = random.Random(0)
    tests = [
        (rng.choice(["a", "a", None]), i, round(rng.random() ** 3, 2))
        for i in range(400)
    ]
    families = {
        name: [p_value for family, _, p_value in tests if family == name]
        for name in ("a", None)
    }
    expected = [
        (*test, benjamini_hochberg(test[2], families[test[0]])) for test in tests
    ]
    input_df = literal_table(
        spark, [*tests, ("a", -1, None)], "family string, test int, p_value double"
    )
    actual = with_q_values(input_df, ["family"], "test").collect()
    assert_rows(actual, [*expected, ("a", -1, None, None)])
    assert all(row.p_value <= row.q_value <= 1 for row in actual if row.test >= 0)


def test_empty_extracts_return_no_rows(spark, empty_dir):
    assert mutation_association_scan(spark, empty_dir).collect() == []
