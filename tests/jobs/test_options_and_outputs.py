"""Tests for approximation error bounds, side outputs, job options and the CLI."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cohortloom import cli
from cohortloom.plans.cleaning.slices import approx_slice_tertiles
from cohortloom.plans.describe.boxes import box_stats
from cohortloom.plans.describe.prevalence import (
    mutation_count_table,
    mutation_prevalence,
)
from cohortloom.plans.features.mutations import publish_gene_matrix
from cohortloom.plans.features.table import feature_table
from cohortloom.plans.monitoring.audit import extract_audit
from cohortloom.plans.monitoring.trends import (
    approx_gap_quartiles,
    approx_scanned_patients,
)
from cohortloom.plans.regression.risk import score_ch_risk
from cohortloom.plans.selection.cohorts import build_base_cohort
from cohortloom.plans.selection.profile import bin_gaps
from cohortloom.plans.survival.risk import score_mortality_risk
from cohortloom.sources.snapshots import Snapshots
from cohortloom.sqltext import load_statement
from tests.support.compare import (
    as_tuples,
    assert_rows,
    assert_same_table,
    run_sql,
    run_named_statement,
)
from tests.support.extracts import (
    ELIGIBLE_DIAGNOSIS,
    RELEASE_DATES,
    day,
    extract,
    write_extracts,
)


def assert_near_rank(values, estimate, quantile):
    values = np.asarray(values)
    assert (values < estimate).mean() <= quantile + 0.001 and (
        values <= estimate
    ).mean() >= quantile - 0.001


def test_approx_gap_quartiles_are_within_rank_error(spark, medium_dir):
    gaps_sql = """
        SELECT measure[14:], year(treatment_start_dt), list(epoch(treatment_start_dt - vitals_dtm) / 86400)
        FROM ht_wt UNPIVOT (x FOR measure IN (vitals_value_height, vitals_value_weight))
        WHERE isfinite(x) AND treatment_start_dt - vitals_dtm IS NOT NULL GROUP BY ALL
    """
    exact = {
        (measure, year): values
        for measure, year, values in as_tuples(run_sql(gaps_sql, medium_dir))
    }
    estimated = approx_gap_quartiles(spark, medium_dir).collect()
    assert {row[:3] for row in estimated} == {
        (*key, len(values)) for key, values in exact.items()
    }
    for row in estimated:
        for estimate, quantile in zip(row[3:], (0.25, 0.5, 0.75), strict=True):
            assert_near_rank(exact[row[:2]], estimate, quantile)


def test_slice_tertiles_match_saved_cut_points(spark, medium_dir, tmp_path):
    labelled = approx_slice_tertiles(spark, medium_dir, str(tmp_path)).toPandas()
    assert (
        len(labelled) == run_named_statement("slice_measures_long", medium_dir).num_rows
    )
    for measure, low, high in (
        Snapshots(spark, str(tmp_path)).load("slice_cut_points").collect()
    ):
        rows = labelled[labelled.measure == measure]
        assert_near_rank(rows.value, low, 1 / 3)
        assert_near_rank(rows.value, high, 2 / 3)
        assert set(zip(rows.low_cut, rows.high_cut, strict=True)) == {(low, high)}
        assert list(rows.tertile) == list(
            np.select(
                [rows.value <= low, rows.value <= high], ["Low", "Medium"], "High"
            )
        )


def test_approx_scanned_patient_counts_are_within_three_percent(spark, medium_dir):
    counts_sql = f"""
        SELECT cohort, coalesce(year(service_dt)::VARCHAR, 'Overall'), count(*), count(DISTINCT mrn)::DOUBLE
        FROM (({load_statement("scans_by_type")}) UNION ALL BY NAME SELECT 'any' AS cohort, mrn, service_dt FROM scans)
        WHERE mrn IS NOT NULL AND service_dt IS NOT NULL GROUP BY cohort, ROLLUP (year(service_dt))
    """
    estimated = approx_scanned_patients(spark, medium_dir)
    estimated = estimated.selectExpr(
        "cohort", "period", "n_scans", "double(approx_patients)"
    )
    assert_rows(estimated, run_sql(counts_sql, medium_dir), 0.03)


def test_extract_audit_saves_each_finding(spark, tmp_path):
    readings = [
        {"mrn": "1", "vitals_value_weight": weight}
        for weight in (float("nan"), None, float("nan"))
    ]
    inputs = write_extracts(
        tmp_path / "inputs",
        registry=[{"mrn": "1"}],
        ht_wt=[*readings, {"mrn": "1\n"}, {}],
    )
    extract_audit(spark, inputs, str(tmp_path))
    findings = [
        (3, "repeated"),
        (4, "malformed_mrn"),
        (4, "unknown_mrn"),
        (5, "null_mrn"),
    ]
    assert_rows(
        Snapshots(spark, str(tmp_path)).load("flagged_rows"),
        [("ht_wt", *finding) for finding in findings],
    )


def test_box_stats_saves_every_outlier_with_mrn(spark, small_dir, tmp_path):
    stats = box_stats(spark, small_dir, str(tmp_path))
    group_keys = ["by_variable", "level", "feature"]
    outlier_counts = (
        Snapshots(spark, str(tmp_path))
        .load("box_outliers")
        .groupBy(group_keys)
        .agg(count("mrn"))
    )
    assert_rows(
        outlier_counts, stats.where("n_outliers > 0").select(*group_keys, "n_outliers")
    )


def test_gene_matrix_is_single_table_at_any_width_and_overwritten_on_rerun(
    spark, tmp_path
):
    snapshots = Snapshots(spark, str(tmp_path))
    calls = spark.range(1001).selectExpr(
        "string(id % 2) AS mrn", "concat('G', id) AS gene"
    )
    for n_genes in (1001, 3):
        cells = publish_gene_matrix(calls.where(f"id < {n_genes}"), snapshots)
        expected = [
            (str(mrn), f"G{gene}", int(gene % 2 == mrn))
            for mrn in range(2)
            for gene in range(n_genes)
        ]
        assert_rows(cells, expected)
        gene_columns, matrix = (
            snapshots.load("gene_matrix_columns").collect(),
            snapshots.load("gene_matrix").collect(),
        )
        assert_rows(
            [
                (row.mrn, gene.gene, row[gene.column_name])
                for row in matrix
                for gene in gene_columns
            ],
            expected,
        )
        assert len(matrix[0]) == n_genes + 1
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "gene_matrix",
        "gene_matrix_columns",
    ]


def test_feature_table_lists_distinct_variants_per_patient(spark, tmp_path):
    calls = [
        ("1", "TET2", "p.B"),
        ("1", "TET2", "p.A"),
        ("1", "TET2", "p.A"),
        ("1", "ASXL1", None),
        ("2", None, "p.C"),
    ]
    inputs = write_extracts(
        tmp_path,
        manifest=[
            {"mrn": mrn, "study_id": "Lymphoma_1", "source_sample_id": mrn}
            for mrn in "112"
        ],
        ch_calls=[
            {
                "release_date": RELEASE_DATES[0],
                "source_sample_id": mrn,
                "gene": gene,
                "variant_p": protein_change,
            }
            for mrn, gene, protein_change in calls
        ],
    )
    carrier = ("1", ["ASXL1_NA", "TET2_p.A", "TET2_p.B"])
    assert_rows(
        feature_table(spark, inputs).select("mrn", "variants"),
        [carrier, carrier, ("2", [])],
    )


def test_feature_table_includes_outside_carriers_unless_disabled(spark, tmp_path):
    samples = [
        ("1", "Lymphoma_1", None),
        ("2", "Control_2", "TET2"),
        ("3", "Control_3", None),
    ]
    inputs = write_extracts(
        tmp_path,
        manifest=[
            {"mrn": mrn, "study_id": study, "source_sample_id": mrn}
            for mrn, study, _ in samples
        ],
        ch_calls=[
            {
                "release_date": RELEASE_DATES[0],
                "source_sample_id": mrn,
                "ch_status": "CH",
                "gene": gene,
            }
            for mrn, _, gene in samples
        ],
    )
    columns = ["mrn", "ch_status", "genes", "variants", "mutation_gene_tet2"]
    study_patient = ("1", "CH", [], [], 0)
    outside_carrier = ("2", None, ["TET2"], ["TET2_NA"], 1)
    assert_rows(
        feature_table(spark, inputs, outside_carriers=False).select(columns),
        [study_patient],
    )
    assert_rows(
        feature_table(spark, inputs).select(columns), [study_patient, outside_carrier]
    )
    prevalence = mutation_prevalence(spark, inputs)
    assert_rows(
        prevalence.select("item", "percent"), [("TET2", 50.0), ("TET2_NA", 50.0)]
    )
    assert_rows(mutation_prevalence(spark, inputs, outside_carriers=False), [])


@pytest.mark.parametrize(
    ("n_carriers", "share", "counts"),
    [
        (2, "2 (66.7%)", [("categorical", level, 1, "1 (50.0%)") for level in "12"]),
        (10, "10 (90.9%)", [("continuous", "", 10, "5.5 (3.0, 8.0)")]),
    ],
)
def test_count_table_treats_low_cardinality_counts_as_categorical(
    spark, tmp_path, n_carriers, share, counts
):
    call = {
        "release_date": RELEASE_DATES[0],
        "gene": "mutation_gene_Tet2",
        "variant_p": "p.A",
    }
    inputs = write_extracts(
        tmp_path,
        manifest=[
            {
                "mrn": str(n),
                "study_id": "Control" if n else "Lymphoma_1",
                "source_sample_id": str(n),
            }
            for n in range(n_carriers + 1)
        ],
        ch_calls=[
            {"release_date": RELEASE_DATES[0], "source_sample_id": "0"},
            *[
                call | {"source_sample_id": str(n)}
                for n in range(n_carriers + 1)
                for _ in range(n)
            ],
        ],
    )
    total = n_carriers + 1
    variant = "mutation_gene_Tet2_p.A"
    expected = [
        (
            "gene",
            "mutation_gene_mutation_gene_Tet2",
            "Tet2",
            "dichotomous",
            "1",
            n_carriers,
            0,
            total,
            share,
        ),
        (
            "variant",
            f"mutation_variant_{variant}",
            variant,
            "dichotomous",
            "1",
            n_carriers,
            0,
            total,
            share,
        ),
        *[
            ("gene", "n_mutations", "n_mutations", kind, level, n, 1, total, text)
            for kind, level, n, text in counts
        ],
    ]
    assert_rows(mutation_count_table(spark, inputs), expected)


def test_base_cohort_respects_blood_only_and_grace_days(spark):
    registry = extract(
        spark,
        "registry",
        [ELIGIBLE_DIAGNOSIS | {"mrn": "1", "first_treatment_dt": day(0)}],
    )
    samples = [
        {
            "mrn": "1",
            "tissue_type": tissue,
            "sample_type": "mnc",
            "specimen_collection_dt": day(offset),
        }
        for tissue, offset in (("BLOOD", -9), ("Tumor", -1), ("Tumor", 7), ("Blood", 8))
    ]
    tables = registry, extract(spark, "biobank", samples), extract(spark, "ht_wt", [])
    option_sets = ({}, {"grace_days": 5}, {"blood_only": True})
    selected_rows = [
        build_base_cohort(*tables, **options).first() for options in option_sets
    ]
    assert [row.collection_dt_germline for row in selected_rows] == [
        day(7),
        day(-1),
        day(-9),
    ]


def test_histogram_limits_drop_values_before_binning(spark):
    cohorts = spark.range(5).selectExpr(
        "'petct' AS cohort",
        "id AS weight_days_before",
        *[
            f"0 AS {name}"
            for name in ("scan_gap_days", "height_days_before", "height_days_after")
        ],
    )
    bins = bin_gaps(cohorts, {"weight": (1, 3)}).where("measure = 'weight'")
    assert_rows(bins.select("bin_start", "n"), [(1, 1), (2, 2)])


@pytest.mark.parametrize("score", [score_ch_risk, score_mortality_risk])
def test_out_of_fold_scores_have_no_target_leakage(spark, small_dir, score):
    features = spark.createDataFrame(run_named_statement("feature_table", small_dir))
    is_first_fold = "manifest_rid % 5 = 0"
    overrides = {
        "ch_status": "'CH'",
        "os_event": "1 - os_event",
        "os_months": "-os_months",
    }
    perturbed = features.withColumns(
        {
            name: F.expr(f"if({is_first_fold} AND {name} IS NOT NULL, {expr}, {name})")
            for name, expr in overrides.items()
        }
    )
    if score is score_mortality_risk:
        features = features.withColumn("ch_status", lit("CH"))
        perturbed = perturbed.withColumn("ch_status", lit("CH"))
    before, after = (
        score(df, Snapshots(spark)).drop("label", *overrides)
        for df in (features, perturbed)
    )
    assert_rows(before.where("fold = 0"), after.where("fold = 0"))
    assert as_tuples(before.where("fold = 1")) != as_tuples(after.where("fold = 1"))


def test_strict_selection_cohort_sizes_match_sensitivity_report(
    spark, small_dir, tmp_path
):
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "select_cohort",
            "--input-dir",
            small_dir,
            "--grace-days",
            "0",
            "--blood-only",
            "--result-dir",
            result_dir,
        ]
    )
    expected_sql = f"""
        SELECT cohort, n_patients FROM ({load_statement("window_sensitivity")})
        WHERE specimen_grace_days = 0 AND scan_grace_days = 0 AND blood_only
    """
    assert_rows(
        spark.read.parquet(result_dir).groupBy("cohort").count(),
        run_sql(expected_sql, small_dir),
    )


def test_cli_passes_options_to_job(spark, small_dir, tmp_path):
    destinations = [str(tmp_path / "here"), str(tmp_path / "there")]
    options = [
        "--input-dir",
        small_dir,
        "--run-date",
        "2025-01-31",
        "--result-dir",
        str(tmp_path / "result"),
    ]
    cli.main(["registry_csv_export", *options, "--csv-destinations", *destinations])
    assert len(list(tmp_path.glob("*/registry_20250131"))) == 2
    assert_same_table(
        spark.read.parquet(str(tmp_path / "result")),
        run_named_statement("registry_csv_export", small_dir),
    )
