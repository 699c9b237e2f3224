"""Compare the statistical jobs with reference implementations run on the SQL-built feature table."""

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import product

import numpy as np
import pytest

from cohortloom.plans.describe import summaries, tables
from cohortloom.plans.regression import grid as logistic
from cohortloom.plans.regression import tables as logistic_tables
from cohortloom.plans.regression.risk import ch_risk_scores
from cohortloom.plans.survival import grid as cox
from cohortloom.plans.survival import tables as cox_tables
from cohortloom.plans.survival.curves import log_rank_test
from cohortloom.plans.survival.risk import survival_risk_scores
from cohortloom.sources.snapshots import Snapshots
from tests.support import textbook
from tests.support.background import running_ahead
from tests.support.compare import as_dicts, assert_rows, run_named_statement
from tests.support.fits import ExpectedFit

AGE = "age_at_diagnosis_num"
INDEXED = {"muscle": "smi_sdhr"} | {
    tissue: f"{tissue}_cm2_index_sdhr" for tissue in ("sat", "vat", "imat")
}
PROPORTIONS = {
    tissue: f"{tissue}_proportion_sdhr" for tissue in ("sat", "vat", "imat", "muscle")
}
APPROACHES = {"Indexed": INDEXED, "Proportion": PROPORTIONS}
ADDED_TERMS = {
    "reduced": (),
    "all_index": tuple(INDEXED.values()),
    "all_proportion": tuple(PROPORTIONS.values()),
}
LEVELS = {
    "sex": ["Female", "Male"],
    "race": ["White", "Other"],
    "ch_status": ["No CH", "CH"],
    "bmi_cat": ["<25", "≥25 - <30", "≥30"],
    "sarcopenia": ["≥ cutoff", "Sarcopenia"],
    "myosteatosis": ["No myosteatosis", "Myosteatosis"],
    "visceral_obesity": ["Not viscerally obese", "Viscerally obese"],
} | dict.fromkeys(cox.TERTILE_EXPOSURES, ["Low", "Medium", "High"])

JOBS_ON_BOTH_DATASETS = (
    summaries.rank_sum_test,
    summaries.chi_square_test,
    summaries.fisher_test,
    tables.body_composition_table,
    log_rank_test,
    logistic.logistic_grid,
    logistic.odds_ratios,
    logistic.level_counts,
    cox.cox_adjusted_grid,
)
JOBS_ON_MEDIUM_DATASET = (
    logistic.logistic_fit,
    logistic.subgroup_sensitivity,
    logistic_tables.gene_model_comparison,
    logistic_tables.forest_odds_ratios,
    cox.cox_fit,
    cox.cox_univariable,
    cox.cox_tertile_models,
    cox_tables.cox_model_comparison,
    cox_tables.hazard_ratio_table,
    cox_tables.forest_hazard_ratios,
)


@pytest.fixture(scope="module")
def run(spark, small_dir, medium_dir):
    jobs = [
        *product(JOBS_ON_BOTH_DATASETS, [small_dir, medium_dir]),
        *product(JOBS_ON_MEDIUM_DATASET, [medium_dir]),
    ]
    with running_ahead(spark, jobs) as get_result:
        yield get_result


@pytest.fixture(params=["small_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@cache
def features(folder):
    return as_dicts(run_named_statement("feature_table", folder))


@cache
def expected_fit(folder, event, *terms):
    return ExpectedFit(
        features(folder),
        event,
        terms,
        LEVELS,
        "os_months" if event == "os_event" else None,
    )


def expected_logistic(folder, outcome, exposure, adjusted):
    terms = ([AGE, "sex", "race"] if adjusted else []) + (
        [] if exposure == "none" else [exposure]
    )
    return expected_fit(folder, outcome, *terms)


def expected_adjusted_cox(folder, model):
    return expected_fit(
        folder, "os_event", AGE, "sex", "ch_status", *ADDED_TERMS.get(model, [model])
    )


def values_by_ch_status(folder, variable):
    non_null_rows = [row for row in features(folder) if row[variable] is not None]
    return [
        [row[variable] for row in non_null_rows if row["ch_status"] == status]
        for status in LEVELS["ch_status"]
    ]


def contingency_table(folder, variable):
    no_ch_counts, ch_counts = map(Counter, values_by_ch_status(folder, variable))
    return [
        (no_ch_counts[level], ch_counts[level]) for level in no_ch_counts | ch_counts
    ]


def format_rounded(number, decimals):
    if number is None:
        return "NA"
    pre_rounded = Decimal(repr(number)).quantize(Decimal("1e-8"), ROUND_HALF_UP)
    return str(pre_rounded.quantize(Decimal(10) ** -decimals, ROUND_HALF_UP) + 0)


def expected_table(folder, variables, get_format):
    cells = defaultdict(dict)
    for row in as_dicts(run_named_statement("summary_continuous", folder)):
        template, decimals = get_format(row["variable"])
        stats = {
            name: format_rounded(value, decimals)
            for name, value in row.items()
            if not isinstance(value, str)
        }
        cells[row["variable"], ""][row["group_name"]] = template.format(**stats)
    for row in as_dicts(run_named_statement("summary_categorical", folder)):
        cells[row["variable"], row["level"]][
            row["group_name"]
        ] = f"{row['n']} ({format_rounded(row['percent'], 0)}%)"
    for variable in variables:
        if variable in summaries.CONTINUOUS:
            method = "rank_sum"
            p_value = textbook.rank_sum(*values_by_ch_status(folder, variable))[2]
        else:
            method = "chi_square"
            min_expected, _, _, p_value = textbook.chi_square(
                contingency_table(folder, variable)
            )
            if (
                min_expected
                and min_expected < 5
                and (exact := textbook.fisher(contingency_table(folder, variable)))[0]
                == "ok"
            ):
                method = "fisher"
                p_value = exact[1]
        test_result = (method, p_value, None if p_value is None else p_value < 0.05)
        for (name, level), groups in cells.items():
            if name == variable:
                yield variable, level, groups["Overall"], groups["No CH"], groups[
                    "CH"
                ], *test_result


def test_rank_sum_test(run, folder):
    groups = {
        variable: values_by_ch_status(folder, variable)
        for variable in summaries.CONTINUOUS
    }
    expected = [
        (variable, len(a), len(b), *textbook.rank_sum(a, b))
        for variable, (a, b) in groups.items()
    ]
    assert len(expected) == 23
    assert_rows(run(summaries.rank_sum_test, folder), expected)


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (summaries.chi_square_test, textbook.chi_square),
        (summaries.fisher_test, textbook.fisher),
    ],
)
def test_contingency_tests(run, folder, job, definition):
    counts = {
        variable: contingency_table(folder, variable)
        for variable in summaries.CATEGORICAL
    }
    expected = [
        (name, sum(map(sum, table)), len(table), *definition(table))
        for name, table in counts.items()
    ]
    assert len(expected) == 11
    assert_rows(run(job, folder), expected)


def test_table_one(spark, folder, tmp_path):
    def get_format(variable):
        range_template = "[{minimum}-{maximum}] " if variable == "os_months" else ""
        return "{median} " + range_template + "({p25}, {p75})", 1

    expected = expected_table(folder, tables.CHARACTERISTICS, get_format)
    numbered_rows = [
        (tables.CHARACTERISTICS.index(row[0]) + 1, *row) for row in expected
    ]
    assert_rows(tables.table_one(spark, folder, str(tmp_path)), numbered_rows)

    n_no_ch, n_ch = map(len, values_by_ch_status(folder, "mrn"))
    labels_df = (
        Snapshots(spark, str(tmp_path))
        .load("table_one_labelled")
        .where(f"variable = '{AGE}'")
    )
    sizes = (n_no_ch + n_ch, n_no_ch, n_ch)
    assert_rows(
        labels_df.select("label", "n_overall", "n_no_ch", "n_ch"),
        [("Patient age", *sizes)],
    )


def test_body_composition_table(run, folder):
    def get_format(variable):
        is_proportion = variable.endswith("_proportion")
        return (
            ("{median} [{sd}] ({minimum}, {maximum})", 2)
            if is_proportion
            else ("{median} [{sd}] ({p25}, {p75})", 1)
        )

    expected = [
        (section, order, variables.index(row[0]) + 1, *row)
        for order, (section, variables) in enumerate(
            tables.COMPOSITION_SECTIONS.items(), 1
        )
        for row in expected_table(folder, variables, get_format)
    ]
    assert_rows(run(tables.body_composition_table, folder), expected)


def test_log_rank_test(run, folder):
    expected = []
    for variable in ("bmi_cat", "ch_status"):
        rows = [
            (row["os_months"], row["os_event"], row[variable])
            for row in features(folder)
        ]
        time, event, arm = zip(*[row for row in rows if None not in row], strict=True)
        expected.append(
            (variable, len(time), sum(event), *textbook.log_rank(time, event, arm))
        )
    assert_rows(run(log_rank_test, folder), expected)


def test_design_matrix(spark, medium_dir):
    expected = expected_logistic(medium_dir, "ch_status", "bmi_cat", True)
    design_df = logistic.design_matrix(spark, medium_dir)
    numeric_df = design_df.selectExpr(
        *[f"double({name})" for name in design_df.columns[6:]]
    )
    assert_rows(numeric_df, np.column_stack([expected.y, expected.x[:, 1:]]).tolist())


def test_logistic_fit(run, medium_dir):
    rows = as_dicts(run(logistic.logistic_fit, medium_dir))
    assert [row["variable"] for row in rows] == ["(Intercept)", AGE, "sex", "race"]
    for row in rows:
        expected_logistic(medium_dir, "ch_status", "none", True).check(row)


def test_logistic_grid(run, folder):
    rows = as_dicts(run(logistic.logistic_grid, folder))
    assert len({tuple(row.values())[:5] for row in rows}) == len(rows) == 292
    for row in rows:
        expected = expected_logistic(
            folder, row["outcome"], row["exposure"], row["adjusted"]
        )
        expected.check(row)
        assert (row["n"], row["n_event"]) == (len(expected.y), expected.y.sum())


def test_odds_ratios(run, folder):
    rows_by_model = defaultdict(list)
    for row in as_dicts(run(logistic.odds_ratios, folder)):
        rows_by_model[row["outcome"], row["exposure"], row["adjusted"]].append(row)
        assert row["significant"] == (
            row["p_value"] < 0.05 if row["status"] == "ok" else None
        )
    assert len(rows_by_model) == 81
    for model, rows in rows_by_model.items():
        expected_logistic(folder, *model).check_all(rows, profile=True)


def test_level_counts(run, folder):
    expected = []
    for model in [
        ("ch_status", "none", True),
        *product(logistic.OUTCOMES, logistic.EXPOSURES, (False, True)),
    ]:
        fit = expected_logistic(folder, *model)
        dropped = len(features(folder)) - len(fit.y)
        expected += [
            (*model, *term, n, events, dropped, events in (0, n))
            for term, (n, events) in fit.counts.items()
        ]
    assert_rows(run(logistic.level_counts, folder), expected)


def test_subgroup_sensitivity(run, medium_dir):
    subgroup_rows = [row for row in features(medium_dir) if row["race"] == "White"]
    rows = as_dicts(run(logistic.subgroup_sensitivity, medium_dir))
    assert len(rows) == 44
    for row in rows:
        outcome = row["outcome"]
        exposure = row["exposure"]
        expected = ExpectedFit(subgroup_rows, outcome, [AGE, "sex", exposure], LEVELS)
        expected.check(row | {"variable": exposure})
        assert (row["n"], row["n_event"]) == (len(expected.y), expected.y.sum())
        cohort_result = {
            "variable": exposure,
            "level": row["level"],
            "estimate": row["cohort_estimate"],
        }
        expected_logistic(medium_dir, outcome, exposure, True).check(cohort_result)


def test_gene_model_comparison(run, medium_dir):
    rows = as_dicts(run(logistic_tables.gene_model_comparison, medium_dir))
    assert len(rows) == 72
    for row, gene in product(rows, ("dnmt3a", "ppm1d", "tet2")):
        assert APPROACHES[row["approach"]][row["tissue"].lower()] == row["exposure"]
        assert ["Muscle", "VAT", "SAT", "IMAT"][row["tissue_order"] - 1] == row[
            "tissue"
        ]
        assert row["is_reference"] == (row["level"] in ("Female", "White"))
        suffixes = {
            "estimate": "or",
            "conf_low": "low",
            "conf_high": "high",
            "p_value": "p",
        }
        expected = expected_logistic(
            medium_dir, f"mutation_gene_{gene}", row["exposure"], row["adjusted"]
        )
        expected.check(
            row | {name: row[f"{gene}_{suffix}"] for name, suffix in suffixes.items()},
            profile=True,
        )


def test_forest_odds_ratios(run, medium_dir):
    rows = as_dicts(run(logistic_tables.forest_odds_ratios, medium_dir))
    assert len({tuple(row.values())[:3] for row in rows}) == len(rows) == 32
    for row in rows:
        labels = [
            "IMAT",
            "VAT",
            "SAT",
            "SMI" if row["approach"] == "Indexed" else "Muscle",
        ]
        assert labels[row["position"] - 1] == row["label"]
        exposure = APPROACHES[row["approach"]][
            row["label"].lower().replace("smi", "muscle")
        ]
        outcome = (
            "ch_status"
            if row["facet"] == "CH"
            else f"mutation_gene_{row['facet'].lower()}"
        )
        expected_logistic(medium_dir, outcome, exposure, False).check(
            row | {"variable": exposure, "level": ""}, True
        )


def check_cox_row(expected, row):
    expected.check(row)
    assert (row["n"], row["n_event"]) == expected.counts[row["variable"], row["level"]]


@pytest.mark.parametrize(
    ("job", "n_rows"), [(cox.cox_fit, 3), (cox.cox_univariable, 25)]
)
def test_single_term_cox_models(run, medium_dir, job, n_rows):
    rows = as_dicts(run(job, medium_dir))
    assert len({(row["variable"], row["level"]) for row in rows}) == len(rows) == n_rows
    for row in rows:
        check_cox_row(expected_fit(medium_dir, "os_event", row["variable"]), row)


def test_cox_adjusted_grid(run, folder):
    rows = as_dicts(run(cox.cox_adjusted_grid, folder))
    assert len({row["model"] for row in rows}) == 18 and len(rows) == 118
    assert [row["variable"] for row in rows if row["status"] == "aliased"] == [
        "muscle_proportion_sdhr"
    ]
    for row in rows:
        check_cox_row(expected_adjusted_cox(folder, row["model"]), row)


def test_cox_tertile_models(run, medium_dir):
    rows = as_dicts(run(cox.cox_tertile_models, medium_dir))
    assert len(rows) == 60
    for row in rows:
        terms = (
            [AGE, "sex", "ch_status", row["exposure"]]
            if row["adjusted"]
            else [row["exposure"]]
        )
        check_cox_row(
            expected_fit(medium_dir, "os_event", *terms),
            row | {"variable": row["exposure"]},
        )


def test_cox_model_comparison(run, medium_dir):
    rows = as_dicts(run(cox_tables.cox_model_comparison, medium_dir))
    assert len(rows) == 18
    suffixes = {
        "n": "n",
        "n_event": "events",
        "estimate": "hr",
        "conf_low": "low",
        "conf_high": "high",
        "p_value": "p",
    }
    for row in rows:
        full_model = "all_index" if row["approach"] == "Indexed" else "all_proportion"
        for prefix, model in (
            APPROACHES[row["approach"]] | {"reduced": "reduced", "full": full_model}
        ).items():
            expected = expected_adjusted_cox(medium_dir, model)
            model_stats = {
                name: row[f"{prefix}_{suffix}"] for name, suffix in suffixes.items()
            }
            if (row["variable"], row["level"]) in expected.status:
                check_cox_row(expected, row | model_stats)
            else:
                assert set(model_stats.values()) == {None}


def test_hazard_ratio_table(run, medium_dir):
    labels = {AGE: "Patient age", "sex": "Sex", "ch_status": "CH status"}
    labels |= {"bmi": "BMI (kg/m², continuous)", "bmi_cat": "BMI (kg/m², categorical)"}
    expected = []
    for model in ("bmi", "bmi_cat"):
        fit = expected_adjusted_cox(medium_dir, model)
        for term, (n, deaths) in fit.counts.items():
            text, significant = "Reference", None
            if stats := fit.numbers(*term):
                p_text = (
                    "<0.001" if stats["p_value"] < 0.001 else f"{stats['p_value']:.3f}"
                )
                text = f"{stats['estimate']:.2f} ({stats['conf_low']:.2f}-{stats['conf_high']:.2f}; p={p_text})"
                significant = stats["p_value"] < 0.05
            expected.append(
                (model, *term, labels[term[0]], f"{n} ({deaths})", text, significant)
            )
    assert_rows(run(cox_tables.hazard_ratio_table, medium_dir), expected)


def test_forest_hazard_ratios(run, medium_dir):
    rows = as_dicts(run(cox_tables.forest_hazard_ratios, medium_dir))
    assert (
        len({(row["approach"], row["facet"], row["label"]) for row in rows})
        == len(rows)
        == 25
    )
    for row in rows:
        terms = APPROACHES[row["approach"]] | {
            "smi": APPROACHES[row["approach"]]["muscle"],
            "ch": "ch_status",
        }
        model = terms.get(
            row["facet"].lower(),
            "all_index" if row["approach"] == "Indexed" else "all_proportion",
        )
        term = {
            "variable": terms[row["label"].lower()],
            "level": "CH" if row["label"] == "CH" else "",
            "status": "ok",
        }
        expected_adjusted_cox(medium_dir, model).check(row | term)
        assert ["SMI", "SAT", "VAT", "IMAT", "Full"][row["facet_order"] - 1] == row[
            "facet"
        ]


def single_row_patients(folder, *outcomes):
    mrn_counts = Counter(row["mrn"] for row in features(folder))
    rows = [
        row
        for row in features(folder)
        if mrn_counts[row["mrn"]] == 1 and None not in map(row.get, outcomes)
    ]
    return sorted(rows, key=lambda row: row["mrn"])


def reference_scores(patients, predictors, fit):
    """Return out-of-fold linear scores and fold IDs. `fit(x, is_training)` returns the intercept and coefficients."""
    codes = {"Male": 1, "Female": 0, "CH": 1, "No CH": 0}
    values = [
        [codes.get(row[name]) if name in LEVELS else row[name] for name in predictors]
        for row in patients
    ]
    values = np.array(values, dtype=float)
    folds = np.array([row["manifest_rid"] % 5 for row in patients])
    scores = np.zeros(len(patients))
    for fold in range(5):
        x = np.where(
            np.isnan(values), np.nanmean(values[folds != fold], axis=0), values
        )
        intercept, *beta = fit(x[folds != fold], folds != fold)
        scores[folds == fold] = intercept + x[folds == fold] @ beta
    return scores, folds


def test_ch_risk_log_loss_matches_reference_logistic_regression(
    spark, medium_dir, tmp_path
):
    patients = single_row_patients(medium_dir, "ch_status")
    label = np.array([int(row["ch_status"] == "CH") for row in patients])

    def fit(x, is_training):
        x = np.column_stack([np.ones(len(x)), x])
        return textbook.maximise_likelihood(
            textbook.make_logistic_likelihood(x, label[is_training]), x.shape[1]
        )[0]

    predictors = [
        AGE,
        "sex",
        "bmi",
        "smi",
        "muscle_hu",
        "vat_cm2_index",
        "sat_cm2_index",
        "imat_cm2_index",
    ]
    log_odds, folds = reference_scores(patients, predictors, fit)
    scores_pdf = (
        ch_risk_scores(spark, medium_dir, str(tmp_path)).toPandas().sort_values("mrn")
    )
    assert list(scores_pdf.mrn) == [row["mrn"] for row in patients]
    assert list(scores_pdf.fold) == list(folds) and list(scores_pdf.label) == list(
        label
    )

    log_loss = -np.log(
        np.where(label == 1, scores_pdf.probability, 1 - scores_pdf.probability)
    ).mean()
    assert log_loss == pytest.approx(
        np.logaddexp(0, (1 - 2 * label) * log_odds).mean(), rel=0.005
    )
    assert math.isclose(
        Snapshots(spark, str(tmp_path)).load("ch_risk_quality").first().log_loss,
        log_loss,
    )


def test_survival_risk_concordance_matches_reference_cox_regression(
    spark, medium_dir, tmp_path
):
    patients = single_row_patients(medium_dir, "os_months", "os_event")
    time, event = (
        np.array([row[name] for row in patients]) for name in ("os_months", "os_event")
    )

    def fit(x, is_training):
        return (
            0,
            *textbook.maximise_likelihood(
                textbook.make_cox_likelihood(x, time[is_training], event[is_training]),
                x.shape[1],
            )[0],
        )

    scores_pdf = (
        survival_risk_scores(spark, medium_dir, str(tmp_path))
        .toPandas()
        .sort_values("mrn")
    )
    quality_df = Snapshots(spark, str(tmp_path)).load("survival_risk_quality")
    reported_concordance = dict(quality_df.select("score", "concordance").collect())
    assert list(scores_pdf.mrn) == [row["mrn"] for row in patients]
    composition_terms = [
        "smi",
        "muscle_hu",
        "vat_cm2_index",
        "sat_cm2_index",
        "imat_cm2_index",
    ]
    for name, added_terms in (
        ("bmi_score", ["bmi"]),
        ("composition_score", composition_terms),
    ):
        expected_scores, folds = reference_scores(
            patients, [AGE, "sex", "ch_status", *added_terms], fit
        )
        actual_concordance = textbook.concordance(
            time, event, scores_pdf[name].to_numpy(), folds
        )
        assert actual_concordance == pytest.approx(
            textbook.concordance(time, event, expected_scores, folds), abs=0.002
        )
        assert reported_concordance[name] == pytest.approx(actual_concordance)
