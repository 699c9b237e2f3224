"""Statistical report: build all sixteen published tables from one feature table."""

import datetime as dt
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from cohortloom.concurrency import run_concurrently
from cohortloom.functions.formatting import is_significant
from cohortloom.models.design import required_columns
from cohortloom.operators.reshape import literal_table, union_tagged
from cohortloom.plans.cleaning.analysis import ROW_KEY, get_or_create_analysis_snapshots
from cohortloom.plans.codebook import MODELLED_GENES, SLICE_MEASURES
from cohortloom.plans.describe.boxes import composition_box_plots
from cohortloom.plans.describe.headings import LABELLED_VARIABLES, tabulate_headings
from cohortloom.plans.describe.lymphoid import LISTED_COLUMNS, list_lymphoid_calls
from cohortloom.plans.describe.prevalence import (
    count_carriers,
    tabulate_mutation_counts,
)
from cohortloom.plans.describe.summaries import CATEGORICAL, CONTINUOUS
from cohortloom.plans.describe.tables import (
    CHARACTERISTICS,
    tabulate_characteristics,
    tabulate_composition,
)
from cohortloom.plans.features.mutations import CALL_INPUTS, link_latest_calls
from cohortloom.plans.features.table import build_feature_table
from cohortloom.plans.regression.grid import GRID, estimate_odds_ratios
from cohortloom.plans.regression.tables import (
    compare_genes,
    build_odds_ratio_forest_data,
)
from cohortloom.plans.survival.curves import estimate_cohort_curves, compare_curves
from cohortloom.plans.survival.grid import (
    ADJUSTED_MODELS,
    SCREENING_MODELS,
    estimate_both_grids,
)
from cohortloom.plans.survival.tables import (
    compare_models,
    format_bmi_models,
    build_hazard_ratio_forest_data,
)
from cohortloom.scratch import columnar_copy
from cohortloom.sources.extracts import read_extracts
from cohortloom.sources.snapshots import Snapshots

REQUIRED_ANALYSIS_COLUMNS = (*ROW_KEY, "mrn", *CHARACTERISTICS, *SLICE_MEASURES)
HEADING_COLUMNS = (*LABELLED_VARIABLES, *MODELLED_GENES.values())
REPORTED_COLUMNS = (
    *HEADING_COLUMNS,
    *LISTED_COLUMNS,
    *CONTINUOUS,
    *CATEGORICAL,
    *required_columns([*GRID, *SCREENING_MODELS, *ADJUSTED_MODELS.values()]),
)


def publish_report(
    features: DataFrame, calls: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Save every result table, then save and return their overview. `features` should be materialised.

    Sections are independent, so they run concurrently. Each model grid is fitted once.
    Heading metadata (labels, group sizes, carriers of the modelled genes) is saved in auxiliary tables,
    which are excluded from the overview.
    """
    sections = {
        "logistic models": lambda: _build_logistic_tables(features),
        "survival models": lambda: _build_survival_tables(features),
        "characteristics": lambda: {"table_one": tabulate_characteristics(features)},
        "composition": lambda: {
            "body_composition_table": tabulate_composition(features)
        },
        "box plots": lambda: {"box_stats": composition_box_plots(features).boxes},
        "curves": lambda: {
            "kaplan_meier": estimate_cohort_curves(features),
            "log_rank_test": compare_curves(features),
        },
        "mutations": lambda: _build_mutation_tables(features, calls),
    }
    tasks = {
        name: partial(_publish_section, build, snapshots)
        for name, build in sections.items()
    }
    tasks["headings"] = partial(_publish_headings, features, snapshots)
    results = run_concurrently(snapshots.spark, tasks)
    published = {table: df for name in sections for table, df in results[name].items()}
    return snapshots.save("study_report", _build_overview(published, features.count()))


def report_on_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    snapshot_date: dt.date,
    outside_carriers: bool = True,
) -> DataFrame:
    """Publish the report from the analysis table saved on `snapshot_date` and the latest variant calls."""
    snapshots = Snapshots(spark, output_dir, snapshot_date)
    features, calls = _load_features_and_calls(
        snapshots, input_dir, REPORTED_COLUMNS, outside_carriers
    )
    return publish_report(snapshots.save("report_features", features), calls, snapshots)


def study_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
    outside_carriers: bool = True,
) -> DataFrame:
    """Publish all summary, regression and survival tables from the analysis table for the run date.

    If set, `output_dir` must contain that snapshot, which is not modified. Otherwise it is built in a new directory.
    """
    snapshots = get_or_create_analysis_snapshots(spark, input_dir, output_dir, run_date)
    return report_on_snapshot(
        spark, input_dir, snapshots.folder, snapshots.run_date, outside_carriers
    )


def report_labels(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Publish only the report's auxiliary tables: variable labels and group sizes."""
    snapshots = get_or_create_analysis_snapshots(spark, input_dir, output_dir, run_date)
    features, _ = _load_features_and_calls(
        snapshots, input_dir, HEADING_COLUMNS, outside_carriers=False
    )
    return _publish_headings(features, snapshots)


def _load_features_and_calls(
    snapshots: Snapshots, input_dir: str, columns: Iterable[str], outside_carriers: bool
) -> tuple[DataFrame, DataFrame]:
    analysis = snapshots.load("analysis_table", required=REQUIRED_ANALYSIS_COLUMNS)
    calls = columnar_copy(
        link_latest_calls(**read_extracts(snapshots.spark, input_dir, *CALL_INPUTS))
    )
    return (
        build_feature_table(
            analysis, calls, columns, outside_carriers=outside_carriers, is_stored=True
        ),
        calls,
    )


def _publish_headings(features: DataFrame, snapshots: Snapshots) -> DataFrame:
    return snapshots.save_all(tabulate_headings(features))["report_labels"]


def _publish_section(
    build: Callable[[], dict[str, DataFrame]], snapshots: Snapshots
) -> dict[str, DataFrame]:
    return snapshots.save_all(build())


def _build_logistic_tables(features: DataFrame) -> dict[str, DataFrame]:
    odds_ratios = estimate_odds_ratios(features)
    return {
        "odds_ratios": odds_ratios,
        "gene_model_comparison": compare_genes(odds_ratios),
        "forest_odds_ratios": build_odds_ratio_forest_data(odds_ratios),
    }


def _build_survival_tables(features: DataFrame) -> dict[str, DataFrame]:
    screening, adjusted = estimate_both_grids(features)
    return {
        "cox_univariable": screening,
        "cox_adjusted_grid": adjusted,
        "cox_model_comparison": compare_models(adjusted),
        "hazard_ratio_table": format_bmi_models(adjusted),
        "forest_hazard_ratios": build_hazard_ratio_forest_data(adjusted),
    }


def _build_mutation_tables(
    features: DataFrame, calls: DataFrame
) -> dict[str, DataFrame]:
    return {
        "mutation_prevalence": count_carriers(features, calls),
        "mutation_count_distribution": tabulate_mutation_counts(features),
        "lymphoid_ch_listing": list_lymphoid_calls(features, calls),
    }


def _build_overview(
    published: dict[str, DataFrame], cohort_row_count: int
) -> DataFrame:
    """Count the rows of each published table and, if it has p-values, how many are significant."""
    has_p_value = {name: "p_value" in df.columns for name, df in published.items()}
    combined = union_tagged(
        {
            name: df.select(["p_value"] if has_p_value[name] else [])
            for name, df in published.items()
        },
        "result",
    )
    counts = combined.groupBy("result").agg(
        count("*").alias("n_rows"), count_if(is_significant()).alias("n_below")
    )
    all_tables = literal_table(
        combined.sparkSession, has_p_value.items(), "result string, is_tested boolean"
    )
    return (
        all_tables.join(counts, "result", "left")
        .fillna(0)
        .selectExpr("result", "n_rows", "if(is_tested, n_below, NULL) AS n_significant")
        .withColumn("cohort_rows", lit(cohort_row_count).cast("bigint"))
    )
