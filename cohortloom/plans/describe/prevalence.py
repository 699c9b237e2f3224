"""Mutation prevalence in the cohort."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_string,
    isnotnull,
    lit,
    replace,
)

from cohortloom.functions.formatting import cell
from cohortloom.functions.numbers import percent
from cohortloom.operators.reshape import union_tables
from cohortloom.operators.skew import HotKeys
from cohortloom.operators.summaries import CONTINUOUS_MIN_VALUES, describe_continuous
from cohortloom.plans.features.table import read_features, read_features_and_calls
from cohortloom.scratch import checkpoint
from cohortloom.sources.snapshots import Snapshots


def explode_mutation_items(patients: DataFrame, calls: DataFrame) -> DataFrame:
    """Expand each patient's single row to one row per distinct mutation `item`, of `kind` 'gene' or 'variant'."""
    mutation_items = (
        calls.unpivot("mrn", ["gene", "variant"], "kind", "item")
        .filter("item IS NOT NULL")
        .distinct()
    )
    return HotKeys(calls, ["mrn"]).join(mutation_items, patients, spread_by="item")


def count_carriers(features: DataFrame, calls: DataFrame) -> DataFrame:
    """Count the feature rows and distinct patients for each mutated gene and each variant."""
    rows_per_patient = checkpoint(
        features.groupBy("mrn").agg(count("*").alias("n_rows"))
    )
    n_total = lit(rows_per_patient.agg(F.sum("n_rows")).first()[0]).cast("bigint")
    return (
        explode_mutation_items(rows_per_patient, calls)
        .groupBy("kind", "item")
        .agg(F.sum("n_rows").alias("n"), count("*").alias("n_patients"))
        .withColumns({"n_total": n_total, "percent": percent("n", n_total)})
    )


def tabulate_mutation_counts(features: DataFrame) -> DataFrame:
    """Count feature rows by number of mutations. Patients with no mutations are treated as missing, not zero."""
    counts = checkpoint(features.groupBy("n_mutations").agg(count("*").alias("n")))
    totals = dict(counts.groupBy(isnotnull("n_mutations")).sum("n").collect())
    n_carriers, n_missing = (
        lit(totals.get(is_carrier, 0)).cast("bigint") for is_carrier in (True, False)
    )
    return counts.dropna().withColumns(
        {"percent": percent("n", n_carriers), "n_missing": n_missing}
    )


def format_mutation_counts(features: DataFrame, calls: DataFrame) -> DataFrame:
    """Format the count tables: 'gene' and 'variant' indicator sections, plus a summary of `n_mutations`.

    `n_mutations` is summarised as categorical if it has few distinct values, and otherwise by its quartiles.
    """
    prefix = format_string("mutation_%s_", "kind")
    indicators = count_carriers(features, calls).select(
        col("kind").alias("section"),
        concat(prefix, "item").alias("variable"),
        replace(col("item"), prefix).alias("label"),
        lit("dichotomous").alias("summary_type"),
        lit("1").alias("level"),
        "n",
        lit(0).cast("bigint").alias("n_missing"),
        "n_total",
        _count_cell().alias("cell"),
    )
    counts = tabulate_mutation_counts(features)
    if counts.count() < CONTINUOUS_MIN_VALUES:
        summary_type = "categorical"
        level = col("n_mutations").cast("string")
        text = _count_cell()
        summary = counts
    else:
        values = features.select(
            lit(1).alias("everyone"), col("n_mutations").cast("double").alias("value")
        )
        summary_type = "continuous"
        level = lit("")
        text = cell("{median} ({p25}, {p75})", 1)
        summary = describe_continuous(values, ["everyone"])
    constants = {
        "section": "gene",
        "variable": "n_mutations",
        "label": "n_mutations",
        "summary_type": summary_type,
    }
    literal_columns = {name: lit(value) for name, value in constants.items()}
    summary = summary.withColumns(
        literal_columns
        | {"level": level, "n_total": lit(features.count()), "cell": text}
    )
    return summary.select(indicators.columns).union(indicators)


def mutation_prevalence(
    spark: SparkSession, input_dir: str, outside_carriers: bool = True
) -> DataFrame:
    """Compute the count and percentage of the cohort carrying each mutated gene and each variant."""
    return count_carriers(
        *read_features_and_calls(spark, input_dir, ["mrn"], outside_carriers)
    )


def mutation_count_distribution(
    spark: SparkSession, input_dir: str, outside_carriers: bool = True
) -> DataFrame:
    """Tabulate the number of mutations per patient."""
    return tabulate_mutation_counts(
        read_features(spark, input_dir, ["n_mutations"], outside_carriers)
    )


def mutation_count_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
    outside_carriers: bool = True,
) -> DataFrame:
    """Publish the gene and variant count tables, with formatted cells and the cohort size."""
    features, calls = read_features_and_calls(
        spark, input_dir, ["mrn", "n_mutations"], outside_carriers
    )
    counts = checkpoint(format_mutation_counts(checkpoint(features), calls))
    sections = {
        f"{name}_count_table": counts.filter(col("section") == name)
        for name in ("gene", "variant")
    }
    return union_tables(
        Snapshots(spark, output_dir, run_date).save_all(sections).values()
    )


def _count_cell() -> Column:
    return concat(col("n").cast("string"), cell(" ({percent}%)", 1))
