"""Audit a new extract for invalid MRNs, duplicate rows and patients with unusually high row counts."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from cohortloom.operators.ordered import OrderedGroups
from cohortloom.operators.reshape import literal_table, union_tagged
from cohortloom.operators.skew import lookup_join
from cohortloom.sources.extracts import read_extracts
from cohortloom.sources.snapshots import Snapshots

AUDITED_TABLES = (
    "registry",
    "vital_status",
    "scans",
    "biobank",
    "ht_wt",
    "samples_selected",
    "manifest",
)
FLAG_REASONS = ("null_mrn", "malformed_mrn", "unknown_mrn", "repeated")
VALID_MRN_PATTERN = r"^[1-9][0-9]*\z"


def flag_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one (table_name, rid, reason) row per violation. Duplicates after the first occurrence are 'repeated'."""
    known_mrns = (
        tables["registry"].select("mrn").distinct().withColumn("is_known", lit(True))
    )
    checks = {
        "null_mrn": isnull("mrn"),
        "malformed_mrn": ~col("mrn").rlike(VALID_MRN_PATTERN),
        "unknown_mrn": isnotnull("mrn") & isnull("is_known"),
    }
    reasons = array(*[when(condition, reason) for reason, condition in checks.items()])
    invalid_mrns = (
        lookup_join(_union_mrns(tables), known_mrns, ["mrn"], "left")
        .select("table_name", "rid", explode(reasons).alias("reason"))
        .filter("reason IS NOT NULL")
    )
    duplicates = union_tagged(
        {name: _find_duplicate_rows(table) for name, table in tables.items()},
        "table_name",
    )
    return invalid_mrns.unionByName(duplicates.withColumn("reason", lit("repeated")))


def summarise_audit(tables: Mapping[str, DataFrame], flagged: DataFrame) -> DataFrame:
    """Return each table's row and patient counts, violation counts by reason, and the patient with the most rows."""
    has_mrn = isnotnull("mrn")
    table_stats = (
        _union_mrns(tables)
        .groupBy("table_name", "mrn")
        .count()
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("n_rows"),
            count("mrn").alias("n_patients"),
            min_by("mrn", when(has_mrn, struct(-col("count"), "mrn"))).alias("top_mrn"),
            F.max(when(has_mrn, col("count"))).alias("top_rows"),
        )
    )
    violation_counts = flagged.groupBy("table_name").agg(
        *[
            count_if(col("reason") == reason).alias(f"n_{reason}")
            for reason in FLAG_REASONS
        ]
    )
    return (
        literal_table(
            flagged.sparkSession, [(name,) for name in tables], "table_name string"
        )
        .join(table_stats, "table_name", "left")
        .join(violation_counts, "table_name", "left")
        .fillna(0)
        .select(
            "table_name",
            "n_rows",
            "n_patients",
            *[f"n_{reason}" for reason in FLAG_REASONS],
            "top_mrn",
            "top_rows",
        )
    )


def extract_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Validate a new extract's columns, save each flagged row with its reason, and return violation counts."""
    tables = read_extracts(spark, input_dir, *AUDITED_TABLES)
    return summarise_audit(
        tables,
        Snapshots(spark, output_dir, run_date).save("flagged_rows", flag_rows(tables)),
    )


def _union_mrns(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_tagged(
        {name: table.select("rid", "mrn") for name, table in tables.items()},
        "table_name",
    )


def _find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the `rid` of each duplicate row after the first occurrence.

    All data columns are compared, with null equal to null and NaN to NaN. The leading hash only speeds up the sort.
    """
    data_cols = df.drop("rid").columns
    hashed = df.withColumns({"digest": xxhash64(*data_cols), "copies": lit(1)})
    numbered = OrderedGroups(hashed, ["digest", *data_cols], ["rid"]).running_totals(
        hashed, ["copies"]
    )
    return numbered.filter("copies_so_far > 1").select("rid")
