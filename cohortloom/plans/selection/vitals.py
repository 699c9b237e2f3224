"""Select each patient's weight and height readings closest to an anchor date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct, when

from cohortloom.functions.columns import all_not_null
from cohortloom.functions.dates import calendar_date
from cohortloom.functions.numbers import is_finite
from cohortloom.operators.asof import closeness
from cohortloom.sources.extracts import read_extract

VALUE_COLUMNS = {"weight": "vitals_value_weight", "height": "vitals_value_height"}
UNIT_COLUMNS = {"weight": "vitals_units_lbs", "height": "vitals_units_in"}


def select_closest_readings(readings: DataFrame, anchor_date: Column) -> DataFrame:
    """Select each patient's closest weight and height on or before the anchor date, or else the closest after.

    Patients missing either measure are dropped. If every reading's gap to the anchor is null, the lowest
    `rid` is used. Values are not converted. `treatment_start_dt` comes from the weight reading, and
    `same_start` indicates whether it matches the height reading's.
    """
    dated = readings.filter("mrn IS NOT NULL").withColumn(
        "date", calendar_date("vitals_dtm")
    )
    dated = dated.withColumn("gap", datediff(anchor_date, "date")).withColumn(
        "closeness", closeness(col("gap"))
    )
    sort_keys = ("closeness", "rid")
    aggregates, select_exprs = [], []
    for measure, value_column in VALUE_COLUMNS.items():
        is_valid = is_finite(value_column)
        unit_column = UNIT_COLUMNS[measure]
        details_column = f"about_{measure}"
        # Both aggregates select the same row. Separating them lets Spark prune the details when only values are needed.
        aggregates.append(
            F.min(when(is_valid, struct(*sort_keys, value_column)))[value_column].alias(
                measure
            )
        )
        details = struct(*sort_keys, unit_column, "date", "gap", "treatment_start_dt")
        aggregates.append(F.min(when(is_valid, details)).alias(details_column))
        select_exprs += [
            measure,
            f"{details_column}.{unit_column} AS {measure}_unit",
            f"{details_column}.date AS {measure}_date",
            f"if({details_column}.gap >= 0, {details_column}.gap, NULL) AS {measure}_days_before",
            f"if({details_column}.gap < 0, -{details_column}.gap, NULL) AS {measure}_days_after",
        ]
    closest_readings = (
        dated.groupBy("mrn").agg(*aggregates).filter(all_not_null(*VALUE_COLUMNS))
    )
    same_start = "about_weight.treatment_start_dt <=> about_height.treatment_start_dt AS same_start"
    return closest_readings.selectExpr(
        "mrn", "about_weight.treatment_start_dt", *select_exprs, same_start
    )


def vitals_at_treatment(ht_wt: DataFrame) -> DataFrame:
    """Return weight and height at treatment start for patients whose two readings share a `treatment_start_dt`."""
    return (
        select_closest_readings(ht_wt, calendar_date("treatment_start_dt"))
        .filter("same_start")
        .drop("same_start")
    )


def treatment_vitals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each patient's closest weight and height on or before treatment start, or else the closest after."""
    return vitals_at_treatment(read_extract(spark, input_dir, "ht_wt"))
