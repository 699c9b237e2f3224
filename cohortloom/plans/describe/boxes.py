"""Box plot statistics for body composition."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from cohortloom.operators.reshape import records
from cohortloom.operators.summaries import BoxPlot, box_plot
from cohortloom.plans.codebook import SLICE_MEASURES
from cohortloom.plans.features.composition import PROPORTIONS
from cohortloom.plans.features.table import read_features
from cohortloom.scratch import checkpoint
from cohortloom.sources.snapshots import Snapshots

FEATURES_BY_GROUP = {
    "bmi_cat": SLICE_MEASURES,
    "ch_status": (*SLICE_MEASURES, *PROPORTIONS),
}


def composition_box_plots(features: DataFrame) -> BoxPlot:
    """Compute box plot statistics and outlier patients per grouping variable, level and feature."""
    points = [
        (by, col(by), name, col(name))
        for by, names in FEATURES_BY_GROUP.items()
        for name in names
    ]
    group_keys = ["by_variable", "level", "feature"]
    unpivoted = features.select("mrn", inline(records(points, [*group_keys, "value"])))
    return box_plot(unpivoted.filter("level IS NOT NULL"), group_keys)


def box_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Compute box plot statistics for body composition by BMI category and CH status, and save all outliers."""
    columns = ["mrn", *FEATURES_BY_GROUP, *SLICE_MEASURES, *PROPORTIONS]
    plot = composition_box_plots(checkpoint(read_features(spark, input_dir, columns)))
    Snapshots(spark, output_dir, run_date).save("box_outliers", plot.outliers)
    return plot.boxes
