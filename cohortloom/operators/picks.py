"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.columns import ColumnLike


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row for each key by `order`, which should end with a unique tie-breaker.

    Spark plans this as a partial `WindowGroupLimit`: each task keeps one row per key before the
    shuffle, so even a hot key with a third of all rows shuffles at most one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
