"""Exact running row and distinct counts. Spark does not support exact distinct aggregations on streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from cohortloom.operators.joins import join_on
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.streaming.sink import upsert_stream


def maintain_distinct_counts(
    stream_df: DataFrame, distinct_col: Column, table: KeyedTable
) -> DataFrame:
    """Maintain `n_rows` and `n_distinct` (the distinct non-null count of `distinct_col`) per key of `table`.

    The state store has one entry per key and value, plus a null-valued entry that counts all rows for
    the key. An aggregation is used instead of `dropDuplicates` so duplicates are combined before the
    shuffle. A value is new if its earliest and latest batch timestamps match; in a streaming query,
    `current_timestamp` is the micro-batch timestamp and does not change on replay.
    """
    value_counts_df = (
        stream_df.select(
            *table.keys, explode(array(distinct_col, lit(None))).alias("identity")
        )
        .withColumn("batch_time", current_timestamp())
        .groupBy(*table.keys, "identity")
        .agg(
            count("*").alias("n"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def merge_counts(batch_df: DataFrame) -> DataFrame:
        counts_df = batch_df.groupBy(*table.keys).agg(
            F.max(when(isnull("identity"), col("n"))).alias("n_rows"),
            count_if(isnotnull("identity") & col("is_new")).alias("n_distinct"),
        )
        joined_df = join_on(
            counts_df,
            table.read_or_empty(counts_df),
            table.keys,
            "left",
            null_safe=True,
            suffix="_before",
        )
        return joined_df.selectExpr(
            *table.keys,
            "n_rows",
            "n_distinct + zeroifnull(n_distinct_before) AS n_distinct"
        )

    return upsert_stream(value_counts_df, table, merge_counts)
