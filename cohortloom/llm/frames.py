"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
    zeroifnull,
)

from cohortloom.functions.columns import ColumnLike, as_column, quote_identifier
from cohortloom.operators.skew import HotKeys
from cohortloom.scratch import checkpoint


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def digest(value: ColumnLike) -> Column:
    """Return a 128-bit hash of a string: cheap to shuffle, but wide enough to avoid collisions in any corpus."""
    return unhex(substring(sha2(value, 256), 1, 32))


def document_key(*columns: str) -> Column:
    """Return a non-null key shared by rows with the same `doc_id`, `text` and values in the given columns."""
    return digest(to_json(struct("doc_id", xxhash64("text").alias("text"), *columns)))


def pack_rows(df: DataFrame, /, **columns: ColumnLike) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and add the given columns."""
    return df.select(
        struct("*").alias("row"),
        *[as_column(value).alias(name) for name, value in columns.items()],
    )


def unpack_rows(df: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the columns nested by `pack_rows` and append `added_cols`, which replace columns of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *[col(f"row.{quote_identifier(name)}").alias(name) for name in original_cols],
        *added_cols,
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a checkpointed `lookup` with one row per key, handling key skew in `df`.

    The lookup is broadcast if its measured size is within `spark.sql.autoBroadcastJoinThreshold`.
    Otherwise this falls back to `salted_join_lookup`.
    """
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    lookup_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if lookup_bytes <= broadcast_threshold:
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join_lookup(df, lookup, keys, how, census)


def salted_join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a `lookup` that has one row per key and grows with the corpus, salting hot keys.

    Hot keys are detected in `census` if given, otherwise in `df`. `census` should be cheaper to scan
    than `df` and have roughly the same key frequencies.
    """
    hot_keys = HotKeys(df if census is None else census, keys)
    return hot_keys.join(df, lookup.hint("merge"), how, spread_by=spark_partition_id())


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[ColumnLike], **values: Column
) -> DataFrame:
    """Add a column for each of `values` with its exclusive prefix sum, ordered by `order_by`.

    Each range partition is summed by its own task. Only one row per partition is collected and broadcast.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    global_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    local_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        partitioned.groupBy("_range")
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .withColumns(
            {name: zeroifnull(F.sum(name).over(global_window)) for name in values}
        )
    )
    totals = {
        name: col(name) + zeroifnull(F.sum(value).over(local_window))
        for name, value in values.items()
    }
    return (
        partitioned.join(broadcast(partition_offsets), "_range")
        .withColumns(totals)
        .drop("_range")
    )


def group_round_robin(df: DataFrame, group_index: Column, *keys: str) -> GroupedData:
    """Group rows for compute-heavy work on little data, where partitions must not be coalesced by size.

    Groups are assigned to partitions round-robin by `group_index`, which must be determined by `keys`. Hash
    partitioning would put several groups in some partitions and leave others empty.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_partition_id = df.withColumn(
        "_partition", pmod(group_index, lit(n_partitions)).cast("int")
    )
    return with_partition_id.repartitionById(n_partitions, "_partition").groupBy(
        "_partition", *keys
    )
