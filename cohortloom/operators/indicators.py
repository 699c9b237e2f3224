"""Key-by-item indicator matrices, with columns derived from the data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from cohortloom.operators.ordered import OrderedGroups
from cohortloom.operators.skew import HotKeys


def build_vocabulary(df: DataFrame, item_col: str) -> DataFrame:
    """Return every distinct non-null item, regardless of frequency, with a 0-based `index` in code-point order."""
    items = (
        df.select(item_col)
        .dropna()
        .distinct()
        .withColumns({"_known": isnotnull(item_col), "_one": lit(1)})
    )
    ranked_df = OrderedGroups(items, ["_known"], [item_col]).running_totals(
        items, ["_one"]
    )
    return ranked_df.select(
        (col("_one_so_far") - 1).cast("int").alias("index"), item_col
    )


def with_column_names(vocabulary: DataFrame, item_col: str) -> DataFrame:
    """Add a sanitised `column_name` per item. The index suffix disambiguates items differing only by case or dots."""
    sanitised = regexp_replace(lower(item_col), "[^a-z0-9]+", "_")
    return vocabulary.withColumn(
        "column_name", concat_ws("_", lit(item_col), sanitised, "index")
    )


def collect_item_sets(df: DataFrame, key_col: str, item_col: str) -> DataFrame:
    """Return one row per key with an array of its distinct non-null items."""
    return df.groupBy(key_col).agg(collect_set(item_col).alias(item_col))


def one_hot(df: DataFrame, item_col: str, columns: Mapping[str, str]) -> DataFrame:
    """Replace the scalar or array `item_col` with 0/1 indicators. `columns` maps each output name to its item."""
    items = (
        col(item_col)
        if isinstance(df.schema[item_col].dataType, ArrayType)
        else array(item_col)
    )
    flags = [
        zeroifnull(array_contains(items, value).cast("int")).alias(name)
        for name, value in columns.items()
    ]
    return df.select(*df.drop(item_col).columns, *flags)


def dense_matrix(
    df: DataFrame, key_col: str, item_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per key with a 0/1 presence column per item, aggregating before expanding to wide format."""
    return one_hot(collect_item_sets(df, key_col, item_col), item_col, columns)


def matrix_cells(
    item_sets: DataFrame, key_col: str, item_col: str, vocabulary: DataFrame
) -> DataFrame:
    """Return a 0/1 `present` flag for every key and vocabulary item, given the output of `collect_item_sets`."""
    cells = item_sets.select(
        key_col,
        col(item_col).alias("_held"),
        vocabulary.agg(collect_list(item_col)).scalar().alias("_items"),
    )
    cells = cells.withColumn(item_col, explode("_items"))
    return cells.select(
        key_col,
        item_col,
        array_contains("_held", col(item_col)).cast("int").alias("present"),
    )


def sparse_matrix(
    df: DataFrame, key_col: str, item_col: str, vocabulary: DataFrame
) -> DataFrame:
    """Return one row per key with `n_columns`, the ascending `indexes` of its non-zero entries and their `items`."""
    indexed_df = HotKeys(df, [item_col]).join(
        df.select(key_col, item_col).distinct(), vocabulary, "left", spread_by=key_col
    )
    entries = sort_array(
        collect_list(when(isnotnull(item_col), struct("index", item_col)))
    ).alias("ones")
    return (
        indexed_df.groupBy(key_col)
        .agg(entries)
        .select(
            key_col,
            lit(vocabulary.count()).alias("n_columns"),
            col("ones")["index"].alias("indexes"),
            col("ones")[item_col].alias("items"),
        )
    )
