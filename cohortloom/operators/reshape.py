"""Helpers to union DataFrames and to split, pack and explode columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.functions.columns import ColumnLike, as_column

OVERALL = "Overall"


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as a layout or a list of levels.

    Converting through Arrow produces a local relation, which has a known size and needs no Spark task.
    """
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, recording each row's source name in a leading `tag_col` column."""
    return union_tables(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def records(rows: Iterable[Sequence], names: Sequence[str]) -> Column:
    """Build an array with one struct per row of literals and Columns. Use `inline` to expand it into rows."""
    return array(
        *[
            struct(
                *[
                    lit(value).alias(name)
                    for name, value in zip(names, row, strict=True)
                ]
            )
            for row in rows
        ]
    )


def aggregate_to_rows(
    df: DataFrame, rows: Iterable[Sequence], names: Sequence[str]
) -> DataFrame:
    """Build a fixed-shape report in a single pass. Each entry of `rows` lists literals and aggregates over `df`."""
    return df.agg(records(rows, names).alias("rows")).select(inline("rows"))


def explode_with_overall(group_col: ColumnLike) -> Column:
    """Return a generator expression that emits each row twice: for its own group and for 'Overall'."""
    return explode(array(as_column(group_col).cast("string"), lit(OVERALL)))


def split_columns(
    df: DataFrame, input_col: ColumnLike, pattern: str, output_cols: Sequence[str]
) -> DataFrame:
    """Split a string into `output_cols`. Missing parts are null, and the last column holds any remainder."""
    parts = split(input_col, pattern, len(output_cols))
    return df.withColumns({name: get(parts, i) for i, name in enumerate(output_cols)})


def explode_list(
    df: DataFrame, input_col: str, pattern: str, output_col: str, max_parts: int = -1
) -> DataFrame:
    """Explode a delimited string into one row per non-empty element, with its 1-based `position` in the list."""
    parts = posexplode(split(input_col, pattern, max_parts)).alias(
        "position", output_col
    )
    return (
        df.select(*[name for name in df.columns if name != input_col], parts)
        .where(col(output_col) != "")
        .withColumn("position", col("position") + 1)
    )


def pack_lists(
    structs: Column,
    subgroup: str,
    values: Sequence[str],
    value_sep: str,
    group_sep: str,
) -> list[Column]:
    """Serialise an array of structs, sorted by subgroup, to delimited strings: one for subgroups and one per value.

    Values are joined with `value_sep` within a subgroup and `group_sep` between subgroups. A string is null
    if any of its elements is null.
    """

    def prepend_separator(name: str, element: Column, index: Column) -> Column:
        is_same_subgroup = element[subgroup].eqNullSafe(
            get(structs, index - 1)[subgroup]
        )
        return concat(
            when(index == 0, "").when(is_same_subgroup, value_sep).otherwise(group_sep),
            element[name],
        )

    packed_cols = {subgroup: array_join(array_distinct(structs[subgroup]), group_sep)}
    packed_cols |= {
        name: array_join(transform(structs, partial(prepend_separator, name)), "")
        for name in values
    }
    return [
        when(forall(structs[name], isnotnull), column).alias(name)
        for name, column in packed_cols.items()
    ]
