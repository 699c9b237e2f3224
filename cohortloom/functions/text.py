"""String expressions that differ from the closest Spark built-ins in handling case, nulls or missing matches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    lower,
    regexp_extract,
    split,
    substr,
    substring,
    upper,
    when,
)

from cohortloom.functions.columns import ColumnLike, as_column
from cohortloom.functions.numbers import whole_number


def sentence_case(text: ColumnLike) -> Column:
    """Uppercase the first character and lowercase the rest, without trimming whitespace."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def extract(text: ColumnLike, pattern: str, group: int = 0) -> Column:
    """Extract the first match of `pattern`, or one of its groups. Return null rather than '' if nothing matches."""
    return when(as_column(text).rlike(pattern), regexp_extract(text, pattern, group))


def replace_first(text: ColumnLike, pattern: str, replacement: str) -> Column:
    """Replace only the first match of `pattern`. The replacement is treated as a literal."""
    return array_join(split(text, pattern, 2), replacement)


def unite(*values: ColumnLike, separator: str = "_", null_text: str = "NA") -> Column:
    """Concatenate values with `separator`, replacing nulls with `null_text` instead of skipping them."""
    return array_join(
        array(*[as_column(value).cast("string") for value in values]),
        separator,
        null_text,
    )


def null_if(text: ColumnLike, *null_values: str) -> Column:
    """Replace any of the missing-value markers in `null_values` with null."""
    text = as_column(text)
    return when(~text.isin(*null_values), text)


def id_text(number: ColumnLike) -> Column:
    """Format a numeric id as plain digits (12345678, not 1.2345678E7). Return null for non-integers."""
    return whole_number(number).cast("string")
