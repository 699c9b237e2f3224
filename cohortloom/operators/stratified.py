"""Summary tables stratified by a two-level variable, with an overall column and significance tests."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, inline, lit, lower, max_by, when

from cohortloom.concurrency import run_concurrently
from cohortloom.functions.formatting import cell, is_significant
from cohortloom.functions.levels import get_levels
from cohortloom.functions.numbers import finite
from cohortloom.operators.columns import map_columns
from cohortloom.operators.comparisons import (
    auto_contingency_test,
    chi_square,
    cross_tabulate,
    fisher_exact,
    rank_sum,
)
from cohortloom.operators.reshape import (
    OVERALL,
    explode_with_overall,
    literal_table,
    records,
    union_tables,
)
from cohortloom.operators.results import pivot_results
from cohortloom.operators.summaries import (
    classify_variables,
    describe_categorical,
    describe_continuous,
)
from cohortloom.scratch import checkpoint

# Cell format for a continuous variable: (template over the summary columns, decimal places).
CellStyle = tuple[str, int]
QUARTILES_STYLE = ("{median} ({p25}, {p75})", 1)


@dataclass(frozen=True)
class Variables:
    """The columns to summarise. Categorical variables show their observed levels plus any listed
    in `always_shown`. Variables in `dichotomous` show only the positive level specified there.
    """

    continuous: Sequence[str] = ()
    categorical: Sequence[str] = ()
    always_shown: Mapping[str, Sequence[str]] = field(default_factory=dict)
    dichotomous: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def infer(
        cls, rows: DataFrame, overrides: Mapping[str, str] | None = None
    ) -> "Variables":
        """Infer variable types with `classify_variables`, adding all declared levels to `always_shown`."""
        types = dict(
            classify_variables(rows, overrides)
            .select("variable", "summary_type")
            .collect()
        )
        names = [name for name in rows.columns if name in types]
        categorical = [name for name in names if types[name] != "continuous"]
        positive_levels = [
            _positive_level(name, dtype)
            for name, dtype in rows.dtypes
            if types.get(name) == "dichotomous"
        ]
        return cls(
            [name for name in names if name not in categorical],
            categorical,
            {name: get_levels(rows, name) for name in categorical},
            rows.agg(*positive_levels).first().asDict() if positive_levels else {},
        )

    def among(self, names: Sequence[str]) -> "Variables":
        """Return the subset of variables listed in `names`."""
        return Variables(
            [name for name in names if name in self.continuous],
            [name for name in names if name in self.categorical],
            {
                name: levels
                for name, levels in self.always_shown.items()
                if name in names
            },
            {name: level for name, level in self.dichotomous.items() if name in names},
        )


class TwoGroupComparison:
    """Compares the two groups defined by `group_col`. Rows in neither group are excluded, even from the totals.

    Most methods scan the input more than once, so pass a stored or checkpointed table.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_col: str,
        variables: Variables,
        levels: Sequence[str] = (),
    ):
        self._by = group_col
        self._variables = variables
        self._levels = tuple(levels) or get_levels(rows, group_col)
        if len(self._levels) != 2:
            raise ValueError(f"{group_col} must have two levels to compare.")
        self._rows = rows.filter(col(group_col).isin(*self._levels))
        self._in_first = col(group_col) == self._levels[0]

    def continuous_summary(self) -> DataFrame:
        """Return counts, range, exact quartiles and sd per variable and `group_name`, including empty groups."""
        keys = ["variable", "group_name"]
        combinations = product(self._variables.continuous, (*self._levels, OVERALL))
        grid = literal_table(
            self._rows.sparkSession, combinations, "variable string, group_name string"
        )
        summary = describe_continuous(
            self._numbers().withColumn("group_name", explode_with_overall(self._by)),
            keys,
        )
        return grid.join(summary, keys, "left").fillna(0, ["n", "n_missing"])

    def categorical_summary(self) -> DataFrame:
        """Return the count and percentage of the group's non-missing values per variable, level and `group_name`."""
        required_levels = [
            (name, level)
            for name, levels in self._variables.always_shown.items()
            for level in levels
        ]
        zero_counts = literal_table(
            self._rows.sparkSession,
            [
                (name, level, 0, 0)
                for name, level in (
                    *required_levels,
                    *self._variables.dichotomous.items(),
                )
            ],
            "variable string, level string, first bigint, second bigint",
        )
        counts = (
            self._texts()
            .groupBy("variable", "level")
            .agg(
                count_if(self._in_first).alias("first"),
                count_if(~self._in_first).alias("second"),
            )
            .unionByName(zero_counts)
        )
        group_counts = zip(
            (*self._levels, OVERALL),
            map(expr, ("first", "second", "first + second")),
            strict=True,
        )
        long_counts = counts.select(
            "variable", "level", inline(records(group_counts, ("group_name", "n")))
        )
        summary = describe_categorical(long_counts, ["variable", "group_name"])
        for name, level in self._variables.dichotomous.items():
            summary = summary.filter(
                (col("variable") != name) | (col("level") == level)
            )
        return summary.select(
            "variable", "level", "group_name", "n", "n_missing", "n_group", "percent"
        )

    def rank_sum_tests(self) -> DataFrame:
        """Run `rank_sum` for each continuous variable."""
        tests = rank_sum(self._numbers(), ["variable"], self._in_first)
        return _fill_missing_variables(
            tests, self._variables.continuous, {"n_first": 0, "n_second": 0}
        )

    def chi_square_tests(self) -> DataFrame:
        """Run `chi_square` for each categorical variable."""
        tests = chi_square(self._contingency_tables(), ["variable"])
        return _fill_missing_variables(
            tests, self._variables.categorical, {"n": 0, "n_levels": 0}
        )

    def fisher_tests(self) -> DataFrame:
        """Run `fisher_exact` for each categorical variable."""
        tests = fisher_exact(self._contingency_tables(), ["variable"])
        return _fill_missing_variables(
            tests,
            self._variables.categorical,
            {"n": 0, "n_levels": 0, "status": "degenerate"},
        )

    def table(
        self,
        headings: Sequence[str],
        style: CellStyle = QUARTILES_STYLE,
        styles: Mapping[str, CellStyle] | None = None,
    ) -> DataFrame:
        """Build a table of formatted summaries and test results, one row per continuous variable or categorical level.

        The summary columns are named `overall` and the two `headings`. Continuous variables are formatted
        with `style`, unless overridden per variable in `styles`.
        """
        tasks = {}
        if self._variables.continuous:
            tasks["cells", "continuous"] = lambda: self._continuous_cells(
                style, styles or {}
            )
            tasks["tests", "continuous"] = lambda: self.rank_sum_tests().withColumn(
                "method", lit("rank_sum")
            )
        if self._variables.categorical:
            tasks["cells", "categorical"] = self._categorical_cells
            tasks["tests", "categorical"] = lambda: auto_contingency_test(
                self._contingency_tables(), ["variable"]
            )
        results = run_concurrently(self._rows.sparkSession, tasks)
        cells = union_tables(df for (kind, _), df in results.items() if kind == "cells")
        tests = union_tables(df for (kind, _), df in results.items() if kind == "tests")

        column_names = dict(
            zip((OVERALL, *self._levels), ("overall", *headings), strict=True)
        )
        return (
            pivot_results(
                cells, ["variable", "level"], "group_name", column_names, {"cell": ""}
            )
            .join(tests.select("variable", "method", "p_value"), "variable", "left")
            .fillna({"method": "chi_square"})
            .withColumn("significant", is_significant())
        )

    def _continuous_cells(
        self, style: CellStyle, styles: Mapping[str, CellStyle]
    ) -> DataFrame:
        cell_expr = cell(*style)
        for override in dict.fromkeys(styles.values()):
            names = [name for name in styles if styles[name] == override]
            cell_expr = when(col("variable").isin(names), cell(*override)).otherwise(
                cell_expr
            )
        return self.continuous_summary().withColumns(
            {"level": lit(""), "cell": cell_expr}
        )

    def _categorical_cells(self) -> DataFrame:
        return self.categorical_summary().withColumn("cell", cell("{n} ({percent}%)"))

    def _contingency_tables(self) -> DataFrame:
        return checkpoint(cross_tabulate(self._texts(), ["variable"], self._in_first))

    def _numbers(self) -> DataFrame:
        long_df = self._rows.unpivot(
            self._by, list(self._variables.continuous), "variable", "value"
        )
        return long_df.withColumn("value", finite(col("value").cast("double")))

    def _texts(self) -> DataFrame:
        names = list(self._variables.categorical)
        string_df = map_columns(self._rows, names, lambda column: column.cast("string"))
        return string_df.unpivot(self._by, names, "variable", "level")


def _positive_level(name: str, dtype: str) -> Column:
    """Build an aggregate returning a dichotomous column's positive level as a string, as it appears in the data."""
    if dtype == "string":
        return max_by(name, lower(name)).alias(name)
    return lit(1).cast(dtype).cast("string").alias(name)


def _fill_missing_variables(
    tests: DataFrame, variables: Sequence[str], defaults: dict
) -> DataFrame:
    """Ensure every variable has a result row, using `defaults` for those with no observations."""
    variables_df = literal_table(
        tests.sparkSession, [(name,) for name in variables], "variable string"
    )
    return variables_df.join(tests, "variable", "left").fillna(defaults)
