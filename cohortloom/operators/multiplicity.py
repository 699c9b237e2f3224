"""False discovery rate control for any number of hypothesis tests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cohortloom.operators.ordered import OrderedGroups


def with_q_values(
    tests: DataFrame, family_keys: Sequence[str], test_id: str
) -> DataFrame:
    """Add `q_value`, the Benjamini-Hochberg adjusted `p_value` within each family defined by `family_keys`.

    `test_id` must be unique within a family. Rows with a null p-value are not counted as tests and get a null
    q-value. `tests` is scanned several times, so materialise it first if it is expensive to compute.
    """
    valid_df = tests.filter("p_value IS NOT NULL").withColumn("_tests", lit(1))
    by_p_value_desc = OrderedGroups(valid_df, family_keys, [-col("p_value"), test_id])
    n_tests = col("_tests_total")
    scaled_p_value = col("p_value") * (n_tests / (n_tests - col("_tests_so_far") + 1))
    ranked_df = by_p_value_desc.running_totals(valid_df, ["_tests"]).withColumn(
        "_scaled", scaled_p_value
    )
    adjusted_df = by_p_value_desc.running_minimum(
        ranked_df, "_scaled", "q_value"
    ).select(*tests.columns, "q_value")
    return adjusted_df.unionByName(
        tests.filter("p_value IS NULL"), allowMissingColumns=True
    )
