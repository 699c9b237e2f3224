"""Screen every mutated gene and variant for association with BMI and body composition.

There are too many variants to fit a model for each. The score test for a single-exposure logistic model needs
only the carriers' count and exposure sum, with no fitting. Exposures are therefore pre-aggregated per patient and
joined once to each patient's mutations, so non-carrier rows are never scanned per mutation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    var_pop,
    zeroifnull,
)

from cohortloom.functions.formatting import is_significant
from cohortloom.functions.tails import chi_square_upper
from cohortloom.operators.comparisons import apply_statistic_udf
from cohortloom.operators.multiplicity import with_q_values
from cohortloom.operators.reshape import records, union_tables
from cohortloom.plans.describe.prevalence import explode_mutation_items
from cohortloom.plans.features.exposures import TISSUE_COLUMNS
from cohortloom.plans.features.table import read_features_and_calls
from cohortloom.scratch import checkpoint

SCREENED_EXPOSURES = ("bmi", *TISSUE_COLUMNS)
# The chi-square approximation is unreliable if carriers or non-carriers have fewer rows than this.
MIN_GROUP_ROWS = 10


def scan_associations(
    features: DataFrame,
    calls: DataFrame,
    exposures: Sequence[str] = SCREENED_EXPOSURES,
    min_rows: int = MIN_GROUP_ROWS,
) -> DataFrame:
    """Return one result per (gene or variant, exposure) pair, over the `n` feature rows with a non-null exposure.

    A pair is `tested` if carriers and non-carriers each have at least `min_rows` rows and the exposure is not
    constant; otherwise its results are null. `mean_difference` is the carrier mean minus the non-carrier mean.
    `statistic` is the score test statistic: n times the squared correlation between exposure and carrier status.
    `q_value` controls the false discovery rate within each kind and exposure, and determines `significant`.
    """
    patients = checkpoint(features.select("mrn", *exposures))
    cohort_stats = dict(
        zip(
            exposures,
            patients.agg(*map(_exposure_stats, exposures)).first(),
            strict=True,
        )
    )

    # Sum deviations from the mean rather than raw values to avoid catastrophic cancellation.
    aggs = {f"{name}_rows": count(name) for name in exposures}
    aggs |= {
        f"{name}_excess": F.sum(col(name) - mean)
        for name, (_, mean, *_) in cohort_stats.items()
    }
    by_patient = patients.groupBy("mrn").agg(
        *[column.alias(name) for name, column in aggs.items()]
    )
    by_item = (
        explode_mutation_items(by_patient, calls)
        .groupBy("kind", "item")
        .agg(*[F.sum(n).alias(n) for n in aggs])
    )
    constants = {
        name: (lit(n).cast("bigint"), variance, varies)
        for name, (n, _, variance, varies) in cohort_stats.items()
    }
    by_exposure = records(
        [
            (name, *constants[name], col(f"{name}_rows"), col(f"{name}_excess"))
            for name in exposures
        ],
        ("exposure", "n", "variance", "varies", "n_carriers", "excess"),
    )
    n = col("n")
    n_carriers = col("n_carriers")
    deviation_sum = col("excess")
    is_testable = col("varies") & (least(n_carriers, n - n_carriers) >= min_rows)
    pairs = checkpoint(
        by_item.select("kind", "item", inline(by_exposure)).withColumn(
            "tested", is_testable
        )
    )

    mean_diff = deviation_sum / n_carriers + deviation_sum / (n - n_carriers)
    tests = (
        pairs.filter("tested")
        .withColumns(
            {
                "mean_difference": mean_diff,
                "statistic": deviation_sum * mean_diff / col("variance"),
            }
        )
        .withColumn(
            "p_value",
            apply_statistic_udf(
                lambda statistic: chi_square_upper(statistic, 1), "statistic"
            ),
        )
    )
    adjusted = with_q_values(checkpoint(tests), ["kind", "exposure"], "item")
    results = union_tables(
        [
            adjusted.withColumn("significant", is_significant("q_value")),
            pairs.filter("NOT tested"),
        ]
    )
    return results.drop("variance", "varies", "excess")


def mutation_association_scan(
    spark: SparkSession, input_dir: str, outside_carriers: bool = True
) -> DataFrame:
    """Test every mutated gene and variant against BMI and body composition, controlling the false discovery rate."""
    return scan_associations(
        *read_features_and_calls(
            spark, input_dir, ["mrn", *SCREENED_EXPOSURES], outside_carriers
        )
    )


def _exposure_stats(exposure: str) -> Column:
    """Return a struct of the exposure's count, mean, variance and whether it varies. All fields are non-null."""
    varies = ~F.min(exposure).eqNullSafe(F.max(exposure))
    return struct(
        count(exposure),
        zeroifnull(avg(exposure)),
        zeroifnull(var_pop(exposure)),
        varies,
    )
