"""Build the feature table used by all summaries and models."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, struct

from cohortloom.functions.levels import with_column_metadata
from cohortloom.functions.text import null_if
from cohortloom.operators.quantiles import TERTILE_LEVELS, scale_by_sd, with_ntiles
from cohortloom.operators.reshape import union_tables
from cohortloom.operators.skew import HotKeys
from cohortloom.plans.cleaning.analysis import (
    ROW_KEY,
    assemble_analysis,
    read_analysis_inputs,
)
from cohortloom.plans.codebook import LABELS, LEVELS, MODELLED_GENES
from cohortloom.plans.features.composition import (
    COMPOSITION_COLUMNS,
    SCALED_FEATURES,
    TERTILE_FEATURES,
    with_composition,
)
from cohortloom.plans.features.mutations import mutation_profiles, link_latest_calls
from cohortloom.scratch import checkpoint, columnar_copy

TERTILE_COLUMNS = {f"{name}_tertcat": name for name in TERTILE_FEATURES}
SCALED_COLUMNS = {f"{name}_sdhr": name for name in SCALED_FEATURES}
CARRIER_COLUMNS = ("n_mutations", "genes", "variants", *MODELLED_GENES.values())
FEATURE_LEVELS = LEVELS | dict.fromkeys(TERTILE_COLUMNS, TERTILE_LEVELS)
FEATURE_LABELS = LABELS | {
    column: LABELS[name] for column, name in SCALED_COLUMNS.items() if name in LABELS
}


def build_feature_table(
    analysis: DataFrame,
    calls: DataFrame,
    columns: Iterable[str] | None = None,
    *,
    outside_carriers: bool = True,
    busy: HotKeys | None = None,
    is_stored: bool = False,
) -> DataFrame:
    """Add body composition, tertiles, SD-scaled features and the mutations in `calls` to the analysis table.

    Tertiles and standard deviations are computed over the full analysis table. Its stored CH status
    is then replaced with the status from `calls`: patients without calls are dropped, and patients with
    two statuses get one row per status. With `outside_carriers`, mutation carriers with no analysis row,
    such as controls, get a row containing only the MRN and `CARRIER_COLUMNS`. This retains every
    mutation but overstates mutation prevalence.

    Pass `columns` to skip computing tertiles and scaled features that are not requested. Pass known hot keys
    as `busy` to avoid scanning `analysis` for skewed MRNs. Set `is_stored` if `analysis` is already materialised:
    the tertile and scaling passes then read the columns they need directly, without an intermediate copy.
    """
    df = analysis.drop("ch_status").withColumn(
        "ethnicity_src_desc", null_if("ethnicity_src_desc", "UNKNOWN")
    )
    derived_cols = (
        *COMPOSITION_COLUMNS,
        *TERTILE_COLUMNS,
        *SCALED_COLUMNS,
        "ch_status",
        "patient_l_ch",
        *CARRIER_COLUMNS,
    )
    columns = list(dict.fromkeys(columns or (*df.columns, *derived_cols)))

    busy = busy or HotKeys(analysis, ["mrn"])
    row_key = struct(*ROW_KEY)
    profiles = _prune_columns(
        mutation_profiles(calls), ["mrn", "statuses", "n_mutations", *columns]
    )
    if outside_carriers or "variants" in columns:
        profiles = columnar_copy(profiles)
    # Variants per patient are unbounded, so join them last to avoid materialising them on every intermediate row.
    defer_join = is_stored or "variants" in columns
    df = with_composition(df)
    if not defer_join:
        df = busy.join(df, profiles, "left", row_key)

    tertile_cols = [
        name for column, name in TERTILE_COLUMNS.items() if column in columns
    ]
    scaled_cols = [name for column, name in SCALED_COLUMNS.items() if column in columns]
    key_cols = ROW_KEY if tertile_cols or defer_join else ()
    cohort = _prune_columns(
        df, ["mrn", "statuses", *columns, *scaled_cols, *tertile_cols, *key_cols]
    )
    if (tertile_cols or scaled_cols) and not is_stored:
        cohort = columnar_copy(cohort) if tertile_cols else checkpoint(cohort)
    df = scale_by_sd(with_ntiles(cohort, tertile_cols, ROW_KEY), scaled_cols)
    if defer_join:
        df = busy.join(df, profiles, "left", row_key)
    if outside_carriers:
        carriers = _prune_columns(
            profiles.filter("n_mutations IS NOT NULL"), ["mrn", *CARRIER_COLUMNS]
        )
        unmatched_carriers = carriers.join(
            cohort.select("mrn").distinct(), "mrn", "left_anti"
        )
        df = union_tables(
            [df, unmatched_carriers.withColumn("statuses", expr("array(string(NULL))"))]
        )
    features = df.withColumn("ch_status", explode("statuses"))
    return with_column_metadata(
        features.select(*columns), FEATURE_LEVELS, FEATURE_LABELS
    )


def read_features_and_calls(
    spark: SparkSession,
    input_dir: str,
    columns: Iterable[str] | None,
    outside_carriers: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Compute the requested feature columns from the raw extracts and return them with the underlying calls."""
    extracts = read_analysis_inputs(spark, input_dir)
    analysis, hot_keys = assemble_analysis(**extracts)
    calls = link_latest_calls(extracts["ch_calls"], extracts["manifest"])
    return (
        build_feature_table(
            analysis, calls, columns, outside_carriers=outside_carriers, busy=hot_keys
        ),
        calls,
    )


def read_features(
    spark: SparkSession,
    input_dir: str,
    columns: Iterable[str] | None,
    outside_carriers: bool = False,
) -> DataFrame:
    """Compute the requested feature columns from the raw extracts.

    Carriers outside the cohort have no status, outcome or exposure, so only callers that count all rows need them.
    """
    return read_features_and_calls(spark, input_dir, columns, outside_carriers)[0]


def feature_table(
    spark: SparkSession, input_dir: str, outside_carriers: bool = True
) -> DataFrame:
    """Enrich the analysis table with body composition, tertiles, SD-scaled features and the latest mutations."""
    return read_features(spark, input_dir, None, outside_carriers)


def _prune_columns(rows: DataFrame, required_cols: list[str]) -> DataFrame:
    return rows.select(*[name for name in rows.columns if name in required_cols])
