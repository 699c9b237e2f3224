"""Body composition: muscle, and visceral (VAT), subcutaneous (SAT), intermuscular (IMAT) and total (TAT) fat."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cohortloom.functions import body
from cohortloom.functions.numbers import finite, ratio
from cohortloom.operators.quantiles import scale_by_sd, with_ntiles
from cohortloom.plans.cleaning.analysis import (
    ROW_KEY,
    build_analysis_table,
    read_analysis_inputs,
)
from cohortloom.plans.codebook import SLICE_MEASURES
from cohortloom.scratch import checkpoint

TISSUES = ("muscle", "vat", "sat", "imat")
# Index column (area divided by height squared) for each tissue. SMI is the skeletal muscle index.
INDEX_BY_TISSUE = {
    "muscle": "smi",
    "vat": "vat_cm2_index",
    "sat": "sat_cm2_index",
    "imat": "imat_cm2_index",
}
PROPORTION_BY_TISSUE = {tissue: f"{tissue}_proportion" for tissue in TISSUES}
INDEXES = (*INDEX_BY_TISSUE.values(), "tat_cm2_index")
PROPORTIONS = tuple(PROPORTION_BY_TISSUE.values())
COMPOSITION_COLUMNS = (
    *INDEXES,
    "tat_cm2",
    "v_s_ratio",
    *PROPORTIONS,
    "sarcopenia",
    "myosteatosis",
    "visceral_obesity",
)

TERTILE_FEATURES = (
    *INDEXES,
    "muscle_hu",
    "vat_cm2",
    "sat_cm2",
    "imat_cm2",
    "tat_cm2",
    "v_s_ratio",
    *PROPORTIONS,
)
SCALED_FEATURES = (*SLICE_MEASURES, "tat_cm2", *INDEXES, *PROPORTIONS)


def with_composition(analysis: DataFrame) -> DataFrame:
    """Add `COMPOSITION_COLUMNS`. The input must contain the slice measures, `height_m`, `bmi` and `sex`."""
    area = {tissue: col(f"{tissue}_cm2") for tissue in TISSUES}
    total_area = area["muscle"] + area["vat"] + area["sat"] + area["imat"]
    with_measures = analysis.withColumns(
        {
            **{
                INDEX_BY_TISSUE[tissue]: body.normalise_by_height(
                    area[tissue], "height_m"
                )
                for tissue in TISSUES
            },
            **{
                PROPORTION_BY_TISSUE[tissue]: ratio(area[tissue], total_area)
                for tissue in TISSUES
            },
            "tat_cm2": finite(area["vat"] + area["sat"] + area["imat"]),
            "v_s_ratio": ratio(area["vat"], area["sat"]),
        }
    )
    return with_measures.withColumns(
        {
            "tat_cm2_index": finite(
                expr("vat_cm2_index + sat_cm2_index + imat_cm2_index")
            ),
            "sarcopenia": body.sarcopenia("smi", "sex"),
            "myosteatosis": body.myosteatosis("muscle_hu", "bmi"),
            "visceral_obesity": body.visceral_obesity("v_s_ratio"),
        }
    )


def body_composition_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive indexed areas, tissue proportions, sarcopenia, myosteatosis and visceral obesity."""
    return _read_composition(spark, input_dir, COMPOSITION_COLUMNS)


def feature_tertiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bin fifteen body-composition features into equal-sized Low, Medium and High tertiles."""
    return with_ntiles(
        checkpoint(_read_composition(spark, input_dir, TERTILE_FEATURES)),
        TERTILE_FEATURES,
        ROW_KEY,
    ).drop(*TERTILE_FEATURES)


def scaled_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scale fifteen body-composition features by their standard deviation, so effects are reported per SD."""
    return scale_by_sd(
        checkpoint(_read_composition(spark, input_dir, SCALED_FEATURES)),
        SCALED_FEATURES,
    ).drop(*SCALED_FEATURES)


def _read_composition(
    spark: SparkSession, input_dir: str, feature_columns: tuple[str, ...]
) -> DataFrame:
    analysis = build_analysis_table(**read_analysis_inputs(spark, input_dir))
    return with_composition(analysis).select(*ROW_KEY, "mrn", *feature_columns)
