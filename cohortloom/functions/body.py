"""Body size and body composition metrics. Null inputs produce null metrics and categories."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from cohortloom.functions.columns import ColumnLike, as_column
from cohortloom.functions.levels import bucketize, recode, to_binary_factor
from cohortloom.functions.numbers import finite, ratio

# Unit conversions, at the precision of the study protocol.
POUNDS_PER_KG = 2.205
INCHES_PER_METRE = 39.37
CM_PER_INCH = 2.54

# Clinical cut-offs.
BMI_UNDERWEIGHT = 18.5
BMI_OVERWEIGHT = 25.0
BMI_OBESE = 30.0
AVERAGE_BSA = {"Female": 1.6, "Male": 1.9}
SARCOPENIA_SMI = {"Female": 38.5, "Male": 52.4}
MYOSTEATOSIS_HU_LEAN = 41.0
MYOSTEATOSIS_HU_OVERWEIGHT = 33.0
VISCERAL_OBESITY_RATIO = 0.4

# Levels of each categorical variable, reference level first.
WEIGHT_STATUS_LEVELS = ("Underweight", "Healthy", "Overweight", "Obese")
BMI_LEVELS = ("<25", "≥25 - <30", "≥30")
BSA_LEVELS = ("≤ average", "> average")
SARCOPENIA_LEVELS = ("≥ cutoff", "Sarcopenia")
MYOSTEATOSIS_LEVELS = ("No myosteatosis", "Myosteatosis")
VISCERAL_OBESITY_LEVELS = ("Not viscerally obese", "Viscerally obese")


def pounds_to_kg(pounds: ColumnLike) -> Column:
    """Convert pounds to kilograms."""
    return as_column(pounds) / POUNDS_PER_KG


def inches_to_metres(inches: ColumnLike) -> Column:
    """Convert inches to metres."""
    return as_column(inches) / INCHES_PER_METRE


def normalise_by_height(value: ColumnLike, height_m: ColumnLike) -> Column:
    """Divide a value by height in metres squared, so patients of different heights are comparable."""
    height_m = as_column(height_m)
    return ratio(value, height_m * height_m)


def bmi(pounds: ColumnLike, inches: ColumnLike) -> Column:
    """Compute body mass index in kg/m^2. Implausible readings are not filtered."""
    return normalise_by_height(pounds_to_kg(pounds), inches_to_metres(inches))


def body_size_columns(pounds: ColumnLike, inches: ColumnLike) -> dict[str, Column]:
    """Return the `weight_kg`, `height_m` and `bmi` expressions for `withColumns`."""
    return {
        "weight_kg": pounds_to_kg(pounds),
        "height_m": inches_to_metres(inches),
        "bmi": bmi(pounds, inches),
    }


def weight_status(body_mass_index: ColumnLike) -> Column:
    """Bucket BMI into the four categories used for patient selection."""
    return bucketize(
        body_mass_index,
        (BMI_UNDERWEIGHT, BMI_OVERWEIGHT, BMI_OBESE),
        WEIGHT_STATUS_LEVELS,
    )


def bmi_category(body_mass_index: ColumnLike) -> Column:
    """Bucket BMI into the three categories used in the analysis."""
    return bucketize(body_mass_index, (BMI_OVERWEIGHT, BMI_OBESE), BMI_LEVELS)


def body_surface_area(pounds: ColumnLike, inches: ColumnLike) -> Column:
    """Compute body surface area in m^2 using the Du Bois and Du Bois (1916) formula."""
    return finite(
        0.007184
        * F.pow(as_column(inches) * CM_PER_INCH, 0.725)
        * F.pow(pounds_to_kg(pounds), 0.425)
    )


def bsa_category(
    area: ColumnLike, sex: ColumnLike, average: Mapping[str, float] = AVERAGE_BSA
) -> Column:
    """Classify body surface area by whether it exceeds the average for the patient's sex."""
    return to_binary_factor(as_column(area) > recode(sex, average), BSA_LEVELS)


def sarcopenia(
    smi: ColumnLike, sex: ColumnLike, cutoffs: Mapping[str, float] = SARCOPENIA_SMI
) -> Column:
    """Classify sarcopenia: a skeletal muscle index below the cut-off for the patient's sex."""
    return to_binary_factor(as_column(smi) < recode(sex, cutoffs), SARCOPENIA_LEVELS)


def myosteatosis(
    muscle_hu: ColumnLike,
    body_mass_index: ColumnLike,
    lean_cutoff: float = MYOSTEATOSIS_HU_LEAN,
    overweight_cutoff: float = MYOSTEATOSIS_HU_OVERWEIGHT,
) -> Column:
    """Classify myosteatosis (fatty infiltration): muscle density below the cut-off for the patient's BMI."""
    is_lean = as_column(body_mass_index) < BMI_OVERWEIGHT
    cutoff = when(is_lean, lean_cutoff).when(~is_lean, overweight_cutoff)
    return to_binary_factor(as_column(muscle_hu) < cutoff, MYOSTEATOSIS_LEVELS)


def visceral_obesity(
    v_s_ratio: ColumnLike, cutoff: float = VISCERAL_OBESITY_RATIO
) -> Column:
    """Classify visceral obesity: a visceral-to-subcutaneous fat ratio above the cut-off."""
    return to_binary_factor(as_column(v_s_ratio) > cutoff, VISCERAL_OBESITY_LEVELS)
