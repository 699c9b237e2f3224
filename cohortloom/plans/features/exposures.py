"""Per-SD body-composition exposures shared by both model families."""

from typing import NamedTuple

from cohortloom.plans.features.composition import INDEX_BY_TISSUE, PROPORTION_BY_TISSUE

TISSUE_NAMES = {"muscle": "Muscle", "vat": "VAT", "sat": "SAT", "imat": "IMAT"}


class Exposure(NamedTuple):
    """A tissue measure, either indexed to height or expressed as a proportion of the slice."""

    approach: str
    tissue: str
    column: str


TISSUE_EXPOSURES = tuple(
    Exposure(approach, tissue, f"{feature}_sdhr")
    for approach, features in (
        ("Indexed", INDEX_BY_TISSUE),
        ("Proportion", PROPORTION_BY_TISSUE),
    )
    for tissue, feature in features.items()
)
TISSUE_COLUMNS = tuple(exposure.column for exposure in TISSUE_EXPOSURES)
# Plot label for each exposure column.
TISSUE_LABELS = {
    column: TISSUE_NAMES[tissue] for _, tissue, column in TISSUE_EXPOSURES
} | {"smi_sdhr": "SMI"}
