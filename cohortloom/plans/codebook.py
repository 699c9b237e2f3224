"""Study codebook: eligibility criteria, categorical levels and display labels."""

from cohortloom.functions import body

TARGET_SITE = "Lymphoma"
TARGET_HISTOLOGY = "Malignant lymphoma large b-cell diffuse nos"
STUDY_ID_MARKER = "Lymphoma_"
SPECIMEN_GRACE_DAYS = 7

# Contrast agent changes tissue density, so each scan type forms its own cohort. The values are
# the names of the corresponding flags in the list of imaging types.
COHORT_FLAGS = {
    "contrast": "ideal_cohort_c_ts_post_contrast_only",
    "petct": "ideal_cohort_pet_ct_only",
}
COHORTS = tuple(COHORT_FLAGS)

# Blood samples from which germline DNA can be extracted.
BLOOD_TISSUE_TYPES = ("Blood",)
BLOOD_SAMPLE_TYPES = ("Buffy Coat", "Genomic DNA", "MNC", "Unprocessed Liquid Tissue")

SLICE_MEASURES = ("muscle_cm2", "imat_cm2", "vat_cm2", "sat_cm2", "muscle_hu")
CH_LEVELS = ("No CH", "CH")
LYMPHOID_CH = "L-CH"
# Genes mutated often enough to model, mapped to their 0/1 indicator columns.
MODELLED_GENES = {
    gene: f"mutation_gene_{gene.lower()}" for gene in ("DNMT3A", "PPM1D", "TET2")
}

# Maps the registry's cause-of-death descriptions to study labels.
RECORDED_CAUSES = {
    "THIS CANCER": "This cancer",
    "ANOTHER CANCER": "Another cancer",
    "HEART OR VESSELS": "Cardiovascular",
    "INFECTION": "Infection",
}
OTHER_CAUSE = "Other or unknown"
CAUSES_OF_DEATH = (*RECORDED_CAUSES.values(), OTHER_CAUSE)

# Ordered levels of the analysis variables. The first is the reference level in models.
LEVELS = {
    "race": ("White", "Other"),
    "ch_status": CH_LEVELS,
    "bmi_cat": body.BMI_LEVELS,
    "bsa_cat": body.BSA_LEVELS,
    "sarcopenia": body.SARCOPENIA_LEVELS,
    "myosteatosis": body.MYOSTEATOSIS_LEVELS,
    "visceral_obesity": body.VISCERAL_OBESITY_LEVELS,
}
# Descriptive tables report sex as recorded, but models use only these two values.
MODEL_LEVELS = {"sex": ("Female", "Male")}

# Display labels in published tables.
LABELS = {
    "age_at_diagnosis_num": "Patient age",
    "sex": "Sex",
    "race": "Race",
    "race_cr_src_desc_1": "Race (raw)",
    "ethnicity_src_desc": "Ethnicity",
    "histology_desc": "Histology",
    "survival_time_in_months": "Survival time (months, registry)",
    "os_months": "Follow-up from treatment (months)",
    "os_event": "Deaths",
    "bmi": "BMI (kg/m², continuous)",
    "bmi_cat": "BMI (kg/m², categorical)",
    "bsa_du_bois": "BSA (Dubois formula)",
    "bsa_cat": "BSA (categorical)",
    "weight_kg": "Weight (kg)",
    "height_m": "Height (m)",
    "v_s_ratio": "V/S ratio",
    "visceral_obesity": "Visceral obesity",
    "tat_cm2": "TAT",
    "smi": "SMI",
    "sarcopenia": "Sarcopenia",
    "myosteatosis": "Myosteatosis",
    "vat_cm2_index": "VAT (index)",
    "sat_cm2_index": "SAT (index)",
    "imat_cm2_index": "IMAT (index)",
    "tat_cm2_index": "TAT (index)",
    "muscle_proportion": "Muscle proportion",
    "vat_proportion": "VAT proportion",
    "sat_proportion": "SAT proportion",
    "imat_proportion": "IMAT proportion",
    "ch_status": "CH status",
}
