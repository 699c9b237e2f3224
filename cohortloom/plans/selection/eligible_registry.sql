-- Tumours of the target site and histology, in sentence case.
WITH cased AS (
    SELECT rid, mrn, tumor_id, first_treatment_dt,
           if(isfinite(age_at_diagnosis_num), age_at_diagnosis_num, NULL) AS age_at_diagnosis_num,
           if(isfinite(survival_time_in_months), survival_time_in_months, NULL) AS survival_time_in_months,
           nullif(upper(left(COLUMNS('_desc|^stage_|^surgery_'), 1))
                  || lower(substr(COLUMNS('_desc|^stage_|^surgery_'), 2)), 'Na')
    FROM registry
)
SELECT * REPLACE (nullif(surgery_radiation_seq_num, 'Not appl') AS surgery_radiation_seq_num)
FROM cased
WHERE primary_site_region_desc = 'Lymphoma' AND histology_desc = 'Malignant lymphoma large b-cell diffuse nos'
