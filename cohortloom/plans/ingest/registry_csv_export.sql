-- The registry after a trip through CSV, which loses only empty text, NA and non-finite numbers.
SELECT rid, nullif(nullif(mrn, ''), 'NA') AS mrn, tumor_id, first_treatment_dt,
       if(isfinite(age_at_diagnosis_num), age_at_diagnosis_num, NULL) AS age_at_diagnosis_num,
       if(isfinite(survival_time_in_months), survival_time_in_months, NULL) AS survival_time_in_months,
       nullif(nullif(COLUMNS('_desc|^stage_|^surgery_'), ''), 'NA')
FROM registry
