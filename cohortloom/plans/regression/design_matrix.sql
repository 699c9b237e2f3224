-- The coded, complete rows of the model of CH on age, sex, race and BMI category.
-- uses: feature_table
SELECT call_rid, manifest_rid, request_rid, registry_rid, status_rid, mrn, (ch_status = 'CH')::INT AS outcome,
       age_at_diagnosis_num, (sex = 'Male')::INT AS sex_male, (race = 'Other')::INT AS race_other,
       (bmi_cat = '≥25 - <30')::INT AS bmi_25_to_30, (bmi_cat = '≥30')::INT AS bmi_30_up
FROM feature_table
WHERE ch_status IS NOT NULL AND age_at_diagnosis_num IS NOT NULL AND sex IN ('Female', 'Male')
  AND race IS NOT NULL AND bmi_cat IS NOT NULL
