-- Eligible tumours with a specimen, and body size at treatment.
-- uses: eligible_registry, germline_specimen, treatment_vitals
WITH joined AS (
    SELECT e.rid AS registry_rid, e.* EXCLUDE (rid), g.* EXCLUDE (mrn, tissue_type, gap_days), v.* EXCLUDE (mrn),
           weight / 2.205 AS weight_kg, height / 39.37 AS height_m,
           weight_kg / nullif(height_m * height_m, 0) AS quotient
    FROM eligible_registry e
    JOIN germline_specimen g ON g.mrn = e.mrn
    LEFT JOIN treatment_vitals v ON v.mrn = e.mrn
)
SELECT * EXCLUDE (quotient), if(isfinite(quotient), quotient, NULL) AS bmi,
       CASE WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Healthy'
            WHEN bmi < 30 THEN 'Overweight' WHEN bmi >= 30 THEN 'Obese' END AS bmi_cat
FROM joined
