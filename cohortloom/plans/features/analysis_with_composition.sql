-- The analysis table with every body-composition feature.
-- uses: analysis_table
SELECT *,
       muscle_cm2 / nullif(height_m * height_m, 0) AS smi,
       vat_cm2 / nullif(height_m * height_m, 0) AS vat_cm2_index,
       sat_cm2 / nullif(height_m * height_m, 0) AS sat_cm2_index,
       imat_cm2 / nullif(height_m * height_m, 0) AS imat_cm2_index,
       vat_cm2_index + sat_cm2_index + imat_cm2_index AS tat_cm2_index,
       vat_cm2 + sat_cm2 + imat_cm2 AS tat_cm2,
       vat_cm2 / nullif(sat_cm2, 0) AS v_s_ratio,
       muscle_cm2 / nullif(muscle_cm2 + vat_cm2 + sat_cm2 + imat_cm2, 0) AS muscle_proportion,
       vat_cm2 / nullif(muscle_cm2 + vat_cm2 + sat_cm2 + imat_cm2, 0) AS vat_proportion,
       sat_cm2 / nullif(muscle_cm2 + vat_cm2 + sat_cm2 + imat_cm2, 0) AS sat_proportion,
       imat_cm2 / nullif(muscle_cm2 + vat_cm2 + sat_cm2 + imat_cm2, 0) AS imat_proportion,
       CASE smi < CASE sex WHEN 'Female' THEN 38.5 WHEN 'Male' THEN 52.4 END
            WHEN true THEN 'Sarcopenia' WHEN false THEN '≥ cutoff' END AS sarcopenia,
       CASE muscle_hu < CASE WHEN bmi < 25 THEN 41 WHEN bmi >= 25 THEN 33 END
            WHEN true THEN 'Myosteatosis' WHEN false THEN 'No myosteatosis' END AS myosteatosis,
       CASE v_s_ratio > 0.4 WHEN true THEN 'Viscerally obese' WHEN false THEN 'Not viscerally obese' END
           AS visceral_obesity
FROM analysis_table
