-- Fifteen features divided by their sample standard deviation.
-- uses: analysis_with_composition
WITH features AS (
    SELECT call_rid, manifest_rid, request_rid, registry_rid, status_rid, mrn,
           muscle_cm2, imat_cm2, vat_cm2, sat_cm2, muscle_hu, tat_cm2, smi, vat_cm2_index, sat_cm2_index,
           imat_cm2_index, tat_cm2_index, muscle_proportion, vat_proportion, sat_proportion, imat_proportion
    FROM analysis_with_composition
), scaled AS (
    SELECT * EXCLUDE (feature, x), feature || '_sdhr' AS name,
           x / if(min(x) OVER whole < max(x) OVER whole, stddev_samp(x) OVER whole, NULL) AS per_sd
    FROM features UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^smi$|_cm2|_hu$|_proportion$')))
    WINDOW whole AS (PARTITION BY feature)
)
SELECT * FROM scaled PIVOT (max(per_sd) FOR name IN (
    'muscle_cm2_sdhr', 'imat_cm2_sdhr', 'vat_cm2_sdhr', 'sat_cm2_sdhr', 'muscle_hu_sdhr', 'tat_cm2_sdhr',
    'smi_sdhr', 'vat_cm2_index_sdhr', 'sat_cm2_index_sdhr', 'imat_cm2_index_sdhr', 'tat_cm2_index_sdhr',
    'muscle_proportion_sdhr', 'vat_proportion_sdhr', 'sat_proportion_sdhr', 'imat_proportion_sdhr'))
