-- Fifteen features cut into thirds of equal count.
-- uses: analysis_with_composition
WITH features AS (
    SELECT call_rid, manifest_rid, request_rid, registry_rid, status_rid, mrn,
           smi, vat_cm2_index, sat_cm2_index, imat_cm2_index, tat_cm2_index, muscle_hu, vat_cm2, sat_cm2, imat_cm2,
           tat_cm2, v_s_ratio, muscle_proportion, vat_proportion, sat_proportion, imat_proportion
    FROM analysis_with_composition
), tiled AS (
    SELECT * EXCLUDE (feature, x), feature || '_tertcat' AS name,
           if(x IS NULL, NULL, ['Low', 'Medium', 'High'][ntile(3) OVER (
               PARTITION BY feature, x IS NULL
               ORDER BY x, call_rid NULLS LAST, manifest_rid, request_rid NULLS LAST, registry_rid NULLS LAST,
                        status_rid NULLS LAST)]) AS tile
    FROM features UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^smi$|_cm2|_hu$|_ratio$|_proportion$')))
)
SELECT * FROM tiled PIVOT (max(tile) FOR name IN (
    'smi_tertcat', 'vat_cm2_index_tertcat', 'sat_cm2_index_tertcat', 'imat_cm2_index_tertcat',
    'tat_cm2_index_tertcat', 'muscle_hu_tertcat', 'vat_cm2_tertcat', 'sat_cm2_tertcat', 'imat_cm2_tertcat',
    'tat_cm2_tertcat', 'v_s_ratio_tertcat', 'muscle_proportion_tertcat', 'vat_proportion_tertcat',
    'sat_proportion_tertcat', 'imat_proportion_tertcat'))
