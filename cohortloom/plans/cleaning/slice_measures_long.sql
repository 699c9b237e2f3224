-- The finite measures of each slice as rows.
SELECT rid, slice_name, split_part(measure, '_', 1) AS tissue, split_part(measure, '_', 2) AS unit,
       list_position(['muscle_hu', 'muscle_cm2', 'vat_cm2', 'sat_cm2', 'imat_cm2'], measure)::INT AS measure_order,
       value
FROM body_comp UNPIVOT (value FOR measure IN (muscle_cm2, imat_cm2, vat_cm2, sat_cm2, muscle_hu))
WHERE isfinite(value)
