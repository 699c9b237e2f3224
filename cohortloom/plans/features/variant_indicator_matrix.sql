-- The patient-by-variant matrix in sparse form.
-- uses: patient_calls
WITH vocabulary AS (
    SELECT variant, (row_number() OVER (ORDER BY variant) - 1)::INT AS number
    FROM (SELECT DISTINCT variant FROM patient_calls WHERE variant IS NOT NULL)
)
SELECT mrn, (SELECT count(*)::INT FROM vocabulary) AS n_columns,
       list_sort(list_distinct(list(number))) AS variant_indexes, list_sort(list_distinct(list(variant))) AS variants
FROM patient_calls LEFT JOIN vocabulary USING (variant)
GROUP BY mrn
