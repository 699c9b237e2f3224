-- Every cell of the patient-by-gene matrix.
-- uses: patient_calls
WITH cells AS (
    SELECT mrn, list(gene) AS carried,
           unnest((SELECT list(DISTINCT gene) FROM patient_calls WHERE gene IS NOT NULL)) AS candidate
    FROM patient_calls GROUP BY mrn
)
SELECT mrn, candidate AS gene, list_contains(carried, candidate)::INT AS present FROM cells
