-- The carriers of each gene and each variant.
-- uses: feature_table, patient_calls
WITH items AS (
    SELECT 'gene' AS kind, unnest(genes) AS item, mrn FROM feature_table
    UNION ALL
    SELECT 'variant', variant, mrn
    FROM feature_table JOIN (SELECT DISTINCT mrn, variant FROM patient_calls WHERE variant IS NOT NULL) USING (mrn)
), counted AS (
    SELECT kind, item, count(*) AS n, count(DISTINCT mrn) AS n_patients, (SELECT count(*) FROM feature_table) AS n_total
    FROM items GROUP BY kind, item
)
SELECT *, 100e0 * n / n_total AS percent FROM counted
