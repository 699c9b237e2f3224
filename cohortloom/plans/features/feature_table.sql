-- The analysis rows of sequenced patients with all features, and the mutation carriers outside the study.
-- uses: analysis_with_composition, feature_tertiles, scaled_features, patient_calls
WITH sequenced AS (
    SELECT a.* EXCLUDE (ch_status) REPLACE (nullif(ethnicity_src_desc, 'UNKNOWN') AS ethnicity_src_desc),
           COLUMNS('_tertcat$'), COLUMNS('_sdhr$'), c.ch_status, patient_l_ch
    FROM analysis_with_composition a
    JOIN feature_tertiles t ON t.manifest_rid = a.manifest_rid
     AND [t.call_rid, t.request_rid, t.registry_rid, t.status_rid]
         IS NOT DISTINCT FROM [a.call_rid, a.request_rid, a.registry_rid, a.status_rid]
    JOIN scaled_features s ON s.manifest_rid = a.manifest_rid
     AND [s.call_rid, s.request_rid, s.registry_rid, s.status_rid]
         IS NOT DISTINCT FROM [a.call_rid, a.request_rid, a.registry_rid, a.status_rid]
    JOIN (SELECT DISTINCT mrn, ch_status, patient_l_ch FROM patient_calls) c ON c.mrn = a.mrn
), carriers AS (
    SELECT mrn AS carrier, max(n_mutations) AS n_mutations, list_sort(list(DISTINCT gene)) AS carried_genes,
           list_sort(list(DISTINCT variant)) AS carried_variants
    FROM patient_calls WHERE gene IS NOT NULL GROUP BY mrn
), everyone AS (
    SELECT * FROM sequenced
    UNION ALL BY NAME SELECT carrier AS mrn FROM carriers ANTI JOIN analysis_with_composition a ON a.mrn = carrier
)
SELECT everyone.*, n_mutations, coalesce(carried_genes, []) AS genes, coalesce(carried_variants, []) AS variants,
       list_contains(genes, 'DNMT3A')::INT AS mutation_gene_dnmt3a,
       list_contains(genes, 'PPM1D')::INT AS mutation_gene_ppm1d,
       list_contains(genes, 'TET2')::INT AS mutation_gene_tet2
FROM everyone LEFT JOIN carriers ON carrier = mrn
