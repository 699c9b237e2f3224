-- The newest calls by patient, with the patient's mutation count and lymphoid flag.
SELECT rid, mrn, source_sample_id, if(ch_status IN ('CH', 'No CH'), ch_status, NULL) AS ch_status, gene, variant_p,
       gene || '_' || coalesce(variant_p, 'NA') AS variant, l_ch,
       if(bool_or(l_ch) OVER patient, 'L-CH', NULL) AS patient_l_ch,
       if(gene IS NULL, NULL, count(*) OVER patient) AS n_mutations
FROM ch_calls JOIN (SELECT DISTINCT source_sample_id, mrn FROM manifest WHERE mrn IS NOT NULL) USING (source_sample_id)
WHERE release_date = (SELECT max(release_date) FROM ch_calls)
WINDOW patient AS (PARTITION BY mrn)
