-- The calls of patients with lymphoid CH, beside their outcome.
-- uses: feature_table, patient_calls
SELECT f.mrn, rid, gene, variant_p, os_event, os_months, sex, race, ethnicity_src_desc, myosteatosis, sarcopenia, bmi
FROM feature_table f
JOIN patient_calls c ON c.mrn = f.mrn AND c.patient_l_ch = f.patient_l_ch
 AND c.ch_status IS NOT DISTINCT FROM f.ch_status AND c.n_mutations IS NOT DISTINCT FROM f.n_mutations
