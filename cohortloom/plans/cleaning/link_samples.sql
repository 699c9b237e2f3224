-- Shipped study samples with their first CH status and the request that they answer.
WITH statuses AS (
    SELECT source_sample_id, if(ch_status IN ('CH', 'No CH'), ch_status, NULL) AS status, min(rid) AS call_rid
    FROM ch_calls WHERE release_date = (SELECT min(release_date) FROM ch_calls)
    GROUP BY ALL
), requests AS (
    SELECT DISTINCT *, unnest(string_split_regex(sample_id_germline, '; | or ')) AS listed FROM samples_selected
)
SELECT call_rid, m.rid AS manifest_rid, r.rid AS request_rid, m.mrn, study_id, status AS ch_status,
       m.source_sample_id AS sample_id_requested, dna_aliquot_number_1_lv_id AS sample_id_germline,
       tumor_id, collection_dt_germline, sample_type_germline, sample_family_id_germline
FROM manifest m
LEFT JOIN statuses s ON s.source_sample_id = m.source_sample_id
LEFT JOIN requests r ON r.mrn = m.mrn AND nullif(r.listed, '') = m.source_sample_id
WHERE contains(study_id, 'Lymphoma_')
