-- Each requested sample id, checked against the biobank.
WITH pieces AS (
    SELECT rid AS request_rid, generate_subscripts(ids, 1)::INT AS position, mrn, tumor_id, unnest(ids) AS sample_id
    FROM (SELECT *, string_split_regex(sample_id_germline, '; | or ') AS ids FROM samples_selected)
)
SELECT *, EXISTS (SELECT 1 FROM biobank b WHERE b.mrn = p.mrn AND b.sample_id = p.sample_id) AS in_biobank
FROM pieces p
WHERE sample_id <> ''
