-- The typed records of the delivered request files, with the malformed ones flagged.
-- uses: request_records
WITH texts AS (
    SELECT file_name, r.record_no, len(r.fields) <> len(h.fields) AS is_ragged, [
        nullif(nullif(trim(r.fields[list_position(h.fields, name)], ' '), ''), 'NA')
        FOR name IN ['mrn', 'tumor_id', 'collection_dt_germline', 'sample_type_germline', 'sample_family_id_germline',
                     'sample_id_germline', 'note']
    ] AS given
    FROM request_records r JOIN request_records h USING (file_name)
    WHERE r.record_no > 0 AND h.record_no = 0
)
SELECT file_name, record_no, given[1] AS mrn,
       if(given[2] SIMILAR TO '[0-9]{1,18}', try_cast(given[2] AS BIGINT), NULL) AS tumor_id,
       if(given[3] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z)?'
          AND given[3] NOT LIKE '0000%', try_cast(given[3] AS TIMESTAMP), NULL) AS collection_dt_germline,
       given[4] AS sample_type_germline, given[5] AS sample_family_id_germline, given[6] AS sample_id_germline,
       given[7] AS note,
       is_ragged OR (given[2] IS NULL) <> (tumor_id IS NULL)
           OR (given[3] IS NULL) <> (collection_dt_germline IS NULL) AS is_bad
FROM texts
