-- Each request as a first-choice sample and the rest.
WITH cut AS (
    SELECT rid, mrn, regexp_replace(sample_id_germline, ' or ', '; ') AS ids, strpos(ids, '; ') AS place
    FROM samples_selected
)
SELECT rid, mrn, if(place > 0, left(ids, place - 1), ids) AS sample_id_1,
       if(place > 0, substr(ids, place + 2), NULL) AS sample_id_2,
       coalesce(contains(sample_id_2, '; ') OR contains(sample_id_2, ' or '), false) AS is_fused
FROM cut
