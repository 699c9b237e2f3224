-- Shipped wells against the newest release, with the unmatched of both sides.
WITH results AS (
    SELECT source_sample_id, ch_status, min(rid) AS call_rid, count(*) AS n_calls
    FROM ch_calls WHERE release_date = (SELECT max(release_date) FROM ch_calls)
    GROUP BY ALL
)
SELECT rid AS manifest_rid, call_rid, source_sample_id, mrn, study_id, ch_status, n_calls,
       CASE WHEN rid IS NULL THEN 'not_shipped' WHEN call_rid IS NULL THEN 'no_result' ELSE 'matched' END AS state
FROM manifest FULL JOIN results USING (source_sample_id)
