-- The release before the newest, with the order and label of its CH status.
SELECT rid, release_date AS snapshot_date, source_sample_id,
       if(ch_status IN ('No CH', 'CH'), ch_status, NULL) AS ch_status,
       CASE ch_status WHEN 'No CH' THEN 1 WHEN 'CH' THEN 2 END AS status_order, 'CH status' AS status_label,
       gene, variant_p, l_ch
FROM ch_calls
WHERE release_date = (SELECT list_min(max(DISTINCT release_date, 2)) FROM ch_calls)
