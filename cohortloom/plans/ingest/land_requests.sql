-- For every delivered request file: whether it loads, its records and the declared columns that it lacks.
-- uses: request_records, request_csv_scan
WITH headers AS (
    SELECT file_name, [name FOR name IN declared IF NOT list_contains(fields, name)] AS missing,
           list_has_any(fields, declared) AS is_recognised
    FROM (
        SELECT *, ['collection_dt_germline', 'mrn', 'note', 'sample_family_id_germline', 'sample_id_germline',
                   'sample_type_germline', 'tumor_id'] AS declared
        FROM request_records WHERE record_no = 0
    )
)
SELECT file_name, CASE is_recognised WHEN true THEN 'loaded' WHEN false THEN 'unrecognised' ELSE 'empty' END AS status,
       count(record_no) AS n_rows, count(record_no) FILTER (is_bad OR NOT is_recognised) AS n_bad_rows,
       coalesce(missing, []) AS missing_columns
FROM request_files LEFT JOIN headers USING (file_name) LEFT JOIN request_csv_scan USING (file_name)
GROUP BY ALL
