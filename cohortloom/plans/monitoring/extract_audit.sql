-- Per extract: bad patient numbers, repeated rows and the busiest patient.
WITH contents AS (
    SELECT 'registry' AS table_name, mrn, copies
    FROM (SELECT * EXCLUDE (rid), count(*) AS copies FROM registry GROUP BY ALL)
    UNION ALL
    SELECT 'vital_status', mrn, copies FROM (SELECT * EXCLUDE (rid), count(*) AS copies FROM vital_status GROUP BY ALL)
    UNION ALL
    SELECT 'scans', mrn, copies FROM (SELECT * EXCLUDE (rid), count(*) AS copies FROM scans GROUP BY ALL)
    UNION ALL
    SELECT 'biobank', mrn, copies FROM (SELECT * EXCLUDE (rid), count(*) AS copies FROM biobank GROUP BY ALL)
    UNION ALL
    SELECT 'ht_wt', mrn, copies FROM (SELECT * EXCLUDE (rid), count(*) AS copies FROM ht_wt GROUP BY ALL)
    UNION ALL
    SELECT 'samples_selected', mrn, copies
    FROM (SELECT * EXCLUDE (rid), count(*) AS copies FROM samples_selected GROUP BY ALL)
    UNION ALL
    SELECT 'manifest', mrn, copies FROM (SELECT * EXCLUDE (rid), count(*) AS copies FROM manifest GROUP BY ALL)
), patients AS (
    SELECT table_name, mrn, sum(copies) AS n, sum(copies - 1) AS repeats,
           mrn IN (SELECT mrn FROM registry WHERE mrn IS NOT NULL) AS is_known
    FROM contents GROUP BY table_name, mrn
    UNION ALL
    SELECT unnest(['registry', 'vital_status', 'scans', 'biobank', 'ht_wt', 'samples_selected', 'manifest']),
           NULL, 0, 0, NULL
)
SELECT table_name, sum(n)::BIGINT AS n_rows, count(mrn) AS n_patients, sum(if(mrn IS NULL, n, 0))::BIGINT AS n_null_mrn,
       sum(if(NOT regexp_full_match(mrn, '[1-9][0-9]*'), n, 0))::BIGINT AS n_malformed_mrn,
       sum(if(mrn IS NOT NULL AND NOT is_known, n, 0))::BIGINT AS n_unknown_mrn, sum(repeats)::BIGINT AS n_repeated,
       first(mrn ORDER BY n DESC, mrn) FILTER (mrn IS NOT NULL) AS top_mrn,
       max(if(mrn IS NULL, 0, n))::BIGINT AS top_rows
FROM patients
GROUP BY table_name
