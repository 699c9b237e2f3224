-- Scans per type and month, once all have arrived.
-- uses: scans_by_type
SELECT coalesce(t.cohort, 'other') AS cohort, date_trunc('month', s.service_dt)::DATE AS month_start,
       count(*) AS n_rows, count(DISTINCT (s.mrn, s.service_dt, s.charge_service_desc)) AS n_scans
FROM scans s LEFT JOIN scans_by_type t ON t.scan_rid = s.rid
WHERE s.mrn IS NOT NULL AND s.service_dt IS NOT NULL
GROUP BY ALL
