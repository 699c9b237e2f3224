-- Each eligible patient's closest pre-treatment scans, once all scans have arrived.
-- uses: scans_by_type, eligible_registry
SELECT cohort, mrn, rid AS registry_rid, scan_rid, service_dt,
       date_diff('microsecond', service_dt, first_treatment_dt) / 86400e6 AS gap_days,
       count(DISTINCT scan_rid) OVER (PARTITION BY cohort, mrn) AS n_scans
FROM scans_by_type JOIN eligible_registry USING (mrn)
WHERE service_dt <= first_treatment_dt
QUALIFY row_number() OVER (PARTITION BY cohort, mrn ORDER BY gap_days, rid, scan_rid) = 1
