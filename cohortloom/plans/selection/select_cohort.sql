-- Per scan type and patient, the closest scan before a treatment.
-- uses: base_cohort, scans_by_type
SELECT cohort, b.mrn, registry_rid, scan_rid, service_dt, charge_service_desc,
       date_diff('microsecond', service_dt, first_treatment_dt) / 86400e6 AS scan_gap_days,
       b.* EXCLUDE (mrn, registry_rid)
FROM base_cohort b JOIN scans_by_type s ON s.mrn = b.mrn AND service_dt <= first_treatment_dt
QUALIFY row_number() OVER (PARTITION BY cohort, b.mrn ORDER BY scan_gap_days, registry_rid, scan_rid) = 1
