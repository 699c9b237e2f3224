-- Each scan under every cohort that its type qualifies for.
SELECT 'contrast' AS cohort, rid AS scan_rid, mrn, service_dt, charge_service_desc
FROM scans
WHERE charge_service_desc IN (
    SELECT charge_service_desc FROM imaging_types WHERE ideal_cohort_c_ts_post_contrast_only = 1)
UNION ALL
SELECT 'petct', rid, mrn, service_dt, charge_service_desc
FROM scans
WHERE charge_service_desc IN (SELECT charge_service_desc FROM imaging_types WHERE ideal_cohort_pet_ct_only = 1)
