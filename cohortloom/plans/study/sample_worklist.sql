-- Each selected patient's milestones on the way to analysis, and their next step.
-- uses: select_cohort, request_csv_scan, link_samples, patient_calls, latest_slice
WITH followed AS (
    SELECT mrn, cohort, tumor_id, scan_rid, service_dt, collection_dt_germline, sample_type_germline,
           sample_family_id_germline, sample_id_germline,
           EXISTS (FROM samples_selected o WHERE o.mrn = p.mrn)
               OR EXISTS (FROM request_csv_scan o WHERE o.mrn = p.mrn AND NOT is_bad) AS requested,
           EXISTS (FROM link_samples o WHERE o.mrn = p.mrn) AS shipped,
           EXISTS (FROM patient_calls o WHERE o.mrn = p.mrn) AS sequenced,
           EXISTS (FROM latest_slice o WHERE o.mrn = p.mrn) AS measured
    FROM select_cohort p
    WHERE cohort = 'petct' OR NOT EXISTS (FROM select_cohort o WHERE o.mrn = p.mrn AND o.cohort = 'petct')
)
SELECT *, CASE WHEN NOT (requested OR shipped) THEN 'request' WHEN NOT shipped THEN 'ship'
               WHEN NOT sequenced THEN 'sequence' WHEN NOT measured THEN 'measure' ELSE 'done' END AS next_step
FROM followed
