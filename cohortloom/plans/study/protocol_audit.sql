-- Each analysis row against the inclusion criteria, and the type of the scan behind its slice.
-- uses: analysis_table, eligible_registry, scans_by_type
WITH checked AS (
    SELECT call_rid, manifest_rid, request_rid, registry_rid, status_rid, mrn,
           EXISTS (FROM eligible_registry e WHERE e.rid = a.registry_rid) AS eligible,
           EXISTS (
               FROM biobank b
               WHERE b.mrn = a.mrn AND b.sample_id = a.sample_id_requested AND lower(tissue_type) = 'blood'
                 AND lower(sample_type) IN ('buffy coat', 'genomic dna', 'mnc', 'unprocessed liquid tissue')
           ) AS blood_sample,
           EXISTS (
               FROM biobank b
               WHERE b.mrn = a.mrn AND b.sample_id = a.sample_id_requested
                 AND specimen_collection_dt <= a.first_treatment_dt + INTERVAL 7 DAY
           ) AS sample_before,
           coalesce(scan_date <= first_treatment_dt::DATE, false) AS slice_before,
           coalesce(weight_date <= first_treatment_dt::DATE, false) AS weight_before,
           coalesce(height_date <= first_treatment_dt::DATE, false) AS height_before,
           (
               SELECT CASE count(DISTINCT cohort) WHEN 0 THEN 'none' WHEN 1 THEN min(cohort) ELSE 'both' END
               FROM scans_by_type s WHERE s.mrn = a.mrn AND s.service_dt::DATE = a.scan_date
           ) AS scan_type
    FROM analysis_table a
)
SELECT * EXCLUDE (scan_type),
       eligible AND blood_sample AND sample_before AND slice_before AND weight_before AND height_before AS per_protocol,
       scan_type
FROM checked
