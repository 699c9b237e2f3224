-- The patients who meet each selection criterion by itself.
-- uses: eligible_registry, scans_by_type
WITH earlier_readings AS (
    SELECT * FROM ht_wt WHERE vitals_dtm::DATE <= treatment_start_dt::DATE
), meeting AS (
    SELECT unnest(['registry', 'eligible', 'blood_sample', 'weight_before', 'height_before', 'any_scan',
                   'contrast_scan', 'petct_scan']) AS criterion, NULL AS mrn
    UNION ALL SELECT 'registry', mrn FROM registry
    UNION ALL SELECT 'eligible', mrn FROM eligible_registry
    UNION ALL SELECT 'blood_sample', mrn FROM biobank
    WHERE lower(tissue_type) = 'blood'
      AND lower(sample_type) IN ('buffy coat', 'genomic dna', 'mnc', 'unprocessed liquid tissue')
    UNION ALL SELECT 'weight_before', mrn FROM earlier_readings WHERE isfinite(vitals_value_weight)
    UNION ALL SELECT 'height_before', mrn FROM earlier_readings WHERE isfinite(vitals_value_height)
    UNION ALL SELECT 'any_scan', mrn FROM scans
    UNION ALL SELECT cohort || '_scan', mrn FROM scans_by_type
)
SELECT criterion, count(DISTINCT mrn) AS n_patients,
       count(DISTINCT mrn) FILTER (mrn IN (SELECT mrn FROM eligible_registry)) AS n_eligible
FROM meeting
GROUP BY criterion
