-- Cohort sizes under each grace period and specimen restriction.
-- uses: eligible_registry, scans_by_type
WITH settings AS (
    SELECT *, unnest([false, true]) AS blood_only FROM (
        SELECT *, unnest([0, 10]) AS scan_grace_days FROM (
            SELECT *, unnest([0, 5, 7]) AS specimen_grace_days FROM (SELECT unnest(['contrast', 'petct']) AS cohort)))
), triples AS (
    SELECT DISTINCT cohort, mrn, first_treatment_dt, service_dt, specimen_collection_dt,
           lower(tissue_type) = 'blood'
           AND lower(sample_type) IN ('buffy coat', 'genomic dna', 'mnc', 'unprocessed liquid tissue') AS is_blood
    FROM eligible_registry JOIN biobank USING (mrn) JOIN scans_by_type USING (mrn)
)
SELECT cohort, specimen_grace_days, scan_grace_days, blood_only,
       count(DISTINCT mrn) FILTER (
           specimen_collection_dt <= first_treatment_dt + to_days(specimen_grace_days)
           AND service_dt <= first_treatment_dt + to_days(scan_grace_days)
           AND (is_blood OR NOT blood_only)) AS n_patients
FROM settings LEFT JOIN triples USING (cohort)
GROUP BY cohort, specimen_grace_days, scan_grace_days, blood_only
