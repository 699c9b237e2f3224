-- Patients left after each selection step.
-- uses: eligible_registry, germline_specimen, scans_by_type, select_cohort
WITH steps AS (
    SELECT unnest(['contrast', 'petct']) AS cohort, *
    FROM (VALUES (1, 'registry'), (2, 'eligible'), (3, 'specimen'), (4, 'scan'), (5, 'scan_before'),
                 (6, 'vitals_before')) names (step_no, step)
), passing AS (
    SELECT unnest(['contrast', 'petct']) AS cohort, 1 AS step_no, mrn FROM registry
    UNION ALL SELECT unnest(['contrast', 'petct']), 2, mrn FROM eligible_registry
    UNION ALL SELECT unnest(['contrast', 'petct']), 3, mrn FROM germline_specimen
    UNION ALL SELECT cohort, 4, mrn FROM germline_specimen JOIN scans_by_type USING (mrn)
    UNION ALL SELECT cohort, 5, mrn FROM select_cohort
    UNION ALL SELECT cohort, 6, mrn FROM select_cohort WHERE weight_days_before >= 0 AND height_days_before >= 0
)
SELECT cohort, step_no, step, count(DISTINCT mrn) AS n_patients,
       coalesce(lag(n_patients) OVER (PARTITION BY cohort ORDER BY step_no) - n_patients, 0) AS n_lost
FROM steps LEFT JOIN passing USING (cohort, step_no)
GROUP BY cohort, step_no, step
