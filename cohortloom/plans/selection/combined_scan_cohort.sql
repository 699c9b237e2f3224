-- One row per patient of either cohort.
-- uses: select_cohort
SELECT mrn, if(p.cohort IS NOT NULL AND c.cohort IS NOT NULL, 'both', coalesce(p.cohort, c.cohort)) AS scan_types,
       p.scan_rid AS petct_scan_rid, p.scan_gap_days AS petct_gap_days,
       c.scan_rid AS contrast_scan_rid, c.scan_gap_days AS contrast_gap_days,
       coalesce(p.bmi, c.bmi) AS bmi, coalesce(p.bmi_cat, c.bmi_cat) AS bmi_cat
FROM (SELECT * FROM select_cohort WHERE cohort = 'petct') p
FULL JOIN (SELECT * FROM select_cohort WHERE cohort = 'contrast') c USING (mrn)
