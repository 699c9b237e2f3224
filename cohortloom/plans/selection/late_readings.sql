-- Heights and weights first measured after treatment began.
-- uses: select_cohort
SELECT cohort, mrn, 'height' AS measure, height AS value, height_date AS reading_date, -height_days_after AS gap_days
FROM select_cohort WHERE height_days_after IS NOT NULL
UNION ALL
SELECT cohort, mrn, 'weight', weight, weight_date, -weight_days_after
FROM select_cohort WHERE weight_days_after IS NOT NULL
