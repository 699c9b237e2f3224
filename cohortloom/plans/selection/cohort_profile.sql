-- Each cohort's variables summarised, without body sizes taken after treatment.
-- uses: select_cohort
WITH masked AS (
    SELECT * REPLACE (
               if(weight_days_before IS NULL, NULL, weight_kg) AS weight_kg,
               if(height_days_before IS NULL, NULL, height_m) AS height_m,
               if(weight_days_before IS NULL OR height_days_before IS NULL, NULL, bmi) AS bmi,
               if(weight_days_before IS NULL OR height_days_before IS NULL, NULL, bmi_cat) AS bmi_cat),
           coalesce(height_days_before, if(cohort = 'petct', -height_days_after, NULL)) AS height_gap_days
    FROM select_cohort
), numbers AS (
    SELECT cohort, variable, count(x) AS n, count(*) - count(x) AS n_missing,
           list(x ORDER BY x) FILTER (x IS NOT NULL) AS sorted
    FROM masked UNPIVOT INCLUDE NULLS (x FOR variable IN (
        age_at_diagnosis_num, weight_kg, height_m, bmi, scan_gap_days, weight_days_before, height_gap_days))
    GROUP BY cohort, variable
), texts AS (
    SELECT cohort, variable, level, 1 AS seen
    FROM masked UNPIVOT INCLUDE NULLS (level FOR variable IN (
        gender_src_desc, race_cr_src_desc_1, ethnicity_src_desc, bmi_cat, stage_2018_seer_at_first_contact,
        stage_tnm_clin_group_2018_cd, stage_tnm_cs_mixed_group_desc, drug_given_as_part_of_therapy_desc))
    UNION ALL
    SELECT cohort, 'bmi_cat', unnest(['Underweight', 'Healthy', 'Overweight', 'Obese']), 0 FROM masked
), levels AS (
    SELECT cohort, variable, level, sum(seen)::BIGINT AS n,
           (sum(if(level IS NULL, n, 0)) OVER whole)::BIGINT AS n_missing,
           100e0 * n / nullif(sum(if(level IS NULL, 0, n)) OVER whole, 0) AS percent
    FROM texts GROUP BY cohort, variable, level
    WINDOW whole AS (PARTITION BY cohort, variable)
)
SELECT cohort, variable, '' AS level, n, n_missing, NULL::DOUBLE AS percent,
       (sorted[(n + 3) // 4] + sorted[n // 4 + 1]) / 2 AS p25,
       (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) / 2 AS median,
       (sorted[(3 * n + 3) // 4] + sorted[3 * n // 4 + 1]) / 2 AS p75
FROM numbers
UNION ALL
SELECT *, NULL, NULL, NULL FROM levels WHERE level IS NOT NULL
