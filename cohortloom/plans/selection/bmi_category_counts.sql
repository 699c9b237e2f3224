-- Selected patients per cohort and BMI category.
-- uses: select_cohort
WITH cells AS (
    SELECT unnest(['contrast', 'petct']) AS cohort, *
    FROM (VALUES ('Underweight', 1), ('Healthy', 2), ('Overweight', 3), ('Obese', 4)) levels (bmi_cat, level_order)
)
SELECT cohort, bmi_cat, level_order, count(mrn) AS n_patients
FROM cells LEFT JOIN select_cohort USING (cohort, bmi_cat)
GROUP BY ALL
