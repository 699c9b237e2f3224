-- Survival curves by BMI category and by CH status.
-- uses: feature_table
WITH steps AS (
    SELECT by_variable, level, os_months,
           (sum(count(*)) OVER (PARTITION BY by_variable, level ORDER BY os_months DESC))::BIGINT AS n_risk,
           count(*) FILTER (os_event = 1) AS n_event, count(*) FILTER (os_event = 0) AS n_censored
    FROM feature_table UNPIVOT (level FOR by_variable IN (bmi_cat, ch_status))
    WHERE os_months IS NOT NULL AND os_event IS NOT NULL
    GROUP BY by_variable, level, os_months
)
SELECT *, product(1 - n_event / n_risk) OVER so_far AS survival,
       nullif(survival, 0) * sqrt(sum(n_event / nullif(n_risk * (n_risk - n_event), 0)) OVER so_far) AS std_error
FROM steps
WINDOW so_far AS (PARTITION BY by_variable, level ORDER BY os_months)
