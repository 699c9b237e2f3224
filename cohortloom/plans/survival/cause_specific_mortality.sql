-- Cumulative incidence of each cause of death, by BMI category and by CH status.
-- The variance is written as in the textbooks, as a sum over each time's earlier ones.
-- uses: feature_table, kaplan_meier
WITH causes(description, cause) AS (
    VALUES ('THIS CANCER', 'This cancer'), ('ANOTHER CANCER', 'Another cancer'),
           ('HEART OR VESSELS', 'Cardiovascular'), ('INFECTION', 'Infection'), (NULL, 'Other or unknown')
), deaths AS (
    SELECT by_variable, level, os_months, coalesce(cause, 'Other or unknown') AS cause, count(*) AS n_deaths
    FROM (FROM feature_table UNPIVOT (level FOR by_variable IN (bmi_cat, ch_status)))
    LEFT JOIN causes ON description = upper(trim(cause_of_death_desc, ' '))
    WHERE os_event = 1
    GROUP BY ALL
), times AS (
    SELECT *, lag(survival, 1, 1) OVER (PARTITION BY by_variable, level ORDER BY os_months) AS survival_before,
           unnest((SELECT list(cause) FROM causes)) AS cause
    FROM kaplan_meier
), steps AS (
    SELECT *, coalesce(n_deaths, 0) AS d,
           sum(survival_before * d / n_risk) OVER (PARTITION BY by_variable, level, cause ORDER BY os_months) AS f
    FROM times LEFT JOIN deaths USING (by_variable, level, os_months, cause)
)
SELECT t.by_variable, t.level, t.os_months, t.n_risk, t.cause, t.d AS n_event, t.f AS incidence,
       sqrt(sum(
           (t.f - s.f) ^ 2 * s.n_event / (s.n_risk * (s.n_risk - s.n_event))
           + s.survival_before ^ 2 * s.d * (s.n_risk - s.d) / s.n_risk ^ 3
           - 2 * (t.f - s.f) * s.survival_before * s.d / s.n_risk ^ 2
       ) FILTER (t.n_event < t.n_risk)) AS std_error
FROM steps t
JOIN steps s ON s.by_variable = t.by_variable AND s.level = t.level AND s.cause = t.cause AND s.os_months <= t.os_months
GROUP BY ALL
