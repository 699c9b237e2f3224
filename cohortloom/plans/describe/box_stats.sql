-- Box plots of body composition by BMI category and by CH status.
-- uses: feature_table
WITH points AS (
    SELECT 'bmi_cat' AS by_variable, bmi_cat AS level, feature, x
    FROM feature_table UNPIVOT (x FOR feature IN (muscle_hu, muscle_cm2, vat_cm2, sat_cm2, imat_cm2))
    UNION ALL
    SELECT 'ch_status', ch_status, feature, x
    FROM feature_table
    UNPIVOT (x FOR feature IN (muscle_hu, muscle_cm2, vat_cm2, sat_cm2, imat_cm2, COLUMNS('_proportion$')))
), hinges AS (
    SELECT by_variable, level, feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM points GROUP BY ALL
), judged AS (
    SELECT *, greatest(q1 - x, x - q3) > 1.5 * (q3 - q1) + 1e-9 AS is_outlier
    FROM points JOIN hinges USING (by_variable, level, feature)
)
SELECT by_variable, level, feature, count(*) AS n, min(x) FILTER (NOT is_outlier) AS whisker_low, q1, median, q3,
       max(x) FILTER (NOT is_outlier) AS whisker_high, count(*) FILTER (is_outlier) AS n_outliers
FROM judged
GROUP BY ALL
