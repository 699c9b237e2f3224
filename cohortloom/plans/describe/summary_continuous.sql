-- Every continuous variable by CH status and overall.
-- uses: feature_table
WITH grouped AS (
    SELECT *, unnest([ch_status, 'Overall']) AS group_name FROM feature_table WHERE ch_status IS NOT NULL
    UNION ALL BY NAME SELECT unnest(['No CH', 'CH', 'Overall']) AS group_name
), described AS (
    SELECT variable, group_name, count(x) AS n, count(ch_status) - count(x) AS n_missing, stddev_samp(x) AS sd,
           list(x ORDER BY x) FILTER (x IS NOT NULL) AS sorted
    FROM grouped UNPIVOT INCLUDE NULLS (x FOR variable IN (
        age_at_diagnosis_num, survival_time_in_months, os_months, bmi, bsa_du_bois, weight_kg, height_m, muscle_hu,
        v_s_ratio, smi, COLUMNS('_cm2$|_cm2_index$|_proportion$')))
    GROUP BY variable, group_name
)
SELECT variable, group_name, n, n_missing, sorted[1] AS minimum,
       (sorted[(n + 3) // 4] + sorted[n // 4 + 1]) / 2 AS p25,
       (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) / 2 AS median,
       (sorted[(3 * n + 3) // 4] + sorted[3 * n // 4 + 1]) / 2 AS p75,
       sorted[n] AS maximum, sd
FROM described
