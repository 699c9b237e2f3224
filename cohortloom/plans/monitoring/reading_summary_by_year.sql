-- Raw heights and weights summarised per year and overall.
WITH readings AS (
    SELECT vitals_value_height AS height, vitals_value_weight AS weight,
           unnest([year(vitals_dtm)::VARCHAR, 'Overall']) AS period
    FROM ht_wt WHERE vitals_dtm IS NOT NULL
), described AS (
    SELECT measure, period, count(*) FILTER (isfinite(x)) AS n, count(*) - n AS n_missing,
           stddev_samp(x) FILTER (isfinite(x)) AS sd, list(x ORDER BY x) FILTER (isfinite(x)) AS sorted
    FROM readings UNPIVOT INCLUDE NULLS (x FOR measure IN (height, weight))
    GROUP BY measure, period
)
SELECT measure, period, n, n_missing, sorted[1] AS minimum,
       (sorted[(n + 3) // 4] + sorted[n // 4 + 1]) / 2 AS p25,
       (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) / 2 AS median,
       (sorted[(3 * n + 3) // 4] + sorted[3 * n // 4 + 1]) / 2 AS p75,
       sorted[n] AS maximum, sd
FROM described
