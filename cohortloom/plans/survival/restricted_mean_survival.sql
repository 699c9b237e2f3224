-- The area under each survival curve up to three horizons, and its difference from the baseline level's.
-- uses: kaplan_meier
WITH steps AS (
    SELECT *, lead(os_months) OVER (PARTITION BY by_variable, level ORDER BY os_months) AS next_months,
           unnest([12, 36, 60]) AS horizon_months
    FROM kaplan_meier
), areas AS (
    SELECT *, least(greatest(os_months, 0), horizon_months) AS opens,
           least(greatest(coalesce(next_months, horizon_months), 0), horizon_months) AS closes,
           sum(survival * (closes - opens))
               OVER (PARTITION BY by_variable, level, horizon_months ORDER BY os_months DESC) AS area_ahead
    FROM steps
), means AS (
    SELECT by_variable, level, horizon_months, max(n_risk) AS n,
           sum(if(os_months <= horizon_months, n_event, 0))::BIGINT AS n_event,
           if(max(os_months) >= horizon_months OR min(survival) = 0, min(opens) + max(area_ahead), NULL) AS mean_months,
           sum(area_ahead ^ 2 * n_event / nullif(n_risk * (n_risk - n_event), 0)) AS variance,
           if(mean_months IS NOT NULL, sqrt(coalesce(variance, 0)), NULL) AS std_error
    FROM areas
    GROUP BY by_variable, level, horizon_months
)
SELECT m.* EXCLUDE (variance), m.mean_months - b.mean_months AS difference,
       difference - 1.959964 * sqrt(m.std_error ^ 2 + b.std_error ^ 2) AS conf_low,
       difference + 1.959964 * sqrt(m.std_error ^ 2 + b.std_error ^ 2) AS conf_high
FROM means m
LEFT JOIN means b ON b.by_variable = m.by_variable AND b.horizon_months = m.horizon_months AND b.level <> m.level
 AND b.level = if(b.by_variable = 'bmi_cat', '<25', 'No CH')
