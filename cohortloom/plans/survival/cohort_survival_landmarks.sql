-- Median, one-year and five-year survival by BMI category and by CH status.
-- uses: kaplan_meier
SELECT by_variable, level, sum(n_event + n_censored)::BIGINT AS n, sum(n_event)::BIGINT AS n_event,
       min(os_months) FILTER (survival <= 0.5 + 1e-9) AS median_months,
       if(max(os_months) >= 12, coalesce(min(survival) FILTER (os_months <= 12), 1), NULL) AS survival_12,
       if(max(os_months) >= 60, coalesce(min(survival) FILTER (os_months <= 60), 1), NULL) AS survival_60
FROM kaplan_meier
GROUP BY by_variable, level
