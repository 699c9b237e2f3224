-- Days from scan, weight and height to treatment, binned.
-- uses: select_cohort
WITH gaps AS (
    SELECT cohort, 'scan' AS measure, 100 AS width, scan_gap_days AS gap FROM select_cohort
    UNION ALL SELECT cohort, 'weight', 1, weight_days_before FROM select_cohort
    UNION ALL SELECT cohort, 'height', 20, coalesce(height_days_before, if(cohort = 'petct', -height_days_after, NULL))
    FROM select_cohort
), binned AS (
    SELECT cohort, measure, width,
           floor(gap / width)::BIGINT
           - (gap % width = 0 AND gap = max(gap) OVER whole AND gap > min(gap) OVER whole)::INT AS bin
    FROM gaps WHERE gap IS NOT NULL
    WINDOW whole AS (PARTITION BY cohort, measure)
), bins AS (
    SELECT cohort, measure, width, unnest(generate_series(min(bin), max(bin))) AS bin
    FROM binned GROUP BY cohort, measure, width
)
SELECT cohort, measure, bin * bins.width AS bin_start, (bin + 1) * bins.width AS bin_end, count(binned.width) AS n
FROM bins LEFT JOIN binned USING (cohort, measure, bin)
GROUP BY ALL
