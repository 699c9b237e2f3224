-- Every level of each categorical variable by CH status and overall.
-- uses: feature_table
WITH observed AS (
    SELECT variable, level, unnest([ch_status, 'Overall']) AS group_name
    FROM (SELECT * REPLACE (os_event::VARCHAR AS os_event) FROM feature_table WHERE ch_status IS NOT NULL)
    UNPIVOT INCLUDE NULLS (level FOR variable IN (
        sex, race, race_cr_src_desc_1, ethnicity_src_desc, histology_desc, bmi_cat, bsa_cat, myosteatosis,
        visceral_obesity, sarcopenia, os_event))
), shown AS (
    SELECT variable, level FROM observed WHERE level IS NOT NULL AND variable <> 'os_event'
    UNION SELECT 'race', unnest(['White', 'Other'])
    UNION SELECT 'bmi_cat', unnest(['<25', '≥25 - <30', '≥30'])
    UNION SELECT 'myosteatosis', unnest(['No myosteatosis', 'Myosteatosis'])
    UNION SELECT 'os_event', '1'
)
SELECT variable, c.level, group_name, count(*) FILTER (o.level = c.level) AS n,
       count(o.variable) - count(o.level) AS n_missing, count(o.variable) AS n_group,
       100e0 * n / nullif(count(o.level), 0) AS percent
FROM (SELECT *, unnest(['No CH', 'CH', 'Overall']) AS group_name FROM shown) c
LEFT JOIN observed o USING (variable, group_name)
GROUP BY variable, c.level, group_name
