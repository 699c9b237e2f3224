-- Rows and events per level among the complete cases of each logistic model.
-- uses: feature_table
WITH models AS (
    SELECT *, unnest([false, true]) AS adjusted FROM (
        SELECT *, unnest(['bmi', 'bmi_cat', 'smi_sdhr', 'vat_cm2_index_sdhr', 'sat_cm2_index_sdhr',
                          'imat_cm2_index_sdhr', 'muscle_proportion_sdhr', 'vat_proportion_sdhr',
                          'sat_proportion_sdhr', 'imat_proportion_sdhr']) AS exposure
        FROM unnest(['ch_status', 'mutation_gene_dnmt3a', 'mutation_gene_ppm1d', 'mutation_gene_tet2']) o (outcome))
    UNION ALL SELECT 'ch_status', 'none', true
), terms AS (
    SELECT *, unnest(['age_at_diagnosis_num', 'sex', 'race']) AS variable FROM models WHERE adjusted
    UNION ALL SELECT *, exposure FROM models WHERE exposure <> 'none'
), levels AS (
    SELECT *, unnest(CASE variable WHEN 'sex' THEN ['Female', 'Male'] WHEN 'race' THEN ['White', 'Other']
                                   WHEN 'bmi_cat' THEN ['<25', '≥25 - <30', '≥30'] ELSE [''] END) AS level
    FROM terms
), coded AS (
    SELECT (ch_status = 'CH')::INT AS ch_status, COLUMNS('^mutation_gene_'), COLUMNS('^bmi|_sdhr$')::VARCHAR,
           '' AS "none", ['', sex, race, bmi_cat] AS own_levels,
           age_at_diagnosis_num IS NOT NULL AND sex IN ('Female', 'Male') AND race IS NOT NULL AS has_covariates
    FROM feature_table
), cases AS (
    SELECT outcome, exposure, happened, own_levels, unnest(if(has_covariates, [false, true], [false])) AS adjusted
    FROM (SELECT * FROM coded UNPIVOT (happened FOR outcome IN (COLUMNS('^ch_status$|^mutation_gene_'))))
    UNPIVOT (x FOR exposure IN (COLUMNS('^bmi|_sdhr$|^none$')))
)
SELECT outcome, exposure, adjusted, variable, level, count(*) FILTER (list_contains(own_levels, level)) AS n,
       count(*) FILTER (list_contains(own_levels, level) AND happened = 1) AS n_event,
       (SELECT count(*) FROM feature_table) - count(happened) AS n_dropped, n_event IN (0, n) AS has_empty_cell
FROM levels LEFT JOIN cases USING (outcome, exposure, adjusted)
GROUP BY outcome, exposure, adjusted, variable, level
