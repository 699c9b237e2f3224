-- Median, one-year and five-year survival of the whole registry by site and stage.
WITH latest AS (
    SELECT mrn, date_of_last_contact, v.vital_status AS state FROM vital_status v WHERE date_of_last_contact IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mrn ORDER BY date_of_last_contact DESC, rid) = 1
), steps AS (
    SELECT coalesce(upper(primary_site_region_desc), 'NA') AS site,
           coalesce(upper(stage_tnm_cs_mixed_group_desc), 'NA') AS stage,
           date_diff('microsecond', first_treatment_dt, date_of_last_contact) / 86400e6 / 30.4375 AS elapsed,
           count(*) AS leaving, count(*) FILTER (state = 'DEAD') AS deaths
    FROM registry JOIN latest USING (mrn)
    WHERE first_treatment_dt IS NOT NULL AND state IN ('DEAD', 'ALIVE')
    GROUP BY ALL
), curves AS (
    SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY site, stage ORDER BY elapsed) AS survival
    FROM (SELECT *, sum(leaving) OVER (PARTITION BY site, stage ORDER BY elapsed DESC) AS at_risk FROM steps)
)
SELECT site, stage, sum(leaving)::BIGINT AS n, sum(deaths)::BIGINT AS n_event,
       min(elapsed) FILTER (survival <= 0.5 + 1e-9) AS median_months,
       if(max(elapsed) >= 12, coalesce(arg_max(survival, elapsed) FILTER (elapsed <= 12), 1), NULL) AS survival_12,
       if(max(elapsed) >= 60, coalesce(arg_max(survival, elapsed) FILTER (elapsed <= 60), 1), NULL) AS survival_60
FROM curves
GROUP BY site, stage
