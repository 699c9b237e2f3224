-- Each variable of the extracts as dichotomous, categorical or continuous.
-- Each table gets one blank row, so that an empty table still lists its variables.
WITH cells AS (
    SELECT 'registry' AS table_name, * FROM (
        SELECT COLUMNS(* EXCLUDE (rid, first_treatment_dt))::VARCHAR
        FROM (SELECT * FROM registry UNION ALL BY NAME SELECT NULL AS rid)
    ) UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(*)))
    UNION ALL
    SELECT 'vital_status' AS table_name, * FROM (
        SELECT COLUMNS(* EXCLUDE (rid, date_of_last_contact))::VARCHAR
        FROM (SELECT * FROM vital_status UNION ALL BY NAME SELECT NULL AS rid)
    ) UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ht_wt' AS table_name, * FROM (
        SELECT COLUMNS(* EXCLUDE (rid, treatment_start_dt, vitals_dtm))::VARCHAR
        FROM (SELECT * FROM ht_wt UNION ALL BY NAME SELECT NULL AS rid)
    ) UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(*)))
    UNION ALL
    SELECT 'body_comp' AS table_name, * FROM (
        SELECT COLUMNS(* EXCLUDE (rid))::VARCHAR
        FROM (SELECT * FROM body_comp UNION ALL BY NAME SELECT NULL AS rid)
    ) UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ch_calls' AS table_name, * FROM (
        SELECT COLUMNS(* EXCLUDE (rid, release_date))::VARCHAR
        FROM (SELECT * FROM ch_calls UNION ALL BY NAME SELECT NULL AS rid)
    ) UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(*)))
    UNION ALL
    SELECT 'imaging_types' AS table_name, * FROM (
        SELECT COLUMNS(* EXCLUDE (rid))::VARCHAR
        FROM (SELECT * FROM imaging_types UNION ALL BY NAME SELECT NULL AS rid)
    ) UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(*)))
), typed AS (
    SELECT *, regexp_matches(variable, '^tumor_id|^age_|^survival_|^vitals_value_|_cm2$|_hu$|^ideal_') AS is_number,
           CASE WHEN NOT is_number THEN x WHEN isfinite(x::DOUBLE) THEN x END AS known
    FROM cells
)
SELECT table_name, variable, count(DISTINCT known) AS n_distinct, count(*) - 1 - count(known) AS n_missing,
       CASE WHEN variable = 'age_at_diagnosis_num' THEN 'continuous'
            WHEN variable = 'l_ch' THEN 'dichotomous'
            WHEN n_distinct = 2 AND is_number AND min(try_cast(known AS DOUBLE)) = 0
                 AND max(try_cast(known AS DOUBLE)) = 1 THEN 'dichotomous'
            WHEN n_distinct = 2 AND min(lower(known)) = 'no' AND max(lower(known)) = 'yes' THEN 'dichotomous'
            WHEN NOT is_number OR n_distinct < 10 THEN 'categorical'
            ELSE 'continuous' END AS summary_type
FROM typed
GROUP BY table_name, variable, is_number
