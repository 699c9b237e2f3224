-- Every reading with its own height, else the patient's next, else their previous one.
WITH sourced AS (
    SELECT *, if(isfinite(vitals_value_height), rid, NULL) AS own,
           if(mrn IS NULL, own, coalesce(own, lead(own IGNORE NULLS) OVER history,
                                         lag(own IGNORE NULLS) OVER history)) AS height_rid
    FROM ht_wt
    WINDOW history AS (PARTITION BY mrn ORDER BY vitals_dtm NULLS LAST, rid)
), filled AS (
    SELECT r.rid, r.mrn, r.vitals_dtm, donor.vitals_value_height AS height, height_rid,
           r.vitals_value_weight / 2.205 / nullif((height / 39.37) * (height / 39.37), 0) AS quotient
    FROM sourced r LEFT JOIN ht_wt donor ON donor.rid = r.height_rid
)
SELECT * EXCLUDE (quotient), if(isfinite(quotient), quotient, NULL) AS bmi FROM filled
