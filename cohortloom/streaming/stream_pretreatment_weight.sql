-- Each patient's best weight for the start of treatment, once all readings have arrived.
SELECT mrn, rid, vitals_dtm, vitals_value_weight AS weight,
       (treatment_start_dt::DATE - vitals_dtm::DATE)::INT AS gap_days, count(*) OVER (PARTITION BY mrn) AS n_readings
FROM ht_wt
WHERE mrn IS NOT NULL AND gap_days IS NOT NULL AND isfinite(vitals_value_weight)
QUALIFY row_number() OVER (PARTITION BY mrn ORDER BY gap_days < 0, abs(gap_days), rid) = 1
