-- Each study patient's weight and height closest before the CT scan, else closest after.
-- uses: link_samples, latest_slice
WITH dated AS (
    SELECT ht_wt.*, vitals_dtm::DATE AS day, (scan_date - vitals_dtm::DATE)::INT AS gap,
           if(gap >= 0, gap, NULL) AS days_before, if(gap < 0, -gap, NULL) AS days_after
    FROM ht_wt LEFT JOIN latest_slice USING (mrn)
    WHERE mrn IN (SELECT mrn FROM link_samples)
), weights AS (
    SELECT * FROM dated WHERE isfinite(vitals_value_weight)
    QUALIFY row_number() OVER (PARTITION BY mrn ORDER BY days_before NULLS LAST, days_after NULLS LAST, rid) = 1
), heights AS (
    SELECT * FROM dated WHERE isfinite(vitals_value_height)
    QUALIFY row_number() OVER (PARTITION BY mrn ORDER BY days_before NULLS LAST, days_after NULLS LAST, rid) = 1
)
SELECT mrn, w.treatment_start_dt,
       w.vitals_value_weight AS weight, w.vitals_units_lbs AS weight_unit, w.day AS weight_date,
       w.days_before AS weight_days_before, w.days_after AS weight_days_after,
       h.vitals_value_height AS height, h.vitals_units_in AS height_unit, h.day AS height_date,
       h.days_before AS height_days_before, h.days_after AS height_days_after
FROM weights w JOIN heights h USING (mrn)
