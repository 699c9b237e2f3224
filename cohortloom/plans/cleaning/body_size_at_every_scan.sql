-- The weight, height and BMI that applied on the day of every scan.
WITH weights AS (
    SELECT mrn, vitals_dtm::DATE AS day, arg_min(vitals_value_weight, rid) AS value
    FROM ht_wt WHERE isfinite(vitals_value_weight) AND vitals_dtm IS NOT NULL GROUP BY ALL
), heights AS (
    SELECT mrn, vitals_dtm::DATE AS day, arg_min(vitals_value_height, rid) AS value
    FROM ht_wt WHERE isfinite(vitals_value_height) AND vitals_dtm IS NOT NULL GROUP BY ALL
), picked AS (
    SELECT s.rid, coalesce(wb.value, wa.value) AS weight, (s.day - coalesce(wb.day, wa.day))::INT AS weight_gap_days,
           coalesce(hb.value, ha.value) AS height, (s.day - coalesce(hb.day, ha.day))::INT AS height_gap_days,
           weight / 2.205 / nullif((height / 39.37) * (height / 39.37), 0) AS quotient
    FROM (SELECT rid, mrn, service_dt::DATE AS day FROM scans WHERE mrn IS NOT NULL AND service_dt IS NOT NULL) s
    ASOF LEFT JOIN weights wb ON s.mrn = wb.mrn AND s.day >= wb.day
    ASOF LEFT JOIN weights wa ON s.mrn = wa.mrn AND s.day < wa.day
    ASOF LEFT JOIN heights hb ON s.mrn = hb.mrn AND s.day >= hb.day
    ASOF LEFT JOIN heights ha ON s.mrn = ha.mrn AND s.day < ha.day
)
SELECT rid AS scan_rid, mrn, service_dt, weight, weight_gap_days, height, height_gap_days,
       if(isfinite(quotient), quotient, NULL) AS bmi
FROM scans LEFT JOIN picked USING (rid)
