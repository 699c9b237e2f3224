-- All events of four extracts, dated from the patient's earliest treatment.
WITH stacked AS (
    SELECT 'registry' AS source, rid, mrn, first_treatment_dt AS event_dt, tumor_id FROM registry
    UNION ALL BY NAME SELECT 'scans' AS source, rid, mrn, service_dt AS event_dt, charge_service_desc FROM scans
    UNION ALL BY NAME SELECT 'biobank' AS source, rid, mrn, specimen_collection_dt AS event_dt, sample_id FROM biobank
    UNION ALL BY NAME SELECT 'ht_wt' AS source, rid, mrn, vitals_dtm AS event_dt, vitals_value_weight FROM ht_wt
)
SELECT source, rid, mrn, event_dt, date_diff('microsecond', treated, event_dt) / 86400e6 AS days_from_treatment,
       round_even(days_from_treatment, 0)::BIGINT AS study_day, tumor_id, charge_service_desc, sample_id,
       if(isfinite(vitals_value_weight), vitals_value_weight, NULL) AS vitals_value_weight
FROM stacked LEFT JOIN (SELECT mrn, min(first_treatment_dt) AS treated FROM registry GROUP BY mrn) USING (mrn)
