-- Each eligible patient's latest collection up to a week after treatment.
-- uses: collapse_specimens, eligible_registry
SELECT mrn, tissue_type, specimen_collection_dt AS collection_dt_germline, sample_type AS sample_type_germline,
       sample_family_id AS sample_family_id_germline, sample_id AS sample_id_germline,
       date_diff('microsecond', specimen_collection_dt, first_treatment_dt) / 86400e6 AS gap_days
FROM collapse_specimens JOIN eligible_registry USING (mrn)
WHERE specimen_collection_dt <= first_treatment_dt + INTERVAL 7 DAY
QUALIFY row_number() OVER (PARTITION BY mrn ORDER BY gap_days, tissue_type NULLS LAST, specimen_collection_dt) = 1
