-- Each shipped study sample with its tumour, follow-up, CT slice, body size and survival.
-- uses: link_samples, latest_slice, scan_vitals
WITH tumours AS (
    SELECT *, upper(left(gender_src_desc, 1)) || lower(substr(gender_src_desc, 2)) AS sex,
           upper(left(race_cr_src_desc_1, 1)) || lower(substr(race_cr_src_desc_1, 2)) AS recorded_race
    FROM registry
), sizes AS (
    SELECT *, weight / 2.205 AS weight_kg, height / 39.37 AS height_m,
           weight_kg / nullif(height_m * height_m, 0) AS quotient,
           if(least(height, weight) >= 0, 0.007184 * pow(2.54 * height, 0.725) * pow(weight_kg, 0.425), NULL) AS area
    FROM scan_vitals
)
SELECT call_rid, manifest_rid, request_rid, t.rid AS registry_rid, v.rid AS status_rid, l.mrn, study_id, ch_status,
       sample_id_requested, collection_dt_germline, sample_type_germline, sample_family_id_germline,
       sample_id_germline, l.tumor_id, first_treatment_dt,
       if(isfinite(age_at_diagnosis_num), age_at_diagnosis_num, NULL) AS age_at_diagnosis_num,
       if(isfinite(survival_time_in_months), survival_time_in_months, NULL) AS survival_time_in_months,
       primary_site_region_desc, histology_desc, surgery_radiation_seq_num, sex,
       CASE WHEN recorded_race = 'White' THEN 'White' WHEN recorded_race <> 'White' THEN 'Other' END AS race,
       recorded_race AS race_cr_src_desc_1, ethnicity_src_desc, stage_2018_seer_at_first_contact,
       stage_tnm_clin_group_2018_cd, stage_tnm_cs_mixed_group_desc, drug_given_as_part_of_therapy_desc,
       v.* EXCLUDE (rid, mrn), c.* EXCLUDE (mrn, slice_rid), s.* EXCLUDE (mrn, quotient, area),
       if(isfinite(quotient), quotient, NULL) AS bmi,
       CASE WHEN bmi < 25 THEN '<25' WHEN bmi < 30 THEN '≥25 - <30' WHEN bmi >= 30 THEN '≥30' END AS bmi_cat,
       if(isfinite(area), area, NULL) AS bsa_du_bois,
       CASE bsa_du_bois > CASE sex WHEN 'Male' THEN 1.9 WHEN 'Female' THEN 1.6 END
            WHEN true THEN '> average' WHEN false THEN '≤ average' END AS bsa_cat,
       date_diff('microsecond', first_treatment_dt, date_of_last_contact) / 86400e6 / 30.4375 AS os_months,
       CASE v.vital_status WHEN 'DEAD' THEN 1 WHEN 'ALIVE' THEN 0 END AS os_event
FROM link_samples l
LEFT JOIN tumours t ON t.mrn = l.mrn AND t.tumor_id = l.tumor_id
LEFT JOIN vital_status v ON v.mrn = l.mrn
LEFT JOIN latest_slice c ON c.mrn = l.mrn
LEFT JOIN sizes s ON s.mrn = l.mrn
