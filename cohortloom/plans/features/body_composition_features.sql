-- The derived body-composition features of each analysis row.
-- uses: analysis_with_composition
SELECT call_rid, manifest_rid, request_rid, registry_rid, status_rid, mrn,
       smi, vat_cm2_index, sat_cm2_index, imat_cm2_index, tat_cm2_index, tat_cm2, v_s_ratio,
       muscle_proportion, vat_proportion, sat_proportion, imat_proportion, sarcopenia, myosteatosis, visceral_obesity
FROM analysis_with_composition
