-- Readings whose patient number contains a study patient's.
WITH study AS (
    SELECT DISTINCT mrn AS wanted FROM manifest WHERE contains(study_id, 'Lymphoma_') AND mrn <> ''
), matched AS (
    SELECT mrn, bool_or(mrn = wanted) AS is_exact
    FROM (SELECT DISTINCT mrn FROM ht_wt) JOIN study ON contains(mrn, wanted)
    GROUP BY mrn
)
SELECT rid, mrn, vitals_dtm, is_exact FROM ht_wt JOIN matched USING (mrn)
