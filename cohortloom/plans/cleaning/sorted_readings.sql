-- Every reading's place in the delivery order.
SELECT row_number() OVER (ORDER BY mrn NULLS LAST, vitals_dtm DESC NULLS LAST, rid) AS position, rid, mrn, vitals_dtm
FROM ht_wt
