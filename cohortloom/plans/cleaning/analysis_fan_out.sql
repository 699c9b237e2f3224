-- Each patient's rows after each join of the analysis table, and the extract that multiplies them most.
-- uses: analysis_table
WITH counts AS (
    SELECT mrn, count(DISTINCT manifest_rid) AS n_shipped,
           count(DISTINCT [manifest_rid, call_rid]) AS n_with_calls,
           count(DISTINCT [manifest_rid, call_rid, request_rid]) AS n_with_requests,
           count(DISTINCT [manifest_rid, call_rid, request_rid, registry_rid]) AS n_with_tumours,
           count(*) AS n_rows
    FROM analysis_table
    GROUP BY mrn
), growth AS (
    SELECT *, [n_shipped, n_with_calls / n_shipped, n_with_requests / n_with_calls, n_with_tumours / n_with_requests,
               n_rows / n_with_tumours] AS factors
    FROM counts
)
SELECT * EXCLUDE (factors),
       if(n_rows > 1, ['manifest', 'ch_calls', 'samples_selected', 'registry', 'vital_status']
                      [list_position(factors, list_max(factors))], NULL) AS main_cause
FROM growth
