-- Each patient's first release of calls against the newest.
WITH calls AS (
    SELECT mrn, ch_status, gene, release_date = (SELECT min(release_date) FROM ch_calls) AS is_old,
           release_date = (SELECT max(release_date) FROM ch_calls) AS is_new
    FROM ch_calls JOIN manifest USING (source_sample_id)
    WHERE mrn IS NOT NULL
), patients AS (
    SELECT mrn, bool_or(is_old) AS has_old, bool_or(is_new) AS has_new,
           min(ch_status) FILTER (is_old AND ch_status IN ('CH', 'No CH')) AS old_status,
           min(ch_status) FILTER (is_new AND ch_status IN ('CH', 'No CH')) AS new_status,
           list_sort(list_distinct(list(if(is_old, gene, NULL)))) AS old_genes,
           list_sort(list_distinct(list(if(is_new, gene, NULL)))) AS new_genes
    FROM calls WHERE is_old OR is_new GROUP BY mrn
), compared AS (
    SELECT *, [g FOR g IN new_genes IF NOT list_contains(old_genes, g)] AS genes_gained,
           [g FOR g IN old_genes IF NOT list_contains(new_genes, g)] AS genes_lost
    FROM patients
)
SELECT mrn, old_status, new_status, genes_gained, genes_lost,
       CASE WHEN NOT has_old THEN 'added' WHEN NOT has_new THEN 'withdrawn'
            WHEN old_status IS DISTINCT FROM new_status THEN 'status'
            WHEN old_genes <> new_genes THEN 'genes' ELSE 'same' END AS change
FROM compared
