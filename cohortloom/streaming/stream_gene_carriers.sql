-- The carriers of each gene per release, once all calls have arrived.
WITH calls AS (
    SELECT release_date, gene, mrn, count(DISTINCT mrn) OVER (PARTITION BY release_date) AS n_sequenced
    FROM ch_calls JOIN manifest USING (source_sample_id)
    WHERE mrn IS NOT NULL AND contains(study_id, 'Lymphoma_')
)
SELECT release_date, gene, count(DISTINCT mrn) AS n_carriers, n_sequenced, 100e0 * n_carriers / n_sequenced AS percent
FROM calls WHERE gene IS NOT NULL
GROUP BY release_date, gene, n_sequenced
