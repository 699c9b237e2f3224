-- Each sample's calls from the latest release that covers it.
SELECT rid, source_sample_id, release_date, ch_status, gene, variant_p, l_ch,
       min(release_date) OVER history AS first_release_date,
       (count(DISTINCT release_date) OVER history)::INT AS n_releases
FROM ch_calls
WHERE source_sample_id IS NOT NULL
WINDOW history AS (PARTITION BY source_sample_id)
QUALIFY release_date = max(release_date) OVER history
