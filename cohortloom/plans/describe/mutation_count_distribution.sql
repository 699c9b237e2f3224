-- Feature rows by number of mutations.
-- uses: feature_table
SELECT n_mutations, count(*) AS n, 100e0 * count(*) / (SELECT count(n_mutations) FROM feature_table) AS percent,
       (SELECT count(*) - count(n_mutations) FROM feature_table) AS n_missing
FROM feature_table WHERE n_mutations IS NOT NULL
GROUP BY n_mutations
