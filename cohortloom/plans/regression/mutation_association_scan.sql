-- Every gene and variant against every exposure, by correlating over all rows.
-- The chi-square tail is a series for small statistics and a continued fraction for large ones.
-- uses: feature_table, mutation_prevalence
WITH exposures AS (
    UNPIVOT (
        SELECT genes, variants, bmi, smi_sdhr, COLUMNS('^(vat|sat|imat)_cm2_index_sdhr$'), COLUMNS('_proportion_sdhr$')
        FROM feature_table
    ) ON {'value': COLUMNS(* EXCLUDE (genes, variants))} INTO NAME exposure VALUE held
), correlated AS (
    SELECT kind, item, exposure, count(held.value) AS n, count(held.value) FILTER (carries) AS n_carriers,
           least(n_carriers, n - n_carriers) >= 10 AND min(held.value) < max(held.value) AS tested,
           if(tested, avg(held.value) FILTER (carries) - avg(held.value) FILTER (NOT carries), NULL) AS mean_difference,
           if(tested, n * corr(held.value, carries::DOUBLE) ** 2, NULL) AS statistic
    FROM (
        SELECT kind, item, exposure, held, list_contains(if(kind = 'gene', genes, variants), item) AS carries
        FROM mutation_prevalence, exposures
    )
    GROUP BY kind, item, exposure
), tails AS (
    SELECT *, statistic / 2 AS half,
           CASE WHEN half < 4 THEN 1 - list_sum([half ** (k + 0.5) * exp(-half - lgamma(k + 1.5)) FOR k IN range(60)])
                ELSE exp(-half) / sqrt(pi())
                    / list_reduce(range(200, 0, -1)::DOUBLE[], lambda rest, k: sqrt(half) + k / 2 / rest)
           END AS tail,
           if(tail < 1e-300, 0, tail) AS p_value
    FROM correlated
), scaled AS (
    SELECT *, p_value * count(p_value) OVER family / count(p_value) OVER (family ORDER BY p_value) AS scaled
    FROM tails
    WINDOW family AS (PARTITION BY kind, exposure)
)
SELECT * EXCLUDE (half, tail, scaled),
       min(scaled) OVER (PARTITION BY kind, exposure, tested ORDER BY p_value DESC) AS q_value,
       q_value < 0.05 AS significant
FROM scaled
