-- The samples of each collection as packed lists.
WITH families AS (
    SELECT mrn, tissue_type, specimen_collection_dt, sample_family_id AS family, min(rid) AS rid, count(*) AS n,
           if(count(sample_id) = count(*), string_agg(sample_id, '; ' ORDER BY rid), NULL) AS ids,
           if(count(sample_type) = count(*), string_agg(sample_type, '; ' ORDER BY rid), NULL) AS kinds
    FROM biobank
    GROUP BY ALL
)
SELECT min(rid) AS first_rid, mrn, tissue_type, specimen_collection_dt,
       if(count(family) = count(*), string_agg(family, ' or ' ORDER BY family), NULL) AS sample_family_id,
       if(count(ids) = count(*), string_agg(ids, ' or ' ORDER BY family NULLS LAST), NULL) AS sample_id,
       if(count(kinds) = count(*), string_agg(kinds, ' or ' ORDER BY family NULLS LAST), NULL) AS sample_type,
       sum(n)::BIGINT AS n_samples
FROM families
GROUP BY mrn, tissue_type, specimen_collection_dt
