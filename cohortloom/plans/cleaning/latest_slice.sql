-- Each patient's latest CT slice, identified by its name.
WITH named AS (
    SELECT *, regexp_extract(slice_name, '^[0-9]+') AS mrn,
           regexp_extract(slice_name, '^[0-9]+\.([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})(?:[^0-9]|$)',
                          ['m', 'd', 'y']) AS written
    FROM body_comp
)
SELECT mrn, try_cast(nullif(written.y, '0000') || '-' || written.m || '-' || written.d AS DATE) AS scan_date,
       rid AS slice_rid, slice_name, if(isfinite(COLUMNS('_cm2$|_hu$')), COLUMNS('_cm2$|_hu$'), NULL)
FROM named
WHERE mrn <> ''
QUALIFY row_number() OVER (PARTITION BY mrn ORDER BY scan_date DESC NULLS LAST, rid) = 1
