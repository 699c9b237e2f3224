-- The fields of every record of the delivered request files. The header is record 0.
WITH files AS (
    SELECT file_name, [
        regexp_replace(line, '\r$', '')
        FOR line IN regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^\n])+')
        IF line <> chr(13)
    ] AS lines
    FROM request_files
)
SELECT file_name, record_no::INTEGER AS record_no, [
    if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] AS fields
FROM (SELECT file_name, unnest(lines) AS line, unnest(range(len(lines))) AS record_no FROM files)
