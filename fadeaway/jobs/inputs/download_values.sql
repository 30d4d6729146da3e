-- Each data line that is not broken, with its fields by header name: as text, as numbers and as whole numbers.
-- uses: download_files, download_records
WITH named AS (
    SELECT file_path, line_id, header, fields, unnest(list_distinct(header)) AS name
    FROM download_records
    WHERE is_data AND len(fields) <= len(header)
),
typed AS (
    SELECT
        *,
        nullif(fields[list_position(header, name)], '') AS field,
        CASE
            WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN try_cast(field AS DOUBLE)
        END AS parsed
    FROM named
)
SELECT
    file_path, kind, file_number, line_id, header, fields,
    map(list(name), list(field)) AS texts,
    map(list(name), list(if(isfinite(parsed), parsed, NULL))) AS numbers,
    map(list(name), list(if(parsed = floor(parsed), try_cast(field AS BIGINT), NULL))) AS wholes
FROM typed
JOIN download_files USING (file_path)
GROUP BY ALL
