-- Each line that is not empty with its fields, null if its quoting is invalid, and its file's header.
WITH stripped AS (
    SELECT file_path, line_id, regexp_replace(line, '^\x{FEFF}|\r$', '', 'g') AS line FROM download_lines
),
split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM stripped
    WHERE line != ''
)
SELECT *, row_number() OVER file > 1 AS is_data, coalesce(first_value(fields) OVER file, []) AS header
FROM split
WINDOW file AS (PARTITION BY file_path ORDER BY line_id)
