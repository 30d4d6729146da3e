-- uses: download_files, download_records
SELECT
    file_path, kind, file_number,
    coalesce(max(len(header)), 0)::INT AS column_count,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND (fields IS NULL OR len(fields) > len(header))) AS broken_lines,
    count(*) FILTER (is_data AND len(fields) < len(header)) AS short_lines,
    coalesce(arg_max(fields IS NULL OR len(fields) < len(header), line_id) FILTER (is_data), false) AS truncated
FROM download_files
LEFT JOIN download_records USING (file_path)
GROUP BY file_path, kind, file_number
