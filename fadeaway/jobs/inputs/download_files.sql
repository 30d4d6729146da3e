-- Each downloaded file with its kind and number.
SELECT
    file_path,
    CASE
        WHEN name = 'game_logs.csv' THEN 'logs'
        WHEN name = 'base_ratings.csv' THEN 'base'
        WHEN name = 'draft_history.csv' THEN 'draft'
        WHEN name LIKE 'impact data%.csv' THEN 'impact'
        WHEN name LIKE 'season stats%.csv' THEN 'actual'
        ELSE 'other'
    END AS kind,
    ('0' || regexp_extract(name, '\(([0-9]+)\)', 1))::BIGINT AS file_number
FROM (SELECT DISTINCT file_path, string_split(file_path, '/')[-1] AS name FROM download_lines)
