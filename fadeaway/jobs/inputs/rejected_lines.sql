-- uses: download_files, download_records, download_values
SELECT
    r.file_path, f.kind, r.line_id,
    CASE
        WHEN r.fields IS NULL THEN 'invalid quoting'
        WHEN len(r.fields) > len(r.header) THEN 'too many fields'
        WHEN wholes[CASE f.kind WHEN 'logs' THEN 'PLAYER_ID' WHEN 'draft' THEN 'PERSON_ID' ELSE 'player_id' END] IS NULL
            THEN 'no player_id'
        WHEN f.kind = 'logs' AND texts['SEASON_YEAR'] IS NULL THEN 'no season_year'
        WHEN f.kind = 'logs' AND texts['GAME_ID'] IS NULL THEN 'no game_id'
        WHEN f.kind NOT IN ('logs', 'draft') AND try_cast(wholes['season'] AS INT) IS NULL THEN 'no season'
    END AS reason,
    r.line
FROM download_records r
JOIN download_files f USING (file_path)
LEFT JOIN download_values USING (file_path, line_id)
WHERE r.is_data AND f.kind != 'other' AND reason IS NOT NULL
