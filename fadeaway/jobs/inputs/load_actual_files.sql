-- uses: download_values
SELECT
    wholes['player_id'] AS player_id,
    try_cast(wholes['season'] AS INT) AS season,
    numbers['tot'] AS actual_now,
    numbers['off'] AS o_actual,
    numbers['def'] AS d_actual,
    file_path
FROM download_values
WHERE kind = 'actual' AND wholes['seasontype'] = 2 AND player_id IS NOT NULL AND season IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY file_path DESC, line_id) = 1
