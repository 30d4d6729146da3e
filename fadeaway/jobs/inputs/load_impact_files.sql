-- uses: download_values
SELECT
    wholes['player_id'] AS player_id,
    try_cast(wholes['season'] AS INT) AS season,
    numbers['o_impact'] AS o_impact,
    numbers['d_impact'] AS d_impact,
    numbers['impact'] AS impact,
    numbers['p_usg'] AS p_usg,
    file_path
FROM download_values
WHERE kind = 'impact' AND file_number >= 2 AND player_id IS NOT NULL AND season IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY file_path DESC, line_id) = 1
