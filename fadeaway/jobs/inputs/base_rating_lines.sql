-- The accepted lines of the base rating files.
-- uses: download_values
SELECT
    file_path,
    line_id,
    wholes['player_id'] AS player_id,
    try_cast(wholes['season'] AS INT) AS season,
    texts['player_name'] AS player_name,
    texts['team_name'] AS team_name,
    numbers['age'] AS age,
    numbers['dpm'] AS dpm,
    numbers['o_dpm'] AS o_dpm,
    numbers['d_dpm'] AS d_dpm,
    texts['notes'] AS notes,
    [
        header[place] || '=' || fields[place]
        FOR place IN range(1, len(fields) + 1)
        IF fields[place] != '' AND header[place] NOT IN (
            'player_id', 'season', 'player_name', 'team_name', 'age', 'dpm', 'o_dpm', 'd_dpm', 'notes'
        )
    ] AS extras
FROM download_values
WHERE kind = 'base' AND player_id IS NOT NULL AND season IS NOT NULL
