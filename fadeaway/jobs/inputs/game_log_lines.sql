-- The accepted lines of the game log files.
-- uses: download_values
SELECT
    file_path,
    line_id,
    wholes['PLAYER_ID'] AS player_id,
    texts['SEASON_YEAR'] AS season_year,
    texts['GAME_ID'] AS game_id,
    texts['GAME_DATE'] AS game_date,
    texts['TEAM_ABBREVIATION'] AS team_abbreviation,
    texts['WL'] AS wl,
    numbers['MIN'] AS min,
    numbers['PTS'] AS pts,
    numbers['AST'] AS ast,
    numbers['OREB'] AS oreb,
    numbers['DREB'] AS dreb,
    numbers['STL'] AS stl,
    numbers['BLK'] AS blk,
    numbers['TOV'] AS tov,
    numbers['FGA'] AS fga,
    numbers['FG3A'] AS fg3a,
    numbers['FTA'] AS fta,
    numbers['FTM'] AS ftm,
    numbers['FG3M'] AS fg3m
FROM download_values
WHERE kind = 'logs' AND player_id IS NOT NULL AND season_year IS NOT NULL AND game_id IS NOT NULL
