-- Game logs with NaN as null and their season, type and time decoded.
SELECT
    player_id, season_year, game_id, game_date, team_abbreviation, wl,
    if(isnan(min), NULL, min) AS min,
    if(isnan(pts), NULL, pts) AS pts,
    if(isnan(ast), NULL, ast) AS ast,
    if(isnan(oreb), NULL, oreb) AS oreb,
    if(isnan(dreb), NULL, dreb) AS dreb,
    if(isnan(stl), NULL, stl) AS stl,
    if(isnan(blk), NULL, blk) AS blk,
    if(isnan(tov), NULL, tov) AS tov,
    if(isnan(fga), NULL, fga) AS fga,
    if(isnan(fg3a), NULL, fg3a) AS fg3a,
    if(isnan(fta), NULL, fta) AS fta,
    if(isnan(ftm), NULL, ftm) AS ftm,
    if(isnan(fg3m), NULL, fg3m) AS fg3m,
    pulled_at,
    CASE WHEN regexp_full_match(right(season_year, 2), '[0-9]{2}') THEN 2000 + right(season_year, 2)::INT END AS season,
    substr(repeat('0', greatest(10 - length(game_id), 0)) || game_id, 3, 1) AS game_type,
    CASE
        WHEN regexp_full_match(game_date, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d)?') AND game_date NOT LIKE '0000%'
        THEN try_cast(game_date AS TIMESTAMP)
    END AS game_time
FROM game_logs
