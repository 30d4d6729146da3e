-- The stored forecasts with NaN as null.
SELECT
    row_id, run_id, player_id, season, player_name, team,
    if(isnan(COLUMNS('^(age|.*_now|pred_.*)$')), NULL, COLUMNS('^(age|.*_now|pred_.*)$')) AS '\1'
FROM stored_forecasts
