-- input: game_logs is game_log_upsert
-- uses: training_table, score_stored_models
SELECT player_id, season, target, horizon, team, games, min_pg, team_winpct, forecast
FROM training_table
JOIN score_stored_models USING (player_id, season)
WHERE season = (SELECT max(season) FROM training_table)
