-- game_logs with each downloaded key's rows replaced by its winning line.
-- uses: downloaded_game_logs
FROM game_logs ANTI JOIN downloaded_game_logs USING (player_id, game_id)
UNION ALL BY NAME
FROM downloaded_game_logs
