-- The winning downloaded line of each game, as rows of game_logs.
-- uses: game_log_lines
SELECT * EXCLUDE (line_id), TIMESTAMP '1970-01-01' AS pulled_at
FROM game_log_lines
QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY file_path DESC, line_id) = 1
