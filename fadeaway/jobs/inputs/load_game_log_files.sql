-- uses: game_log_lines
SELECT * EXCLUDE (line_id) FROM game_log_lines
