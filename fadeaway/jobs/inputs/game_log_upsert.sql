-- uses: latest_pulls
SELECT * EXCLUDE (season, game_type, game_time) FROM latest_pulls
