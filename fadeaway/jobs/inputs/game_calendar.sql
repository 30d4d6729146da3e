-- uses: decoded_logs
SELECT
    season_year, game_id, game_date, season, game_type, game_type = '2' AS is_regular, game_time,
    count(*) AS log_rows
FROM decoded_logs
GROUP BY ALL
