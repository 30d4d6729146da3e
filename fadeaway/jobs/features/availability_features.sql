-- uses: season_panel
SELECT
    player_id, season,
    games * (82 / CASE season WHEN 2020 THEN 73 WHEN 2021 THEN 72 ELSE 82 END) AS games_82,
    games_82 / 82 AS games_played_pct,
    games_82 * min_pg AS total_minutes,
    min_pg * games_played_pct AS minutes_x_games
FROM season_panel
