-- uses: season_panel, signal_features, availability_features
SELECT
    player_id, season,
    if(games_82 < 50 AND min_pg >= 24 - 1e-9, 1, 0) AS low_games_high_minutes,
    if(games_82 < 50 AND min_pg < 15 - 1e-9, 1, 0) AS low_games_low_minutes,
    if(games_82 < 50 AND impact_now > 0, 1, 0) AS low_games_good_impact,
    if(games_82 < 50 AND impact_now < -1, 1, 0) AS low_games_bad_impact,
    if(games_82 < 50 AND dpm > 0, 1, 0) AS low_games_good_dpm,
    if(games_82 < 50 AND dpm < -1, 1, 0) AS low_games_bad_dpm
FROM season_panel
JOIN signal_features USING (player_id, season)
JOIN availability_features USING (player_id, season)
