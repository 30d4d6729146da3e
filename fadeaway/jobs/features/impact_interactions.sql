-- uses: season_panel, signal_features, availability_features
SELECT
    player_id, season,
    if(impact_now <= 0, 0, impact_now) * games_played_pct AS impact_x_games,
    if(impact_now <= 0, 0, impact_now) * min_pg AS impact_x_min_pg,
    if(dpm <= 0, 0, dpm) * games_played_pct AS dpm_x_games,
    if(dpm <= 0, 0, dpm) * min_pg AS dpm_x_min_pg,
    if(actual_now <= 0, 0, actual_now) * games_played_pct AS actual_x_games,
    if(actual_now <= 0, 0, actual_now) * min_pg AS actual_x_min_pg
FROM season_panel
JOIN signal_features USING (player_id, season)
JOIN availability_features USING (player_id, season)
