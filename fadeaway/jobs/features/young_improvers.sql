-- uses: season_panel, signal_features, impact_history
SELECT
    player_id, season,
    impact_now - impact_lag1 AS impact_change_1y,
    impact_now - impact_lag2 AS impact_change_2y,
    dpm - dpm_lag1 AS dpm_change_1y,
    dpm - dpm_lag2 AS dpm_change_2y,
    if(years_in_league <= 3 AND age <= 23 AND (impact_change_1y >= 1 OR impact_change_2y >= 2), 1, 0) AS young_improver,
    if(years_in_league <= 3 AND age <= 23 AND (dpm_change_1y >= 1 OR dpm_change_2y >= 2), 1, 0) AS young_improver_dpm
FROM season_panel
JOIN signal_features USING (player_id, season)
JOIN impact_history USING (player_id, season)
