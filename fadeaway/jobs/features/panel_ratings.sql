-- One row per panel row and rating, with the rating's five observed labels.
-- uses: season_panel, signal_features, calendar_labels
SELECT
    player_id, season, age,
    unnest(['impact', 'actual', 'dpm']) AS rating,
    unnest([impact_now, actual_now, dpm]) AS now_value,
    unnest([
        [target_impact_1y, target_impact_2y, target_impact_3y, target_impact_4y, target_impact_5y],
        [target_actual_1y, target_actual_2y, target_actual_3y, target_actual_4y, target_actual_5y],
        [target_dpm_1y, target_dpm_2y, target_dpm_3y, target_dpm_4y, target_dpm_5y]
    ]) AS observed
FROM season_panel
JOIN signal_features USING (player_id, season)
JOIN calendar_labels USING (player_id, season)
