-- uses: season_panel, team_context, signal_features, impact_history, teammate_impact, calendar_labels
-- uses: survivorship_labels, availability_features, impact_interactions, low_games_flags, young_improvers
SELECT *
FROM (SELECT * NOT LIKE 'target_%' FROM season_panel)
JOIN team_context USING (player_id, season)
JOIN signal_features USING (player_id, season)
JOIN impact_history USING (player_id, season)
JOIN (SELECT * EXCLUDE (team, impact_now) FROM teammate_impact) USING (player_id, season)
JOIN (SELECT player_id, season, COLUMNS('^target_[od]_') FROM calendar_labels) USING (player_id, season)
JOIN survivorship_labels USING (player_id, season)
JOIN availability_features USING (player_id, season)
JOIN impact_interactions USING (player_id, season)
JOIN low_games_flags USING (player_id, season)
JOIN young_improvers USING (player_id, season)
