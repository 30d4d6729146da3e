-- uses: season_panel, impact_ratings, actual_ratings
SELECT
    player_id, season,
    impact AS impact_now, o_impact AS o_impact_now, d_impact AS d_impact_now, p_usg AS usg_now,
    actual_now, o_actual, d_actual,
    impact - actual_now AS impact_gap
FROM season_panel
LEFT JOIN impact_ratings USING (player_id, season)
LEFT JOIN actual_ratings USING (player_id, season)
