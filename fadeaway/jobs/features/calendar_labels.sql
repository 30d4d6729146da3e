-- uses: season_panel, impact_ratings, actual_ratings
WITH ratings AS (SELECT * FROM impact_ratings FULL JOIN actual_ratings USING (player_id, season))
SELECT
    p.player_id, p.season,
    max(impact) FILTER (r.season = p.season + 1) AS target_impact_1y,
    max(impact) FILTER (r.season = p.season + 2) AS target_impact_2y,
    max(impact) FILTER (r.season = p.season + 3) AS target_impact_3y,
    max(impact) FILTER (r.season = p.season + 4) AS target_impact_4y,
    max(impact) FILTER (r.season = p.season + 5) AS target_impact_5y,
    max(o_impact) FILTER (r.season = p.season + 1) AS target_o_impact_1y,
    max(o_impact) FILTER (r.season = p.season + 2) AS target_o_impact_2y,
    max(o_impact) FILTER (r.season = p.season + 3) AS target_o_impact_3y,
    max(o_impact) FILTER (r.season = p.season + 4) AS target_o_impact_4y,
    max(o_impact) FILTER (r.season = p.season + 5) AS target_o_impact_5y,
    max(d_impact) FILTER (r.season = p.season + 1) AS target_d_impact_1y,
    max(d_impact) FILTER (r.season = p.season + 2) AS target_d_impact_2y,
    max(d_impact) FILTER (r.season = p.season + 3) AS target_d_impact_3y,
    max(d_impact) FILTER (r.season = p.season + 4) AS target_d_impact_4y,
    max(d_impact) FILTER (r.season = p.season + 5) AS target_d_impact_5y,
    max(actual_now) FILTER (r.season = p.season + 1) AS target_actual_1y,
    max(actual_now) FILTER (r.season = p.season + 2) AS target_actual_2y,
    max(actual_now) FILTER (r.season = p.season + 3) AS target_actual_3y,
    max(actual_now) FILTER (r.season = p.season + 4) AS target_actual_4y,
    max(actual_now) FILTER (r.season = p.season + 5) AS target_actual_5y
FROM season_panel p
LEFT JOIN ratings r USING (player_id)
GROUP BY p.player_id, p.season
