-- uses: training_table
SELECT
    player_id, season,
    [
        impact_now, impact_lag1, impact_lag2, age, years_in_league, min_pg, young_improver, total_minutes,
        minutes_x_games, impact_x_games, dpm_x_games, actual_x_games, impact_x_min_pg, dpm_x_min_pg,
        actual_x_min_pg, pts_36, ast_36, oreb_36, stl_36, blk_36, ft_pct, team_winpct, dpm, actual_now,
        actual_lag1, actual_lag2
    ] AS features,
    (26 - list_count(features))::INT AS missing_count
FROM training_table
