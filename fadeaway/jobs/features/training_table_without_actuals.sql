-- uses: training_table
SELECT
    player_id, season, team, dpm, impact_now, impact_lag1, impact_x_games,
    NULL::DOUBLE AS actual_now,
    NULL::DOUBLE AS o_actual,
    NULL::DOUBLE AS d_actual,
    NULL::DOUBLE AS impact_gap,
    NULL::DOUBLE AS actual_lag1,
    NULL::DOUBLE AS actual_lag2,
    NULL::DOUBLE AS actual_x_games,
    NULL::DOUBLE AS actual_x_min_pg,
    COLUMNS('^target_impact_'),
    young_improver
FROM training_table
