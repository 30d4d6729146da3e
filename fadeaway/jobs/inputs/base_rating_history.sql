-- uses: kept_base_ratings
SELECT
    player_id, season,
    last_value(team_name IGNORE NULLS) OVER career AS team_name,
    dpm,
    lag(dpm, 1) OVER career AS dpm_lag1,
    lag(dpm, 2) OVER career AS dpm_lag2,
    lag(o_dpm, 1) OVER career AS o_dpm_lag1,
    lag(o_dpm, 2) OVER career AS o_dpm_lag2,
    lag(d_dpm, 1) OVER career AS d_dpm_lag1,
    lag(d_dpm, 2) OVER career AS d_dpm_lag2,
    dpm - dpm_lag1 AS dpm_delta1,
    dpm_lag1 - dpm_lag2 AS dpm_delta2,
    (dpm_delta1 + dpm_delta2) / 2 AS dpm_slope3
FROM kept_base_ratings
WINDOW career AS (PARTITION BY player_id ORDER BY season)
