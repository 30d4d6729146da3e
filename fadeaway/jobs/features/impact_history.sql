-- uses: signal_features
SELECT
    player_id, season,
    lag(impact_now, 1) OVER career AS impact_lag1,
    lag(impact_now, 2) OVER career AS impact_lag2,
    lag(o_impact_now, 1) OVER career AS o_impact_lag1,
    lag(o_impact_now, 2) OVER career AS o_impact_lag2,
    lag(d_impact_now, 1) OVER career AS d_impact_lag1,
    lag(d_impact_now, 2) OVER career AS d_impact_lag2,
    lag(actual_now, 1) OVER career AS actual_lag1,
    lag(actual_now, 2) OVER career AS actual_lag2,
    impact_now - impact_lag1 AS impact_delta1,
    impact_lag1 - impact_lag2 AS impact_delta2,
    (impact_delta1 + impact_delta2) / 2 AS impact_slope3
FROM signal_features
WINDOW career AS (PARTITION BY player_id ORDER BY season)
