-- Each stored row once per target that its run offers.
-- uses: clean_forecasts, open_stored_runs
SELECT
    run_id, target, row_id, player_id, player_name, team, age,
    if(target = 'impact', impact_now, actual_now) AS now_value,
    if(target = 'impact', pred_impact_1y, pred_actual_1y) AS pred_1y,
    if(target = 'impact', pred_impact_2y, pred_actual_2y) AS pred_2y,
    if(target = 'impact', pred_impact_3y, pred_actual_3y) AS pred_3y,
    if(target = 'impact', pred_impact_4y, pred_actual_4y) AS pred_4y,
    if(target = 'impact', pred_impact_5y, pred_actual_5y) AS pred_5y,
    season = current_season AS is_current
FROM clean_forecasts
JOIN open_stored_runs USING (run_id)
WHERE status = 'offered'
