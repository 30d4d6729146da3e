-- uses: view_rows
SELECT
    run_id, target, horizon, row_id, player_id, player_name, team, age, now_value, forecast,
    if(forecast < -2, NULL, forecast - now_value) AS change,
    row_number() OVER (PARTITION BY run_id, target, horizon ORDER BY forecast DESC, player_id, row_id) AS board_rank
FROM (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS horizon, unnest([pred_1y, pred_2y, pred_3y, pred_4y, pred_5y]) AS forecast
    FROM view_rows
)
WHERE is_current AND now_value IS NOT NULL AND forecast IS NOT NULL
