-- uses: view_rows, open_stored_runs
WITH points AS (
    SELECT
        *,
        unnest([0, 1, 2, 3, 4, 5]) AS horizon,
        unnest([now_value, pred_1y, pred_2y, pred_3y, pred_4y, pred_5y]) AS path_value,
        unnest([0, mae_1y, mae_2y, mae_3y, mae_4y, mae_5y]) AS error
    FROM view_rows
    JOIN open_stored_runs USING (run_id, target)
    WHERE is_current
)
SELECT
    run_id, target, row_id, player_id, horizon, current_season + horizon AS season, path_value,
    path_value - coalesce(error, 0) AS band_low,
    path_value + coalesce(error, 0) AS band_high
FROM points
