-- uses: view_rows, open_stored_runs
WITH pairs AS (
    SELECT run_id, target, lag(run_id) OVER (PARTITION BY target ORDER BY built_at, run_id) AS previous_run_id
    FROM open_stored_runs
    JOIN stored_runs USING (run_id)
    WHERE status = 'offered'
    QUALIFY previous_run_id IS NOT NULL
),
claims AS (
    SELECT
        run_id AS made_by, target, player_id, player_name,
        current_season + unnest([1, 2, 3, 4, 5]) AS forecast_season,
        unnest([pred_1y, pred_2y, pred_3y, pred_4y, pred_5y]) AS forecast
    FROM (
        FROM view_rows
        WHERE is_current
        QUALIFY row_number() OVER (PARTITION BY run_id, target, player_id ORDER BY row_id) = 1
    )
    JOIN stored_runs USING (run_id)
),
sides AS (
    SELECT
        *,
        first(player_name) OVER (PARTITION BY run_id, target, player_id ORDER BY made_by != run_id) AS shown_name
    FROM pairs
    JOIN claims USING (target)
    WHERE made_by IN (run_id, previous_run_id)
)
SELECT
    run_id, target, player_id, forecast_season, previous_run_id, shown_name AS player_name,
    max(sides.forecast) FILTER (made_by = previous_run_id) AS previous_forecast,
    max(sides.forecast) FILTER (made_by = run_id) AS forecast,
    max(sides.forecast) FILTER (made_by = run_id) - previous_forecast AS revision
FROM sides
WHERE sides.forecast IS NOT NULL
GROUP BY run_id, target, player_id, forecast_season, previous_run_id, shown_name
