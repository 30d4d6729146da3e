-- uses: run_errors
WITH sizes AS (
    SELECT
        run_id, current_season,
        count(row_id) AS all_rows,
        count(*) FILTER (season = current_season) AS current_rows,
        count(*) FILTER (NOT isnan(pred_actual_1y) AND cv_mae_actual IS NOT NULL) > 0 AS has_actual
    FROM stored_runs
    LEFT JOIN stored_forecasts USING (run_id)
    GROUP BY run_id, current_season
)
SELECT
    run_id, target,
    CASE
        WHEN all_rows = 0 THEN 'no_forecasts'
        WHEN target = 'impact' OR has_actual THEN 'offered'
        ELSE 'not_offered'
    END AS status,
    current_season, current_rows,
    max(error) FILTER (horizon = 1) AS mae_1y,
    max(error) FILTER (horizon = 2) AS mae_2y,
    max(error) FILTER (horizon = 3) AS mae_3y,
    max(error) FILTER (horizon = 4) AS mae_4y,
    max(error) FILTER (horizon = 5) AS mae_5y
FROM (SELECT *, unnest(['impact', 'actual']) AS target FROM sizes)
LEFT JOIN run_errors USING (run_id, target)
GROUP BY ALL
