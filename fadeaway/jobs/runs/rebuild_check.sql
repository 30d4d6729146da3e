-- uses: run_errors
WITH sized AS (
    SELECT run_id, built_at, count(row_id) AS row_count
    FROM stored_runs
    LEFT JOIN stored_forecasts USING (run_id)
    GROUP BY run_id, built_at
),
paired AS (
    SELECT r.run_id, p.run_id AS previous_run_id, r.row_count, r.row_count / p.row_count AS row_ratio
    FROM sized r
    LEFT JOIN sized p ON (p.built_at, p.run_id) < (r.built_at, r.run_id) AND p.row_count > 0
    QUALIFY row_number() OVER (PARTITION BY r.run_id ORDER BY p.built_at DESC, p.run_id DESC) = 1
),
ratios AS (
    SELECT paired.run_id, max(e.error / nullif(p.error, 0)) AS mae_ratio
    FROM paired
    JOIN run_errors e USING (run_id)
    JOIN run_errors p ON p.run_id = previous_run_id AND p.target = e.target AND p.horizon = e.horizon
    GROUP BY paired.run_id
)
SELECT
    *,
    row_count = 0 OR coalesce(row_ratio < 0.9, false) AS rows_dropped,
    coalesce(mae_ratio > 1.2, false) AS error_jumped
FROM paired
LEFT JOIN ratios USING (run_id)
