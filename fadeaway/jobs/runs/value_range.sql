-- uses: view_rows
SELECT run_id, target, count(value) AS value_count, min(value) - 0.7 AS range_low, max(value) + 0.7 AS range_high
FROM (SELECT run_id, target, unnest([now_value, pred_1y, pred_2y, pred_3y, pred_4y, pred_5y]) AS value FROM view_rows)
GROUP BY run_id, target
