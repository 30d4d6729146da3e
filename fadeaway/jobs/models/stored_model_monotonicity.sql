-- uses: probed_forecasts, score_stored_models, signal_features
WITH drops AS (
    SELECT target, horizon, raised AS feature, s.forecast - p.forecast AS fall
    FROM probed_forecasts p
    JOIN score_stored_models s USING (player_id, season, target, horizon)
    JOIN signal_features USING (player_id, season)
    WHERE CASE raised WHEN 'impact_now' THEN impact_now WHEN 'actual_now' THEN actual_now END IS NOT NULL
)
SELECT
    target, horizon, feature,
    count(fall) AS rows_tested,
    count(*) FILTER (fall > 1e-9) AS violations,
    coalesce(max(fall) FILTER (fall > 1e-9), 0) AS worst_drop
FROM (SELECT DISTINCT target, horizon, unnest(['impact_now', 'actual_now']) AS feature FROM stored_trees)
LEFT JOIN drops USING (target, horizon, feature)
GROUP BY ALL
