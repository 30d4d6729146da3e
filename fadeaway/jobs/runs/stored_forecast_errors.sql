-- uses: open_stored_runs, player_trajectories, impact_ratings, actual_ratings
WITH bands AS (
    SELECT
        run_id, target,
        unnest([1, 2, 3, 4, 5]) AS horizon,
        unnest([mae_1y, mae_2y, mae_3y, mae_4y, mae_5y]) AS typical
    FROM open_stored_runs
    WHERE status = 'offered'
),
errors AS (
    SELECT run_id, target, horizon, path_value - if(target = 'impact', impact, actual_now) AS error
    FROM player_trajectories
    LEFT JOIN impact_ratings USING (player_id, season)
    LEFT JOIN actual_ratings USING (player_id, season)
)
SELECT
    run_id, target, horizon, count(error) AS pairs, avg(abs(error)) AS mae, avg(error) AS bias,
    coalesce(typical, 0) AS band,
    count(*) FILTER (abs(error) <= coalesce(typical, 0)) AS inside_band
FROM bands
LEFT JOIN errors USING (run_id, target, horizon)
GROUP BY run_id, target, horizon, typical
