-- Each saved model's forecast of each row: as it is (a null raised), and with one current rating raised by 1.
-- uses: feature_matrix
WITH RECURSIVE names AS (
    SELECT [
        'impact_now', 'impact_lag1', 'impact_lag2', 'age', 'years_in_league', 'min_pg', 'young_improver',
        'total_minutes', 'minutes_x_games', 'impact_x_games', 'dpm_x_games', 'actual_x_games',
        'impact_x_min_pg', 'dpm_x_min_pg', 'actual_x_min_pg', 'pts_36', 'ast_36', 'oreb_36', 'stl_36', 'blk_36',
        'ft_pct', 'team_winpct', 'dpm', 'actual_now', 'actual_lag1', 'actual_lag2'
    ] AS names
),
nodes AS (SELECT *, list_position((FROM names), feature) AS place FROM stored_trees),
walk AS (
    SELECT player_id, season, raised, unnest((SELECT list(node_id) FROM nodes WHERE node_no = 1)) AS node_id
    FROM (SELECT player_id, season, unnest([NULL, 'impact_now', 'actual_now']) AS raised FROM feature_matrix)
    UNION ALL
    SELECT w.player_id, w.season, w.raised, child.node_id
    FROM walk w
    JOIN nodes split USING (node_id)
    JOIN feature_matrix USING (player_id, season)
    JOIN nodes child
        ON child.target = split.target AND child.horizon = split.horizon AND child.tree_no = split.tree_no
        AND child.node_no // 2 = split.node_no
    WHERE split.feature IS NOT NULL AND (child.node_no % 2 = 0) = coalesce(
        features[split.place] + if(split.feature = w.raised, 1, 0) < split.node_value, split.missing_left
    )
)
SELECT player_id, season, target, horizon, raised, sum(node_value) AS forecast
FROM walk
JOIN nodes USING (node_id)
WHERE feature IS NULL
GROUP BY ALL
