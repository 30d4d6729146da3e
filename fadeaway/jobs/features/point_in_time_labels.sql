-- uses: panel_ratings, kept_base_ratings
WITH known AS (
    SELECT
        *,
        max(season) OVER (PARTITION BY cutoff, player_id) AS last_season,
        quantile_cont(now_value, 0.05) OVER (PARTITION BY cutoff, rating) AS level,
        if(
            rating = 'dpm',
            (SELECT count(*) FROM kept_base_ratings b
             WHERE b.player_id = p.player_id AND b.season BETWEEN p.season + 1 AND cutoff),
            cutoff - season
        ) AS arrived
    FROM panel_ratings p
    JOIN (SELECT DISTINCT season AS cutoff FROM panel_ratings) ON season <= cutoff
),
labelled AS (
    SELECT
        *,
        coalesce(
            if(horizon <= arrived, observed[horizon], NULL),
            CASE
                WHEN season + horizon BETWEEN last_season + 1 AND cutoff
                THEN level + (coalesce(now_value, level) - level) * pow(0.85, horizon)
            END
        ) AS label
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS horizon FROM known)
)
PIVOT (
    SELECT
        cutoff, player_id, season, last_season,
        unnest(['level_' || rating, 'target_' || rating || '_' || horizon || 'y']) AS name,
        unnest([level, label]) AS value
    FROM labelled
)
ON name IN (
    'level_impact', 'level_actual', 'level_dpm',
    'target_impact_1y', 'target_impact_2y', 'target_impact_3y', 'target_impact_4y', 'target_impact_5y',
    'target_actual_1y', 'target_actual_2y', 'target_actual_3y', 'target_actual_4y', 'target_actual_5y',
    'target_dpm_1y', 'target_dpm_2y', 'target_dpm_3y', 'target_dpm_4y', 'target_dpm_5y'
)
USING max(value)
