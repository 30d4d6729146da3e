-- uses: panel_ratings, kept_base_ratings
WITH newest AS (SELECT max(season) AS season FROM panel_ratings),
later_seasons AS (
    SELECT
        player_id, season,
        list(season) OVER (PARTITION BY player_id ORDER BY season ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS recorded
    FROM kept_base_ratings
),
both_tables AS (
    SELECT
        *,
        quantile_cont(now_value, 0.05) OVER (PARTITION BY is_new, rating) AS level,
        max(season) OVER (PARTITION BY is_new) AS current_season,
        max(season) OVER (PARTITION BY is_new, player_id) AS last_season
    FROM (SELECT *, unnest([false, true]) AS is_new FROM panel_ratings JOIN later_seasons USING (player_id, season))
    WHERE is_new OR season < (FROM newest)
),
labels AS (
    SELECT
        player_id, season, rating, horizon, is_new,
        CASE
            WHEN is_new OR if(rating = 'dpm', recorded[horizon], season + horizon) < (FROM newest)
            THEN observed[horizon]
        END AS raw,
        CASE
            WHEN season + horizon <= current_season AND last_season < season + horizon
            THEN level + (coalesce(now_value, level) - level) * pow(0.85, horizon)
        END AS faded
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS horizon FROM both_tables)
),
states AS (
    SELECT *, if(raw IS NOT NULL, 'observed', if(faded IS NOT NULL, 'imputed', 'unknown')) AS state FROM labels
)
SELECT
    player_id, season, rating AS target, horizon,
    coalesce(max(state) FILTER (NOT is_new), 'absent') AS old_state,
    coalesce(max(state) FILTER (is_new), 'absent') AS new_state,
    max(coalesce(raw, faded)) FILTER (NOT is_new) AS old_label,
    max(coalesce(raw, faded)) FILTER (is_new) AS new_label
FROM states
GROUP BY player_id, season, rating, horizon
HAVING old_state != new_state
