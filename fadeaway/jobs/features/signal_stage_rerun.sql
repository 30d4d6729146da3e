-- uses: training_table, impact_download_merge
WITH rated AS (
    SELECT
        player_id, season, age, years_in_league, actual_now, games_played_pct,
        impact AS impact_now,
        lag(impact, 1) OVER career AS impact_lag1,
        lag(impact, 2) OVER career AS impact_lag2,
        if(team IS NULL, NULL, sum(coalesce(impact, 0)) OVER (PARTITION BY season, team) - coalesce(impact, 0))
            AS mates,
        quantile_cont(impact, 0.05) OVER () AS level,
        max(season) OVER () AS current_season,
        max(season) OVER (PARTITION BY player_id) AS last_season
    FROM training_table
    LEFT JOIN impact_download_merge USING (player_id, season)
    WINDOW career AS (PARTITION BY player_id ORDER BY season)
),
labels AS (
    SELECT
        r.player_id, r.season,
        list(later.impact ORDER BY horizon) AS raw,
        list(coalesce(later.impact, CASE
            WHEN r.season + horizon <= current_season AND last_season < r.season + horizon
            THEN level + (coalesce(impact_now, level) - level) * pow(0.85, horizon)
        END) ORDER BY horizon) AS filled
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS horizon FROM rated) r
    LEFT JOIN impact_download_merge later ON later.player_id = r.player_id AND later.season = r.season + horizon
    GROUP BY r.player_id, r.season
)
SELECT
    player_id, season, impact_now, impact_lag1, impact_lag2,
    ((impact_now - impact_lag1) + (impact_lag1 - impact_lag2)) / 2 AS impact_slope3,
    coalesce(mates, (SELECT median(mates) FROM rated)) AS teammate_impact,
    impact_now - actual_now AS impact_gap,
    if(impact_now <= 0, 0, impact_now) * games_played_pct AS impact_x_games,
    if(years_in_league <= 3 AND age <= 23 AND (impact_now - impact_lag1 >= 1 OR impact_now - impact_lag2 >= 2), 1, 0)
        AS young_improver,
    filled[1] AS target_impact_1y,
    filled[2] AS target_impact_2y,
    filled[3] AS target_impact_3y,
    filled[4] AS target_impact_4y,
    filled[5] AS target_impact_5y,
    raw[1] AS raw_target_impact_1y,
    raw[2] AS raw_target_impact_2y,
    raw[3] AS raw_target_impact_3y,
    raw[4] AS raw_target_impact_4y,
    raw[5] AS raw_target_impact_5y
FROM rated
JOIN labels USING (player_id, season)
