-- uses: label_cases, training_examples, tested_seasons
SELECT
    player_id, season, target, horizon,
    CASE
        WHEN label IS NOT NULL THEN if(t.fold IS NULL, 'none', 'fold')
        WHEN count(label) OVER (PARTITION BY target, horizon) > 0 THEN 'final'
        ELSE 'none'
    END AS source,
    if(label IS NULL, NULL, t.fold) AS fold
FROM (SELECT player_id, season, rating AS target, horizon FROM label_cases WHERE rating != 'dpm')
LEFT JOIN training_examples USING (player_id, season, target, horizon)
LEFT JOIN tested_seasons t USING (target, horizon, season)
