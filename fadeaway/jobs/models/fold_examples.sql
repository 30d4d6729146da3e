-- Each example once per fold that uses it. Test examples have no weight.
-- uses: training_examples, tested_seasons
WITH folds AS (
    SELECT target, horizon, fold, min(season) AS test_from, max(season) AS test_to FROM tested_seasons GROUP BY ALL
)
SELECT
    * EXCLUDE (weight),
    season < test_from AS trains,
    max(season) FILTER (season < test_from) OVER (PARTITION BY target, horizon, fold) AS train_to,
    if(trains, pow(0.5, (train_to - season) / 6), NULL) AS weight
FROM training_examples
JOIN folds USING (target, horizon)
WHERE season <= test_to
