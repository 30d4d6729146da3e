-- uses: training_examples, panel_ratings
SELECT
    target, horizon, floor(age)::INT AS age_years,
    count(*) AS examples,
    count(*) FILTER (imputed) AS imputed_examples,
    avg(label - now_value) AS change_all,
    avg(label - now_value) FILTER (NOT imputed) AS change_survivors
FROM training_examples
JOIN panel_ratings USING (player_id, season)
WHERE rating = target AND age IS NOT NULL AND now_value IS NOT NULL
GROUP BY ALL
