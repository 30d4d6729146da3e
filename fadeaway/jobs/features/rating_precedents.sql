-- uses: panel_ratings
WITH rated AS (
    SELECT player_id, season, rating AS target, floor(age)::INT AS age_years, now_value
    FROM panel_ratings
    WHERE rating != 'dpm' AND age IS NOT NULL AND now_value IS NOT NULL
)
SELECT
    c.player_id, c.target, c.age_years, c.now_value,
    count(e.now_value) AS precedents,
    count(*) FILTER (e.now_value >= c.now_value) AS at_least_as_good,
    min(e.now_value) AS lowest,
    max(e.now_value) AS highest,
    CASE
        WHEN precedents = 0 THEN 'unseen'
        WHEN c.now_value > highest THEN 'above'
        WHEN c.now_value < lowest THEN 'below'
        ELSE 'within'
    END AS side
FROM rated c
LEFT JOIN rated e ON e.target = c.target AND e.age_years = c.age_years AND e.season < c.season
WHERE c.season = (SELECT max(season) FROM panel_ratings)
GROUP BY c.player_id, c.target, c.age_years, c.now_value
