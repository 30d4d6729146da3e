-- uses: panel_ratings
SELECT rating, count(now_value) AS value_count, quantile_cont(now_value, 0.05) AS level, max(season) AS current_season
FROM (VALUES ('impact'), ('actual'), ('dpm')) ratings(rating)
LEFT JOIN panel_ratings USING (rating)
GROUP BY rating
