-- One row per panel row, rating and horizon. Where the player had left by then, distance is how far the
-- rating lies above replacement level.
-- uses: panel_ratings, replacement_levels, career_spans
SELECT
    player_id, season, age, rating, horizon, now_value, level,
    observed[horizon] AS raw,
    CASE
        WHEN season + horizon <= current_season AND last_season < season + horizon
        THEN coalesce(now_value, level) - level
    END AS distance
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS horizon FROM panel_ratings)
JOIN replacement_levels USING (rating)
JOIN career_spans USING (player_id)
