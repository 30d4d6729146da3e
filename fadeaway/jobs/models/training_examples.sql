-- uses: label_cases
SELECT
    player_id, season, rating AS target, horizon,
    coalesce(raw, level + distance * pow(0.85, horizon)) AS label,
    raw IS NULL AS imputed,
    pow(0.5, (max(season) OVER (PARTITION BY rating, horizon) - season) / 6) AS weight
FROM label_cases
WHERE rating != 'dpm' AND label IS NOT NULL
