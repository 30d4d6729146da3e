-- uses: season_panel
SELECT
    player_id,
    min(season) AS first_season,
    max(season) AS last_season,
    count(*)::INT AS seasons,
    last_season - first_season + 1 - seasons AS missed_seasons,
    last_season < (SELECT max(season) FROM season_panel) AS departed
FROM season_panel
GROUP BY player_id
