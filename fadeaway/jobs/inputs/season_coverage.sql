-- uses: season_box_stats, kept_base_ratings, impact_ratings, actual_ratings, signal_features
WITH sightings AS (
    SELECT season, 'box' AS seen FROM season_box_stats
    UNION ALL SELECT season, 'base' FROM kept_base_ratings
    UNION ALL SELECT season, 'impact' FROM impact_ratings
    UNION ALL SELECT season, 'actual' FROM actual_ratings
    UNION ALL SELECT season, 'panel' FROM signal_features
    UNION ALL SELECT season, 'unrated' FROM signal_features WHERE impact_now IS NULL
    UNION ALL SELECT season, 'lost' FROM season_box_stats ANTI JOIN kept_base_ratings USING (player_id, season)
    UNION ALL SELECT unnest(range(2000, max(season) + 1))::INT, 'expected' FROM signal_features
)
SELECT
    season,
    count(*) FILTER (seen = 'box') AS box_players,
    count(*) FILTER (seen = 'base') AS base_players,
    count(*) FILTER (seen = 'impact') AS impact_players,
    count(*) FILTER (seen = 'actual') AS actual_players,
    count(*) FILTER (seen = 'panel') AS panel_rows,
    count(*) FILTER (seen = 'lost') AS lost_players,
    count(*) FILTER (seen = 'unrated') AS unrated_players,
    least(box_players, base_players, impact_players, actual_players) > 0 AS complete
FROM sightings
GROUP BY season
