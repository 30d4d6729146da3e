-- uses: signal_features, latest_team
WITH summed AS (
    SELECT
        player_id, season, team, impact_now,
        if(team IS NULL, NULL, sum(coalesce(impact_now, 0)) OVER (PARTITION BY season, team) - coalesce(impact_now, 0))
            AS mates
    FROM signal_features
    JOIN latest_team USING (player_id, season)
)
SELECT * EXCLUDE (mates), coalesce(mates, (SELECT median(mates) FROM summed)) AS teammate_impact
FROM summed
