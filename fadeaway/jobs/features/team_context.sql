-- uses: season_panel, latest_team, team_win_rates
WITH summed AS (
    SELECT
        player_id, season, team,
        if(team IS NULL, NULL, sum(coalesce(dpm, 0)) OVER (PARTITION BY season, team) - coalesce(dpm, 0)) AS mates
    FROM season_panel
    JOIN latest_team USING (player_id, season)
)
SELECT
    player_id, season, team,
    coalesce(team_winpct, 0.5) AS team_winpct,
    coalesce(mates, (SELECT median(mates) FROM summed)) AS teammate_dpm
FROM summed
LEFT JOIN team_win_rates USING (season, team)
