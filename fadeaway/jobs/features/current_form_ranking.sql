-- uses: training_table
SELECT
    player_id, season, player_name, team, games, pts_36, impact_now, impact_slope3,
    if(impact_now IS NULL, NULL, rank() OVER (ORDER BY impact_now DESC NULLS LAST)) AS league_rank
FROM training_table
WHERE season = (SELECT max(season) FROM training_table)
