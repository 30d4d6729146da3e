-- uses: decoded_logs
SELECT player_id, season, team_abbreviation AS team, game_id
FROM decoded_logs
WHERE season IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player_id, season
    ORDER BY game_time DESC NULLS FIRST, game_id DESC, team_abbreviation DESC NULLS LAST
) = 1
