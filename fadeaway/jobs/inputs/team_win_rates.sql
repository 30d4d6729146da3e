-- uses: decoded_logs
SELECT season, team, count(*) AS results, count(*) FILTER (wl = 'W') AS wins, wins / results AS team_winpct
FROM (SELECT DISTINCT season, team_abbreviation AS team, game_id, wl FROM decoded_logs)
WHERE season IS NOT NULL AND team IS NOT NULL
GROUP BY season, team
