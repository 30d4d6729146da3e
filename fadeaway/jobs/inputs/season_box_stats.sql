-- uses: decoded_logs
SELECT
    player_id, season,
    avg(min) AS min_pg,
    avg(pts / min * 36) AS pts_36,
    avg(ast / min * 36) AS ast_36,
    avg(oreb / min * 36) AS oreb_36,
    avg(dreb / min * 36) AS dreb_36,
    avg(stl / min * 36) AS stl_36,
    avg(blk / min * 36) AS blk_36,
    avg(tov / min * 36) AS tov_36,
    avg(fg3a / min * 36) AS fg3a_36,
    avg(fta / min * 36) AS fta_36,
    avg(ftm / nullif(fta, 0)) AS ft_pct,
    avg(fg3m / nullif(fg3a, 0)) AS fg3_pct,
    avg(pts / nullif(2 * (fga + 0.44 * fta), 0)) AS ts_pct,
    count(*) FILTER (game_type = '2')::INT AS games
FROM decoded_logs
WHERE min >= 10 AND season IS NOT NULL
GROUP BY player_id, season
