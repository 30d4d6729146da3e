-- uses: decoded_logs
SELECT
    player_id, game_id, pulled_at, min,
    pts / min * 36 AS pts_36,
    ast / min * 36 AS ast_36,
    oreb / min * 36 AS oreb_36,
    dreb / min * 36 AS dreb_36,
    stl / min * 36 AS stl_36,
    blk / min * 36 AS blk_36,
    tov / min * 36 AS tov_36,
    fga / min * 36 AS fga_36,
    fg3a / min * 36 AS fg3a_36,
    fta / min * 36 AS fta_36,
    ftm / nullif(fta, 0) AS ft_pct,
    fg3m / nullif(fg3a, 0) AS fg3_pct,
    pts / nullif(2 * (fga + 0.44 * fta), 0) AS ts_pct
FROM decoded_logs
WHERE min >= 10
