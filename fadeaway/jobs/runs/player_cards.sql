-- uses: league_rank, player_list
SELECT
    run_id, target, player_name, player_id, age, now_value, pred_1y, pred_3y, pred_5y, r.league_rank,
    pred_5y - now_value AS change_5y,
    coalesce(printf('%+.2f', if(change_5y = 0, 0, change_5y)), 'n/a') AS change_text
FROM league_rank r
JOIN player_list USING (run_id, target, player_name)
QUALIFY row_number() OVER (PARTITION BY run_id, target, player_name ORDER BY row_id) = 1
