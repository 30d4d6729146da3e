-- uses: leaderboard
SELECT
    run_id, target, horizon, board_rank, nullif(player_name, '') AS player_name, nullif(team, '') AS team,
    age, now_value, forecast,
    coalesce(printf('%+.2f', if(change = 0, 0, change)), 'DNQ') AS change_text
FROM leaderboard
