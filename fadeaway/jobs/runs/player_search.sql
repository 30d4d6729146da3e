-- uses: leaderboard
SELECT
    run_id, target, pattern, row_id, player_id, player_name, now_value, forecast, change,
    row_number() OVER (PARTITION BY run_id, target, pattern ORDER BY b.board_rank) AS board_rank
FROM (SELECT *, unnest(['RA', '^[b-m].*(th|d)$', 'É|Ö', '']) AS pattern FROM leaderboard WHERE horizon = 3) b
WHERE pattern = '' OR regexp_matches(player_name, pattern, 'i')
