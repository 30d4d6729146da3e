-- uses: view_rows
SELECT
    run_id, target, player_name,
    max(now_value) AS best_value,
    row_number() OVER (PARTITION BY run_id, target ORDER BY max(now_value) DESC, player_name) AS list_no
FROM view_rows
WHERE is_current AND player_name IS NOT NULL AND now_value IS NOT NULL
GROUP BY run_id, target, player_name
