-- uses: view_rows, player_list
WITH asked AS (
    SELECT
        request_id, run_id, target,
        unnest(player_names) AS player_name,
        generate_subscripts(player_names, 1) AS place
    FROM compare_requests
),
known AS (
    SELECT request_id, run_id, target, player_name, min(place) AS place
    FROM asked
    JOIN player_list USING (run_id, target, player_name)
    GROUP BY ALL
),
shown AS (
    SELECT * FROM view_rows
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY run_id, target, player_name ORDER BY row_id) = 1
)
SELECT
    request_id, row_number() OVER (PARTITION BY request_id ORDER BY place)::INT AS pick_no,
    player_name, player_id, age, now_value, pred_1y, pred_2y, pred_3y, pred_4y, pred_5y
FROM known
JOIN shown USING (run_id, target, player_name)
QUALIFY pick_no <= 4 AND count(*) OVER (PARTITION BY request_id) >= 2
