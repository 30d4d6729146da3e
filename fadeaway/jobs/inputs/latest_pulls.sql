-- The last pull of each player's game.
-- uses: decoded_logs
SELECT *, min(pulled_at) OVER (PARTITION BY player_id, game_id) AS first_pulled_at
FROM decoded_logs
QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY pulled_at DESC) = 1
