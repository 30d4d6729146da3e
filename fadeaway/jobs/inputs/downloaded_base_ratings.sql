-- The winning downloaded line of each player and season, as rows of base_ratings.
-- uses: base_rating_lines
SELECT * EXCLUDE (line_id), line_id AS row_id
FROM base_rating_lines
QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY file_path DESC, line_id) = 1
