-- uses: base_rating_lines
SELECT * EXCLUDE (line_id) FROM base_rating_lines
