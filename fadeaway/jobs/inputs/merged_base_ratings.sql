-- base_ratings with each downloaded key's rows replaced by its winning line.
-- uses: downloaded_base_ratings
FROM base_ratings ANTI JOIN downloaded_base_ratings USING (player_id, season)
UNION ALL BY NAME
FROM downloaded_base_ratings
