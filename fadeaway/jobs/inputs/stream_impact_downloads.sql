-- uses: impact_ratings, load_impact_files
SELECT * FROM load_impact_files
UNION ALL BY NAME
SELECT * EXCLUDE (file_number) FROM impact_ratings ANTI JOIN load_impact_files USING (player_id, season)
